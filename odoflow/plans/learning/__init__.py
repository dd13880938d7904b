"""Statistical models fitted to readings and alerts."""
