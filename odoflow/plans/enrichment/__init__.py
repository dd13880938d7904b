"""Enrich archived readings with the fleet dimensions."""
