"""Build, update and audit the cars, models and colors dimensions."""
