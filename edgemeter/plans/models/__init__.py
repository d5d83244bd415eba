"""Statistical models and sampling for traffic data."""
