"""Content delivery metrics: caching, latency, object popularity and usage."""
