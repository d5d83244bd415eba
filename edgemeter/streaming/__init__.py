"""Structured Streaming jobs. Each writes every batch exactly once and never drops late data."""
