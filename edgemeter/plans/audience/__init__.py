"""Audience reports: unique clients, retention and abuse detection."""
