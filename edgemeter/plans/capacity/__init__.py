"""Bandwidth curves, peaks and load metrics for node capacity planning."""
