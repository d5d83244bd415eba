"""Batch metering and traffic table maintenance."""
