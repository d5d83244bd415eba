"""Billing reports: billable usage per channel and potential billing errors."""
