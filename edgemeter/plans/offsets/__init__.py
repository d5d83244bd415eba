"""Audit consumed, committed and missed offsets using batch ranges and the offset ledger."""
