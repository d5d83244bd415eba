"""Message and table sources, and the parsers that convert their raw text to typed columns."""
