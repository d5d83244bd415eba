"""Message parsing and quarantine, and audits of log completeness and timeliness."""
