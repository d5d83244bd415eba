"""Cache hierarchy analysis based on server access logs."""
