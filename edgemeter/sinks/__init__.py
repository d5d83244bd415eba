"""Output sinks: file-based tables with atomic commits, and relational databases."""
