"""Domain-independent, skew-tolerant operators: joins, ordered scans and graph algorithms."""
