"""The date dimension and row-level enrichment of both fact tables."""
