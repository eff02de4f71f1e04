"""Data quality audits for schema violations and inconsistencies between rows."""
