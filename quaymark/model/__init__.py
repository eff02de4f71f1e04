"""The data model: tables, vocabularies, constraints and the reporting period."""
