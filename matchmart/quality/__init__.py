"""Data quality checks for source data: constraints, file audits, names and reconciliation."""
