"""Data sources and sinks: source tables, landing zone CSV files and the warehouse folder."""
