"""Generic DataFrame transformations for the warehouse, with no football-specific logic."""
