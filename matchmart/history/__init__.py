"""Team points and position history, stored as a Type 6 slowly changing dimension (SCD)."""
