"""The SCD Type 2 patient table: loads, change merges and historical lookups."""
