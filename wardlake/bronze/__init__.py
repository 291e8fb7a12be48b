"""Bronze layer: ingest landed exports into a table that keeps every value as a raw string."""
