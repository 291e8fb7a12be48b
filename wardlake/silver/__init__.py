"""Silver layer: parse, deduplicate and validate bronze admissions, and assign patient keys."""
