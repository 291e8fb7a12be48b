"""Dashboard reports built from cleaned admissions and patient history."""
