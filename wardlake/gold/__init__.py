"""Gold layer: data marts published from the patient table."""
