"""Entity resolution for name-based keys: spelling variants and names shared by several people."""
