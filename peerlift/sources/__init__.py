"""I/O for source tables, CSV extracts, reports, scratch storage and persisted state."""
