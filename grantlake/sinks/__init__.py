"""Output sinks for the lake: the search index and folder exports."""
