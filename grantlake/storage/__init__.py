"""Lake storage: table definitions, catalog registration and write operations."""
