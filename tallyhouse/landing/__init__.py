"""CSV ingestion: load one delivery from a landing directory, or validate many from a table of landed files."""
