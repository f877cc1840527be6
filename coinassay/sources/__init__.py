"""I/O for input tables, landed payloads, the store, the catalog and scratch storage."""
