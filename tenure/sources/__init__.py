"""Reading and writing: raw tables, ingest jobs, feature folders, libsvm."""
