"""Jobs that ingest delivered files and feed responses into the history tables."""
