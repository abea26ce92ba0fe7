"""Storage for jobs: output directories, intermediate tables, upserted tables and CSV exports."""
