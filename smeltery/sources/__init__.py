"""Read extracts and snapshots, and store tables, on any file system Spark supports."""
