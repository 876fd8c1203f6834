"""Read raw data and store results on any file system that Spark supports."""
