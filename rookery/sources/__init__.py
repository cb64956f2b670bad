"""Readers, sinks and tables. Paths may point to any file system that Spark supports."""
