"""Readers, writers and table storage. Paths may be on any Hadoop-compatible file system."""
