"""Readers and writers. Paths are URIs on any Hadoop-compatible file system."""
