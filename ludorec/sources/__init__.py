"""Readers and writers. Paths may be URIs on any Hadoop-compatible file system."""
