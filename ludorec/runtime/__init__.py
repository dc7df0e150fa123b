"""Cluster runtime utilities: size limits, shared storage and code distribution to executors."""
