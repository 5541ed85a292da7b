"""Cluster runtime utilities for shared storage, scratch tables and Arrow tasks."""
