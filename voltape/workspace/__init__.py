"""Shared storage for intermediate results, and file system helpers."""
