"""Readers and writers for logs, topics and keyed tables."""
