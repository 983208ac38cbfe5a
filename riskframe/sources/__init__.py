"""Declared-schema readers and writers."""
