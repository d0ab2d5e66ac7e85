"""Readers and writers: stored tables, raw log files and topic records."""
