"""Readers and writers: delimited lines and files, catalog tables, streams."""
