"""Readers and writers: log tables, raw export lines, CSV exports, the reporting table."""
