"""Structured Streaming versions of the ingest and the per-day reports.

Every stream keeps its progress in a checkpoint folder and writes with
idempotent, batch-keyed outputs, so a restart neither loses nor repeats
rows.  Late entries for an earlier day re-open that day: the day's rows are
recomputed from everything received so far and its partition is replaced.
"""
