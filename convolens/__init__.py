"""convolens: conversation-log analytics on Spark.

Turns nested chatbot and voice-assistant log entries into one report row per
conversation session, loads those reports into an append-only reporting table
through a CSV export, and answers the operational questions around that job
(traffic, quality, reconciliation, recovery).  Every step is a DataFrame
transformation built from Spark's own expressions, windows and aggregations.
"""

__all__ = ["schema", "session"]
