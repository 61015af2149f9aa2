"""Joining turns with facts about their sessions without gathering a busy session in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.operators.scan import chunk_of

HOUR_SECONDS = 3600


def join_session_facts(turns: DataFrame, facts: DataFrame) -> DataFrame:
    """`turns` with the columns of `facts` (one row per sessionid); turns without facts are left out.

    The facts are repeated for each hour in which the session has turns and met
    there, so a task gets one hour of a session at most.
    """
    turns = turns.withColumn("_hour", chunk_of("timestamp", HOUR_SECONDS))
    hours = turns.select("sessionid", "_hour").distinct().join(facts, "sessionid")
    return turns.join(hours, ["sessionid", "_hour"]).drop("_hour")
