"""What becomes of customers: one record for each, and whether the bot settled their matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolens.functions.text import blank_to_null, classify_channel
from convolens.operators.turns import drop_null_sessions
from convolens.plans.journeys import customer_journeys
from convolens.plans.report import session_report_span
from convolens.schema import CURP_COLUMNS, EMAIL_COLUMNS, PHONE_COLUMNS, TRANSFER_INTENT
from convolens.sources.logs import conform_turns

WHATSAPP = "whatsapp:"
BRANCH_PATHS = {name: f"jsonPayload.session_attributes.{name}" for name in ("clavecliente", "sucursal", "estado")}


def customer_directory(logs: DataFrame) -> DataFrame:
    """One record per customer (a journey of linked sessions) with the latest value of each detail.

    Each turn offers its first filled contact column; '' is no value.  Turns are
    reduced to one row per session before they meet the customers, so a kiosk
    session with a tenth of all turns crosses the network as one row per task.
    """
    turns = drop_null_sessions(conform_turns(logs, extra=BRANCH_PATHS))

    def filled(columns: list[str]) -> Column:
        return F.coalesce(*[blank_to_null(c) for c in columns])

    sent_by = F.when(F.col("sessionid").startswith(WHATSAPP), F.replace("sessionid", F.lit(WHATSAPP), F.lit("")))
    details = {
        "curp": filled(CURP_COLUMNS),
        "correo": filled(EMAIL_COLUMNS),
        "telefono": filled(PHONE_COLUMNS),
        **{name: filled([name]) for name in BRANCH_PATHS},
        "own_number": sent_by,
    }
    latest = [
        F.max(F.when(value.isNotNull(), F.struct("timestamp", "entry_id", value.alias("value")))).alias(name)
        for name, value in details.items()
    ]
    seen = [F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")]
    sessions = turns.groupBy("sessionid").agg(*seen, *latest).join(customer_journeys(logs), "sessionid")
    customers = sessions.groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_join(F.sort_array(F.collect_set(classify_channel("sessionid"))), ",").alias("canales"),
        *[F.max(name).alias(name) for name in details],
    )
    return customers.select(
        "journey_id",
        "sessions",
        "first_seen",
        "last_seen",
        "canales",
        F.col("curp.value").alias("curp"),
        F.col("correo.value").alias("correo"),
        F.coalesce("telefono.value", "own_number.value").alias("telefono"),
        *[F.col(f"{name}.value").alias(name) for name in BRANCH_PATHS],
    )


def later_start(sessions: DataFrame) -> DataFrame:
    """`sessions` (journey_id, started, ...) with `next_start`, the customer's next later session start.

    Starts are looked up within the hour first and then in the customer's next
    hour, so a customer with very many sessions is spread over tasks.
    """
    rows = sessions.withColumn("hour", F.date_trunc("hour", "started").cast("timestamp_ntz"))
    rows = rows.withColumn("micros", F.unix_micros(F.col("started").cast("timestamp")))
    after = Window.partitionBy("journey_id", "hour").orderBy(F.desc("micros")).rangeBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("journey_id", "hour").agg(F.min("started").alias("first"))
    following = F.lead("first").over(Window.partitionBy("journey_id").orderBy("hour"))
    hours = hours.select("journey_id", "hour", following.alias("following"))
    found = rows.withColumn("inside", F.min("started").over(after)).join(hours, ["journey_id", "hour"])
    return found.withColumn("next_start", F.coalesce("inside", "following")).select(*sessions.columns, "next_start")


def first_contact_resolution(logs: DataFrame, days: int = 7) -> DataFrame:
    """Per session reason: sessions handed to an agent, followed by a return, or settled by the bot.

    A customer returns if another session of theirs starts later than this one
    starts and at most `days` days after it ends.
    """
    turns = drop_null_sessions(conform_turns(logs))
    bounds = turns.groupBy("sessionid").agg(
        F.min("timestamp").alias("started"),
        F.max("timestamp").alias("ended"),
        F.coalesce(F.bool_or(F.col("intent_name") == TRANSFER_INTENT), F.lit(False)).alias("transferred"),
    )
    sessions = later_start(bounds.join(customer_journeys(logs).select("sessionid", "journey_id"), "sessionid"))
    limit = F.col("ended") + F.make_dt_interval(F.lit(days))
    sessions = sessions.withColumn("returned", F.coalesce(F.col("next_start") <= limit, F.lit(False)))
    reasons = session_report_span(logs).select("sessionid", "motivoinicial")
    resolved = ~F.col("transferred") & ~F.col("returned")
    return (
        sessions.join(reasons, "sessionid")
        .groupBy("motivoinicial")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("transferred").alias("transferred"),
            F.count_if("returned").alias("returned"),
            F.count_if(resolved).alias("resolved"),
        )
        .withColumn("resolution_rate", F.col("resolved") / F.col("sessions"))
    )
