"""Running values along each session's turns, spread over many tasks.

A plain window partitioned by session puts a whole session into one task, so
one very busy session (a kiosk left logged in, a load test) would make one
straggler holding a large share of the data.  Here each session is cut into
time chunks.  A window runs inside each chunk only; a second, much smaller
window over one summary row per chunk carries values across chunk borders;
the two are joined back on (session, chunk).  The result equals a window over
the whole session, and no task sees more than one chunk of one session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolens.functions.time import epoch_micros

# Width of the time chunks a session is cut into.
DEFAULT_CHUNK_SECONDS = 60


def chunk_start(ts: Column | str, width_micros: int) -> Column:
    """Start (epoch microseconds) of the chunk holding a timestamp; exact integer arithmetic."""
    m = epoch_micros(ts)
    return m - F.pmod(m, F.lit(width_micros))


def chunk_of(ts: Column | str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Order-preserving chunk key of a timestamp."""
    return chunk_start(ts, chunk_seconds * 1_000_000)


def session_scan(
    turns: DataFrame,
    keys: Sequence[str],
    fill: Sequence[str] = (),
    flags: Sequence[str] = (),
    previous: bool = False,
    ts: str = "timestamp",
    order_id: str = "entry_id",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Per turn, in session order (`ts`, then `order_id`):

    - ``{c}_forward``: the last non-null `c` at or before the turn;
    - ``{c}_filled``: ``{c}_forward``, else the session's first non-null `c`;
    - ``{c}_prev_filled`` (with `previous`): ``{c}_filled`` of the turn just
      before, null on the session's first turn;
    - ``{f}_before``: how many earlier turns have boolean column `f` true.

    `keys` name the session (for example run_date and sessionid) and must
    not be null.
    """
    keys = list(keys)
    base = turns.withColumn("_chunk", chunk_of(ts, chunk_seconds))
    order = F.struct(F.col(ts), F.col(order_id))

    w = Window.partitionBy(*keys, "_chunk").orderBy(ts, order_id)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols: list[Column] = []
    for c in fill:
        local_cols.append(F.last(c, ignorenulls=True).over(upto).alias(f"_fw_{c}"))
        if previous:
            local_cols.append(F.last(c, ignorenulls=True).over(before).alias(f"_fwx_{c}"))
    for f in flags:
        local_cols.append(F.count(F.when(F.col(f), 1)).over(before).alias(f"_nb_{f}"))
    if previous:
        local_cols.append(F.row_number().over(w).alias("_rn"))
    local = base.select("*", *local_cols)

    chunk_aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for c in fill:
        present = F.when(F.col(c).isNotNull(), order)
        chunk_aggs.append(F.max_by(c, present).alias(f"_last_{c}"))
        chunk_aggs.append(F.min_by(c, present).alias(f"_first_{c}"))
    for f in flags:
        chunk_aggs.append(F.count(F.when(F.col(f), 1)).alias(f"_n_{f}"))
    # The summary needs none of the window's columns, so Catalyst prunes the
    # window from this branch: it reads the narrow input again and combines
    # each chunk map-side before its (small) shuffle.
    chunks = local.groupBy(*keys, "_chunk").agg(*chunk_aggs)

    wc = Window.partitionBy(*keys).orderBy("_chunk")
    prior = wc.rowsBetween(Window.unboundedPreceding, -1)
    whole = wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry_cols: list[Column] = []
    for c in fill:
        carry_cols.append(F.last(f"_last_{c}", ignorenulls=True).over(prior).alias(f"_carry_{c}"))
        carry_cols.append(F.first(f"_first_{c}", ignorenulls=True).over(whole).alias(f"_head_{c}"))
    for f in flags:
        carry_cols.append(F.sum(f"_n_{f}").over(prior).alias(f"_carry_n_{f}"))
    if previous:
        carry_cols.append(F.lag("_chunk").over(wc).isNotNull().alias("_has_prev_chunk"))
    carry = chunks.select(*keys, "_chunk", *carry_cols)

    joined = local.join(carry, on=[*keys, "_chunk"], how="inner")
    out: list[Column] = []
    for c in fill:
        forward = F.coalesce(F.col(f"_fw_{c}"), F.col(f"_carry_{c}"))
        out.append(forward.alias(f"{c}_forward"))
        out.append(F.coalesce(forward, F.col(f"_head_{c}")).alias(f"{c}_filled"))
        if previous:
            has_prev = (F.col("_rn") > 1) | F.col("_has_prev_chunk")
            prev_forward = F.coalesce(F.col(f"_fwx_{c}"), F.col(f"_carry_{c}"))
            out.append(
                F.when(has_prev, F.coalesce(prev_forward, F.col(f"_head_{c}"))).alias(f"{c}_prev_filled")
            )
    for f in flags:
        out.append(
            (F.col(f"_nb_{f}") + F.coalesce(F.col(f"_carry_n_{f}"), F.lit(0))).cast("long").alias(f"{f}_before")
        )
    return joined.select(*[F.col(c) for c in turns.columns], *out)


def fill_at_top_turn(
    turns: DataFrame,
    keys: Sequence[str],
    fill: Sequence[str],
    rank: Column,
    ts: str = "timestamp",
    order_id: str = "entry_id",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per session: ``{c}_filled`` (see session_scan) of its turn with the highest `rank`.

    Each chunk is reduced to its own top turn before anything is carried
    across chunks, so only chunk rows, not turns, travel beyond the first
    shuffle.
    """
    keys = list(keys)
    order = F.struct(F.col(ts), F.col(order_id))
    upto = Window.partitionBy(*keys, "_chunk").orderBy(ts, order_id).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = turns.select(
        *keys, ts, order_id, *fill, chunk_of(ts, chunk_seconds).alias("_chunk"), rank.alias("_rank")
    )
    local = ranked.select("*", *[F.last(c, ignorenulls=True).over(upto).alias(f"_fw_{c}") for c in fill])

    chunk_aggs = [F.max("_rank").alias("_rank")]
    for c in fill:
        present = F.when(F.col(c).isNotNull(), order)
        chunk_aggs.append(F.max_by(f"_fw_{c}", "_rank").alias(f"_top_{c}"))
        chunk_aggs.append(F.max_by(c, present).alias(f"_last_{c}"))
        chunk_aggs.append(F.min_by(c, present).alias(f"_first_{c}"))
    chunks = local.groupBy(*keys, "_chunk").agg(*chunk_aggs)

    prior = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(
        *keys,
        "_chunk",
        "_rank",
        *[F.col(f"_first_{c}") for c in fill],
        *[
            F.coalesce(F.col(f"_top_{c}"), F.last(f"_last_{c}", ignorenulls=True).over(prior)).alias(f"_top_{c}")
            for c in fill
        ],
    )
    return carried.groupBy(*keys).agg(
        *[
            F.coalesce(
                F.max_by(f"_top_{c}", "_rank"),
                F.min_by(f"_first_{c}", F.when(F.col(f"_first_{c}").isNotNull(), F.col("_chunk"))),
            ).alias(f"{c}_filled")
            for c in fill
        ]
    )
