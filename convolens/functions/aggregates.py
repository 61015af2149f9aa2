"""Order-aware aggregate expressions that Spark can combine map-side.

min_by/max_by skip rows whose ordering value is null, so nulling the ordering
of rows without a value makes them return the first or last *present* value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_by_order(value: Column | str, order: Column) -> Column:
    """The non-null value with the smallest ordering value."""
    v = _col(value)
    return F.min_by(v, F.when(v.isNotNull(), order))


def last_by_order(value: Column | str, order: Column) -> Column:
    """The non-null value with the greatest ordering value."""
    v = _col(value)
    return F.max_by(v, F.when(v.isNotNull(), order))


def first_present(columns: Sequence[str]) -> Column:
    """The first column, in list order, that holds a value ('' counts)."""
    return F.coalesce(*[F.col(c) for c in columns])
