"""Skew-safe ordered scans within a key: previous row, position, running totals.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so one entity holding a third of the rows would sit in one task and one sort.
These helpers write their input once to the checkpoint folder and count it. Up
to a million rows are windowed as they are. Larger inputs are cut into ranges of
the ordering column, about one per million rows; rows are windowed per
``(key, range)``, and the prefix that a range needs from earlier ones (row
count, running total, last row) comes from a small per-``(key, range)`` summary.
Results equal the plain window's exactly.

Keys must be non-NULL; callers filter them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayspark.session import Scratch

_B = "_range"
ROWS_PER_RANGE = 1_000_000
#: Cut points that a plan may hold; more ranges come from dividing the stretches between them evenly.
MOST_CUTS = 127


def _numeric(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(c).cast("timestamp"))
    return F.col(c).cast("double")


def with_range(df: DataFrame, order_col: str, n_ranges: int | None = None) -> tuple[DataFrame, int]:
    """The stored rows of ``df`` with ``_range``, which rises with ``order_col``, and the number of ranges.

    Cut points come from one approximate-quantile pass over that column; only
    that short list reaches the driver.
    """
    stored = Scratch(df.sparkSession, "ordered").store(df)
    n = n_ranges or -(-stored.count() // ROWS_PER_RANGE)
    if n <= 1:
        return stored.withColumn(_B, F.lit(0)), 1
    x, stretches = _numeric(stored, order_col), min(n, MOST_CUTS + 1)
    probs = [i / stretches for i in range(stretches + 1)]
    cuts = sorted(set(stored.select(x.alias("_x")).approxQuantile("_x", probs, 1.0 / (4 * stretches))))
    if len(cuts) < 2:
        return stored.withColumn(_B, F.lit(0)), 1
    per_stretch = -(-n // stretches)
    index = _range_index(x, cuts[1:-1], 0, len(cuts) - 2)
    if per_stretch > 1:
        low, high = (F.element_at(F.array(*map(F.lit, ends)), index + 1) for ends in (cuts[:-1], cuts[1:]))
        within = F.floor((x - low) * per_stretch / (high - low))
        index = index * per_stretch + F.greatest(F.lit(0), F.least(within, F.lit(per_stretch - 1))).cast("int")
    return stored.withColumn(_B, F.coalesce(index, F.lit(0))), (len(cuts) - 1) * per_stretch


def _range_index(x: Column, cuts: list[float], lo: int, hi: int) -> Column:
    """Number of cut points below ``x``, as a balanced CASE tree over literal cuts."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(x > F.lit(float(cuts[mid])), _range_index(x, cuts, mid + 1, hi)).otherwise(
        _range_index(x, cuts, lo, mid))


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str], *,
                  prefix: str = "prev_", position: str | None = None,
                  n_ranges: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` (value of ``c`` in the previous row of the same key in
    ``order``) for every ``c`` in ``carry``, and optionally a 1-based
    ``position`` within the key. ``order`` must be unique within a key."""
    base, n = with_range(df, order[0], n_ranges)
    if n == 1:
        w = Window.partitionBy(*keys).orderBy(*order)
        numbered = [F.row_number().over(w).cast("long").alias(position)] if position else []
        return base.select(*df.columns, *[F.lag(c).over(w).alias(prefix + c) for c in carry], *numbered)
    w_local = Window.partitionBy(*keys, _B).orderBy(*order)
    d = base.withColumn("_rn", F.row_number().over(w_local))
    for c in carry:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w_local))
    summary = base.groupBy(*keys, _B).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])).alias("_last"),
    )
    w_s = Window.partitionBy(*keys).orderBy(_B)
    summary = summary.select(
        *keys, _B,
        F.coalesce(F.sum("_n").over(w_s.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.lag("_last").over(w_s).alias("_prev_last"),
    )
    out = d.join(summary, [*keys, _B], "inner")
    cols = [F.col(c) for c in df.columns]
    for i, c in enumerate(carry):
        cols.append(F.when(F.col("_rn") == 1, F.col("_prev_last")[f"_c{i}"])
                    .otherwise(F.col(f"_lag_{c}")).alias(prefix + c))
    if position:
        cols.append((F.col("_rn") + F.col("_off")).cast("long").alias(position))
    return out.select(*cols)


def with_running(df: DataFrame, keys: list[str], order: list[str],
                 aggs: dict[str, tuple[str, str]], *, inclusive: bool = True,
                 n_ranges: int | None = None) -> DataFrame:
    """Add running aggregates within each key in ``order``.

    ``aggs`` maps an output name to ``(function, column)`` with function one of
    ``sum``, ``max`` or ``count``. ``inclusive`` includes the current row;
    otherwise the aggregate covers strictly earlier rows (NULL when none, 0 for
    count). ``order`` must be unique within a key.
    """
    fn = {"sum": F.sum, "max": F.max, "count": F.count}
    base, n = with_range(df, order[0], n_ranges)
    frame = Window.unboundedPreceding, 0 if inclusive else -1
    if n == 1:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)
        return base.select(*df.columns, *[fn[f](c).over(w).alias(name) for name, (f, c) in aggs.items()])
    w_local = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(*frame)
    d = base
    for name, (f, c) in aggs.items():
        d = d.withColumn(f"_loc_{name}", fn[f](c).over(w_local))
    summary = base.groupBy(*keys, _B).agg(
        *[fn[f](c).alias(f"_tot_{name}") for name, (f, c) in aggs.items()])
    w_s = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for name, (f, _) in aggs.items():
        combine = {"sum": F.sum, "max": F.max, "count": F.sum}[f]
        carried.append(combine(f"_tot_{name}").over(w_s).alias(f"_pre_{name}"))
    summary = summary.select(*keys, _B, *carried)
    out = d.join(summary, [*keys, _B], "inner")
    cols = [F.col(c) for c in df.columns]
    for name, (f, _) in aggs.items():
        loc, pre = F.col(f"_loc_{name}"), F.col(f"_pre_{name}")
        if f == "max":
            val = F.greatest(loc, pre)
        elif f == "count":
            val = F.coalesce(loc, F.lit(0)) + F.coalesce(pre, F.lit(0))
        else:
            val = (F.when(loc.isNull() & pre.isNull(), F.lit(None))
                   .otherwise(F.coalesce(loc, F.lit(0)) + F.coalesce(pre, F.lit(0))))
        cols.append(val.alias(name))
    return out.select(*cols)
