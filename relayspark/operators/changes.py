"""Change-log operators: decode raw JSON changes, apply them to a snapshot.

A change line is ``{"seq": <int>, "op": "c"|"u"|"d", "row": {...}}``. Decoding
splits the log into typed changes and rejects (every line lands in exactly
one); applying keeps, per key, the change with the highest ``seq`` whatever the
arrival order, so replays and reordering change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark.functions import json as J
from relayspark.schemas import ACCOUNT, ACCOUNT_COLUMNS

OPS = ("c", "u", "d")

# Reasons a line is rejected, in the order they are checked.
REJECT_REASONS = ("malformed", "missing_seq", "bad_op", "missing_row")


def _type_ok(t: Column, dtype, v: Column) -> Column:
    """True when a row field of type name ``t`` (NULL when absent) is absent,
    JSON null, or of the declared type."""
    name = dtype.simpleString()
    if name == "bigint":
        typed = t.isin(*J.INTEGER_TYPES)
    elif name == "double":
        typed = J.kind_of_type(t) == "number"
    elif name == "timestamp":
        typed = (t == "STRING") & J.utc_timestamp_text(F.try_variant_get(v, "$", "string")).isNotNull()
    else:
        typed = t == "STRING"
    return t.isNull() | (t == "VOID") | typed


def _typed_value(t: Column, dtype, v: Column) -> Column:
    name = dtype.simpleString()
    if name == "bigint":
        return F.when(t.isin(*J.INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
    if name == "double":
        return F.when(J.kind_of_type(t) == "number", F.try_variant_get(v, "$", "double"))
    if name == "timestamp":
        return F.when(t == "STRING", J.utc_timestamp_text(F.try_variant_get(v, "$", "string")))
    return F.when(t == "STRING", F.try_variant_get(v, "$", "string"))


def classify_changes(raw: DataFrame, row_schema=ACCOUNT, *, column: str = "value") -> DataFrame:
    """Every input line with its typed fields and ``reason`` (NULL when accepted).

    Output columns: the input columns, then ``seq``, ``op``, the fields of
    ``row_schema`` and ``reason``. The work is staged so that each line is
    parsed once, each object is unpacked once, and each field's JSON type is
    computed once, all on the JVM.
    """
    names = [f.name for f in row_schema.fields]
    keep = [F.col(c) for c in raw.columns]
    top = raw.select(*keep, J.fields_struct(J.parse(F.col(column)), ["seq", "op", "row"]).alias("_top"))
    unpacked = top.select(
        *keep, F.col("_top").isNotNull().alias("_is_obj"),
        F.col("_top.seq").alias("_seq"), F.col("_top.op").alias("_op"), F.col("_top.row").alias("_row"),
        J.fields_struct(F.col("_top.row"), names).alias("_r"))
    typed = unpacked.select(
        *keep, "_is_obj", "_seq", "_op", "_row", "_r",
        J.type_name("_seq").alias("_t_seq"), J.type_name("_op").alias("_t_op"),
        J.type_name("_row").alias("_t_row"),
        *[J.type_name(F.col("_r")[n]).alias(f"_t_{n}") for n in names])

    def absent(t):
        return F.col(t).isNull() | (F.col(t) == "VOID")

    well_typed = (
        F.col("_is_obj")
        & (absent("_t_seq") | F.col("_t_seq").isin(*J.INTEGER_TYPES))
        & (absent("_t_op") | (F.col("_t_op") == "STRING"))
        & (absent("_t_row") | F.col("_t_row").startswith("OBJECT"))
    )
    for f in row_schema.fields:
        well_typed = well_typed & _type_ok(F.col(f"_t_{f.name}"), f.dataType, F.col("_r")[f.name])
    op_text = F.when(F.col("_t_op") == "STRING", F.try_variant_get("_op", "$", "string"))
    reason = (
        F.when(F.coalesce(~well_typed, F.lit(True)), F.lit("malformed"))
        .when(absent("_t_seq"), F.lit("missing_seq"))
        .when(~F.coalesce(op_text.isin(*OPS), F.lit(False)), F.lit("bad_op"))
        .when(absent("_t_row"), F.lit("missing_row"))
    )
    values = [_typed_value(F.col(f"_t_{f.name}"), f.dataType, F.col("_r")[f.name]).alias(f.name)
              for f in row_schema.fields]
    # ``reason`` is tied to the (non-deterministic) partition id so that filters
    # on it stay above this projection. Otherwise Catalyst pushes them down to
    # the scan with the whole classification inlined, evaluating it many times
    # per line instead of once.
    barrier = F.spark_partition_id() >= 0
    return typed.select(
        *keep,
        F.when(F.col("_t_seq").isin(*J.INTEGER_TYPES), F.try_variant_get("_seq", "$", "bigint")).alias("seq"),
        op_text.alias("op"), *values, F.when(barrier, reason).alias("reason"),
    )


def decode_changes(raw: DataFrame, row_schema=ACCOUNT, *, column: str = "value"
                   ) -> tuple[DataFrame, DataFrame]:
    """Split a raw JSON change log into ``(changes, rejects)``.

    ``changes`` holds ``seq``, ``op``, the row fields as columns and every other
    input column (such as a capture time). ``rejects`` keeps the input columns
    unchanged plus ``reason``, the first that applies of ``malformed`` (NULL,
    blank or invalid JSON, not an object, or a field of the wrong JSON type),
    ``missing_seq``, ``bad_op`` (case-sensitive c/u/d) and ``missing_row``.
    Works on batch frames and streams.
    """
    c = classify_changes(raw, row_schema, column=column)
    extra = [x for x in raw.columns if x != column]
    fields = [f.name for f in row_schema.fields]
    changes = c.where(F.col("reason").isNull()).select("seq", "op", *fields, *extra)
    rejects = c.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    return changes, rejects


def unique_changes(changes: DataFrame, time_col: str = "captured_at") -> DataFrame:
    """One row per ``seq``: replays collapse and keep their earliest capture time.

    The kept content is that of the earliest captured copy (ties broken by the
    smallest content), so the choice is deterministic even if copies differ.
    Replays of one seq are few, so the aggregation has no hot group.
    """
    content = [c for c in changes.columns if c not in ("seq", time_col)]
    best = F.min(F.struct(F.col(time_col), *[F.col(c) for c in content])).alias("_b")
    return (changes.groupBy("seq").agg(best)
            .select("seq", *[F.col("_b")[c].alias(c) for c in content],
                    F.col("_b")[time_col].alias(time_col)))


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def apply_changes(snapshot: DataFrame, changes: DataFrame, keys: list[str], *,
                  keep_state: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Current state of a table from a snapshot and its decoded change log.

    Per key, the change with the highest ``seq`` wins whatever the arrival
    order; plain snapshot rows rank below every change. ``c`` and ``u`` both
    upsert the change's row as given (no merge with older values); a winning
    ``d`` removes the key, and a later ``c`` restores it. Changes with a NULL
    key are ignored; replays change nothing.

    With ``keep_state=True`` the result keeps ``_seq`` and ``_deleted`` and
    deleted keys stay as tombstones (fields NULL). Passing that result back as
    the next ``snapshot`` makes batches of the log compose: a late, older
    change cannot revive a deleted key.

    The winner is chosen with one aggregation on the key, which Spark
    pre-aggregates per partition before the shuffle, so a hot key sends at most
    one row per map task.
    """
    fields = fields or [c for c in snapshot.columns if c not in (*keys, "_seq", "_deleted")]
    snap_seq = F.col("_seq") if "_seq" in snapshot.columns else F.lit(None).cast("long")
    snap_del = F.col("_deleted") if "_deleted" in snapshot.columns else F.lit(False)
    snap = snapshot.select(
        *keys, *fields, snap_seq.alias("_seq"), F.coalesce(snap_del, F.lit(False)).alias("_deleted"))
    ch = changes.where(_all_not_null(keys)).select(
        *keys,
        *[F.when(F.col("op") == "d", F.lit(None).cast(changes.schema[f].dataType))
          .otherwise(F.col(f)).alias(f) for f in fields],
        F.col("seq").alias("_seq"), (F.col("op") == "d").alias("_deleted"))
    both = snap.unionByName(ch)
    rank = F.struct(F.col("_seq").isNotNull(), F.coalesce(F.col("_seq"), F.lit(0)))
    win = both.groupBy(*keys).agg(
        F.max_by(F.struct(*fields, "_seq", "_deleted"), rank).alias("_w"))
    out = win.select(*keys, *[F.col("_w")[c].alias(c) for c in (*fields, "_seq", "_deleted")])
    if keep_state:
        return out
    return out.where(~F.col("_deleted")).select(*keys, *fields)


def account_rows(changes: DataFrame) -> DataFrame:
    """Account columns of a decoded change frame, in table order."""
    return changes.select(*ACCOUNT_COLUMNS)
