"""Message operators: rows to messages, opt-in headers, pending and dedup.

All of them are plain DataFrame transformations that compose with
``DataFrame.transform`` and work on batch frames and, where stated, streams.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayspark.schemas import MESSAGE, MESSAGE_COLUMNS
from relayspark.sources.messages import as_messages

# JSON options for payloads: keep NULL fields, write timestamps in UTC with
# all six fractional digits whatever the session time zone.
PAYLOAD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _required(c: Column, name: str) -> Column:
    return F.when(c.isNull(), F.raise_error(F.lit(f"outbox message with NULL {name}"))).otherwise(c)


def json_payload(fields: Mapping[str, Column] | list) -> Column:
    """JSON object text of the given columns, NULLs written as JSON null and
    timestamps as ISO-8601 UTC with six fractional digits."""
    if isinstance(fields, Mapping):
        cols = [_col(c).alias(n) for n, c in fields.items()]
    else:
        cols = [_col(c) for c in fields]
    return F.to_json(F.struct(*cols), PAYLOAD_JSON_OPTIONS)


def to_outbox(df: DataFrame, *, id, topic, key, payload, created_at,
              headers=None) -> DataFrame:
    """Turn the rows of a table or stream into outbox messages, one per row.

    ``payload`` is a column holding JSON text, or a list/mapping of columns
    that becomes a JSON object (see :func:`json_payload`). Headers are NULL
    (not opted in) unless a map column is given. A NULL id, topic or
    created_at fails the job; ids are never generated, because generated ids
    would change with partitioning and break exactly-once consumers.

    The outbox pattern commits a business row and its message in one database
    transaction; here messages are derived from rows that are already
    committed, so producing them again from the same rows gives the same
    messages.
    """
    body = payload if isinstance(payload, Column) else json_payload(payload)
    hdr = (F.lit(None).cast(MESSAGE["headers"].dataType) if headers is None
           else _col(headers).cast(MESSAGE["headers"].dataType))
    return df.select(
        _required(_col(id).cast("long"), "id").alias("id"),
        _required(_col(topic).cast("string"), "topic").alias("topic"),
        _col(key).cast("string").alias("key"),
        body.alias("payload"),
        _required(_col(created_at).cast("timestamp"), "created_at").alias("created_at"),
        hdr.alias("headers"),
    )


def merge_headers(existing: Column, new: Mapping[str, Column]) -> Column:
    """``existing`` map (empty if NULL) with the non-NULL values of ``new`` set.

    New values replace existing ones of the same name; a NULL new value leaves
    the existing entry alone. Names are case-sensitive.
    """
    base = F.coalesce(existing, F.create_map().cast(MESSAGE["headers"].dataType))
    if not new:
        return base
    pairs = F.array(*[F.struct(F.lit(n).alias("k"), _col(v).cast("string").alias("v"))
                      for n, v in new.items()])
    pairs = F.filter(pairs, lambda p: p["v"].isNotNull())
    names = F.transform(pairs, lambda p: p["k"])
    kept = F.map_filter(base, lambda k, _: ~F.array_contains(names, k))
    return F.map_concat(kept, F.map_from_entries(pairs))


def with_headers(messages: DataFrame, headers: Mapping[str, Column], *,
                 when: Column | None = None) -> DataFrame:
    """Add headers to the messages that opt in.

    ``headers`` maps header names to columns. ``when`` selects the rows that
    get them (every row when omitted); rows where it is false or NULL are left
    unchanged. Legacy input (no headers column) is accepted.
    """
    m = as_messages(messages) if "headers" not in messages.columns else messages
    merged = merge_headers(F.col("headers"), headers)
    new = merged if when is None else F.when(F.coalesce(when, F.lit(False)), merged).otherwise(F.col("headers"))
    return m.withColumn("headers", new)


def acknowledged_ids(deliveries: DataFrame) -> DataFrame:
    """Ids with at least one acknowledgement (NULL message ids dropped)."""
    return deliveries.select(F.col("message_id").alias("id")).where(F.col("id").isNotNull())


def pending(messages: DataFrame, delivered: DataFrame, id_col: str = "id") -> DataFrame:
    """Messages whose id appears in no row of ``delivered``.

    ``delivered`` needs only an ``id`` column (``message_id`` is accepted).
    Repeated, unknown and NULL ids have no effect. This is an anti join, not a
    highest-id cursor: a lower id can commit after a higher one has been
    delivered and must not be skipped. No broadcast hint is given because the
    acknowledgement log grows with the outbox; adaptive execution broadcasts it
    only when its measured size is small.
    """
    if "id" not in delivered.columns and "message_id" in delivered.columns:
        delivered = acknowledged_ids(delivered)
    d = delivered.select(F.col("id").alias(id_col)).where(F.col(id_col).isNotNull())
    return messages.join(d, id_col, "left_anti")


def dedup_messages(messages: DataFrame, *, within: str | None = None,
                   id_col: str = "id", time_col: str = "created_at") -> DataFrame:
    """Keep one row per message id; copies of one id are assumed identical.

    On a stream ``within`` is required: it sets a watermark on ``time_col`` and
    keeps dedup state only that long. A copy arriving later than the
    watermark is dropped even if its id was never seen; batch dedup finds
    those.
    """
    if messages.isStreaming:
        if not within:
            raise ValueError("streaming dedup needs a lateness bound (within=...)")
        return (messages.withWatermark(time_col, within)
                .dropDuplicatesWithinWatermark([id_col]))
    return messages.dropDuplicates([id_col])


def distinct_messages(messages: DataFrame, columns: list[str | Column] | None = None) -> DataFrame:
    """One row per message id, projected to ``columns`` before the shuffle, so
    that a payload or header map stays behind when only a value of it is needed.

    Copies of one id are identical in every column, so without a map column
    the projection is grouped on all its columns, which Spark runs as a hash
    aggregation. With a map column (not groupable) or a computed column, which
    may differ between the layouts of a message, it keeps the first row per id.
    """
    cols = columns or list(messages.columns)
    if not any(isinstance(c, str) and c == "id" for c in cols):
        cols = ["id", *cols]
    projected = messages.select(*cols)
    computed = any(isinstance(c, Column) for c in cols)
    if computed or any(isinstance(f.dataType, T.MapType) for f in projected.schema.fields):
        return projected.dropDuplicates(["id"])
    return projected.distinct()


def entity_account_id(key) -> Column:
    """Account id parsed from an entity key of the exact form ``acct-<digits>``;
    NULL for any other key (no trimming or case folding)."""
    k = _col(key)
    return F.when(k.rlike(r"^acct-[0-9]+\z"), F.substring(k, F.lit(6), F.length(k)).try_cast("long"))


__all__ = ["to_outbox", "with_headers", "merge_headers", "pending", "dedup_messages",
           "distinct_messages", "json_payload", "acknowledged_ids", "entity_account_id",
           "MESSAGE_COLUMNS"]
