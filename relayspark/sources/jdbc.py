"""Relational tables over JDBC: parallel reads, bulk appends, idempotent merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties).first().asDict()
    vals = {k.lower(): v for k, v in row.items()}
    return vals["lo"], vals["hi"]


def range_bounds(lo, hi) -> tuple:
    """Split bounds of a numeric, date or timestamp column, in the form that Spark's reader takes."""
    return (str(lo), str(hi)) if isinstance(lo, dt.date) else (int(lo), int(hi) + 1)


def read_table(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
               num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a database table, split on ``partition_column`` into
    ``num_partitions`` parallel range queries.

    The split bounds come from one ``MIN``/``MAX`` query pushed to the
    database; an empty table reads as a single partition. Bounds only shape
    the ranges: rows outside them still land in the first or last partition,
    so nothing is dropped and the result does not depend on the partition
    count. Each partition uses its own connection, so a table being written
    meanwhile is not read as one consistent snapshot.
    """
    props = dict(properties or {})
    if not partition_column or not num_partitions or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = _bounds(spark, url, table, partition_column, props)
    if lo is None or hi is None:
        return spark.read.jdbc(url, table, properties=props)
    lower, upper = range_bounds(lo, hi)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def serialise_nested(df: DataFrame) -> DataFrame:
    """Map, array and struct columns as JSON text, which every database can store."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType)):
            cols.append(F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, url: str, table: str, *, mode: str = "append",
                column_types: str | None = None, batch_size: int = 10000,
                properties: dict | None = None) -> None:
    """Bulk-write ``df`` into a database table, committing per partition in batches.

    Nested columns are written as JSON text. Each partition commits on its
    own, so the write is not atomic and a retried task can append duplicates;
    deduplicate downstream or merge with :func:`merge_table`.
    ``column_types`` (e.g. ``"topic VARCHAR(200)"``) sets column types when
    the table is created.
    """
    w = serialise_nested(df).write.mode(mode).option("batchsize", str(batch_size))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=dict(properties or {}))


def execute(spark: SparkSession, url: str, statements: list[str], properties: dict | None = None) -> None:
    """Run ``statements`` on the database in one transaction from the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for s in statements:
            st.executeUpdate(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def merge_table(winners: DataFrame, url: str, table: str, key: str, columns: list[str], *,
                deleted_column: str = "_deleted", staging: str | None = None,
                properties: dict | None = None) -> None:
    """Apply per-key winning changes to a database table, idempotently.

    ``winners`` has one row per key with the row's ``columns`` and a boolean
    ``deleted_column``. The rows are bulk-written in parallel to a staging
    table (replaced on every run), then one transaction deletes every staged
    key from the target and inserts the live rows. Rerunning after a failure
    at any point converges to the same table, and a second run with the same
    input changes nothing. Column names are quoted, as Spark quotes them when it
    creates a table, so their case must be that of the target.
    """
    stage = staging or f"{table}_merge_stage"
    write_table(winners.select(key, *[c for c in columns if c != key], deleted_column), url, stage,
                mode="overwrite", properties=properties)
    dialect = winners.sparkSession._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    name, deleted = dialect.quoteIdentifier(key), dialect.quoteIdentifier(deleted_column)
    cols = ", ".join([name, *[dialect.quoteIdentifier(c) for c in columns if c != key]])
    execute(spark=winners.sparkSession, url=url, properties=properties, statements=[
        f"DELETE FROM {table} WHERE {name} IN (SELECT {name} FROM {stage})",
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage} WHERE NOT {deleted}",
    ])
