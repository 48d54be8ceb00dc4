"""Stream results that are merged when they are read.

Each batch writes a small summary of its own rows, and a reader combines the
summaries of all batches. A batch costs what it brings, late rows count like any
other, and the result does not depend on how the input was cut into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def write_parts(stream: DataFrame, base: str, prepare: Callable[[str, DataFrame], DataFrame] | None = None,
                **summaries: Callable[[DataFrame], DataFrame]) -> None:
    """Process what ``stream`` holds; write each named summary of every batch below ``<base>/<name>``.

    ``prepare`` gets a batch's number and rows and returns what is summarised.
    Progress is kept in ``<base>/checkpoint``, so a later call goes on where
    this one stopped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows = prepare(str(batch_id), batch) if prepare else batch
        for name, summarise in summaries.items():
            summarise(rows).write.parquet(f"{base}/{name}/{batch_id}-{uuid.uuid4().hex}")
        batch.unpersist()

    (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def read_parts(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    """The summaries called ``name`` of all batches.

    A batch that was stopped and run again counts once: unfinished folders are
    left out, and of several finished ones any will do, since they are equal.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [status.getPath().getParent() for status in found]
    by_batch = {folder.getName().split("-")[0]: folder.toString() for folder in folders}
    if not by_batch:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*by_batch.values())
