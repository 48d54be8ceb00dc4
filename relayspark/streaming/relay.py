"""The relay: drain a message stream into per-topic Parquet folders, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relayspark.operators.messages import dedup_messages
from relayspark.schemas import MESSAGE_COLUMNS


def relay(messages: DataFrame, path: str, checkpoint: str, *, within: str = "31 days",
          available_now: bool = True, processing_time: str | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Start draining ``messages`` (a stream of the six message columns) into
    ``path``, partitioned by topic, and return the running query.

    A copy is dropped if its message was relayed up to ``within`` ago. Messages
    are dated by their arrival for this, not by ``created_at``, so none is ever
    too late to be relayed; a copy that comes after that time is relayed again.
    The file sink records each committed batch in
    ``path/_spark_metadata`` and the source offsets live in ``checkpoint``, so a
    stop at any point (between or inside a batch) followed by a restart with
    the same checkpoint neither loses nor repeats a row; files of an
    interrupted batch are never listed in the sink log. Readers must open
    ``path`` itself so Spark honours that log. A run with no new input
    commits no new files.
    """
    arrived = messages.select(*MESSAGE_COLUMNS, F.current_timestamp().alias("_arrived"))
    stream = dedup_messages(arrived, within=within, time_col="_arrived").drop("_arrived")
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy("topic").outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
