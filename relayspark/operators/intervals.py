"""Match points in time with the intervals that contain them, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.functions.time import MICROS_PER_HOUR


def match_intervals(points: DataFrame, intervals: DataFrame, keys: list[str], time: str, start: str, end: str,
                    bin_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Each point with every interval of the same ``keys`` for which ``start <= time < end``.

    An interval is written once for each time bin that it touches, so that points
    meet it in an equi-join on keys and bin, which Spark can split where one bin
    is crowded. Choose bins about as long as a usual interval. Rows without a
    time match nothing; an interval that does not end after its start is empty.
    """
    def bin_of(micros):
        return F.floor(micros / F.lit(bin_micros))

    spread = intervals.where(F.col(start) < F.col(end)).withColumn(
        "_bin", F.explode(F.sequence(bin_of(F.unix_micros(start)), bin_of(F.unix_micros(end) - 1))))
    placed = points.withColumn("_bin", bin_of(F.unix_micros(time)))
    found = placed.join(spread, [*keys, "_bin"])
    return found.where((F.col(time) >= F.col(start)) & (F.col(time) < F.col(end))).drop("_bin")
