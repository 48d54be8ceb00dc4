"""What was believed at any known time about any valid time, from versions that may become known late."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayspark.operators.ordered import with_range

#: Known from the start.
ALWAYS = -(2**63)


def validity_spans(versions: DataFrame, key: str, n_ranges: int | None = None) -> DataFrame:
    """``key, seq, valid_from, known_from, known_to, valid_to`` in microseconds: when each version held, as known when.

    ``versions`` has the key, a unique ``seq``, ``valid_from`` and ``known_from``.
    Of those known by some time, ordered by ``valid_from, seq``, each holds until
    the next begins; null means without end. A version gets one row for each span
    of known time in which its end stays the same, and none for times at which
    the next begins together with it.

    Seen from a version, only those later ones ever matter that became known
    before all between them. Read from the last version to the first, they form a
    stack, short unless versions come much out of order. Busy keys are cut into
    ranges; the stack that later ranges leave behind leads each range's rows.
    """
    columns = ["seq", "valid_from", "known_from"]
    ranged, n = with_range(versions.select(F.col(key).alias("key"), *columns), "valid_from", n_ranges)
    rows = ranged.withColumn("own", F.lit(True))
    if n > 1:
        order = Window.partitionBy("key", "_range").orderBy("valid_from", "seq")
        earliest = F.min("known_from").over(order.rowsBetween(Window.unboundedPreceding, -1))
        leading = ranged.withColumn("_earliest", earliest).where("_earliest IS NULL OR known_from < _earliest").drop("_earliest")
        rows = rows.unionByName(_carried(leading, [f"{c} long" for c in columns]).withColumn("own", F.lit(False)))

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, stack = None, []
        for batch in batches:
            out = []
            for key, part, own, seq, begins, known in zip(*(batch[c] for c in ("key", "_range", "own", "seq", "valid_from", "known_from"))):
                if now != (key, part):
                    now, stack = (key, part), []
                later = []
                while stack and stack[-1][1] > known:
                    later.append(stack.pop())
                if own:
                    end, since = (stack[-1][0] if stack else None), known
                    for next_begins, next_known in reversed(later):
                        if next_begins != end:
                            if end != begins:
                                out.append((key, seq, begins, since, next_known, end))
                            end, since = next_begins, next_known
                    if end != begins:
                        out.append((key, seq, begins, since, None, end))
                if stack and stack[-1][1] == known:
                    stack.pop()
                stack.append((begins, known))
            yield _frame(out, ["key", "seq", "valid_from", "known_from", "known_to", "valid_to"])

    ordered = (rows.repartition("key", "_range")
               .sortWithinPartitions("key", "_range", "own", F.desc("valid_from"), F.desc("seq")))
    key_type = versions.schema[key].dataType.simpleString()
    return ordered.mapInPandas(spans, f"key {key_type}, seq long, valid_from long, known_from long, known_to long, valid_to long"
                               ).withColumnRenamed("key", key)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """Rows with whole numbers beside nulls, which a float column would round."""
    return pd.DataFrame({c: pd.Series([r[i] for r in rows], dtype="Int64" if c != "key" else object) for i, c in enumerate(columns)})


def _carried(leading: DataFrame, columns: list[str]) -> DataFrame:
    """For each range of a key, the stack left behind by the later ranges.

    ``leading`` holds the few versions of each range that became known before
    all earlier ones of the range.
    """
    names = [c.split()[0] for c in columns]

    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, last, stack = None, None, []
        for batch in batches:
            out = []
            for key, part, *version in zip(*(batch[c] for c in ("key", "_range", *names))):
                if now != (key,):
                    now, last, stack = (key,), None, []
                if part != last:
                    out += [(key, part, *v) for v in stack]
                    last = part
                while stack and stack[-1][2] >= version[2]:
                    stack.pop()
                stack.append(version)
            yield pd.DataFrame({c: np.array([r[i] for r in out], dtype=object if c == "key" else np.int64)
                                for i, c in enumerate(["key", "_range", *names])})

    key_type = leading.schema["key"].dataType.simpleString()
    return (leading.repartition("key").sortWithinPartitions("key", F.desc("_range"), F.desc("valid_from"), F.desc("seq"))
            .mapInPandas(carry, f"key {key_type}, _range int, " + ", ".join(columns)))
