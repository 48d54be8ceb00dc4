"""Small helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share(key: str, modulus: int, remainder: int) -> Column:
    """True for the rows whose key, written as text, has that CRC-32 remainder; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % modulus == remainder, F.lit(False))


def row_key(*columns: str) -> Column:
    """128 bits that identify a row by the content of ``columns``, nulls included."""
    marked = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(F.lit(1), *marked).alias("a"), F.xxhash64(F.lit(2), *marked).alias("b"))


def spare_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def words(text: str | None) -> list[bytes]:
    """UTF-8 words split at ASCII white space, with A-Z in lower case and nothing else changed."""
    return text.encode().lower().split() if text else []


def slices(series: pd.Series, max_chars: int = 1_000_000) -> Iterator[pd.Series]:
    """Consecutive parts of about ``max_chars`` characters, so that working arrays stay small.

    A single longer text forms a part of its own.
    """
    ends = np.cumsum(series.str.len().fillna(0).to_numpy())
    start = 0
    while start < len(series):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_chars, side="right")))
        yield series.iloc[start:stop]
        start = stop
