"""Session construction and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "relayspark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the library expects.

    UTC session time, adaptive execution with skew-join splitting, and Arrow
    transfer for the few pandas-backed steps. On a cluster, pass no master and
    let spark-submit decide; shuffle partitions should then be sized to the
    data (about 128-256 MB of shuffle output per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below this folder,
    which on a cluster must be shared storage reachable by every executor. When
    the setting is missing, local mode registers a fresh local folder, since its
    only executor is the driver; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local") or "cluster" in sc.master:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="relayspark-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Intermediate tables of one job, written below the checkpoint folder.

    ``store`` cuts lineage: a lost executor costs a re-read, not a recomputation.
    A table read back has no known partitioning, so Spark shuffles it for a join
    and adaptive execution can split a hot key. ``drop`` removes a table that
    this object wrote once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = work_path(spark, name)
        self._paths: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{len(self._paths)}"
        df.write.option("compression", "zstd").parquet(path)
        out = self._spark.read.schema(df.schema).parquet(path)
        self._paths[len(self._paths)] = path
        out._scratch_path = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(table._scratch_path)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
