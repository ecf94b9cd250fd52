"""Where jobs keep intermediate and output tables.

On a cluster, intermediate tables and streaming checkpoints must live on shared
storage: the folder named by ``spark.checkpoint.dir``. It is read from the session;
only in local mode, when it is unset, is a fresh local folder set (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context so ``DataFrame.checkpoint`` works."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {_CONF} to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="syncscope-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back, which cuts its lineage.

    Later steps then survive lost executors without recomputing it, and ids that Spark
    assigned while writing stay fixed. Unlike ``DataFrame.checkpoint``, which keeps the size
    estimate of the plan it replaces, a table read back is as large as its files. In a loop of
    joins the kept estimates would multiply into numbers of thousands of digits.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_batch() -> int:
    """A batch number that no other write uses."""
    return uuid.uuid4().int >> 65


class CommittedTable:
    """A table on plain files whose batches become visible only once committed.

    Each write goes to a fresh folder ``data/part=<batch>-<token>/`` (never overwriting
    anything), and is then recorded in a small commit log ``log/``. Readers read the
    whole ``data`` folder and keep only committed parts, so a write that died half-way
    is never seen, and a batch already committed is skipped on replay.

    ``mode="append"``: the table is the union of all committed parts.
    ``mode="replace"``: the table is the committed part with the highest batch number.
    """

    def __init__(self, path: str, mode: str = "append"):
        if mode not in ("append", "replace"):
            raise ValueError("mode must be 'append' or 'replace'")
        self.path = path.rstrip("/")
        self.mode = mode

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    def _log(self, spark: SparkSession):
        from pyspark.errors import AnalysisException

        try:
            return spark.read.schema("batch bigint, part string").parquet(self.log_path)
        except AnalysisException:
            return None

    def committed_batches(self, spark: SparkSession):
        log = self._log(spark)
        return None if log is None else log.select("batch").distinct()

    def is_committed(self, spark: SparkSession, batch: int) -> bool:
        log = self._log(spark)
        return log is not None and log.where(log.batch == int(batch)).limit(1).count() > 0

    def last_batch(self, spark: SparkSession) -> int | None:
        log = self._log(spark)
        if log is None:
            return None
        from pyspark.sql import functions as F

        return log.agg(F.max("batch")).first()[0]

    def write(self, spark: SparkSession, df, batch: int, partition_by: list[str] | None = None) -> bool:
        """Write and commit ``df`` as ``batch``; returns False when the batch was already
        committed (or, in replace mode, a newer batch was)."""
        from pyspark.sql import functions as F

        log = self._log(spark)
        if log is not None:
            last, seen = log.agg(F.max("batch"), F.max(F.when(F.col("batch") == int(batch), 1))).first()
            if (self.mode == "replace" and last is not None and int(batch) <= last) or seen:
                return False
        part = f"{int(batch)}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.data_path}/part={part}")
        spark.createDataFrame([(int(batch), part)], "batch bigint, part string") \
             .coalesce(1).write.mode("append").parquet(self.log_path)
        return True

    def read(self, spark: SparkSession, schema=None):
        """The committed contents, or None before the first commit."""
        from pyspark.sql import functions as F

        log = self._log(spark)
        if log is None:
            return None
        reader = spark.read.option("basePath", self.data_path)
        if schema is not None:
            reader = reader.schema(schema)
        data = reader.parquet(self.data_path)
        if self.mode == "replace":
            part = log.orderBy(F.col("batch").desc()).select("part").first()[0]
            return data.where(F.col("part") == F.lit(part)).drop("part")
        return data.join(log.select("part").distinct(), "part", "left_semi").drop("part")
