"""Checkpointing and staging utilities that keep intermediate results on shared storage to survive executor loss."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 1_000_000


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. If that is unset, one in the warehouse, which must be shared."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        scratch_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/linepulse.scratch"
        )
        if sc.master.partition("[")[0] != "local" and urlparse(scratch_dir).scheme in (
            "",
            "file",
        ):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
    if urlparse(scratch_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, preserving its partitioning."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def choose_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that targets the default parallelism, within the rows-per-partition limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_PARTITION_ROWS
    )
    return max(1, parallelism, math.ceil(row_count / MAX_PARTITION_ROWS))


def checkpoint_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` and return it with ``[row_count, *metrics]``, computed in one pass over the checkpoint."""
    checkpointed_df = checkpoint(df)
    # An Observation would avoid this pass, but leaves the session unable to serialise fitted MLlib models.
    return checkpointed_df, list(
        checkpointed_df.agg(F.count("*"), *metrics).collect()[0]
    )


def packed(checkpointed_df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a checkpoint of narrow rows to a partition count suited to ``row_count``, which must be exact."""
    num_partitions = choose_num_partitions(checkpointed_df.sparkSession, row_count)
    # A checkpoint inherits its plan's size estimate, which doubles in digits with every join. Limiting to the exact
    # row count drops no rows and gives the optimiser an accurate estimate, so joins can avoid a shuffle.
    return (
        checkpointed_df.coalesce(1).limit(row_count)
        if num_partitions == 1
        else checkpointed_df.coalesce(num_partitions)
    )


def compact_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows and coalesce it with ``packed``."""
    checkpointed_df, (row_count,) = checkpoint_with_metrics(df)
    return packed(checkpointed_df, row_count)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


@contextmanager
def staged_copy(df: DataFrame) -> Iterator[str]:
    """Write ``df`` to a new Parquet staging directory and yield its path.

    The directory is deleted if the block succeeds. On failure it is kept so that a restart can recover from it.
    """
    path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    yield path
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    fs.delete(hadoop_path, True)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


class Workspace:
    """An isolated database and directory where a job can write tables without affecting production tables."""

    def __init__(self, spark: SparkSession):
        self.folder = new_scratch_path(spark, "workspace")
        self.database = self.folder.rpartition("/")[2]
        spark.sql(
            f"CREATE DATABASE {self.database} LOCATION :location",
            {"location": self.path("tables")},
        )

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace."""
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        """Return the path of a subdirectory in this workspace."""
        return f"{self.folder}/{name}"

    def store(self, df: DataFrame, name: str) -> str:
        """Save ``df`` as a new table and return its qualified name."""
        df.write.saveAsTable(self.table(name))
        return self.table(name)
