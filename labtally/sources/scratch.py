"""Working folders under ``spark.checkpoint.dir``, which every executor can reach."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.operators.totals import union_by_name
from labtally.session import is_local_mode
from labtally.sources.files import get_fs_and_path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch space."""
    return f"{_get_scratch_root(spark)}/labtally-{label}-{uuid.uuid4().hex}"


class ScratchDir:
    """A scratch directory for one run's intermediate tables.

    When used as a context manager, it deletes the directory on exit. Queries whose lazy result still reads
    from the directory skip the context manager and leave cleanup to the cluster's retention policy.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in the scratch directory and read it back.

        This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
        size statistics for downstream joins.
        """
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def hold_bucketed(
        self, df: DataFrame, bucket_key: str, num_buckets: int
    ) -> DataFrame:
        """Materialize ``df`` bucketed by ``bucket_key``, so that joins and aggregations on that key avoid a shuffle.

        Spark supports bucketing only for catalog tables, so an external table is created and immediately dropped.
        """
        table_name = f"labtally_{uuid.uuid4().hex}"
        writer = (
            df.repartition(num_buckets, bucket_key)
            .write.bucketBy(num_buckets, bucket_key)
            .option("path", self.new_path())
        )
        writer.saveAsTable(table_name, "parquet")
        bucketed_df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    def hold_together(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several small DataFrames in one query, so that they reuse common shuffles."""
        struct_names = [f"result_{index}" for index in range(len(dfs))]
        struct_dfs = [
            df.select(F.struct("*").alias(name))
            for df, name in zip(dfs, struct_names, strict=True)
        ]
        materialized_df = self.hold(union_by_name(*struct_dfs))
        return [
            materialized_df.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in struct_names
        ]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labtally-"))
    return sc.getCheckpointDir()
