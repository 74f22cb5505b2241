"""Versioned Parquet tables for jobs that rewrite a table they also read.

A table is a folder holding ``data/version=N`` snapshots and a ``log`` of published
versions. A new version is written to its own folder first, and only then recorded in the
log, so readers never see a half-written snapshot and the previous version is never
overwritten while it is being read. A version whose write was interrupted is not in the
log; the next write reuses its number and replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/data/version={version}"

    def latest_version(self) -> int | None:
        """Number of the newest published version, or None if nothing is published."""
        log = read_if_there(self.spark, f"{self.path}/log")
        return None if log is None else log.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        """The newest published version, or the given one."""
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no published version in {self.path}")
        return self.spark.read.parquet(self._version_path(version))

    def exists(self) -> bool:
        return self.latest_version() is not None

    def write(self, df: DataFrame) -> int:
        """Publish ``df`` as the next version and return its number."""
        latest = self.latest_version()
        version = 1 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(self._version_path(version))
        (self.spark.range(1).select(F.lit(version).alias("version"))
         .write.mode("append").parquet(f"{self.path}/log"))
        return version
