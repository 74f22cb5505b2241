"""Validated reads of raw tables and Parquet writes of models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.sources.schemas import RAW_SCHEMAS, is_compatible


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with an incompatible type."""


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and project it onto it.

    Extra columns are dropped; declared columns are cast to their declared types.
    """
    declared = RAW_SCHEMAS[table]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not is_compatible(found[field.name], field.dataType):
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Scan ``<base_dir>/<table>.parquet`` and conform it to the declared schema.

    Only the footer is read here; the scan itself stays lazy, so filters and column pruning
    still reach the Parquet reader.
    """
    return conform(spark.read.parquet(table_path(base_dir, table)), table)


class RawTables:
    """Lazy access to the raw tables of one folder, each read and validated once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_raw(self.spark, self.base_dir, table)
        return self._frames[table]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "RawTables":
        """Raw tables given as DataFrames (for instance, rows built in memory)."""
        tables = cls(spark, "")
        tables._frames = {name: conform(df, name) for name, df in frames.items()}
        return tables


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    The output committer publishes files only when the job succeeds, and lost executors just
    rerun their tasks, so a rerun after a failure leaves the same table.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
