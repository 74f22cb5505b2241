"""Stream sources over raw folders, and tables that keep every micro-batch apart.

A ``BatchLogTable`` stores what each micro-batch contributes under ``<path>/batch=<id>``. Writing a
batch overwrites exactly its own folder, so a batch that is replayed after a failure replaces its
earlier output instead of adding to it: together with the stream checkpoint this gives
exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from kpiloom.sources.raw import conform
from kpiloom.sources.schemas import RAW_SCHEMAS
from kpiloom.sources.snapshots import read_if_there


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None,
                pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder`` (``<table>.parquet`` or
    files matching ``pattern``), in arrival order, with the table's declared schema.

    For a landing folder of its own, such as one written by Spark as part files, pass that
    folder with ``pattern="*.parquet"``. ``files_per_batch`` bounds each micro-batch. Files
    that have landed before the start must have the declared columns."""
    landed = spark.read.option("pathGlobFilter", pattern or f"{table}.parquet")
    try:
        found = landed.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    else:
        conform(found, table)
    reader = (spark.readStream.schema(RAW_SCHEMAS[table])
              .option("pathGlobFilter", pattern or f"{table}.parquet"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(folder), table)


class BatchLogTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int | str) -> None:
        """Store ``df`` as the contribution of batch ``batch_id`` (replacing any earlier
        write of the same batch)."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def rows(self, schema: str | None = None) -> DataFrame | None:
        """The rows of all batches. A table without any is None, or empty if it gets a ``schema``."""
        found = read_if_there(self.spark, self.path)
        return self.spark.createDataFrame([], schema) if found is None and schema else found
