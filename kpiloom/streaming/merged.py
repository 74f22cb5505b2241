"""Result tables with one stored row per key, kept current batch by batch.

The table is plain Parquet in folders by a range of dates. A batch rewrites only the ranges it has
rows for. Their new content is first written beside the table, then put in place, and only then is
the batch noted as merged. A run that stops in between is finished from that copy by the next one,
so no batch is lost or counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDATED = "none"


class Files:
    """The few file operations that Spark's readers and writers lack, on any Hadoop file system."""

    def __init__(self, spark: SparkSession, base: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(base).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        return [f.getPath().getName() for f in self._system.listStatus(self._path(folder))] if self.exists(folder) else []

    def mark(self, path: str) -> None:
        self._system.create(self._path(path), True).close()

    def remove(self, folder: str) -> None:
        self._system.delete(self._path(folder), True)


class MergedTable:
    """A table with one row per key.

    ``schema`` names the stored columns, ``merge`` how each measure of two rows with the same key is
    combined (``F.sum``, ``F.max``); all other columns are the key. ``date`` is the date or time column
    whose range decides the folder; ``ranges`` is its length as a date format: by month, or
    ``yyyy-MM-dd`` where a month is too much to rewrite for a late row.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Mapping[str, Callable[[str], Column]],
                 date: str = "date_day", ranges: str = "yyyy-MM"):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge
        self.range_of = F.coalesce(F.date_format(F.to_date(date), ranges), F.lit(UNDATED))
        self.files = Files(spark, self.path)

    def stored(self, path: str | None = None) -> DataFrame:
        """The stored rows with ``date_range``, the name of their folder."""
        schema = f"{self.schema}, date_range string"
        if not self.files.exists(path or self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path or self.path)

    def read(self) -> DataFrame:
        return self.stored().drop("date_range")

    def _put_in_place(self, folder: str, batch: str) -> None:
        (self.stored(folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date_range").parquet(self.path))
        self.files.mark(f"{self.path}.merged/{batch}")

    def merge_batch(self, rows: DataFrame, batch_id: int | str, whole_ranges: bool = False) -> None:
        """Merge ``rows`` as batch ``batch_id``. A batch that has been merged is not merged again,
        whatever its rows. With ``whole_ranges`` the rows replace all that the ranges they fall in held."""
        batch, staged = f"batch-{batch_id}", f"{self.path}.merging"
        is_merged = lambda name: self.files.exists(f"{self.path}.merged/{name}")
        for name in self.files.names(staged):  # what an earlier run has not finished
            if self.files.exists(f"{staged}/{name}/_SUCCESS") and not is_merged(name.split(".")[0]):
                self._put_in_place(f"{staged}/{name}", name.split(".")[0])
        if is_merged(batch):
            return
        folder = f"{staged}/{batch}.{uuid.uuid4().hex}"
        rows = rows.withColumn("date_range", self.range_of).persist()  # read twice
        try:
            touched = [r[0] for r in rows.select("date_range").distinct().collect()]
            both = rows if whole_ranges else self.stored().filter(F.col("date_range").isin(touched)).unionByName(rows)
            keys = [c for c in both.columns if c not in self.merge]
            one = both.groupBy(*keys).agg(*(combine(c).alias(c) for c, combine in self.merge.items())) if self.merge else both.distinct()
            one.hint("rebalance", "date_range").write.partitionBy("date_range").parquet(folder)
        finally:
            rows.unpersist()
        self._put_in_place(folder, batch)
        self.files.remove(folder)
