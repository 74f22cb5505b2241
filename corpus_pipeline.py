"""From raw documents to packed training sequences.

Five stages, each a function of the session, the documents the stage before has kept, and the
folder of tables. Every stage's result is stored as Parquet and read again by the next one, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm import boilerplate, bpe, near_duplicates, packing, privacy, quality
from kpiloom.llm.columns import narrow, split_by_keys, widen
from kpiloom.session import run_folder


# What the stages look at; all other columns are carried along untouched.
USED = ("doc_id", "text", "lang", "source")


def _restored(left: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents, with ``n_chars`` counted anew."""
    wide = widen(left, docs)
    return wide.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else wide


def _keyed(docs: DataFrame) -> DataFrame:
    return narrow(docs, *USED).withColumn("key", F.xxhash64("doc_id", "text"))


def reject_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the word rules and are no outliers of their language and source.

    Null and empty texts are rejected. Rows that repeat an id and text are all kept or all rejected.
    """
    keyed, stored = _keyed(docs), run_folder(spark, "rejected_documents")
    quality.judge(keyed, "key").filter(~F.col("kept")).select("key").distinct().write.parquet(stored)
    rejected = spark.read.parquet(stored)
    doubtful, good = split_by_keys(keyed, "key", rejected)
    return widen(doubtful.join(rejected, "key", "left_anti").unionByName(good), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sources share; those with nothing else are dropped.

    Null and empty texts had no such lines and stay.
    """
    left = boilerplate.remove_boilerplate(narrow(docs, *USED))
    return _restored(left.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, also where ids repeat or are missing.

    Texts without words are no copies of each other; of rows that repeat an id and text one stays.
    """
    keyed, stored = _keyed(docs), run_folder(spark, "copied_documents")
    copies = near_duplicates.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    (copies.groupBy(F.col("doc_id").alias("key")).agg(F.count(F.lit(1)).alias("n"), F.min("kept").alias("kept"))
     .filter("n > 1 or not kept").write.parquet(stored))
    flagged = spark.read.parquet(stored)
    several, single = split_by_keys(keyed, "key", flagged)
    firsts = several.join(flagged.filter(~F.col("kept")), "key", "left_anti").dropDuplicates(["key", "doc_id"])
    return widen(firsts.unionByName(single), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind. Null and empty texts stay as they are."""
    return _restored(privacy.redact(narrow(docs, *USED)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' places in training sequences. Null and empty texts take the place of their end mark."""
    return packing.pack_documents(docs, bpe.tokenizer_path())


STAGES = [
    ("quality", reject_poor_quality),
    ("lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
