"""The operators of this subpackage applied to whole tables with production settings.

Each job takes a session and the folder of Parquet tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm import boilerplate, bpe, chat, hidden_markov, language, near_duplicates, neighbours, packing, privacy, quality, recursive_bpe


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    coded = bpe.encode_and_decode(_table(spark, folder, "documents").select("doc_id", "text"), bpe.tokenizer_path())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def recursive_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the many-language vocabulary by recursive queries and decode it
    again; digests of the ids and of the decoded bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = recursive_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), path)
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into training sequences of up to 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), bpe.tokenizer_path())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document and whether it is kept."""
    judged = quality.judge(_table(spark, folder, "documents"), "doc_id")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector, among all others."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold(4, 2))
    trees = language.learn(docs.filter(~F.col("held_out")))
    return language.predict_language(docs.select("doc_id", "held_out", "text"), trees).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one in seven is held out of the training."""
    return hidden_markov.score_texts(_table(spark, folder, "documents"), _fold(7, 2))


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return boilerplate.remove_boilerplate(_table(spark, folder, "documents")).select("doc_id", "text", "n_removed")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the formatted text."""
    talks = chat.format_conversations(turns).withColumn("turns", chat.parse(F.col("formatted"))) \
        .withColumn("loss", chat.text_under(F.col("formatted"), F.col("loss_spans")))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "round_trip")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    found = privacy.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [privacy.count_of(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in privacy.BASE]
    return found.select("doc_id", *counts, F.sha2(privacy.span_list(F.col("base_spans")), 256).alias("base_sha256"),
                        privacy.span_list(F.col("spans")).alias("spans"))
