"""Removing boilerplate lines by how many distinct sites they appear on.

A navigation bar or licence line is repeated on many sites, while a site may repeat its own
lines as often as it likes. A line must also be in as many different texts, so copies of one text
alone do not make boilerplate. Each line's hash carries HyperLogLog sketches of its sites and texts;
they merge in the aggregation, so a line that is on every page costs one row per task. Lines whose
estimate lies near the threshold are counted exactly before anything is removed. Shared text of
some length stays in one document, so that edited copies of a page do not all lose it.

The shared lines are marked in a bitmap that every task gets, so texts lose them where they are read.
Only texts that keep some shared line, or have another line with the same mark, are joined to a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.columns import narrow, split_by_keys, widen
from kpiloom.session import run_folder

SKETCH_BITS = 8
# Relative error of the sketch that is recounted exactly: three standard errors.
BAND = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
# Characters from which on shared text is more than a menu entry or a notice.
PASSAGE_CHARS = 100
# Leading bits of a line's hash that choose its mark. The marks take 2 MB, whatever the number of lines.
MARK_BITS = 24


def _line_key(line: Column) -> Column:
    """Hash of a line without the blanks around it; null for a line without text. The last eight
    bits are its length, up to 255."""
    text = F.trim(line)
    return F.when(text != "", F.xxhash64(text).bitwiseAND(F.lit(-256)).bitwiseOR(F.least(F.length(text), F.lit(255)).cast("long")))


def _line_keys() -> Column:
    return F.array_distinct(F.transform(F.split("text", "\n"), _line_key))


def boilerplate_lines(docs: DataFrame, min_sites: int, passage_sites: int, passage_chars: int = PASSAGE_CHARS) -> DataFrame:
    """Hashes (``line``) of the lines that appear on at least ``min_sites`` distinct sites and in as
    many distinct texts.

    Lines of ``passage_chars`` characters or more (255 at most) do not repeat by chance:
    ``passage_sites`` are enough for them, so they are found even if one site holds most of the documents.
    """
    lines = (docs.filter(F.col("source").isNotNull() & F.col("text").isNotNull())
             .select(F.xxhash64("text").alias("page"), F.xxhash64("source").alias("site"), F.explode(_line_keys()).alias("line"))
             .filter(F.col("line").isNotNull()))
    least = F.when(F.col("line").bitwiseAND(F.lit(255)) >= passage_chars, passage_sites).otherwise(min_sites)
    spread = lambda c: F.hll_sketch_agg(c, F.lit(SKETCH_BITS)).alias(f"{c}s")
    sketched = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), spread("site"), spread("page"))
    # A line cannot be on more sites than it has documents.
    estimated = (sketched.filter(F.col("n") >= least)
                 .select("line", F.least(F.hll_sketch_estimate("sites"), F.hll_sketch_estimate("pages")).alias("spread")))
    possible = estimated.filter(F.col("spread") >= least * (1 - BAND))
    near = possible.filter(F.col("spread") <= least * (1 + BAND))
    exact = (lines.join(near.select("line"), "line", "left_semi")
             .groupBy("line").agg(F.least(F.count_distinct("site"), F.count_distinct("page")).alias("spread")))
    return (possible.filter(F.col("spread") > least * (1 + BAND)).select("line")
            .unionByName(exact.filter(F.col("spread") >= least).select("line")))


def _marks(lines: DataFrame) -> Column:
    """One bit for each value of the leading hash bits, set for those of ``lines``; the same array for every row."""
    bit = F.shiftrightunsigned("line", 64 - MARK_BITS).bitwiseAND(F.lit(63)).cast("int")
    words = (lines.select(F.shiftrightunsigned("line", 70 - MARK_BITS).alias("id"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
             .groupBy("id").agg(F.bit_or("bits").alias("bits")))
    every = lines.sparkSession.range(1 << (MARK_BITS - 6)).join(words, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return every.agg(F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]).scalar()


def _marked(line: Column) -> Column:
    """Whether the mark of a line is set in the column ``marks``."""
    bit = F.shiftrightunsigned(line, 64 - MARK_BITS).bitwiseAND(F.lit(63)).cast("int")
    return F.getbit(F.get("marks", F.shiftrightunsigned(line, 70 - MARK_BITS).cast("int")), bit) == 1


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, passage_sites: int | None = None, passage_chars: int = PASSAGE_CHARS) -> DataFrame:
    """Drop lines that appear on ``min_sites`` or more distinct ``source`` values from ``text``.

    Lines of ``passage_chars`` or more go from ``passage_sites`` on, by default half of ``min_sites``.
    Where a document has ``passage_chars`` characters or more of shared lines, each of them stays in the
    smallest document of that kind. All rows and columns stay; ``n_removed`` (lines dropped) is
    added or replaced. Lines are compared without the blanks around them; blank lines stay. A null
    text stays null. Rows without a source keep no site's count but lose boilerplate too. Repeated
    rows change alike. Texts are shuffled only where the marks of the shared lines do not tell what goes.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "shared_lines")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    common = stored(boilerplate_lines(docs, min_sites, (min_sites + 1) // 2 if passage_sites is None else passage_sites, passage_chars), "lines")
    marks = _marks(common)
    keyed = narrow(docs, "doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    entries = keyed.select("key", "doc_id", F.explode(_line_keys()).alias("line")).withColumn("marks", marks).filter(_marked(F.col("line"))).drop("marks")
    shared = F.col("shared").isNotNull()
    hits = stored(entries.join(common.withColumn("shared", F.lit(True)), "line", "left").groupBy("key", "doc_id")
                  .agg(F.collect_set(F.when(shared, F.col("line"))).alias("common"), F.max(~shared).alias("unsure")), "found")
    length = F.aggregate("common", F.lit(0).cast("long"), lambda total, line: total + line.bitwiseAND(F.lit(255)))
    homes = (hits.filter(length >= passage_chars).select("key", "doc_id", F.explode("common").alias("line"))
             .groupBy("line").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))["key"].alias("key"))
             .groupBy("key").agg(F.collect_set("line").alias("home")))
    # All other texts lose every line that is marked.
    listed = stored(hits.join(homes, "key", "left").filter(F.col("unsure") | F.col("home").isNotNull())
                    .select("key", F.when(F.col("home").isNull(), F.col("common")).otherwise(F.array_except("common", "home")).alias("removed")), "removed")
    possible, others = split_by_keys(keyed, "key", listed)
    texts = possible.join(listed, "key", "left").unionByName(others, allowMissingColumns=True)
    goes = lambda x: F.coalesce(F.array_contains("removed", _line_key(x)), _marked(_line_key(x)), F.lit(False))
    cut = texts.withColumn("marks", marks).withColumn("kept", F.filter(F.split("text", "\n"), lambda x: ~goes(x))).drop("marks")
    n_removed = F.coalesce(F.size(F.split("text", "\n")) - F.size("kept"), F.lit(0)).cast("long")
    return widen(cut.select("doc_id", F.when(n_removed > 0, F.array_join("kept", "\n")).otherwise(F.col("text")).alias("text"), "extra",
                            n_removed.alias("n_removed")), docs, "n_removed")
