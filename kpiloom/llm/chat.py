"""Formatting conversations as training text, checked by reading them back.

Each turn stands between the markers of its role. A deterministic parser reads the rendered
text again; if its turns differ from the source, because a text holds a marker or looks escaped,
the conversation is rendered again with such strings escaped, and is identical then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opening and closing marker of each role; any other role is written out.
MARKERS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER = ("[ROLE]", "[TEXT]", "[/ROLE]")
_REST = r"(/?INST\]|/?s>|</?SYS>>|/?ROLE\]|TEXT\])"
_TURN = (r"(?s)\[INST\] .*? \[/INST\]|<s>.*?</s>|<<SYS>>.*?<</SYS>>|\[ROLE\].*?\[TEXT\].*?\[/ROLE\]")


def escape(text: Column) -> Column:
    """Put a backslash into every marker, and one more into those that have some already."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _REST, "$1$2$3")


def _render(turn: Column, write) -> Column:
    role, text = turn["role"], write(turn["text"])
    shown = F.concat(F.lit(OTHER[0]), write(role), F.lit(OTHER[1]), text, F.lit(OTHER[2]))
    for name, (start, end) in MARKERS.items():
        shown = F.when(role == name, F.concat(F.lit(start), text, F.lit(end))).otherwise(shown)
    return shown


def _inside(turn: Column, start: str, end: str) -> Column:
    return F.substring(turn, F.lit(len(start) + 1), F.length(turn) - len(start) - len(end))


def _read(turn: Column) -> Column:
    """Role and text of one rendered turn."""
    both = _inside(turn, OTHER[0], OTHER[2])
    role, text = F.substring_index(both, OTHER[1], 1), F.substring(both, F.length(F.substring_index(both, OTHER[1], 1)) + len(OTHER[1]) + 1, F.length(both))
    for name, (start, end) in MARKERS.items():
        here = F.startswith(turn, F.lit(start))
        role, text = F.when(here, name).otherwise(role), F.when(here, _inside(turn, start, end)).otherwise(text)
    return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), _read)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans`` (start and length in
    characters of each assistant text) and ``round_trip`` (whether reading gives the source).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``, nulls first,
    then by role and text, and repeated rows are repeated turns. Null roles and texts are empty;
    rows without a ``conv_id`` form one conversation.
    """
    plain = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", plain("role"), plain("text")))).alias("source"))
    talks = talks.withColumn("source", F.transform("source", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    render = lambda write: F.transform("source", lambda t: _render(t, write))
    first = talks.withColumn("rendered", render(lambda text: text))
    final = first.withColumn("fits", parse(F.array_join("rendered", "")) == F.col("source"))
    final = final.withColumn("rendered", F.when(F.col("fits"), F.col("rendered")).otherwise(render(escape)))
    start, end = MARKERS["assistant"]
    spans = F.aggregate(
        "rendered", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct((done["at"] + F.length(t)).alias("at"), F.when(
            F.startswith(t, F.lit(start)), F.concat(done["spans"], F.array(F.struct(
                (done["at"] + len(start)).alias("start"), (F.length(t) - len(start) - len(end)).alias("length"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return (final.withColumn("loss_spans", spans).withColumn("formatted", F.array_join("rendered", ""))
            .withColumn("round_trip", F.col("fits") | (parse(F.col("formatted")) == F.col("source")))
            .select("conv_id", "formatted", "loss_spans", "round_trip"))


def text_under(formatted: Column, spans: Column) -> Column:
    """The text that loss spans cover, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
