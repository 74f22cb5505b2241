"""Finding personal data: fixed patterns, and more spans found by weak supervision.

E-mail, IP, card and phone patterns always count. Looser patterns propose further candidates
(local phone numbers, card numbers inside longer runs of digits, spelled-out addresses, access
tokens). Labelers vote on every candidate: its shape, a word list applied to the words before it,
and what surrounds it. Expectation maximisation over the counts of each voting pattern (a few
hundred rows, whatever the data) estimates how reliable each labeler is and how likely each
pattern is personal data; with these soft labels a naive Bayes span classifier is trained.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.columns import narrow, widen

# Possessive quantifiers keep the matcher from going back where that cannot change the match.
_MAIL = r"A-Za-z0-9._%+-"
BASE = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser patterns: text that must be there, what stands before the span, and the span.
EXTRA = {
    "email": (r"(?i)[(\[]at[)\]]", "", r"(?i)[A-Z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Z0-9-]++)++"),
    "card": (r"[0-9]{13}", r"(?<![0-9A-Za-z.])", r"[0-9]{13,19}(?![0-9A-Za-z])"),
    "phone": (r"[0-9]{3}[-. ][0-9]{4}", r"(?<![0-9+A-Za-z.-])(?<!\+[0-9]{1,3} )", r"(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9A-Za-z])"),
    "secret": (r"(?i)token|secret|passw|api.?key", r"(?i)(?:token|secret|passw(?:or)?d|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?", r"[A-Za-z0-9+/_-]{12,}+"),
}
KINDS = ("email", "ip", "card", "phone", "secret")
# Words before a span that speak for its kind.
GAZETTEER = {
    "email": "mail|contact|write|address", "ip": "ip|host|server|address", "card": "card|visa|account|credit|payment",
    "phone": "phone|tel|call|mobile|fax|contact", "secret": "token|secret|passw|key",
}
MARK, INSTEAD = "\x01", "\x02"
# Parts of a text that are added up together; an even number, so that each block starts outside a match.
BLOCK = 128
_SPAN = "struct<kind:string,start:int,end:int,text:string,before:string,after:string>"


def _spans(text: Column, kind: str, pattern: str, shown: str = "$0", before: str = "", valid: Callable[[Column], Column] | None = None) -> Column:
    """Positions of all valid matches: mark them, cut the text at the marks, and add up lengths.
    Every second part is a match. Parts are added up in blocks, because appending to one long
    array copies it each time."""
    marked = F.regexp_replace(text, f"({before})({pattern})" if before else pattern, f"$1{MARK}$2{MARK}" if before else f"{MARK}{shown}{MARK}")
    blocks = lambda parts: F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")), lambda i: F.slice(parts, i * BLOCK + 1, BLOCK))
    none = F.array().cast(f"array<{_SPAN}>")

    def spans_of(parts: Column, start: Column, before_it: Column) -> Column:
        return F.aggregate(
            parts, F.struct(start.alias("at"), F.lit(False).alias("inside"), before_it.alias("last"), none.alias("spans")),
            lambda done, part: F.struct(
                (done["at"] + F.length(part)).alias("at"), (~done["inside"]).alias("inside"), F.right(part, F.lit(24)).alias("last"),
                F.when(done["inside"] & (valid(part) if valid else F.lit(True)), F.concat(done["spans"], F.array(F.struct(
                    F.lit(kind).alias("kind"), done["at"].alias("start"), (done["at"] + F.length(part)).alias("end"), part.alias("text"), done["last"].alias("before"), F.lit("").alias("after")))))
                .otherwise(done["spans"]).alias("spans")),
            lambda done: done["spans"])

    # Where each block starts, and the end of the text before it.
    starts = lambda cut: F.aggregate(
        cut, F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.array().cast("array<struct<at:int,last:string>>").alias("starts")),
        lambda done, block: F.struct(
            (done["at"] + F.aggregate(block, F.lit(0), lambda n, part: n + F.length(part))).alias("at"), F.right(F.element_at(block, -1), F.lit(24)).alias("last"),
            F.concat(done["starts"], F.array(F.struct(done["at"].alias("at"), done["last"].alias("last")))).alias("starts")),
        lambda done: done["starts"])
    in_blocks = lambda cut: F.flatten(F.zip_with(cut, starts(cut), lambda block, start: spans_of(block, start["at"], start["last"])))
    # Naming a value once keeps it from being worked out again at each use.
    named = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    return named(F.split(marked, MARK, -1), lambda parts: F.when(F.size(parts) <= BLOCK, spans_of(parts, F.lit(0), F.lit(""))).otherwise(named(blocks(parts), in_blocks)))


def luhn(text: Column) -> Column:
    """Whether the digits of a text pass the Luhn checksum."""
    digits = F.reverse(F.regexp_replace(text, "[^0-9]", ""))
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    value = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 1, doubled(d.try_cast("int"))).otherwise(d.try_cast("int")))
    return F.aggregate(value, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _n_digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", ""))


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda t: F.lit(True),
    "ip": lambda t: t.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda t: _n_digits(t).between(12, 19) & luhn(t),
    "phone": lambda t: _n_digits(t).between(9, 15),
}

# A character without which a text has no such span.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``_base`` (spans of the fixed patterns) and ``_more`` (candidates outside them)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.withColumn("_text", F.when(F.contains(text, F.lit(MARK)), F.translate(text, MARK, INSTEAD)).otherwise(text))
    docs = docs.withColumn("_digits", F.col("_text").rlike("[0-9]"))
    none = F.array().cast(f"array<{_SPAN}>")
    base = []
    for kind, pattern in BASE.items():
        there = F.contains("_text", F.lit(NEEDS[kind])) if NEEDS[kind] else F.lit(True)
        there = there if kind == "email" else there & F.col("_digits")
        docs = docs.withColumn(f"_{kind}", F.when(there, _spans(F.col("_text"), kind, pattern, valid=VALID[kind])).otherwise(none))
        base.append(F.col(f"_{kind}"))
    docs = docs.withColumn("_base", F.concat(*base)).drop(*(f"_{k}" for k in BASE))
    more = [F.when(F.col("_text").rlike(needs), _spans(F.col("_text"), kind, pattern, before=before)).otherwise(none)
            for kind, (needs, before, pattern) in EXTRA.items()]
    docs = docs.withColumn("_more", F.concat(*more))
    apart = lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    follows = lambda s: s.withField("after", F.substring(F.col("_text"), s["end"] + 1, F.lit(1)))
    docs = docs.withColumn("_more", F.when(F.size("_more") > 0, F.transform(F.filter("_more", apart), follows)).otherwise(none))
    return docs.drop("_digits", "_text")


def votes(span: Column) -> Column:
    """The labelers' votes on a span as a string of 0 and 1: shape, word list, surroundings and
    length."""
    kind, text = span["kind"], span["text"]
    shape = F.when(kind == "card", luhn(text)).when(kind == "secret", text.rlike("[0-9]") & text.rlike("[A-Za-z]")).otherwise(F.lit(True))
    named = F.lit(False)
    for name, words in GAZETTEER.items():
        named = F.when(kind == name, span["before"].rlike(f"(?i)(?:{words})")).otherwise(named)
    around = span["before"].rlike(r"(?:^|[\s\"'(:=,])$") & ((span["after"] == "") | span["after"].rlike(r"[\s\"'),.;:!?*#$%&|]"))
    size = F.when(kind == "card", F.length(text).between(15, 16)).when(kind == "secret", F.length(text) >= 16).otherwise(F.length(text) >= 10)
    return F.concat(*(F.when(F.coalesce(v, F.lit(False)), "1").otherwise("0") for v in (shape, named, around, size)))


def estimate(counts: dict[tuple[str, str], int], rounds: int = 50) -> dict[tuple[str, str], float]:
    """Expectation maximisation over voting patterns: the probability of each (kind, pattern)
    being personal data. Labelers are independent given the truth and better than chance."""
    keys = list(itertools.product(KINDS, map("".join, itertools.product("01", repeat=4))))
    n = np.array([counts.get(k, 0) for k in keys], float)
    vote = np.array([[int(c) for c in pattern] for _, pattern in keys])
    right, wrong, prior = np.full(4, 0.8), np.full(4, 0.3), 0.5
    for _ in range(rounds):
        yes = prior * np.prod(np.where(vote, right, 1 - right), 1)
        no = (1 - prior) * np.prod(np.where(vote, wrong, 1 - wrong), 1)
        truth = yes / (yes + no)
        # Each estimate starts from ten imagined spans at the first guess.
        right = ((n * truth) @ vote + 8) / ((n * truth).sum() + 10)
        wrong = np.minimum(((n * (1 - truth)) @ vote + 3) / ((n * (1 - truth)).sum() + 10), right)
        prior = ((n * truth).sum() + 5) / (n.sum() + 10)
    return dict(zip(keys, truth.tolist()))


def train(counts: dict[tuple[str, str], int]) -> dict[str, float]:
    """Naive Bayes log odds of each feature value (the kind, and each vote within a kind) from
    the estimated labels; "" is the constant."""
    truth = estimate(counts)
    weight = lambda keep: [sum(counts.get(k, 0) * p for k, p in truth.items() if keep(k)) + 0.5,
                           sum(counts.get(k, 0) * (1 - p) for k, p in truth.items() if keep(k)) + 0.5]
    whole = weight(lambda k: True)
    odds = {"": float(np.log(whole[0] / whole[1]))}
    for i, value in itertools.product(range(4), "01"):
        part = weight(lambda k: k[1][i] == value)
        odds[f"{i}{value}"] = float(np.log(part[0] / whole[0]) - np.log(part[1] / whole[1]))
    return odds


def learn_classifier(docs: DataFrame) -> dict[str, float]:
    """Train the span classifier on the candidates and fixed-pattern spans of all documents."""
    spans = _with_candidates(docs.select("text")).select(F.explode(F.concat("_base", "_more")).alias("s"))
    rows = spans.groupBy(F.col("s.kind").alias("kind"), votes(F.col("s")).alias("votes")).count().collect()
    return train({(r["kind"], r["votes"]): r["count"] for r in rows})


def find_personal_data(docs: DataFrame, odds: dict[str, float] | None = None) -> DataFrame:
    """Add ``base_spans`` and ``spans``, arrays of (start, order, end, kind), to documents.

    Positions count characters from 0, ends are exclusive; spans are sorted by start, then kind
    (email, ip, card, phone, secret). ``spans`` holds every base span and the candidates that the
    classifier accepts. A null or empty text has none; all rows and other columns stay. ``odds``
    is a classifier from ``learn_classifier``, by default trained on these documents.
    """
    odds = learn_classifier(docs) if odds is None else odds

    def accepted(span: Column) -> Column:
        vote = votes(span)
        return F.lit(odds[""]) + sum((F.when(F.substring(vote, i + 1, 1) == "1", odds[f"{i}1"]).otherwise(odds[f"{i}0"]) for i in range(4)), F.lit(0.0)) > 0

    order = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    plain = lambda s: F.struct(s["start"].alias("start"), order(s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))
    found = _with_candidates(narrow(docs, "text"))
    found = (found.withColumn("base_spans", F.array_sort(F.transform("_base", plain)))
             .withColumn("spans", F.array_sort(F.array_distinct(F.concat("base_spans", F.transform(F.filter("_more", accepted), plain))))))
    return widen(found, docs, "base_spans", "spans")


def redact(docs: DataFrame) -> DataFrame:
    """Replace each personal span of ``text`` by its kind in capitals, such as ``[EMAIL]``.
    Overlapping spans are replaced together, under the first one's kind."""
    found = find_personal_data(narrow(docs, "text"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        fresh = F.concat(done["parts"], F.array(F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], fresh).otherwise(done["parts"]).alias("parts"))

    clean = F.aggregate("spans", start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return widen(found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))), docs)


def count_of(spans: Column, kind: str) -> Column:
    """The number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
