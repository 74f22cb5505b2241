"""The training-data operators against brute force, round trips and held-out accuracy, on small
made-up rows with nulls, repeats and empty texts."""

import glob
import os
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kpiloom.llm import boilerplate, bpe, chat, hidden_markov, language, near_duplicates, neighbours, packing, privacy, quality
from kpiloom.session import shared_folder

WORDS = "the river runs past old stone mills and quiet fields where people walk slowly home at dusk".split()
ODD = [None, "", " \n\n", "one", "Aa aa AA", "é" * 300, "x" * 5000, "it's 'll 12 ½ 日本 \x85 end\n\n", "a<|endoftext|>b"]


def prose(seed: int, n: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", "kept") for i, t in enumerate([*ODD, *map(prose, range(30))])]
    rows += [rows[12], (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").repartition(3)


def test_bpe_equals_the_library_and_round_trips():
    path = bpe.tokenizer_path(os.environ["TOKENIZER_DIR"])
    ours, library = bpe.ByteBpe(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    rng = np.random.default_rng(1)
    texts = [t or "" for t in ODD] + ["".join(rng.choice(list("abcdeth \n'.,1é"), rng.integers(1, 80))) for _ in range(500)]
    ids = ours.encode_texts(pa.array(texts))
    assert ids.to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ours.decode_ids(ids).to_pylist() == texts


def test_packing_places_every_token_once(docs):
    path = bpe.tokenizer_path(os.environ["TOKENIZER_DIR"])
    rows = packing.pack_documents(docs, path, size=64, ranked_rows=20).toPandas()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    assert rows.length.sum() == rows[rows.start == 0].doc_tokens.sum()
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_quality_counts_and_outliers():
    words = re.compile("[^ \t-\r]+")
    texts = ["x y z x y z", "a\n\nb\n a\na\na", "É É\x0bé $$ | \n", "a b c\n" * 3, ""]
    counts = quality.text_statistics(next(quality.text_chunks(pa.array(texts)))[1])
    for i, text in enumerate(texts):
        w = words.findall(text)
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j in range(len(w) - 2) for k in range(3) if runs[w[j], w[j + 1], w[j + 2]] > 1}
        assert (counts["n_words"][i], counts["word_chars"][i], counts["n_repeat_words"][i]) == (len(w), sum(map(len, w)), len(repeated))
    assert counts["n_dup_lines"].tolist() == [0, 2, 0, 2, 0]


def test_near_duplicates_link_edited_copies(spark, docs):
    long = prose(99, 300).split()
    edited = [" ".join(long[:at] + ["changed"] + long[at + 1:]) for at in (20, 150, 280)]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate([" ".join(long), *edited])], "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs.select("doc_id", "text").unionByName(more), percent=85).collect()}
    assert {got[i].component_id for i in range(100, 104)} == {100}
    assert got[0].component_id == 0 and got[0].n_shingles == 0 and got[4].n_shingles == 1
    assert [i for i, r in got.items() if not r.kept] and all(got[i].kept for i in range(3))


def test_small_groups_are_judged_by_wider_ones(spark):
    odd = " ".join(f"#{w.upper()}!?" for w in prose(5000, 90).split())  # made up to look like junk
    rows = [(i, prose(i, 150), "en", "large") for i in range(300)]
    rows += [(1000 + i, prose(1000 + i, 150), "en", "small") for i in range(5)] + [(2000, odd, "en", "small")]
    rows += [(3000 + i, prose(3000 + i, 150), "xx", "large") for i in range(5)] + [(4000, odd, "xx", "large")]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "doc_id").collect()
    assert len(got) == len(rows) and {r.doc_id for r in got if not r.base_failed and not r.kept} == {2000, 4000}
    assert all(r.distance is not None for r in got)


def reworded(words: list[str], rng: np.random.Generator, n: int, name: str) -> list[str]:
    """The words with n of them, at least five apart, replaced by new ones."""
    out = list(words)
    for k, at in enumerate(rng.choice(len(words) // 6, n, replace=False) * 6 + 5):
        out[at] = f"{name}x{k}"
    return out


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    def checked(work):
        def check(batches):
            def each():
                for batch in batches:
                    assert batch.nbytes < 5 << 20
                    yield batch
            return work(each())
        return check

    for module, name in ((near_duplicates, "_sign"), (near_duplicates, "_sets"), (quality, "_measure")):
        monkeypatch.setattr(module, name, checked(getattr(module, name)))
    setting = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    long = spark.range(0, 300, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("an old mill by the river "), 2000).alias("text"),
                                            F.lit("en").alias("lang"), F.lit("s").alias("source"))
    assert near_duplicates.near_duplicates(long).filter("kept").count() == 1
    assert quality.judge(long, "doc_id").filter("base_failed").count() == 300
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == setting


def test_near_duplicates_join_hundreds_of_copies_of_one_original(spark):
    rng = np.random.default_rng(7)
    original = [f"w{i}" for i in rng.integers(0, 5000, 304)]
    copies = [reworded(original, rng, 4, f"c{i}") for i in range(400)]
    # One chain leads away from the first copy; its later links are far from the original.
    chain = [copies[0]]
    for i in range(4):
        chain.append(reworded(chain[-1], rng, 4, f"d{i}"))
    texts = [*copies, original, *chain[1:]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(rows, percent=85).collect()
    assert len(got) == len(texts) and {r.component_id for r in got} == {0}


def test_rare_differences_meet_for_every_link():
    rng, percent = np.random.default_rng(8), 80
    base = rng.integers(0, 1 << 63, 120).astype(np.uint64)
    some = lambda a, low, high: rng.choice(a, rng.integers(low, high), replace=False)
    sets = [base]
    for _ in range(250):  # each a little unlike an earlier one
        x = sets[rng.integers(len(sets))]
        sets.append(np.unique(np.concatenate([some(x, len(x) - 12, len(x) + 1), some(base, 0, 6), rng.integers(0, 1 << 63, rng.integers(0, 12)).astype(np.uint64)])))
    centre, counts, linked = np.unique(base), np.zeros(1 << near_duplicates.COUNTED_BITS, np.int64), 0
    for x in sets:
        counts[x >> np.uint64(64 - near_duplicates.COUNTED_BITS)] += 1
    rare = [near_duplicates.rare_differences(x, centre, counts, percent) for x in sets]
    for i, (x, (of_x, far_x, few_x)) in enumerate(zip(sets, rare)):
        for y, (of_y, far_y, few_y) in zip(sets[:i], rare):
            both = len(np.intersect1d(x, y))
            if (far_x or far_y) and 100 * both >= percent * (len(x) + len(y) - both):
                linked += 1
                assert np.isin(of_x[:few_x] if far_y else of_x, of_y[:few_y] if far_x else of_y).any()
    assert linked > 100


def test_pairs_of_a_centre_are_seldom_tried_again(spark):
    rng, percent = np.random.default_rng(9), 80
    code = lambda n: rng.integers(0, 1 << 63, n).astype(np.uint64)
    base, extra = code(100), code(40)
    sets = [np.unique(np.concatenate([rng.choice(base, 88, replace=False), rng.choice(extra, 16, replace=False)])) for _ in range(150)]
    sets += [np.unique(np.concatenate([x[3:], code(3)])) for x in sets]
    counts = np.bincount(np.concatenate(sets) >> np.uint64(64 - near_duplicates.COUNTED_BITS), minlength=1 << near_duplicates.COUNTED_BITS)
    ids, centre = range(len(sets)), np.unique(base).tobytes()
    rows = pa.RecordBatch.from_pydict({"doc_id": ids, "group": ids, "codes": [x.tobytes() for x in sets], "codes_centre": [centre] * len(sets)})
    placed = spark.createDataFrame(pa.Table.from_batches(near_duplicates._differ(percent, SimpleNamespace(value=counts))(iter([rows]))))
    pairs = (placed.selectExpr("code", "doc_id as a", "n", "differs as differs_a", "rest as rest_a")
             .join(placed.selectExpr("code", "doc_id as b", "n as m", "differs", "rest"), "code").filter("a < b"))
    tried = [(r["a"], r["b"]) for r in pairs.filter(near_duplicates.enough_left(percent)).select("a", "b").collect()]
    both = {(a, b): len(np.intersect1d(sets[a], sets[b])) for b in ids for a in range(b)}
    linked = {(a, b) for (a, b), n in both.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)}
    assert len(linked) >= 150 and linked <= set(tried)
    assert 3 * len(tried) < pairs.count()


def test_one_of_each_group_stays_with_repeated_or_missing_ids(spark):
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(2)), (None, prose(3)), (None, prose(3))]
    got = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.text for r in got.collect()) == sorted(map(prose, (1, 2, 3)))


def test_nearest_neighbours_find_the_true_ones(spark):
    x = np.random.default_rng(2).normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = np.argsort(-(unit @ unit.T - 2 * np.eye(600)), axis=1)[:, :5]
    hits = sum(len(set(g.vec_id) & set(near[q])) for q, g in got.groupby("query_id"))
    assert len(got) == 60 and hits >= 54


def test_conversations_round_trip(spark):
    # Made-up turns that quote the template's own markers.
    parts, rng = ["[", "<", "\\", "INST]", "s>", "</s>", "[INST]", "<<SYS>>", "[/ROLE]", " ", "x"], np.random.default_rng(3)
    rows = [(i // 3, i % 3, str(rng.choice(["user", "assistant", "tool", "[TEXT]"])), "".join(rng.choice(parts, rng.integers(0, 8)))) for i in range(600)]
    talks = chat.format_conversations(spark.createDataFrame([*rows, (None, None, None, None)], "conv_id long, turn long, role string, text string"))
    assert talks.count() == 201 and talks.filter("not round_trip").count() == 0


def test_personal_data_spans(spark):
    # Made-up personal data.
    texts = ["mail a.b@c.example now", "at 10.0.0.300 or 10.0.0.3", "card 4111 1111 1111 1111.", "call +1 (555) 555-0100 é", None, "9" * 3000]
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r.spans for r in found.select("doc_id", privacy.span_list(F.col("base_spans")).alias("spans")).collect()}
    assert got == {0: "email:5:18", 1: "ip:17:25", 2: "card:5:24", 3: "phone:5:22", 4: "", 5: ""}


def test_shared_lines_go(spark):
    rows = [(i, f"own line {i}\nAll rights reserved.\nours", f"s{i if i < 10 else 0}") for i in range(20)] + [(99, None, "s1")]
    got = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=11)
    assert got.filter("n_removed > 0").count() == 0
    got = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=10)
    assert {r.text for r in got.collect()} == {None, *(f"own line {i}" for i in range(20))}


def test_copied_pages_keep_one_whole_text(spark):
    page = "\n".join(prose(i, 30) for i in range(5))
    exact = [(i, page, f"s{i}") for i in range(12)]
    got = boilerplate.remove_boilerplate(spark.createDataFrame(exact, "doc_id long, text string, source string"))
    assert {r.text for r in got.collect()} == {page}
    edited = [(i, f"{page}\nread {i} times", f"s{i}") for i in range(12)]
    got = boilerplate.remove_boilerplate(spark.createDataFrame(edited, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {i: t if i == 0 else f"read {i} times" for i, t, _ in edited}


def test_texts_with_shared_lines_need_no_list(spark):
    passage = prose(1, 50)
    rows = [(i, f"own line {i}\nAll rights reserved.\n{passage}", f"s{i}") for i in range(50)]
    listed = lambda: set(glob.glob(f"{shared_folder(spark).removeprefix('file:')}/kpiloom/shared_lines/*/removed"))
    before = listed()
    got = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {i: 2 * (i > 0) for i in range(50)}
    (folder,) = listed() - before
    assert spark.read.parquet(folder).count() == 1  # the text that keeps its lines


def test_lines_with_the_mark_of_a_shared_line_stay(spark, monkeypatch):
    monkeypatch.setattr(boilerplate, "MARK_BITS", 7)
    rows = [(i, "\n".join([f"own line {i} {k}" for k in range(40)] + ["All rights reserved."]), f"s{i}") for i in range(20)]
    got = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {i: t.removesuffix("\nAll rights reserved.") for i, t, _ in rows}


def test_long_shared_lines_go_when_one_source_is_large(spark):
    passage = prose(1, 50)
    rows = [(i, f"own line {i}\n{passage}\nshort", f"s{max(0, i - 12)}") for i in range(20)]
    got = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {i: int(i > 0) for i in range(20)}


def test_languages_and_model_scores(spark, docs):
    other = "der alte fluss fliesst hinter dem haus und wir gehen abends langsam nach hause".split()
    german = [(200 + i, " ".join(np.random.default_rng(i).choice(other, 60)), "de") for i in range(30)]
    both = docs.select("doc_id", "text", "lang").filter("doc_id > 8").unionByName(spark.createDataFrame(german, "doc_id long, text string, lang string"))
    trees = language.learn(both.filter("doc_id % 2 = 0"))
    got = language.predict_language(both.filter("doc_id % 2 = 1").unionByName(docs.filter("doc_id < 3").select("doc_id", "text", "lang")), trees).collect()
    assert all(r.lang_pred == ("und" if r.doc_id < 3 else r.lang) for r in got)
    scores = hidden_markov.score_texts(both, F.col("doc_id") % 5 == 0, passes=3).toPandas()
    held = scores[scores.held_out]
    assert len(scores) == both.count() and (held.n_known <= held.n_tokens).all() and held.score.sum() > held.base_score.sum()


def test_every_language_is_learned(spark):
    # Made-up languages of one word each.
    texts = {f"l{i}": " ".join([chr(97 + i % 26) + chr(97 + i // 26) + "q"] * 20) for i in range(230)}
    rows = spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string")
    got = language.predict_language(rows, language.learn(rows)).collect()
    assert len(got) == 230 and all(r.lang_pred == r.lang for r in got)
    small = language.ContextTrees(["a", "b"], np.repeat([0, 1], 500), np.arange(1000) * 977, np.ones(1000), max_cells=2 * 128 * 9)
    assert small.bits.size <= 2 * 128 * 10


def test_languages_of_many_copies_are_learned(spark):
    texts = [(f"{chr(97 + i)}{chr(98 + i)} " * 20, f"l{i}") for i in range(20)]
    trees = language.learn(spark.createDataFrame(texts * 30, "text string, lang string"), sample_docs=5)
    assert trees.languages == sorted(lang for _, lang in texts)


def test_footer_on_many_sites_goes_where_each_page_is_on_two(spark):
    rows = [(2 * i + k, f"own page {i}\nTerms of use", site) for i in range(12) for k, site in enumerate(("a", f"s{i}"))]
    got = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == 24 and all(r.n_removed == 1 and "Terms" not in r.text for r in got)


def test_shared_lines_equal_a_plain_count(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "\n".join(f"line {n}" for n in rng.zipf(1.3, 6) % 60), f"s{min(rng.integers(0, 40), 25)}") for i in range(400)]
    sites, texts = {}, {}
    for _, text, source in rows:
        for line in text.split("\n"):
            sites.setdefault(line, set()).add(source)
            texts.setdefault(line, set()).add(text)
    common = {line for line in sites if min(len(sites[line]), len(texts[line])) >= 10}
    got = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), passage_chars=255).collect()
    assert common and {r.doc_id: r.text for r in got} == {i: "\n".join(x for x in t.split("\n") if x not in common) for i, t, _ in rows}


def test_long_tables_of_figures_and_addresses(spark):
    # Made-up addresses; the numbers between them are no personal data.
    rng = np.random.default_rng(5)
    figures = " ".join(str(n) for n in rng.integers(0, 10**6, 150_000))
    log = " ".join(f"é{i} 10.0.{i % 256}.{i % 300}" for i in range(3000))
    found = privacy.find_personal_data(spark.createDataFrame([(0, figures), (1, log)], "doc_id long, text string"), {"": -1.0} | {f"{i}{v}": 0.0 for i in range(4) for v in "01"})
    got = {r.doc_id: r.s for r in found.select("doc_id", privacy.span_list(F.expr("filter(base_spans, s -> s.kind = 'ip')")).alias("s")).collect()}
    want = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", log) if int(m[0].rsplit(".", 1)[1]) < 256]
    assert got == {0: "", 1: ",".join(f"ip:{a}:{b}" for a, b in want)}


def test_stages_keep_columns_with_any_name(spark):
    names = ["spans", "_text", "_row", "n_removed", "key", "extra", "a.b", "kept", "_base"]
    # Made-up address, to have something to redact.
    rows = [(i, f"{prose(i)} a{i}@mail.example\nAll rights reserved", "en", f"s{i % 12}", *range(len(names))) for i in range(60)]
    rows += [rows[3], (None,) * (4 + len(names)), (99, "", *(None,) * (2 + len(names)))]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string, source string", *(f"`{n}` long" for n in names)]))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        got = out.collect()
        assert len(got) == {"quality": 61, "near duplicates": 62}.get(name, 63)
        assert {tuple(r)[4:] for r in got if r.doc_id is not None and r.doc_id < 99} == {tuple(range(len(names)))}
        assert stage(spark, docs.limit(0), "").count() == 0


def test_hashing_words_takes_little_memory_beside_the_texts():
    texts = pa.RecordBatch.from_pydict({"doc_id": range(2000), "text": [f"word{i} " * 400 for i in range(2000)]})
    tracemalloc.start()
    try:
        assert sum(len(signed) for signed in near_duplicates._sign(iter([texts]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()


def test_encoding_takes_little_memory_for_many_different_words():
    with open(bpe.tokenizer_path(), encoding="utf-8") as f:
        encoder = bpe.ByteBpe(f.read())
    texts = pa.array([" ".join(f"{chr(97 + i % 26)}{i * 400 + j}" for j in range(400)) for i in range(1000)])
    tracemalloc.start()
    try:
        encoder.encode_texts(texts)
        kept, most = tracemalloc.get_traced_memory()
        assert kept < 25_000_000 and most < 90_000_000
    finally:
        tracemalloc.stop()
