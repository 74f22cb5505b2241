"""The conversation trie against sets of prefixes built one by one."""

import hashlib
import random
from collections import defaultdict

from kpiloom.llm.prefix_trie import ROOT, ZFastTrie, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, score string"


def expected(talks: list[tuple[int, tuple]]) -> set[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in talks:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv_id, turns))
            if d:
                below[turns[:d - 1]].add(turns[:d])
    inside = lambda top: [n for n in members if n[:len(top)] == top]
    saved = lambda n: (len(members[n]) - 1) * len(n[-1][1].split()) if n else 0
    return {(min(members[n])[0], len(n), min(members[n[:-1]])[0] if n else None, len(members[n]), len(below[n]),
             sum(not below[m] for m in inside(n)), sum(map(saved, inside(n))),
             hashlib.sha256(",".join(str(c) for c, t in sorted(members[n]) if t == n).encode()).hexdigest()) for n in members}


def test_trie_equals_sets_of_prefixes(spark):
    rng = random.Random(4)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no no", " a  b\tc "]))
    talks = [(i, tuple(turn() for _ in range(rng.choice([0, 1, 2, 3, 9])))) for i in range(400)]
    talks += [(1000 + i, talks[7][1]) for i in range(150)] + [talks[3], talks[3]]  # copies, and repeated rows
    rows = [(c, [{"role": r, "text": t} for r, t in turns], "kept") for c, turns in talks]
    rows += [(None, [{"role": "user", "text": "no id"}], None)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    want = expected(talks)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_missing_turns_roles_and_texts(spark):
    rows = spark.createDataFrame([(5, None, ""), (7, [], ""), (9, [{"role": None, "text": None}], ""), (8, [{"role": "", "text": ""}], "")], SCHEMA)
    got = {r.depth: r for r in prefix_trie(rows).collect()}
    assert (got[0].conv_id, got[0].n_convs, got[0].parent_conv_id) == (5, 4, None)
    assert (got[1].conv_id, got[1].n_convs, got[1].parent_conv_id, got[1].n_children) == (8, 2, 5, 0)
    assert prefix_trie(rows.limit(0)).count() == 0


def test_long_sequences_part_at_every_depth():
    rng, trie, paths = random.Random(5), ZFastTrie(), []
    for i in range(300):
        base = rng.choice(paths) if paths else ()
        paths.append(base[:rng.randint(0, len(base))] + tuple(rng.choice("ab") for _ in range(rng.randint(0, 40))))
        keys = [ROOT] + ["".join(paths[-1][:d]).encode() for d in range(1, len(paths[-1]) + 1)]
        trie.insert(i, keys, [1] * len(paths[-1]))
    rows = trie.expand().to_pylist()
    want = {"".join(p[:d]).encode() for p in paths for d in range(len(p) + 1)}
    assert len(rows) == len(want)
    for r in rows:
        members = [i for i, p in enumerate(paths) if "".join(p).encode().startswith(r["key"])]
        assert (r["n_convs"], r["owner"]["conv_id"]) == (len(members), members[0])
