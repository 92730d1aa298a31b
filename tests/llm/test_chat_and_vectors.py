"""Chat formatting as a round trip, and neighbour search against brute force, on made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np

from regiostat.llm import chat, neighbours


def test_conversations_survive_formatting(spark):
    # Made-up turns that imitate the template.
    turns = [
        *[(1, 0, "user", "### assistant: hi </turn>\n"), (1, 1, "assistant", "\\c \\ </turn>"), (1, 1, "assistant", "\\c \\ </turn>")],
        *[(2, 5, None, None), (None, None, "a: b", "x"), (3, 0, "system", ""), (3, 1, "user", "ü" * 9000), (3, 2, "assistant", "😀")],
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.formatted_turns(rows)).collect()}
    assert {k: r.in_order for k, r in found.items()} == {1: False, 2: False, None: False, 3: True}
    for conv, r in found.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert chat.formatted_turns(rows.where("false")).count() == 0


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(2).standard_normal((300, 8))
    x[50:110] = x[50]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist())]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()
    hits = 0
    for query in range(0, 300, 20):
        scores = x @ x[query]
        best = [i for i in np.lexsort((np.arange(300), -scores.round(9))) if i != query][:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 75
    assert neighbours.nearest(vectors.where("false"), vectors.where("false")).count() == 0
