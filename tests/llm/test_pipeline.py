"""Each stage of the corpus pipeline against a plain computation over the rows it was given."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter

import pytest

import corpus_pipeline
from regiostat.llm import quality
from regiostat.llm.storage import stored


def is_good(model: quality.AdditiveModel, text: str | None) -> bool:
    """The model's tables looked up one after another."""
    places = [bisect_right(list(edges), x) for edges, x in zip(model.edges, quality.measures(text), strict=True)]
    total = model.start + sum(table[i] for table, i in zip(model.tables, places, strict=True))
    for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
        total += table[places[a] // model.coarse][places[b] // model.coarse]
    return 1 / (1 + math.exp(-total)) >= 0.5


def first_of_equal_texts(texts: dict[int, str]) -> set[int]:
    first: dict[str, int] = {}
    for i in sorted(texts):
        first.setdefault(re.sub("[ \t-\r]+", " ", texts[i]), i)
    return set(first.values())


def first_of_near_copies(texts: dict[int, str]) -> set[int]:
    sets = {}
    for i, text in texts.items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if j < i and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return set(group.values())


@pytest.fixture(scope="module")
def documents(spark, sf_small):
    """Documents with made-up copies: other white space, another last word, and an empty text."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = docs.collect()
    spaced = [(r.doc_id + 1_000_000, (r.text or "").replace(" ", " \t"), *r[2:]) for r in rows[::3]]
    altered = [(r.doc_id + 2_000_000, f"{r.text} changed", *r[2:]) for r in rows[::4]]
    return docs.union(spark.createDataFrame([*spaced, *altered, (3_000_000, None, *rows[0][2:])], docs.schema))


def test_stages_keep_what_they_should(spark, sf_small, documents):
    stages, docs = dict(corpus_pipeline.STAGES), documents
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    model = quality.quality_model(docs, labels)
    keeps = {
        "quality": lambda texts: {i for i, text in texts.items() if is_good(model, text)},
        "exact copies": first_of_equal_texts,
        "near copies": first_of_near_copies,
    }
    for name, expected in keeps.items():
        before = {r.doc_id: r for r in docs.collect()}
        docs = stored(stages[name](spark, docs, sf_small), "stage")
        after = docs.collect()
        ids = expected({i: r.text or "" for i, r in before.items()})
        assert docs.columns == documents.columns and len(ids) < len(before)
        assert {r.doc_id for r in after} == ids and len(after) == len(ids)
        assert all(r == before[r.doc_id] for r in after)

    before = {r.doc_id: r for r in docs.collect()}
    docs = stored(stages["mix"](spark, docs, sf_small), "stage")
    mix = docs.collect()
    assert docs.columns == documents.columns and all(r == before[r.doc_id] for r in mix)
    assert max(Counter(r.doc_id for r in mix).values()) <= 3

    batches = stages["packing"](spark, docs, sf_small).collect()
    assert Counter(r.doc_id for r in batches) == Counter(r.doc_id for r in mix)
    assert all(r.n_tokens == len((r.text or "").encode().split()) <= r.bucket_length for r in batches)


def test_stages_accept_no_documents(spark, sf_small, documents):
    docs = documents.where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf_small), "stage")
        assert docs.count() == 0
