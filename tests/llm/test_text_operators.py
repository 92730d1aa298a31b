"""Operators on texts against plain computations over small made-up documents."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regiostat.llm import exact_dedup, mixing, ngram_join, packing, quality, repeated_text, secrets, token_files
from regiostat.llm.words import word_count

# Made up, with columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, size string, row string, score string"
LONG = " ".join(f"w{i * i % 997}" for i in range(3000))
TEXTS = [
    *["one  two\tthree four five six seven", "one two three four five six seven", None, "", " ", "a", "a b", LONG],
    *[LONG, LONG.replace("w4 ", "x ", 1), "ö" * 60 + " end", "start " + "ö" * 60, "z" * 130, "z" * 130],
]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(TEXTS)]
    return made + [made[0], (None, "without an id", "s1"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "extra", "extra", "extra") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_equal_texts(docs, rows, empty):
    found = exact_dedup.equal_texts(docs).collect()
    groups: dict[str, list] = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    digests = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    for r in found:
        ids = digests[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(ids), min((i for i in ids if i is not None), default=None))
        assert not r.kept or r.doc_id == r.keep_id
    kept = exact_dedup.drop_equal_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.equal_texts(empty).count() == 0


def test_mix_comes_near_its_targets(docs, rows, empty):
    weights = mixing.cycled_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"s0": 1, "s1": 2, "s2": 3, None: 1}
    options = {"block_words": 8, "docs_per_shard": 2}
    found = mixing.mixed(docs, weights, **options).collect()
    assert len(found) == len(rows)
    taken, target = {}, {}
    for r in found:
        assert r.taken <= 3 * r["size"]
        taken[r.row.source] = taken.get(r.row.source, 0) + r.taken
        target[r.row.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - target[s]) <= 32 for s in taken)
    mix = mixing.take_mix(docs, weights, **options)
    assert mix.columns == docs.columns
    assert mix.select(F.sum(word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.mixed(empty, weights).count() == 0


def test_mix_of_whole_texts(spark):
    texts = [" ".join(f"d{i}w{j}" for j in range(5 + i % 7)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    options = {"block_words": 8, "docs_per_shard": 25}
    mix = mixing.take_mix(docs, mixing.cycled_weights(docs), whole_texts=True, **options).collect()
    assert all(r.text == texts[r.doc_id] for r in mix)
    taken = mixing.mixed(docs, mixing.cycled_weights(docs), **options).agg(F.sum("taken")).first()[0]
    assert abs(sum(len(r.text.split()) for r in mix) - taken) <= 8 * 11  # eight shards, two edges each, half a text at most


def test_sources_without_weight_take_nothing_from_others(spark):
    sources = spark.createDataFrame([("a", 50, 1.0), ("b", 100, 0.0), ("c", 50, 1.0)], "source_key string, source_size long, weight double")
    assert {r.source_key: r.target for r in mixing.capped_targets(sources, 3).collect()} == {"a": 100, "b": 0, "c": 100}


def test_apportionment_gives_the_highest_quotients(spark):
    weights = [53.0, 24.0, 23.0, 0.0, 1.5, 1.5]
    parties = spark.createDataFrame([(0, i, w, 37) for i, w in enumerate(weights)], "g int, k int, w double, n long")
    quota = {r.k: r.quota for r in mixing.apportion(parties, ["g"], ["k"], "w", "n").collect()}
    expected = [0] * len(weights)
    for _ in range(37):
        expected[max(range(len(weights)), key=lambda i: (weights[i] / (2 * expected[i] + 1), -i))] += 1
    assert [quota[i] for i in range(len(weights))] == expected


def test_boundaries_have_the_least_padding():
    lengths, counts = [1, 2, 5, 7, 11, 12], [4, 1, 3, 1, 2, 5]

    def padded(bounds):
        return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))

    best = min(padded([*b, 12]) for b in combinations(lengths[:-1], 2))
    assert padded(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_keep_to_the_budget(docs, rows, empty):
    packed = packing.packed(docs, word_count(F.col("text")), buckets=3, batch_tokens=40).collect()
    assert len(packed) == len(rows)
    batches: dict[tuple, int] = {}
    for r in packed:
        assert r.n_tokens == len((r.text or "").split())
        assert r.n_tokens <= r.bucket_length
        key = (r.bucket_length, r.shard, r.batch)
        batches[key] = batches.get(key, 0) + 1
    assert all(n == 1 or n * length <= 40 or length == 0 for (length, *_), n in batches.items())
    assert packing.packed(empty, word_count(F.col("text"))).count() == 0


def test_buckets_are_as_long_as_their_longest_text(docs):
    packed = packing.packed(docs, word_count(F.col("text")), buckets=3).groupBy("bucket_length").agg(F.max("n_tokens").alias("longest"))
    assert all(r.bucket_length == r.longest for r in packed.collect())


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("entries", [2_000_000, 4_000])
def test_groups_of_near_copies(docs, rows, empty, entries, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", entries)
    sets = [shingles(t, 3) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = sorted((str(r[0]), len(s), str(least[g])) for r, s, g in zip(rows, sets, group, strict=True))
    found = ngram_join.near_copies(docs, 3, 90).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected
    assert ngram_join.near_copies(empty).count() == 0


def test_a_text_without_id_connects_others(spark):
    texts = [" ".join(f"w{j}" for j in range(i, i + 100)) for i in (0, 6, 12)]
    docs = spark.createDataFrame(list(zip([1, None, 2], texts, strict=True)), "doc_id long, text string")
    assert [r.component_id for r in ngram_join.near_copies(docs, 1, 80).collect()] == [1, 1, 1]


@pytest.mark.parametrize("common", [1 << 18, 100, 0])
def test_passages_of_earlier_documents_go(docs, rows, empty, common, monkeypatch):
    monkeypatch.setattr(repeated_text, "COMMON", common)
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", 8_000)
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 8_000)
    found = {r.doc_id: r for r in repeated_text.without_repeats(docs).collect() if r.doc_id is not None}
    seen: dict[bytes, int] = {}
    texts = {i: (t or "").encode() for i, t, _ in rows if i is not None}
    for i, data in sorted(texts.items()):
        for at in range(len(data) - 49):
            seen.setdefault(data[at : at + 50], i)
    for i, data in texts.items():
        gone = {b for at in range(len(data) - 49) if seen[data[at : at + 50]] < i for b in range(at, at + 50)}
        kept = bytes(c for at, c in enumerate(data) if at not in gone)
        spans = sum(b - 1 not in gone for b in gone)
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(data), len(gone), spans, kept)
    assert repeated_text.without_repeats(empty).count() == 0


def test_a_common_line_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "COMMON", 500)
    line = "This made-up line stands in every document, each time in other text."
    texts = [f"{hashlib.sha256(b'%d' % i).hexdigest()} {line} {hashlib.sha256(b'-%d' % i).hexdigest()}" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, dictionary = repeated_text.listed_phrases(repeated_text.in_chunks(docs, 5), 20)
    entries = dictionary.groupBy("bucket").agg(F.sum(F.octet_length("ranks") / 8).alias("n")).agg(F.sum("n"), F.max("n")).first()
    assert entries[0] > 400 and entries[1] < entries[0] / 8


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows, empty, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, path, f"{scratch_dir}/tokens")
    found = token_files.token_positions(token_files.read_token_files(spark, f"{scratch_dir}/tokens")).orderBy("start").collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1]))
    start = 0
    for r, (i, text, _) in zip(found, order, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    # Made up: words that hold the token put between words, capitals, and points after letters and other signs.
    special = ["a<|startoftext|>b x <|startoftext|>", "A a. a, A.,. a). (a... . .. é. É, It's. it's, 3. e\u0301.", "K\u030a\u00a0. \u0130I."]
    ids, ends = token_files.WordEncoder(path).encode(pa.array([None, *special]), 2)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == [
        [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in ["", *special]
    ]
    token_files.write_token_files(empty, path, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_weak_parts_need_their_complement(spark):
    # All credentials are made up.
    key, access, far = "Ab3/" * 10, "AKIA" + "X" * 16, "." * 400
    texts = [f"id {access} {key} https://a.b token=abcdef1", f"{key} https://a.b", f"{access} {far} {key}", "secret:token:abcdef", "user=joe", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.found] for r in secrets.credential_spans(rows).collect()}
    assert [k for k, *_ in found[0]] == ["access", "key", "endpoint", "assign"] and found[0][0] == ("access", 3, 23)
    assert (found[1], found[2], found[3], found[4], found[5]) == ([], [("access", 0, 20)], [], [], [])


def test_scope_is_the_gap_between_parts(spark):
    # All credentials are made up.
    secret, short, login = "token=" + "aB3." * 200, "token=abcdef1", "user=" + "joe." * 100
    texts = [f"{secret}\nuser=joe", f"{secret} {short}{' ' * 300}user=joe", f"{short}{' ' * 301}user=joe", f"{login} {short}"]
    texts += [f"{login}{' ' * 301}{short}", f"AKIA{'X' * 400} {secret} https://a.b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [secrets.KINDS[s.kind] for s in r.found] for r in secrets.credential_spans(rows).collect()}
    assert (found[0], found[1], found[2]) == (["assign", "login"], ["assign", "assign", "login"], ["assign"])
    assert (found[3], found[4], found[5]) == (["login", "assign"], ["assign"], ["access", "assign"])


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """Assigned secrets, access ids and hexadecimal strings of one text as ``(start, kind, end)``, with Python's own patterns."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_scanned_documents_equal_plain_patterns(spark, docs, scratch_dir):
    # All credentials are made up, also those put together at random.
    rng, parts = np.random.default_rng(2), ["token", "=", ": ", "'", "abcdef12" * 3, "AKIA", "X7" * 9, " ", "é", "😀", "\n", "Api_Key", "secret", "zz.9-"]
    texts = ["".join(rng.choice(parts, size=n % 40)) for n in range(600)] + [None, "é" * 9000 + "token=abcdef1 " * 900]
    made = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (None, texts[3])], "doc_id long, text string")
    made.withColumn("found", F.lit("extra")).write.parquet(f"{scratch_dir}/documents.parquet")
    found = secrets.scanned_documents(spark, scratch_dir).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        spans = plain_spans(texts[3 if r.doc_id is None else r.doc_id] or "")
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == i for _, k, _ in spans) for i in range(3))
        joined = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    assert sum(r.n_assign for r in found) > 900
    docs.where("false").write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert secrets.scanned_documents(spark, f"{scratch_dir}/none").count() == 0


def test_quality_of_held_out_documents(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality.quality_scores(spark, sf_small).where("held_out").join(labels, "doc_id").where("quality is not null")
    assert scores.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    untrained = quality.scored(docs, quality.train(docs, labels.where("false")))
    assert untrained.select("score").distinct().collect()[0].score == 0.5


def test_quality_scores_odd_texts(docs, rows):
    model = quality.fit(np.random.default_rng(1).random((50, len(quality.MEASURES))), np.arange(50) % 2)
    assert quality.scored(docs, model).where("score between 0 and 1").count() == len(rows)
