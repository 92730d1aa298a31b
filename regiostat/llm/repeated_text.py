"""Remove long passages that an earlier document already has.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. The corpus is parsed without comparing all of it:

1. A rolling hash picks a trigger for every string, the smallest of the hashes
   inside it. Neighbouring strings with the same trigger form a *phrase*. Equal
   strings have equal triggers wherever they stand, so only phrases whose
   trigger occurs in several documents can hold repeats.
2. Those phrases form a dictionary in which each copy of a phrase counts once for
   each chunk of documents. The strings that start in its phrases are brought in
   order, so that equal ones are neighbours. Hashes stand in for the alphabet,
   because only equality matters. A common line has one trigger in all its
   documents but other text around it, so its phrases differ. The strings of such
   a trigger are spread by their own hashes instead, each once for each chunk.
3. Each string's smallest document goes back along the parse to where its phrase
   stands, and the bytes are removed.

Texts are UTF-8 bytes. NULL and empty texts have no bytes. NULL ids are larger
than all others. Rows repeated with the same id never remove each other's text.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.sources.tables import read_table

LENGTH = 50
GRAM = 20
# Strings in a phrase at most; their answers fit 32 bits.
PHRASE = 32
CHUNK_BYTES = 8_000_000
PIECE_BYTES = 500_000
# Bytes of text for each bucket of triggers; about one trigger in 16 bytes.
BUCKET_BYTES = 8_000_000
# A trigger with more strings than this would fill a bucket by itself.
COMMON = 1 << 18
NO_ID = np.iinfo(np.int64).max

MIX = np.uint64(0xD6E8FEB86659FD93)
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed_bits(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number, modulo 2 ** 64."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each range of bytes, whatever its place."""
    up, down = (powers(b, len(data) + 1) for b in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:-1])])
    return mixed_bits((sums[end] - sums[start]) * down[start])


def pieces(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items with about ``PIECE_BYTES`` together."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PIECE_BYTES)))
        yield first, last
        first = last


def phrases(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of strings, trigger and text of each phrase of some texts in a row."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    eight = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
    n = len(data) - GRAM + 1
    least = mixed_bits(eight[:n] * np.uint64(BASE) + eight[8 : 8 + n] * MIX + eight[GRAM - 8 : GRAM - 8 + n])
    width, span = 1, LENGTH - GRAM + 1
    while width < span:  # the least hash among the next 1, 2, 4, ... and at last all grams of a string
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(owner[: len(least)] == owner[LENGTH - 1 :])
    trigger = least[at]
    order = np.arange(len(at))
    new = np.ones(len(at), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (at[1:] != at[:-1] + 1)
    new |= (order - np.maximum.accumulate(np.where(new, order, 0))) % PHRASE == 0
    first = np.flatnonzero(new)
    return at[first], np.diff(np.append(first, len(at))), mixed_bits(trigger[first]), owner[at[first]]


class Chunk:
    """Some documents as one array of bytes, with their phrases."""

    def __init__(self, table: pa.Table, buckets: int) -> None:
        texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.binary())
        texts = [t or b"" for t in texts.to_pylist()]
        self.ids = table["doc_id"].to_pylist()
        self.rank = np.array([NO_ID if i is None else i for i in self.ids], np.int64)
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.begin = np.concatenate([[0], np.cumsum(self.sizes)])
        found = []
        for a, b in pieces(self.sizes):
            low = self.begin[a]
            data = self.data[low : self.begin[b]]
            start, count, trigger, owner = phrases(data, self.sizes[a:b])
            identity = range_hashes(data, start, start + count + LENGTH - 1)
            found.append((start + low, count, trigger, owner + a, identity))
        empty = [np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64, np.uint64)]
        self.start, self.count, trigger, self.owner, self.identity = (np.concatenate(c) for c in zip(empty, *found, strict=True))
        self.bucket = (trigger >> np.uint64(32)) % np.uint64(buckets)
        # Within a bucket 32 bits tell triggers apart well enough; a mix-up costs only a comparison.
        self.key = self.bucket << np.uint64(32) | trigger & np.uint64(0xFFFFFFFF)
        self.keys, self.key_of = np.unique(self.key, return_inverse=True)

    def string_counts(self) -> np.ndarray:
        """For each trigger how many strings its different phrases have, as a power of two not below."""
        _, first = np.unique(self.identity, return_index=True)
        return np.ceil(np.log2(np.maximum(1, np.bincount(self.key_of[first], self.count[first], len(self.keys))))).astype("u1")

    def by_bucket(self, buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Runs of equal values in a sorted array of buckets."""
        names, first = np.unique(buckets, return_index=True)
        for name, a, b in zip(names.tolist(), first, np.append(first, len(buckets))[1:], strict=True):
            yield name, slice(a, b)

    def repeated(self, answers: dict[int, np.ndarray]) -> None:
        """Keep the dictionary: phrases whose trigger occurs in another document, each once."""
        flags = joined_bits(answers)[: len(self.keys)]
        low, high = np.full(len(self.keys), NO_ID), np.full(len(self.keys), -NO_ID)
        np.minimum.at(low, self.key_of, self.rank[self.owner])
        np.maximum.at(high, self.key_of, self.rank[self.owner])
        repeated, common = (flags & 1 > 0) | (low < high), flags & 2 > 0
        self.chosen = np.flatnonzero((repeated & ~common)[self.key_of])
        self.list_strings(np.flatnonzero((repeated & common)[self.key_of]))
        entry = np.stack([self.bucket[self.chosen], self.identity[self.chosen]], axis=1)
        order = np.lexsort((self.rank[self.owner[self.chosen]], entry[:, 1], entry[:, 0]))
        ordered = entry[order]
        new = np.ones(len(order), bool)
        new[1:] = (ordered[1:] != ordered[:-1]).any(1)
        self.entry_of = np.empty(len(order), np.int64)
        self.entry_of[order] = np.cumsum(new) - 1
        self.entries = self.chosen[order[new]]  # the copy in the smallest document comes first

    def list_strings(self, chosen: np.ndarray) -> None:
        """Keep the different strings of some phrases, each with its smallest document."""
        count = self.count[chosen]
        self.at = np.repeat(self.start[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())
        hashes = np.empty(len(self.at), np.uint64)
        for a, b in pieces(self.sizes):
            low, high = self.begin[a], self.begin[b]
            run = slice(*np.searchsorted(self.at, [low, high]))
            if run.start < run.stop:
                hashes[run] = range_hashes(self.data[low:high], self.at[run] - low, self.at[run] - low + LENGTH)
        self.strings, self.string_of = np.unique(hashes, return_inverse=True)
        rank = np.repeat(self.rank[self.owner[chosen]], count)
        self.least = np.full(len(self.strings), NO_ID)
        np.minimum.at(self.least, self.string_of, rank)
        self.later = rank > self.least[self.string_of]


def least_ranks(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each hash the smallest rank that an equal one has."""
    order = np.argsort(hashes)
    first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(ranks[order], first), np.diff(np.append(first, len(order))))
    return least


def joined_bits(answers: dict[int, np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, bool), *(answers[b] for b in sorted(answers))])


def answers_of(table: pa.Table, step: int, kind: type | str) -> dict[int, np.ndarray]:
    """What the buckets answered a chunk: 1 on triggers, 2 on phrases, 3 on single strings."""
    rows = (r for r in table.to_pylist() if r["step"] == step)
    return {r["bucket"]: np.frombuffer(r["answer"], kind) for r in rows}


ANSWER = "chunk long, bucket long, step int, answer binary"


def _table(rows: list[dict], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    return pa.Table.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))]))


def listed_phrases(texts: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """What is known of the triggers of each chunk, and the dictionary.

    The dictionary has a row for each chunk and bucket. Buckets from ``buckets``
    on hold single strings, with hashes in place of ``texts`` and no ``sizes``.
    """
    asked = "chunk long, bucket long, keys binary, strings binary"
    entries = "chunk long, bucket long, sizes binary, ranks binary, texts binary"

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        chunk = Chunk(table, buckets)
        keys, strings = chunk.keys.astype("<u4"), chunk.string_counts()
        runs = chunk.by_bucket(chunk.keys >> np.uint64(32))
        rows = [{"chunk": key[0].as_py(), "bucket": b, "keys": keys[s].tobytes(), "strings": strings[s].tobytes()} for b, s in runs]
        return _table(rows, asked)

    def answer_triggers(key: tuple, table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, "<u4") for k in table["keys"].to_pylist()]
        _, code, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        strings = np.bincount(code, np.exp2(np.frombuffer(b"".join(table["strings"].to_pylist()), "u1").astype(float)))
        flags = (count > 1) + 2 * (strings > COMMON)
        answers = np.split(flags.astype("u1")[code], np.cumsum([len(k) for k in keys])[:-1])
        names = table["chunk"].to_pylist()
        rows = zip(names, answers, strict=True)
        return _table([{"chunk": c, "bucket": key[0].as_py(), "step": 1, "answer": a.tobytes()} for c, a in rows], ANSWER)

    def list_phrases(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, buckets)
        chunk.repeated(answers_of(answers, 1, "u1"))
        rows = []
        for bucket, run in chunk.by_bucket(chunk.bucket[chunk.entries]):
            own = chunk.entries[run]
            size = chunk.count[own] + LENGTH - 1
            text = b"".join(chunk.data[a : a + n].tobytes() for a, n in zip(chunk.start[own].tolist(), size.tolist(), strict=True))
            ranks = chunk.rank[chunk.owner[own]].tobytes()
            rows.append({"chunk": key[0].as_py(), "bucket": bucket, "sizes": size.astype("u1").tobytes(), "ranks": ranks, "texts": text})
        spread = (chunk.strings >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)  # in the order of the hashes
        for bucket, run in chunk.by_bucket(spread):
            ranks, hashes = chunk.least[run].tobytes(), chunk.strings[run].tobytes()
            rows.append({"chunk": key[0].as_py(), "bucket": buckets + bucket, "sizes": None, "ranks": ranks, "texts": hashes})
        return _table(rows, entries)

    by_chunk = texts.groupBy("chunk")
    repeated = by_chunk.applyInArrow(ask, asked).groupBy("bucket").applyInArrow(answer_triggers, ANSWER)
    return repeated, by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(list_phrases, entries)


def in_chunks(docs: DataFrame, chunks: int) -> DataFrame:
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), chunk)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the passages that documents with smaller ids have.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, ``kept`` being the
    remaining bytes. They may end within a character where a passage does.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = 1 + total // CHUNK_BYTES, 1 + total // BUCKET_BYTES
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def answer_strings(key: tuple, table: pa.Table) -> pa.Table:
        hashes, ranks = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("texts", "u8"), ("ranks", "i8")))
        ends = np.cumsum([len(r) // 8 for r in table["ranks"].to_pylist()])
        answers = zip(table["chunk"].to_pylist(), np.split(least_ranks(hashes, ranks) < ranks, ends[:-1]), strict=True)
        return _table([{"chunk": c, "bucket": key[0].as_py(), "step": 3, "answer": a.tobytes()} for c, a in answers], ANSWER)

    def answer_phrases(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() >= buckets:
            return answer_strings(key, table)
        parts = [[np.frombuffer(x, t) for x in table[c].to_pylist()] for c, t in (("sizes", "u1"), ("ranks", "i8"), ("texts", "u1"))]
        sizes, ranks, data = (np.concatenate(p) for p in parts)
        sizes = sizes.astype(np.int64)
        count = sizes - LENGTH + 1
        begin = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        hashes = np.empty(len(place), np.uint64)
        done = 0
        for a, b in pieces(sizes):
            n = count[a:b].sum()
            start = np.repeat(begin[a:b] - begin[a], count[a:b]) + place[done : done + n]
            hashes[done : done + n] = range_hashes(data[begin[a] : begin[b]], start, start + LENGTH)
            done += n
        rank = np.repeat(ranks, count)
        bits = np.where(least_ranks(hashes, rank) < rank, np.left_shift(1, place), 0)
        bits = np.add.reduceat(bits, np.cumsum(count) - count).astype("<u4")
        answers = zip(table["chunk"].to_pylist(), np.split(bits, np.cumsum([len(p) for p in parts[0]])[:-1]), strict=True)
        return _table([{"chunk": c, "bucket": key[0].as_py(), "step": 2, "answer": a.tobytes()} for c, a in answers], ANSWER)

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, buckets)
        chunk.repeated(answers_of(answers, 1, "u1"))
        bits = joined_bits(answers_of(answers, 2, "<u4")).astype(np.int64)
        rank = chunk.rank[chunk.owner]
        # The copy in the chunk's smallest document asked; later copies repeat that one.
        later = rank[chunk.chosen] > rank[chunk.entries][chunk.entry_of]
        found = np.where(later, -1, bits[chunk.entry_of] if len(bits) else 0)
        cover = np.zeros(len(chunk.data) + 1, np.int32)
        for i in range(PHRASE):
            at = chunk.start[chunk.chosen[(found >> i & 1 == 1) & (i < chunk.count[chunk.chosen])]] + i
            cover[at] += 1  # each place occurs once at most
            np.subtract.at(cover, at + LENGTH, 1)
        at = chunk.at[chunk.later | joined_bits(answers_of(answers, 3, bool))[chunk.string_of]]
        cover[at] += 1
        cover[at + LENGTH] -= 1
        gone = np.cumsum(cover[:-1]) > 0
        rows = []
        for i, (a, b) in enumerate(zip(chunk.begin.tolist(), chunk.begin[1:].tolist(), strict=False)):
            out = gone[a:b]
            spans = int(np.count_nonzero(out[1:] & ~out[:-1]) + out[:1].sum())
            kept = chunk.data[a:b][~out].tobytes()
            rows.append({"doc_id": chunk.ids[i], "n_bytes": b - a, "n_removed": b - a - len(kept), "n_spans": spans, "kept": kept})
        return _table(rows, result)

    texts = in_chunks(docs, chunks)
    repeated, dictionary = listed_phrases(texts, buckets)
    earlier = dictionary.groupBy("bucket").applyInArrow(answer_phrases, ANSWER)
    return texts.groupBy("chunk").cogroup(repeated.union(earlier).groupBy("chunk")).applyInArrow(remove, result)


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones."""
    rows = without_repeats(read_table(spark, source_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
