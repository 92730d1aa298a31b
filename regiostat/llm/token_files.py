"""Write the token ids of a corpus as ORC files, and read them.

The files hold one row per document in ascending id order: ORC stores the ids
with run-length encoding in stripes that tasks read independently, keeps an
index for each group of rows, and a Bloom filter of the document ids, so looking
up a few documents skips almost everything.

Columns: ``shard`` and ``row`` (their order is the order of the corpus),
``doc_id``, ``n_tokens`` and ``ids``. NULL and empty texts consist of the end
id alone. NULL document ids come first. Repeated rows are written as often as
they occur. An empty table gives files without rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.session import run_dir
from regiostat.sources.tables import read_table

END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
COLUMNS = "shard int, row long, doc_id long, n_tokens long, ids array<int>"
# What a task may spend on remembering the ids of words it has met.
REMEMBERED_BYTES = 64_000_000
WORDS_AT_ONCE = 500
POINTS = ".,"


class WordEncoder:
    """Encodes texts word by word, each different word once.

    Only for tokenizers whose tokens never cross white space and don't depend on it.
    New words are encoded many at once with one of the tokenizer's special tokens
    between them. Where words hold that token themselves, they are encoded alone.
    If the tokenizer ignores case, or keeps the points at a word's end apart, words
    that differ only in these are encoded once.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(path)
        mark, token = next(iter(self.tokenizer.get_added_tokens_decoder().items()))
        self.between = f" {token.content} "
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.marks, self.last = np.zeros((2, max(vocabulary.values()) + 1), bool)
        self.marks[mark] = True
        self.last[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self.known = {"": b""}
        self.used = 0
        upper, lower, ended, end = self._encode_words(["A", "a", "a.", "."])
        self.folds, self.splits = upper == lower, ended == lower + end

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words of letters alone are cut where the tokenizer marks the end of a word, if it does."""
        letters = [w for w in words if w.isalpha()] if self.last.any() else []
        others = [w for w in words if not w.isalpha()] if letters else words
        found = dict(zip(letters, self._encode_joined(letters, " ", self.last, 1), strict=True))
        found.update(zip(others, self._encode_joined(others, self.between, self.marks, 0), strict=True))
        return [found[w] for w in words]

    def _encode_joined(self, words: list[str], between: str, ends: np.ndarray, kept: int) -> list[bytes]:
        """Encode many words at once and cut after the ids in ``ends``, of which each word keeps ``kept``."""
        groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        found = []
        for group, encoded in zip(
            groups, self.tokenizer.encode_batch_fast([between.join([*g, ""]) for g in groups], add_special_tokens=False), strict=True
        ):
            ids = np.array(encoded.ids, np.int32)
            cuts = np.flatnonzero(ends[ids]) + 1
            if len(cuts) == len(group):
                raw, starts, stops = ids.tobytes(), [0, *(4 * cuts).tolist()], (4 * (cuts - 1 + kept)).tolist()
                found += [raw[a:b] for a, b in zip(starts, stops, strict=False)]
            else:
                alone = self.tokenizer.encode_batch_fast(group, add_special_tokens=False)
                found += [np.array(e.ids, np.int32).tobytes() for e in alone]
        return found

    def _ids(self, words: pa.Array) -> list[bytes]:
        if self.used > REMEMBERED_BYTES:
            self.known, self.used = {"": b""}, 0
        known = self.known
        folded = pc.ascii_lower(words) if self.folds else words
        stems = folded
        if self.splits:  # points after other signs may form a token with them
            trimmed = pc.ascii_rtrim(folded, characters=POINTS)
            stems = pc.if_else(pc.match_substring_regex(trimmed, r"[\p{L}\p{N}]$"), trimmed, folded)
        cut = pc.subtract(pc.binary_length(folded), pc.binary_length(stems)).to_numpy()
        ended = np.flatnonzero(cut)
        ends = [w[-n:] for w, n in zip(folded.take(pa.array(ended)).to_pylist(), cut[ended].tolist(), strict=True)]
        stems = stems.to_pylist()
        new = list({w for w in chain(stems, ends) if w not in known})
        ids = self._encode_words(new)
        known.update(zip(new, ids, strict=True))
        self.used += sum(map(len, new)) + sum(map(len, ids)) + 200 * len(new)  # a word's share of the objects around it
        found = [known[s] for s in stems]
        for place, end in zip(ended.tolist(), ends, strict=True):
            found[place] += known[end]
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each, and the offsets of the texts."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        first = split.offsets.to_numpy()
        words = split.values.dictionary_encode()
        ids = self._ids(words.dictionary)
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        place, word = np.cumsum(size) - size, words.indices.to_numpy()
        lengths = size[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        tokens = flat[np.repeat(place[word] - ends[:-1], lengths) + np.arange(ends[-1])]
        text_ends = ends[first]
        return np.insert(tokens, text_ends[1:], end_id), text_ends + np.arange(len(text_ends))


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of all documents and write the files to the new folder ``path``."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, row = WordEncoder(tokenizer), TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids, offsets = encoder.encode(batch["text"], end_id)
                rows = pa.array(range(row, row + batch.num_rows), pa.int64())
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                shards = pa.array(np.full(batch.num_rows, shard), pa.int32())
                row += batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [shards, rows, batch["doc_id"], pa.array(np.diff(offsets), pa.int64()), lists], ["shard", "row", "doc_id", "n_tokens", "ids"]
                )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(encoded, COLUMNS)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files in ``path``."""
    return spark.read.schema(COLUMNS).orc(path)


def token_positions(files: DataFrame) -> DataFrame:
    """Where each document starts in the corpus, its size, and a checksum of its ids.

    Running sums stay within a file; the files' own sums are one row for each.
    """

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            values, offsets = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
            columns = [batch["shard"], batch["row"], batch["doc_id"], pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "row", "doc_id", "n_tokens", "ids_crc32"])

    before = Window.partitionBy("shard").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("shard_start"))
    rows = files.mapInArrow(checked, "shard int, row long, doc_id long, n_tokens long, ids_crc32 long")
    start = F.col("shard_start") + F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    return rows.join(shards, "shard").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, write the token files, and describe what they hold.

    The folder of tokenizers defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = run_dir(spark, "llm-token-files", source_dir)
    write_token_files(read_table(spark, source_dir, "documents"), tokenizer, path)
    return token_positions(read_token_files(spark, path))
