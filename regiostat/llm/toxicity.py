"""Score how toxic texts are with a sparse linear model over hashed words and word pairs.

A text's features are its different words, their stems, pairs of neighbouring stems and
pairs with one word between them, each hashed to one of ``FEATURES`` numbers. A stem
is a word's first letters, so that inflected and compound forms count together. Training
follows the regularised leader: every feature has its own learning rate, which falls
with the evidence it has seen, and a weight stays exactly 0 until the evidence
outgrows the L1 penalty. Few weights remain, so the model is small enough to send
to every task.

Training takes a bounded number of labelled rows (``max_rows``, the ones whose ids
have the smallest hashes); their features go to one task, and only the weights reach
the driver. Scoring reads every text as a whole. NULL and empty texts get the score
of a text without words. Labels that are NULL are left out; of several labels for one id the
highest counts. Without labels every score is 0.5. Repeated rows are scored as often
as they occur, and an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.words import text_ranges
from regiostat.sources.tables import read_table

MAX_TRAINING_ROWS = 20_000
FEATURES = 2**20
THRESHOLD = 0.3
STEM_LETTERS = 5
# Odd numbers that mix the hashes of the two words of a pair, for neighbours and for pairs with a gap.
MIXERS = [(0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in a row with the number of the text each belongs to.

    Words are lower-cased and lose punctuation at their ends. A feature comes as
    often as it occurs.
    """
    split = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    words = pc.utf8_trim(split.values, ".,;:!?\"'()[]{}|*_-").dictionary_encode()
    number = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    different = words.dictionary.to_pylist()
    place, real = words.indices.to_numpy(), pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    place, number = place[real], number[real]
    whole, hashed = (np.array([zlib.crc32(w.encode()) for w in ws], np.uint64)[place] for ws in (different, [f"{w[:STEM_LETTERS]}~" for w in different]))
    found, texts_of = [h * np.uint64(MIXERS[0][0]) for h in (whole, hashed)], [number, number]
    for gap, (a, b) in enumerate(MIXERS, 1):
        same = number[gap:] == number[:-gap]
        found.append((hashed[:-gap] * np.uint64(a) + hashed[gap:] * np.uint64(b))[same] * np.uint64(MIXERS[1][1]))
        texts_of.append(number[gap:][same])
    return (np.concatenate(found) >> np.uint64(44)).astype(np.int64) % FEATURES, np.concatenate(texts_of)


def fit(rows: list[np.ndarray], labels: np.ndarray, passes: int = 2, rate: float = 1.0, smooth: float = 1.0, l1: float = 4.0, l2: float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Features with a weight, their weights and the constant term, learnt from the rows in order.

    ``rows`` holds the different features of each text.
    """
    pull, seen = np.zeros(FEATURES), np.zeros(FEATURES)
    share = (labels.sum() + 1) / (len(labels) + 2)
    constant, constant_seen = float(np.log(share / (1 - share))), 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((smooth + np.sqrt(seen[at])) / rate + l2))

    for _ in range(passes):
        for at, label in zip(rows, labels, strict=True):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(constant + w.sum(), -30, 30))) - label
            step = (np.sqrt(seen[at] + gradient**2) - np.sqrt(seen[at])) / rate
            pull[at] += gradient - step * w
            seen[at] += gradient**2
            constant_seen += gradient**2
            constant -= rate * gradient / (smooth + np.sqrt(constant_seen))
    whole = weights(slice(None))
    kept = np.flatnonzero(whole)
    return kept, whole[kept], constant


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model to at most ``max_rows`` labelled documents (``doc_id``, ``toxic``)."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(max_rows)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(a, b - a) for whole in batches for a, b in text_ranges(whole["text"])):
            found, number = features(batch["text"])
            pairs = np.unique(number * FEATURES + found)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * FEATURES)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs % FEATURES, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["place"], batch["doc_id"], batch["toxic"], lists], ["place", "doc_id", "toxic", "x"])

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, toxic = [], []
        for batch in batches:
            offsets, values = batch["x"].offsets.to_numpy(), batch["x"].values.to_numpy()
            rows += [values[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
            toxic += batch["toxic"].to_pylist()
        kept, weights, constant = fit(rows, np.array(toxic, float))
        yield pa.RecordBatch.from_arrays([pa.array([*kept, -1], pa.int64()), pa.array([*weights, constant], pa.float64())], ["feature", "weight"])

    found = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample.select("place", F.col("doc_id").cast("long"), F.col("toxic").cast("int"))), "doc_id")
    rows = found.select("place", "doc_id", "toxic", "text").mapInArrow(hashed, "place long, doc_id long, toxic int, x array<int>")
    # The order of the rows decides the result, so it must not depend on how they arrive.
    ordered = rows.repartition(1).sortWithinPartitions("place", "doc_id", "x")
    table = ordered.mapInArrow(learnt, "feature long, weight double").toArrow()
    feature, weight = table["feature"].to_numpy(), table["weight"].to_numpy()
    real = feature >= 0
    return feature[real], weight[real], float(weight[~real].sum())


def scored(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """All rows of ``docs`` with ``score``, the probability that the text is toxic."""
    kept, weights, constant = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight_of = np.zeros(FEATURES)
        weight_of[kept] = weights
        for batch in batches:
            texts, total = pa.array(batch, pa.string()), np.full(len(batch), constant)
            for a, b in text_ranges(texts):
                found, number = features(texts.slice(a, b - a))
                weighted = weight_of[found] != 0
                pairs = np.unique(number[weighted] * FEATURES + found[weighted])
                total[a:b] += np.bincount(pairs // FEATURES, weight_of[pairs % FEATURES], b - a)
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn("score", score(docs["text"]))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a hash of the id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, source_dir, "labels").where(~held_out(F.col("doc_id"))))
    return scored(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted")
    )
