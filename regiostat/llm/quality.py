"""Score the quality of texts with an additive model of lookup tables.

Each text becomes a few measures of its words, characters and lines. Cyclic
boosting visits one measure after another, fits a shallow tree to what the other
tables leave unexplained, and adds it to that measure's lookup table. Pairs of
measures that still explain something get two-dimensional tables in the same
way. A score is the sum of one table entry for each measure and pair.

Training needs a bounded number of labelled rows (``max_rows``, the ones whose
ids have the smallest hashes); scoring reads every text as a whole. NULL and
empty texts get the score of a text without words. Labels that are NULL are left
out; of several labels for one id the highest counts. Without labels every
score is 0.5. Repeated rows are scored as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.sources.tables import read_table

MAX_TRAINING_ROWS = 20_000
MEASURES = [
    "words",
    "word_length",
    "distinct_words",
    "repeats",
    "short_words",
    "longest_word",
    "upper",
    "digits",
    "points",
    "symbols",
    "beyond_ascii",
    "lines",
    "distinct_lines",
]


def class_of_byte(b: int) -> int:
    """0 for controls and space, then upper, lower, digit, sentence points, symbols, and 6 beyond ASCII."""
    if b > 127:
        return 6
    tests = [str.isupper, str.islower, str.isdigit, ".,;:?'".__contains__, str.isprintable]
    return next((i for i, test in enumerate(tests, 1) if b != 32 and test(chr(b))), 0)


CLASS_OF_BYTE = np.array([class_of_byte(b) for b in range(256)], dtype=np.uint8)


def measures(text: str | None) -> tuple[float, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    raw = (text or "").encode()
    words, lines = raw.split(), raw.split(b"\n")
    n = max(1, len(words))
    kinds = np.bincount(CLASS_OF_BYTE[np.frombuffer(raw, dtype=np.uint8)], minlength=7)
    sizes = list(map(len, words)) or [0]
    solid = max(1, int(kinds[1:].sum()))
    return (
        np.log2(1 + len(words)),
        sum(sizes) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        sizes.count(1) / n,
        np.log2(1 + max(sizes)),
        kinds[1] / solid,
        kinds[3] / solid,
        kinds[4] / solid,
        kinds[5] / solid,
        kinds[6] / solid,
        len(lines) / n,
        len(set(lines)) / len(lines),
    )


def measured(texts: pd.Series) -> np.ndarray:
    return np.array([measures(t) for t in texts], dtype=float).reshape(len(texts), len(MEASURES))


@dataclass
class AdditiveModel:
    """Lookup tables of the measures and of pairs of them."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    coarse: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        bins = binned(x, self.edges)
        total = np.full(len(x), self.start)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[:, a] // self.coarse, bins[:, b] // self.coarse]
        return 1 / (1 + np.exp(-total))


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)], axis=1)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 1.0) -> np.ndarray:
    """Step function over the bins of one table with at most ``2 ** depth`` steps."""
    total_g, total_w = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + ridge) + (total_g - g) ** 2 / (total_w - w + ridge)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total_g**2 / (total_w + ridge) + 1e-9:
            return np.concatenate([shallow_tree(gradient[s], weight[s], depth - 1, ridge) for s in (slice(cut), slice(cut, None))])
    return np.full(len(gradient), total_g / (total_w + ridge))


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One cut along the first measure, and one along the second on either side."""
    rows = shallow_tree(gradient.sum(1), weight.sum(1), 1)
    cut = int(np.argmax(rows != rows[0])) or len(rows)
    halves = [(gradient[s], weight[s]) for s in (slice(cut), slice(cut, None)) if len(gradient[s])]
    return np.concatenate([np.tile(shallow_tree(g.sum(0), w.sum(0), 1), (len(g), 1)) for g, w in halves])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.15, bins: int = 64, coarse: int = 8, pairs: int = 8) -> AdditiveModel:
    """Boost one table after another; pairs follow when the single measures are done."""
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins)[1:-1])) if len(x) else np.array([]) for j in range(x.shape[1])]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(bins) for _ in edges], [], [], coarse)
    if not 0 < y.sum() < len(y):
        return model
    cells = binned(x, edges)
    total = np.full(len(y), model.start)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            step = rate * shallow_tree(*sums(cells[:, j], bins), depth=2)
            table += step
            total += step[cells[:, j]]
    side = -(-bins // coarse)
    cell_of = {(a, b): cells[:, a] // coarse * side + cells[:, b] // coarse for a, b in combinations(range(len(edges)), 2)}

    def gain(pair: tuple[int, int]) -> float:
        g, w = sums(cell_of[pair], side * side)
        return float((g**2 / (w + 1)).sum())

    model.pairs = sorted(cell_of, key=gain, reverse=True)[:pairs]
    model.pair_tables = [np.zeros((side, side)) for _ in model.pairs]
    for _ in range(rounds // 2):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            step = rate * pair_tree(*(s.reshape(side, side) for s in sums(cell_of[pair], side * side)))
            table += step
            total += step.ravel()[cell_of[pair]]
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to at most ``max_rows`` labelled documents (``doc_id``, ``quality``)."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "x": list(measured(batch["text"]))})

    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    table = found.mapInPandas(rows, "quality double, x array<double>").toArrow()
    x = np.array(table["x"].to_pylist(), dtype=float).reshape(-1, len(MEASURES))
    order = np.lexsort([*x.T])  # the order of arrival must not matter
    return fit(x[order], table["quality"].to_numpy()[order])


def scored(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """All rows of ``docs`` with ``score``, the probability of good quality."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(measured(texts)))

    return docs.withColumn("score", score(docs["text"]))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a hash of the id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """The model learnt from the labels that aren't held out."""
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model doesn't reject, as they were."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return scored(rows, quality_model(docs, labels)).where("score >= 0.5").select("row.*")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, source_dir, "labels"))
    return scored(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
