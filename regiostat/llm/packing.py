"""Pack documents into batches of similar length.

The lengths of all documents form a histogram. Dynamic programming over it
chooses the bucket boundaries with the least padding that any choice of as many
boundaries has. Only lengths above ``EXACT`` that differ by less than 1 percent may
share a bin, which no boundary divides. Inside a bucket every document is padded to the bucket's length
and batches are filled up to a budget of padded tokens.

NULL and empty texts have length 0 and go to the shortest bucket. A document
longer than the budget gets a batch of its own; nothing is cut or dropped. Rows
repeated with the same id are packed as often as they occur. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.llm.words import word_count
from regiostat.sources.tables import read_table

BUCKETS = 12
BATCH_TOKENS = 65_536
DOCS_PER_SHARD = 20_000
# Lengths up to this have bins of their own, longer ones share bins narrower than 1 in EXACT / 2.
EXACT = 256


def rounded_length(length: Column) -> Column:
    """Length rounded up so that any corpus has a few thousand different ones at most."""
    step = F.pow(2, F.floor(F.log2(F.greatest(length, F.lit(1)))) - int(np.log2(EXACT)) + 1)
    return F.when(length <= EXACT, length).otherwise((F.ceil(length / step) * step).cast("long"))


def best_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``cost[j]`` is the least padded size of the ``j`` shortest lengths; a further
    bucket from length ``i`` to ``j`` adds their count times the length at ``j``.
    """
    order = np.argsort(lengths)
    edge = np.asarray(lengths, dtype=float)[order]
    before = np.concatenate([[0], np.cumsum(np.asarray(counts, dtype=float)[order])])
    n = len(edge)
    cost, cuts = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        step, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        for j in range(1, n + 1):
            padded = cost[:j] + (before[j] - before[:j]) * edge[j - 1]
            cut[j] = int(np.argmin(padded))
            step[j] = padded[cut[j]]
        cost = step
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        bounds.append(int(edge[j - 1]))
        j = cut[j]
    return bounds[::-1]


def packed(docs: DataFrame, length: Column, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, seed: int = 17) -> DataFrame:
    """All documents with their batch.

    Adds (or replaces) ``n_tokens``, ``bucket_length`` (what the batch is padded to), ``shard``
    and ``batch`` (together with the bucket they name a batch) and ``slot``, the
    place inside it. Shards spread a bucket that holds much of the corpus.
    """
    measured = docs.select("doc_id", length.alias("n_tokens"), F.struct("*").alias("row"))
    bins = measured.groupBy(rounded_length(F.col("n_tokens")))
    histogram = bins.agg(F.max("n_tokens").alias("length"), F.count(F.lit(1)).alias("count")).collect()
    total = sum(r["count"] for r in histogram)
    bounds = best_boundaries([r["length"] for r in histogram], [r["count"] for r in histogram], buckets) or [0]
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= b, F.lit(b).cast("long")) for b in bounds])
    order = F.xxhash64(F.lit(seed), "doc_id", "n_tokens")
    sharded = measured.withColumns({"bucket_length": bucket, "_order": order}).withColumn(
        "shard", F.pmod("_order", F.lit(1 + total // DOCS_PER_SHARD))
    )
    place = F.row_number().over(Window.partitionBy("bucket_length", "shard").orderBy("_order", "doc_id")) - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(F.lit(1), F.col("bucket_length"))))
    added = ["n_tokens", "bucket_length", "shard", "batch", "slot"]
    return (
        sharded.withColumn("_place", place)
        .withColumns({"batch": F.floor(F.col("_place") / room), "slot": F.col("_place") % room})
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch of every document, its words taken as tokens."""
    lengths = read_table(spark, source_dir, "documents").select("doc_id", word_count(F.col("text")).alias("n_tokens"))
    return packed(lengths, F.col("n_tokens"))
