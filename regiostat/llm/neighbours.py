"""Approximate nearest neighbours by largest inner product, with a forest of hash prefixes.

Each tree turns a vector into a long string of bits, one for each side of a
random plane, and keeps the strings of all vectors in order. A query descends in
every tree to the vectors with the longest common prefix. Then all trees ascend
together, one bit at a time, until the prefixes of the query hold enough
vectors; those are compared exactly.

How many are enough is learnt from the data: for a bounded sample of queries
the true neighbours are found by comparing them with all vectors, and the
smallest number that finds ``recall`` of them is taken. In data without any
structure that can be a large part of all vectors.

Equal vectors are one candidate with its smallest ids, so many copies of one
vector cost no more than one. Vectors that are NULL, zero, without an id, of
another length than most, or that hold NULL or non-finite components take no
part. Repeated rows count once. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.llm.storage import stored
from regiostat.sources.tables import read_table

TREES = 12
BITS = 14
SAMPLE = 256
RECALL = 0.96
# Vectors of one prefix that a task compares at once; larger groups are divided.
BLOCK_ROWS = 8_192
# Vectors kept beyond those asked for, in case of ties at the last place.
SPARE = 4


def usable(vectors: DataFrame) -> DataFrame:
    """The vectors that take part, each id and vector once."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0))
    rows = rows.select(F.col("vec_id").cast("long"), value.cast("array<double>").alias("embedding"))
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (usual["size"] if usual else 0)).distinct()


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))


def hash_strings(x: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The bits of each vector in each tree as numbers; the first bit is the highest."""
    sides = (x @ planes > 0).reshape(len(x), TREES, BITS)
    return sides @ (1 << np.arange(BITS)[::-1])


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading bits that hash strings share."""
    return BITS - np.ceil(np.log2((a ^ b) + 1)).astype(int)


def best(scores: np.ndarray, names: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties to the smaller name."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((names[near], -scores[near]))[:count]]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``queries``, but for the row itself.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``.
    """
    vectors = usable(vectors)
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    items = stored(
        vectors.withColumn("place", place)
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("item"), F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "vectors",
    )
    asked = stored(
        usable(queries).select("vec_id", "embedding", F.min("vec_id").over(Window.partitionBy("embedding")).alias("query")), "queries"
    )
    distinct = asked.where("vec_id = query").select("query", "embedding")
    shortest = items.select(F.size("embedding").alias("size")).first()
    planes = np.random.default_rng(11).standard_normal((shortest["size"] if shortest else 1, TREES * BITS))

    running = sorted_strings(items, planes)
    wanted = enough(items, distinct, planes, running, k, recall)
    found = candidates(items, distinct, planes, running, wanted, k + 1 + SPARE)

    # Exact scores, added in the order of the components.
    product = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    scores = (
        found.join(items.select("item", "ids", F.col("embedding").alias("b")), "item")
        .join(distinct.select("query", F.col("embedding").alias("a")), "query")
        .select("query", F.explode("ids").alias("vec_id"), product.alias("score"))
    )
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "score")))
    answers = scores.groupBy("query").agg(F.slice(order, 1, k + 1).alias("answers"))
    others = F.slice(F.filter("answers", lambda a: a["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.select(F.col("vec_id").alias("query_id"), "query")
        .join(answers, "query")
        .select("query_id", F.posexplode(others).alias("place", "answer"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "answer.vec_id", "answer.score")
    )


def sorted_strings(items: DataFrame, planes: np.ndarray) -> np.ndarray:
    """For each tree, how many vectors have a smaller hash string than each possible one.

    The strings of a prefix follow each other, so two entries give its size. The
    table has ``TREES * 2 ** BITS`` numbers, whatever the size of the corpus.
    """

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = hash_strings(matrix(batch["embedding"]), planes) + (np.arange(TREES) << BITS)
            code, count = np.unique(codes, return_counts=True)
            yield pd.DataFrame({"code": code, "n": count})

    counts = items.select("embedding").mapInPandas(strings, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    sizes = np.zeros(TREES << BITS, np.int64)
    sizes[counts["code"].to_numpy()] = counts["n"].to_numpy()
    return np.pad(np.cumsum(sizes.reshape(TREES, -1), axis=1), ((0, 0), (1, 0)))


def prefix_sizes(codes: np.ndarray, running: np.ndarray) -> np.ndarray:
    """For each query, how many vectors all trees hold below its prefixes of 0 to ``BITS`` bits."""
    tree = np.arange(TREES)
    sizes = []
    for level in range(BITS + 1):
        low = codes >> (BITS - level) << (BITS - level)
        sizes.append((running[tree, low + (1 << BITS - level)] - running[tree, low]).sum(1))
    return np.stack(sizes, axis=1)


def levels(sizes: np.ndarray, wanted: float) -> np.ndarray:
    """The longest prefix, the same in all trees, below which there are enough vectors."""
    return np.maximum((sizes >= wanted).sum(1) - 1, 0)


def enough(items: DataFrame, queries: DataFrame, planes: np.ndarray, running: np.ndarray, k: int, recall: float) -> float:
    """The smallest number of vectors to compare that finds ``recall`` of the true neighbours of a sample."""
    sample = queries.orderBy(F.xxhash64("query"), "query").limit(SAMPLE).toPandas()
    if sample.empty:
        return 0
    names, x = sample["query"].to_numpy(), matrix(sample["embedding"])
    codes = hash_strings(x, planes)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            y, item = matrix(batch["embedding"]), batch["item"].to_numpy()
            own, scores = hash_strings(y, planes), x @ y.T
            for i in range(len(x)):
                top = best(scores[i], item, k + 1)
                shared = common_prefix(own[top], codes[i]).max(1)
                yield pd.DataFrame({"i": i, "score": scores[i][top], "item": item[top], "shared": shared})

    rank = F.row_number().over(Window.partitionBy("i").orderBy(F.desc("score"), "item"))
    true = items.select("item", "embedding").mapInPandas(compare, "i int, score double, item long, shared int")
    true = true.withColumn("rank", rank).where(F.col("rank") <= k + 1).select("i", "item", "shared").toPandas()
    true = true[true["item"].to_numpy() != names[true["i"]]]
    sizes = prefix_sizes(codes, running)
    for wanted in np.unique(sizes):
        if (true["shared"].to_numpy() >= levels(sizes, wanted)[true["i"]]).mean() >= recall:
            return float(wanted)
    return float(sizes.max())


def candidates(items: DataFrame, queries: DataFrame, planes: np.ndarray, running: np.ndarray, wanted: float, count: int) -> DataFrame:
    """The best ``count`` vectors for each query among those that share its prefixes."""

    def prefixes(codes: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Names of the prefixes of some length, and into how many parts their vectors and queries are divided."""
        shift = BITS - level
        low = codes >> shift << shift
        size = running[np.arange(TREES), low + (1 << shift)] - running[np.arange(TREES), low]
        return (level * TREES + np.arange(TREES) << BITS) + (codes >> shift), 1 + size // BLOCK_ROWS, 1 + size // (16 * BLOCK_ROWS)

    def spread(names: np.ndarray, x: np.ndarray, group: np.ndarray, part: np.ndarray, row: np.ndarray) -> pd.DataFrame:
        data = [v.tobytes() for v in x]
        return pd.DataFrame({"block": group, "part": part, "name": names[row], "vector": [data[r] for r in row]})

    def place_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, names = matrix(batch["embedding"]), batch["query"].to_numpy()
            codes = hash_strings(x, planes)
            level = levels(prefix_sizes(codes, running), wanted)
            group, parts, shares = prefixes(codes, level[:, None])
            only = (level[:, None] > 0) | (np.arange(TREES) == 0)  # without a prefix all trees hold the same
            row, tree = np.nonzero(only)
            times = parts[row, tree]
            part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, tree = np.repeat(row, times), np.repeat(tree, times)
            share = names[row] % shares[row, tree]
            yield spread(names, x, group[row, tree], part << 20 | share, row).assign(level=level[row])

    def place_items(used: list[int]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x, names = matrix(batch["embedding"]), batch["item"].to_numpy()
                codes = hash_strings(x, planes)
                for level in used:
                    group, parts, shares = prefixes(codes, np.full((1, 1), level))
                    row, tree = np.nonzero(np.broadcast_to((level > 0) | (np.arange(TREES) == 0), codes.shape))
                    times = shares[row, tree]
                    share = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    row, tree = np.repeat(row, times), np.repeat(tree, times)
                    yield spread(names, x, group[row, tree], names[row] % parts[row, tree] << 20 | share, row)

        return run

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query": [], "item": [], "score": []})
        x, y = (np.frombuffer(b"".join(t["vector"]), np.float64).reshape(len(t), -1) for t in (left, right))
        item, out = right["name"].to_numpy(), []
        for at in range(0, len(x), 256):
            for query, scores in zip(left["name"].iloc[at : at + 256], x[at : at + 256] @ y.T, strict=True):
                top = best(scores, item, count)
                out.append(pd.DataFrame({"query": query, "item": item[top], "score": scores[top]}))
        return pd.concat(out)

    schema = "block long, part long, name long, vector binary"
    asked = stored(queries.mapInPandas(place_queries, schema + ", level int"), "asked")
    used = [r["level"] for r in asked.select("level").distinct().collect()]  # at most BITS + 1
    held = items.select("item", "embedding").mapInPandas(place_items(used), schema)
    pairs = asked.drop("level").groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInPandas(compare, "query long, item long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "item"))
    once = pairs.groupBy("query", "item").agg(F.max("score").alias("score"))
    return once.withColumn("rank", rank).where(F.col("rank") <= count).select("query", "item")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
