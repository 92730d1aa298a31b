"""Find texts that share most of their word n-grams, and group them.

Two texts are linked when the Jaccard similarity of their sets of n-grams
reaches a threshold. The join is a sparse product of the document by n-gram
incidence matrix with its transpose, computed in blocks:

1. Texts with equal sets become one row of the matrix.
2. Rows that may be linked go to one block. Minimum hashes in bands find them; the
   number of bands follows from the threshold, so that a pair just at it is
   missed with a probability below ``MISS``, and more similar ones far less often.
3. In a block the product accumulates exact overlaps, one row at a time, against
   the rows that aren't reached yet. Pairs whose sizes or overlaps rule the
   threshold out are discarded. Only what connects a group leaves the block, so a
   group of many near copies never becomes all its pairs.
4. A group that is larger than a block is divided. All its blocks hold a few
   common rows, which joins most of them; what then remains apart is compared
   block by block.

NULL and empty texts have no n-grams and are linked with nothing; a text with
fewer words than an n-gram has one n-gram, all of it. Rows repeated with the same
id are members of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.llm.components import connected
from regiostat.llm.storage import stored
from regiostat.sources.tables import read_table

MISS = 1e-9
BAND_ROWS = 6
# Entries of the incidence matrix that one block holds, about.
BLOCK_ENTRIES = 2_000_000
SHARED_ROWS = 32
# Characters that are cut into words at once, and n-grams that are hashed at once.
CHUNK_CHARS = 1_000_000
CHUNK_GRAMS = 4_096

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its different n-grams, A to Z in lower case."""
    chunk: list[list[bytes]] = []
    size = 0
    for at, text in enumerate(texts, 1):
        chunk.append((text or "").encode().lower().split())
        size += len(text or "")
        if size >= CHUNK_CHARS or at == len(texts):
            yield from _sets_of_words(chunk, width)
            chunk, size = [], 0


def _sets_of_words(chunk: list[list[bytes]], width: int) -> Iterator[np.ndarray]:
    words = np.empty(sum(map(len, chunk)), dtype=object)
    words[:] = [w for text in chunk for w in text]
    hashes = mixed_bits(pd.util.hash_array(words)) if len(words) else np.zeros(0, np.uint64)
    grams = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        grams = mixed_bits(grams * ODD + hashes[i : i + len(grams)])
    at = 0
    for text in chunk:
        n = len(text)
        if n >= width:
            yield np.unique(grams[at : at + n - width + 1])
        else:
            whole = np.full(min(n, 1), n, np.uint64)
            for h in hashes[at : at + n]:
                whole = mixed_bits(whole * ODD + h)
            yield whole
        at += n


def band_count(percent: int) -> int:
    """Bands of ``BAND_ROWS`` minimum hashes that find a pair at the threshold but for ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def band_keys(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of minimum hashes; equal sets have equal keys."""
    low = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), CHUNK_GRAMS):
        np.minimum(low, (factors[:, None] * short[at : at + CHUNK_GRAMS]).min(1), out=low)
    rows = low.reshape(-1, BAND_ROWS).astype(np.uint64)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = mixed_bits(keys * ODD + rows[:, i])
    return keys.view(np.int64)


def set_id(grams: np.ndarray) -> int:
    """A number for a set of n-grams."""
    whole = np.array([len(grams)], np.uint64) * ODD + mixed_bits(grams ^ ODD).sum(dtype=np.uint64)
    return int(mixed_bits(whole).view(np.int64)[0])


def reached(start: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """Group the rows of one block: for each row the first row it is connected with.

    ``grams`` holds the n-grams of all rows, ``start`` where each row begins (and
    the end). The product of a row with the transposed matrix gives its overlap
    with every row not reached yet; ``100 * overlap >= percent * union`` links them.
    """
    n = len(start) - 1
    size = np.diff(start)
    columns, code, count = np.unique(grams, return_inverse=True, return_counts=True)
    # The transposed matrix: the rows that hold each n-gram, one n-gram after another.
    holders = np.repeat(np.arange(n), size)[np.argsort(code, kind="stable")]
    ends = np.cumsum(count)
    first = ends - count
    group = np.full(n, -1)
    open_rows = stale = n
    for seed in range(n):
        if group[seed] >= 0:
            continue
        group[seed], frontier = seed, [seed]
        open_rows -= 1
        while frontier and open_rows:
            row = frontier.pop()
            if open_rows * 2 < stale:  # drop the rows reached so far from the columns
                keep = group[holders] < 0
                before = np.concatenate([[0], np.cumsum(keep)])
                first, ends, holders, stale = before[first], before[ends], holders[keep], open_rows
            mine = code[start[row] : start[row + 1]]
            low, count = first[mine], ends[mine] - first[mine]
            place = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            overlap = np.bincount(holders[place], minlength=n)
            linked = np.flatnonzero(((100 + percent) * overlap >= percent * (size[row] + size)) & (group < 0) & (overlap > 0))
            group[linked] = seed
            open_rows -= len(linked)
            frontier.extend(linked.tolist())
    return group


def _block_links(rows: DataFrame, percent: int) -> DataFrame:
    """Edges between the rows (``node``, ``grams``) of each ``block`` that connect its groups."""

    def links(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("node").sort_values("node")
        sets = [np.frombuffer(g, np.uint64) for g in block["grams"]]
        node = block["node"].to_numpy()
        group = reached(np.concatenate([[0], np.cumsum(list(map(len, sets)))]), np.concatenate(sets), percent)
        return pd.DataFrame({"a": node, "b": node[group]})[node != node[group]]

    return rows.groupBy("block").applyInPandas(links, "a long, b long")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its group: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id among all documents connected by links.
    """
    bands = band_count(percent)
    factors = np.random.default_rng(5).integers(0, 1 << 31, bands * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(gram_sets(batch["text"], width))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "node": [set_id(s) for s in sets],
                    "bands": [band_keys(s, factors) if len(s) else None for s in sets],
                }
            )

    texts = docs.select(F.col("doc_id").cast("string"), "text")
    signed = stored(
        texts.mapInPandas(signatures, "doc_id string, n_shingles long, node long, bands array<long>").withColumn(
            "doc_id", F.col("doc_id").cast("long")
        ),
        "signatures",
    )
    rows = signed.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
    keys = rows.select("node", F.explode("bands").alias("band"))
    stars = keys.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("band")).alias("b"))
    blocks = connected(stars)
    links = _links(texts, rows.select("node", "n_shingles", "doc_id"), blocks, width, percent)

    groups = connected(links)
    member = signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    # Only members of groups, and copies of one set, share an id with others.
    label = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    labelled = member.select("doc_id", "n_shingles", label.alias("label"))
    least = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "label", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _links(texts: DataFrame, rows: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges that connect all rows with links between them; ``groups`` holds the rows that may have any."""

    def incidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                sets = list(gram_sets(batch["text"].iloc[at : at + 500], width))
                yield pd.DataFrame({"node": [set_id(s) for s in sets], "grams": [s.tobytes() for s in sets]})

    grouped = rows.join(groups, "node")
    weights = grouped.groupBy("component").agg(F.sum("n_shingles").alias("entries"))
    shared_blocks = 1 + (weights.agg(F.sum("entries")).first()[0] or 0) // BLOCK_ENTRIES
    parts = F.ceil(F.col("entries") / BLOCK_ENTRIES).alias("parts")
    plan = stored(grouped.join(weights.select("component", parts), "component"), "blocks")
    ids = plan.select(F.col("doc_id").cast("string")).distinct()
    matrix = "node long, grams binary"
    placed = texts.join(ids.hint("merge"), "doc_id", "left_semi").mapInPandas(incidence, matrix).join(plan, "node")
    without_id = plan.where("doc_id is null")
    if not without_id.isEmpty():  # no join by id finds their texts
        unnamed = texts.where("doc_id is null").mapInPandas(incidence, matrix).dropDuplicates(["node"])
        placed = placed.union(unnamed.join(without_id, "node"))

    # Small groups share blocks, which can't link them wrongly; a large group has blocks of its own.
    small = F.pmod(F.xxhash64("component"), F.lit(shared_blocks))
    together = placed.where("parts = 1").select(small.alias("block"), "node", "grams")
    links = stored(_block_links(together, percent), "links")
    if plan.where("parts > 1").isEmpty():
        return links
    divided = stored(placed.where("parts > 1"), "divided").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    order = Window.partitionBy("component").orderBy(F.xxhash64("node"))
    shared = plan.where("parts > 1").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SHARED_ROWS)
    everywhere = divided.join(shared.select("node"), "node", "left_semi").withColumn("part", F.explode(_upto("parts")))
    first = divided.union(everywhere.select(divided.columns)).select(F.xxhash64("component", "part").alias("block"), "node", "grams")
    found = stored(_block_links(first, percent), "links")
    return links.union(found).union(_remaining_links(divided, found, percent))


def _upto(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _remaining_links(divided: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between the parts of large groups that the first pass left apart.

    The rows outside a group's largest piece meet all rows of the group, a part
    of the former and a part of the latter at a time.
    """
    piece = F.coalesce("piece", "node").alias("piece")
    pieces = divided.join(connected(links).withColumnRenamed("component", "piece"), "node", "left").select(*divided.columns, piece)
    sums = pieces.groupBy("component", "piece").agg(F.sum("n_shingles").alias("entries"))
    largest = sums.groupBy("component").agg(
        F.max_by("piece", F.struct("entries", "piece")).alias("largest"), (F.sum("entries") - F.max("entries")).alias("outside")
    )
    rests = F.ceil(F.col("outside") / BLOCK_ENTRIES).alias("rests")
    apart = pieces.join(largest.where("outside > 0").select("component", "largest", rests), "component")
    everything = apart.withColumn("rest", F.explode(_upto("rests"))).select("component", "rest", "part", "node", "grams")
    outside = (
        apart.where("piece != largest")
        .withColumns({"rest": F.pmod(F.xxhash64("node"), "rests"), "part": F.explode(_upto("parts"))})
        .select("component", "rest", "part", "node", "grams")
    )
    blocks = everything.union(outside).select(F.xxhash64("component", "rest", "part").alias("block"), "node", "grams")
    return stored(_block_links(blocks, percent), "links")


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, as it was.

    Rows repeated with one id stay or go together; rows without an id stay.
    """
    groups = near_copies(docs, width, percent)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def shingle_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return near_copies(read_table(spark, source_dir, "documents"), width=3, percent=90)
