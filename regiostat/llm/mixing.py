"""Mix the sources of a corpus to target weights.

The words of a source lie on a tape that is cut into blocks of equal size.
Sainte-Laguë apportionment gives each block of the mix to the source with the
highest quotient ``target / (2 * blocks so far + 1)``, and then divides a
source's blocks over its shards in the same way. A seeded choice of blocks per
shard decides which words are taken; a shard whose quota exceeds its own blocks
is repeated, up to ``max_repeats`` times.

NULL is a source of its own. NULL and empty texts have no words and are never
taken. Rows repeated with the same id count as documents of their own. Sources
that ``weights`` doesn't list weigh nothing. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.llm.storage import stored
from regiostat.llm.words import text_or_empty, word_count, word_slice
from regiostat.operators.joins import join_dimension
from regiostat.sources.tables import read_table

BLOCK_WORDS = 64
MAX_REPEATS = 3
DOCS_PER_SHARD = 1_000
# Hash buckets that shards are made of; a power of two, as are the shards of a source.
BUCKETS = 1 << 16


def apportion(parties: DataFrame, by: Sequence[str], key: Sequence[str], weight: str, seats: str) -> DataFrame:
    """Add ``quota``: each party's whole share of its group's ``seats`` by highest quotients.

    With ``n`` parties, a party's share of ``seats - n/2`` and of ``seats + n/2``
    bound its quota, so about three quotients for each party have to be ranked,
    however many seats there are. Ties go to the smaller ``key``.
    """
    group = Window.partitionBy(*by)
    share = F.coalesce(F.try_divide(F.col(weight), F.sum(weight).over(group)), F.lit(0.0))
    half = F.count(F.lit(1)).over(group) / 2
    bounded = parties.withColumns(
        {
            "_low": F.greatest(F.lit(0), F.floor(share * (F.col(seats) - half) - 0.5)),
            "_high": F.ceil(share * (F.col(seats) + half) + 0.5),
        }
    ).withColumn("_open", F.col(seats) - F.sum("_low").over(group))
    steps = F.when(F.col("_high") > F.col("_low"), F.sequence(F.col("_low"), F.col("_high") - 1))
    ranked = bounded.withColumn("_step", F.explode_outer(steps)).withColumn(
        "_rank",
        F.row_number().over(group.orderBy((F.col(weight) / (2 * F.col("_step") + 1)).desc_nulls_last(), *key)),
    )
    won = (F.col("_rank") <= F.col("_open")) & (F.col(weight) > 0) & F.col("_step").isNotNull()
    return ranked.groupBy(*parties.columns).agg((F.max("_low") + F.count_if(won)).alias("quota"))


def capped_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: the corpus size shared by weight, no source above its cap.

    A source is full when its cap per weight lies below the level that the other
    sources reach; what it can't take is shared again by weight. Needs the
    columns ``source_size`` and ``weight``; the window holds one row per source.
    """
    cap = max_repeats * F.col("source_size")
    everything = Window.partitionBy(F.lit(0))
    fuller = everything.orderBy("_fill", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("weight") > 0, cap)).over(fuller), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    levels = sources.withColumn("_fill", F.try_divide(cap, F.col("weight"))).withColumn("_level", F.try_divide(left, open_weight))
    level = F.min(F.when(F.col("_fill") >= F.col("_level"), F.struct("_fill", "source_key", "_level"))).over(everything)["_level"]
    target = F.when(F.col("weight") > 0, F.least(cap.cast("double"), F.coalesce(level * F.col("weight"), cap.cast("double"))))
    return levels.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("_fill", "_level")


def mixed(
    docs: DataFrame,
    weights: DataFrame,
    *,
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
    docs_per_shard: int = DOCS_PER_SHARD,
    seed: int = 17,
) -> DataFrame:
    """What the mix takes of each document.

    ``weights`` has ``source`` and a positive ``weight``. Returns ``doc_id``, the
    whole input row as the struct ``row``, ``size``,
    ``source_size``, ``target``, ``taken`` (words taken, repeats counted) and
    ``takes``, an array of word ranges ``(start, end)``, one for each time that
    a document or a part of it is taken.
    """
    source_key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("none"))
    sized = docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        source_key.alias("source_key"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order"),
    ).withColumn("_bucket", F.pmod(F.col("_order"), F.lit(BUCKETS)))
    buckets = stored(
        sized.groupBy("source_key", "_bucket").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")), "mix-buckets"
    )
    weight_of = weights.select(source_key.alias("source_key"), F.col("weight").cast("double").alias("weight"))
    totals = buckets.groupBy("source_key").agg(F.sum("words").alias("source_size"), F.sum("docs").alias("docs"))
    shards = F.least(F.lit(BUCKETS), F.pow(2, F.ceil(F.log2(F.greatest(F.lit(1), F.col("docs") / docs_per_shard))))).cast("long")
    sources = capped_targets(
        totals.join(weight_of, "source_key", "left").fillna(0.0, ["weight"]).withColumn("shards", shards), max_repeats
    )
    seats = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    sources = stored(
        apportion(sources.withColumns({"seats": seats, "_all": F.lit(0)}), ["_all"], ["source_key"], "target", "seats").select(
            "source_key", "source_size", "target", "shards", F.col("quota").alias("source_quota")
        ),
        "mix-sources",
    )
    of_shard = (
        join_dimension(buckets, sources, "source_key")
        .groupBy("source_key", F.pmod("_bucket", "shards").alias("shard"), "source_quota")
        .agg(F.sum("words").alias("shard_words"))
    )
    quotas = apportion(of_shard, ["source_key"], ["shard"], "shard_words", "source_quota").select(
        "source_key", "shard", "shard_words", "quota"
    )
    spread = join_dimension(sized, sources.drop("source_quota"), "source_key").withColumn("shard", F.pmod("_bucket", "shards"))
    in_shard = Window.partitionBy("source_key", "shard").orderBy("_order", "doc_id", "size")
    placed = spread.withColumn("_end", F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, 0)))
    rows = placed.join(quotas, ["source_key", "shard"], "left")

    words, start, end = F.col("shard_words"), F.col("_end") - F.col("size"), F.col("_end")
    take = F.least(F.col("quota") * block_words, max_repeats * words)
    laps = F.coalesce(F.floor(F.try_divide(take, words)), F.lit(0))
    rest = take - laps * words
    blocks = F.greatest(F.lit(1), F.ceil(words / block_words))
    first = F.pmod(F.xxhash64(F.lit(seed), "source_key", "shard"), blocks) * block_words

    def part(shift):
        """Words of the document within the chosen blocks, the tape moved by ``shift``."""
        low = F.greatest(start, F.col("_first") + shift)
        high = F.least(end, F.col("_first") + F.col("_rest") + shift)
        return F.struct((low - start).alias("start"), (high - start).alias("end"))

    whole = F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))
    takes = F.filter(
        F.concat(F.array_repeat(whole, F.col("_laps").cast("int")), F.array(part(F.lit(0)), part(-words))),
        lambda p: p["end"] > p["start"],
    )
    return (
        rows.withColumns({"_laps": laps, "_rest": rest, "_first": first})
        .withColumn("takes", takes)
        .withColumn("taken", F.aggregate("takes", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"]))
        .select("doc_id", "row", "size", "source_size", "target", "taken", "takes")
    )


def take_mix(docs: DataFrame, weights: DataFrame, *, whole_texts: bool = False, **options) -> DataFrame:
    """The mix itself: a row for each time that a document is taken, in the columns of ``docs``.

    A document that is cut at the edge of the chosen blocks keeps only the words taken.
    With ``whole_texts`` the edge moves to the nearest end of the document instead.
    """
    rows = mixed(docs, weights, **options)
    if whole_texts:
        nearest = F.filter("takes", lambda p: (2 * p["start"] <= F.col("size")) & (2 * p["end"] >= F.col("size")))
        return rows.select("row", F.explode(nearest)).select("row.*").select(*docs.columns)
    rows = rows.withColumn("_part", F.explode("takes"))
    start, end = F.col("_part.start"), F.col("_part.end")
    text = F.when(end - start == F.col("size"), F.col("row.text")).otherwise(word_slice(text_or_empty(F.col("row.text")), start, end))
    out = rows.select("row", text.alias("_taken")).select("row.*", "_taken").withColumn("text", F.col("_taken"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def cycled_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for the sources in code point order, NULL last."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select("source", (1 + (F.row_number().over(order) - 1) % cycle).alias("weight"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix of all sources, weighing 1, 2 and 3 in turn, takes of every document."""
    docs = read_table(spark, source_dir, "documents")
    return mixed(docs, cycled_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")
