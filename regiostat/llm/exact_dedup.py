"""Exact deduplication of texts that stays balanced when one text has very many copies.

Texts are equal when they are identical after each run of white space became one
space. Rows meet in three steps, and each step groups by the whole normalised
text beside its SHA-256, so a digest collision can never merge two texts:

1. every map task combines the copies it holds,
2. copies of one text meet in one of several *salts*, chosen by document id,
3. the winners of the salts meet, at most one row for each salt.

The ids of all copies never meet: each salt keeps its own and learns the result.

A NULL text counts as empty. NULL ids come last, so they stay only in groups
without any id. Of rows repeated with the same id and text, one stays. An empty
table gives an empty result. Further columns of the input never take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.words import SPACE, text_or_empty
from regiostat.sources.tables import read_table

# A salt holds about this many rows of a text if all rows are copies of it.
ROWS_PER_SALT = 1_000_000
LEAST_SALTS = 16


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space."""
    return F.regexp_replace(text_or_empty(text), f"{SPACE}+", " ")


def digest(norm: Column) -> Column:
    """The SHA-256 of a normalised text; never NULL, so joins needn't compute it once more to rule that out."""
    return F.coalesce(F.sha2(norm, 256), F.lit(""))


def salted_texts(docs: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """The normalised text of each document with its digest and its salt."""
    salts = LEAST_SALTS + docs.count() // rows_per_salt
    return docs.select("doc_id", normalised(F.col("text")).alias("norm")).select(
        "doc_id",
        "norm",
        digest(F.col("norm")).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    )


def equal_texts(docs: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """One row for each document with the document that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    salted = (
        salted_texts(docs, rows_per_salt)
        .groupBy("text_sha256", "salt", "norm")
        .agg(F.min("doc_id").alias("first_id"), F.collect_list(F.struct("doc_id")).alias("members"))
        .withColumn("winner", F.struct("salt", "first_id"))
    )
    texts = salted.groupBy("text_sha256", "norm").agg(
        F.min("first_id").alias("keep_id"), F.sum(F.size("members").cast("long")).alias("group_size"), F.collect_list("winner").alias("winners")
    )
    # The ids of a text stay with their salts, which get the result by digest and winner.
    results = texts.select("text_sha256", "keep_id", "group_size", F.explode("winners").alias("winner"))
    found = salted.select("text_sha256", "winner", "members").join(results, ["text_sha256", "winner"])
    # Equal ids share a salt, so one salt alone holds the id that stays; its ids are sorted, NULL last.
    ids = F.sort_array(F.transform("members", lambda m: F.struct(m["doc_id"].isNull().alias("none"), m["doc_id"].alias("id"))))
    return found.select("text_sha256", "winner", "keep_id", "group_size", F.posexplode(ids).alias("place", "member")).select(
        F.col("member.id").alias("doc_id"),
        "keep_id",
        "group_size",
        ((F.col("place") == 0) & F.col("winner.first_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns as they were."""
    # Ids as text and a flag for NULL let one shuffle serve both the join and the removal of repeated rows.
    key = [F.col("doc_id").isNull().alias("none"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")]
    winners = salted_texts(docs).groupBy("text_sha256", "salt", "norm").agg(F.min("doc_id").alias("doc_id"))
    kept = winners.groupBy("text_sha256", "norm").agg(F.min("doc_id").alias("doc_id")).select(*key, F.col("text_sha256").alias("digest"))
    rows = docs.select(*key, digest(normalised(F.col("text"))).alias("digest"), F.struct("*").alias("row"))
    found = rows.join(kept.hint("merge"), ["none", "id", "digest"], "left_semi")
    # Rows repeated with one id and text are equal to the join; one of them stays.
    return found.dropDuplicates(["none", "id", "digest"]).select("row.*")


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the smallest id that has the same text."""
    return equal_texts(read_table(spark, source_dir, "documents"))
