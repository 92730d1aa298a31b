"""Find credentials in texts and link their parts.

Assigned secrets, access identifiers and long hexadecimal strings are reported
wherever they stand. Weaker candidates are common in harmless text: login names,
40-character keys and endpoints. They are reported only with the parts that
complete them in the same *scope*, a stretch of text around the candidate: a
login next to a secret, a key next to an access identifier, an endpoint next to
both. The scope is the gap between two parts, however long they are. Windows
carry the greatest end before a part and the next start after it, so no pairs are
produced however many parts a text has.

NULL texts count as empty and have no spans. Repeated rows are scanned as often
as they occur, and an empty table gives an empty result. Positions count code
points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.llm.words import text_or_empty
from regiostat.sources.tables import read_table

# Parts of a credential at most this many characters apart belong together.
SCOPE_CHARS = 300

# Kind, pattern, group that is measured and its least length. The order of the
# kinds breaks ties between spans that start together.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = [
    ("assign", ASSIGN, 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
WEAK = [
    ("login", r"""\b(?i:user|username|login|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", 0, 3),
    ("key", r"(?<![A-Za-z0-9+/=])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", r"\bhttps?://[A-Za-z0-9.-]+(?::[0-9]+)?", 0, 8),
]
KINDS = [kind for kind, *_ in BASE + WEAK]


def _parts(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern: the length of the text before each since the last, and its own."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), measured.alias("part")),
        lambda z, i: F.struct(
            F.lit(number).alias("kind"),
            i.alias("place"),
            F.length(z["gap"]).alias("gap"),
            F.length(z["hit"]).alias("size"),
            (F.length(z["part"]) >= least).alias("valid"),
        ),
    )
    return F.when(text.rlike(pattern), rows)


def credential_spans(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """One row for each document with its spans, ordered by start and kind.

    Returns ``doc_id`` and ``found``, an array of ``(start, kind, end)``, ``kind``
    being the place in ``KINDS``.
    """
    text = text_or_empty(F.col("text"))
    none = F.array().cast("array<struct<kind:int,place:int,gap:int,size:int,valid:boolean>>")
    parts = F.concat(*[F.coalesce(_parts(text, i, *rule[1:]), none) for i, rule in enumerate(BASE + WEAK)])
    rows = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), parts.alias("parts"))
        .select("doc_id", "row", F.explode_outer("parts").alias("part"))
        .select("doc_id", "row", "part.*")
        .repartition("row")
    )
    of_kind = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.col("size").cast("long")).over(of_kind)).withColumn(
        "start", F.col("end") - F.col("size")
    )
    valid = placed.where("valid or kind is null or size is null").withColumn("valid", F.coalesce("valid", F.lit(False)))

    # Two running windows: one that looked ahead would read the rest of the text for every part.
    before, after = (Window.partitionBy("row").orderBy(o).rangeBetween(Window.unboundedPreceding, 0) for o in (F.asc("start"), F.desc("start")))

    def near(*kinds: str) -> Column:
        wanted = F.col("valid") & F.col("kind").isin([KINDS.index(k) for k in kinds])
        last_end, next_start = F.max(F.when(wanted, F.col("end"))).over(before), F.min(F.when(wanted, F.col("start"))).over(after)
        return (F.col("start") - last_end <= scope_chars) | (next_start - F.col("end") <= scope_chars)

    kind = F.col("kind")
    linked = valid.withColumns({"_access": near("access"), "_secret": near("assign", "hex")})
    access, secret = F.col("_access"), F.col("_secret")
    reported = (
        F.when(kind < len(BASE), True)
        .when(kind == KINDS.index("login"), secret)
        .when(kind == KINDS.index("key"), access)
        .when(kind == KINDS.index("endpoint"), access & secret)
    )
    span = F.when(F.col("valid") & reported, F.struct("start", "kind", "end"))
    return linked.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("found")).drop("row")


def scanned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    found = credential_spans(read_table(spark, source_dir, "documents"))

    def count_of(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    counts = [count_of(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(BASE)]
    base = F.filter("found", lambda s: s["kind"] < len(BASE))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
