"""Cases by day of disease onset, corrected for reports still to come.

A case is reported days after the disease began, so the newest onset days are
always short. How late reports arrive is learnt from the cases known at a cutoff,
looking back from the longest delay: a delay's share among the cases that had the
time to be reported with it. This needs no day to be complete. Each day's missing
part is then filled in at the level of the week that ends with it.

Two blocks of days are estimated alike: the days before the latest snapshot, and
earlier ones from only those reports that were in by then, to tell how good the
estimates are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.functions import strict_date
from regiostat.plans.cases import PUBLISHED_FLAGS, case_reports, report_date, resolve_snapshot, snapshot_rows

BLOCK_DAYS = 14
HELD_OUT_DAYS = 28
# Onset days before the cutoff that delays are learnt from.
LEARN_DAYS = 56


def onset_rows(rows: DataFrame) -> DataFrame:
    """Cases of one snapshot by state, day of onset and day of report; cases without a known onset are left out."""
    known = rows.where((F.col("isterkrankungsbeginn") == 1) & F.col("neuerfall").isin(PUBLISHED_FLAGS) & F.col("refdatumiso").isNotNull())
    return (
        known.select("idbundesland", strict_date("refdatumiso", "onset date").alias("onset_date"), report_date().alias("report_date"), "anzahlfall")
        .groupBy("idbundesland", "onset_date", "report_date")
        .agg(F.sum("anzahlfall").alias("cases"))
    )


def _blocks(latest: dt.date) -> Column:
    """One row for each block: its name and the day its reports end before."""
    cutoffs = {False: latest, True: latest - dt.timedelta(HELD_OUT_DAYS)}
    return F.inline(F.array(*[F.struct(F.lit(k).alias("held_out"), F.lit(v).alias("cutoff")) for k, v in cutoffs.items()]))


def reported_by(onsets: DataFrame, latest: dt.date) -> DataFrame:
    """The cases once for each block, with ``known``: whether they were in by its cutoff.

    ``latest`` is the date of the snapshot; all its cases count as known.
    """
    rows = onsets.select("*", _blocks(latest)).where("onset_date < cutoff")
    age = F.datediff("cutoff", "onset_date") - 1
    delay = F.coalesce(F.datediff("report_date", "onset_date"), F.lit(0))
    in_time = F.coalesce(F.col("report_date") < F.col("cutoff"), F.lit(False))
    return rows.withColumns({"known": ~F.col("held_out") | in_time, "age": age, "delay": F.least(F.greatest(delay, F.lit(0)), age)})


def completeness(cases: DataFrame, learn_days: int = LEARN_DAYS) -> DataFrame:
    """``complete``: the share of a day's cases that is in when the day is ``age`` days old, for each block.

    The tables here have one row for each day of age, whatever the number of cases.
    """
    recent = cases.where(F.col("known") & (F.col("age") < learn_days))
    by_delay = recent.groupBy("held_out", F.col("delay").alias("age")).agg(F.sum("cases").alias("delayed"))
    by_age = recent.groupBy("held_out", "age").agg(F.sum("cases").alias("aged"))
    days = cases.sparkSession.range(learn_days).select(
        F.explode(F.array(F.lit(False), F.lit(True))).alias("held_out"), F.col("id").cast("int").alias("age")
    )
    table = days.unionByName(by_delay, allowMissingColumns=True).unionByName(by_age, allowMissingColumns=True)
    table = table.groupBy("held_out", "age").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("delayed", "aged")])
    up = Window.partitionBy("held_out").orderBy("age")
    # Cases with at most this delay on days old enough to have shown it.
    could = F.sum("delayed").over(up) - F.coalesce(F.sum("aged").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stays = F.when((F.col("could") > 0) & (F.col("delayed") > 0), F.greatest(1 - F.col("delayed") / F.col("could"), F.lit(1e-9))).otherwise(1.0)
    later = Window.partitionBy("held_out").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    return table.withColumn("could", could).select(
        "held_out", "age", F.exp(F.coalesce(F.sum(F.ln(stays)).over(later), F.lit(0.0))).alias("complete")
    )


def nowcast(onsets: DataFrame, latest: dt.date, keys: Sequence[str] = (), days: int = BLOCK_DAYS) -> DataFrame:
    """Reported, expected and actual cases of the last ``days`` days before each cutoff, for each of ``keys``.

    Returns ``keys, onset_date, held_out, reported, expected, actual``; days without
    any case are included. ``actual`` counts all cases, also those reported later.
    """
    cases = reported_by(onsets, latest)
    span = days + 6
    groups = onsets.select(*keys).distinct() if keys else onsets.sparkSession.range(1).select()
    grid = (
        groups.select(*keys, _blocks(latest), F.lit(0).alias("cases"), F.lit(True).alias("known"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("age"))
        .withColumn("onset_date", F.date_sub("cutoff", F.col("age") + 1))
    )
    counted = [*keys, "held_out", "age", "onset_date"]
    daily = (
        cases.where(F.col("age") < span)
        .select(*counted, "known", "cases")
        .unionByName(grid.select(*counted, "known", "cases"))
        .groupBy(*counted)
        .agg(F.coalesce(F.sum(F.when(F.col("known"), F.col("cases"))), F.lit(0)).alias("reported"), F.coalesce(F.sum("cases"), F.lit(0)).alias("actual"))
        .join(F.broadcast(completeness(cases)), ["held_out", "age"])
    )
    week = Window.partitionBy(*keys, "held_out").orderBy(F.desc("age")).rowsBetween(-6, 0)
    level = F.try_divide(F.sum("reported").over(week), F.sum("complete").over(week))
    missing = (1 - F.col("complete")) * F.greatest(F.coalesce(level, F.lit(0.0)), F.lit(0.0))
    estimated = daily.withColumn("expected", F.greatest(F.col("reported") + missing, F.lit(0.0)))
    return estimated.where(F.col("age") < days).select(*keys, "onset_date", "held_out", "reported", "expected", "actual")


def _latest_onsets(spark: SparkSession, source_dir: str) -> tuple[DataFrame, dt.date]:
    reports = case_reports(spark, source_dir)
    snapshot = resolve_snapshot(reports, None)
    return onset_rows(snapshot_rows(reports, snapshot)), dt.date.fromisoformat(snapshot)


def onset_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases by state and day of onset: reported so far, and expected in the end."""
    onsets, latest = _latest_onsets(spark, source_dir)
    return nowcast(onsets, latest, ["idbundesland"]).withColumn("actual", F.when(F.col("held_out"), F.col("actual")))


def reproduction_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """New illnesses of seven days against those four days earlier, nationwide and for each day.

    Above 1 the epidemic grows. NULL where the earlier week has no cases.
    """
    onsets, latest = _latest_onsets(spark, source_dir)
    daily = nowcast(onsets, latest, days=BLOCK_DAYS + 10)
    block, day = Window.partitionBy("held_out"), F.unix_date("onset_date")

    def ratio(value: str) -> Column:
        now, before = (F.sum(value).over(block.orderBy(day).rangeBetween(a, a + 6)) for a in (-6, -10))
        return F.when(before > 0, now / before)

    measured = daily.select("onset_date", "held_out", *[ratio(c).alias(c) for c in ("reported", "expected", "actual")], F.max("onset_date").over(block).alias("last"))
    return measured.where(F.datediff("last", "onset_date") < BLOCK_DAYS).select(
        "onset_date", "held_out", "reported", "expected", F.when(F.col("held_out"), F.col("actual")).alias("actual")
    )
