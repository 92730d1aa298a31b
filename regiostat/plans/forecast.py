"""Short-term forecast of each district's seven-day incidence.

The incidence of a coming day sums seven daily reports, and some of them are
already known: only the oldest ones leave the sum. So the forecast keeps the
reports that stay and adds an expected number of cases for each new one.

The expected number is the district's average of daily cases, continued with its
growth. A row's weight in both fades with its age by the factor e every
``fade_days``, so the whole history counts and recent days count most. Growth is
the slope of a straight line through ``ln(1 + incidence)`` against the date, shrunk
by the fit's r², so a noisy trend moves the forecast little and a clean one fully.
Vaccination damps it: a positive rate is scaled by the share of residents not yet
completely vaccinated (coverage capped at 1); a falling rate is left as it is.

Districts don't report every day, and the incidence sums rows, not days. A report
is assumed for the forecast day itself, and for the days before it as often as the
district has reported so far.

Every district is fitted from weighted sums over its daily rows, in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.functions.rates import per_capita
from regiostat.plans.inputs import Inputs, resolve
from regiostat.plans.reports import INCIDENCE_SCALE, coverage_from_source, incidence_from_source

REPORTS = 7  # daily rows that one incidence sums


def forecast_incidence(
    incidence: DataFrame,
    coverage: DataFrame,
    horizon_days: int = 7,
    fade_days: float = 28.0,
) -> DataFrame:
    """Per-district forecasts for horizons 1 to ``horizon_days`` from incidence and coverage rows.

    A missing number of daily cases counts as 0.
    """
    district = Window.partitionBy("district_id")
    w, t, y = F.col("_w"), F.col("_t"), F.col("_y")
    known = (
        incidence.where(F.col("incidence").isNotNull() & F.col("district_id").isNotNull())
        .withColumn("_y", F.log1p(F.greatest(F.col("incidence"), F.lit(0.0))))
        .withColumn("_t", F.date_diff("date", F.max("date").over(district)).cast("double"))
        .withColumn("_w", F.exp(t / fade_days))
        .withColumn("_cases", F.coalesce(F.col("num_cases"), F.lit(0)).cast("double"))
        .withColumn("_age", F.row_number().over(district.orderBy(F.desc("date"))) - 1)
        .withColumns({f"_{n}": v - F.sum(w * v).over(district) / F.sum(w).over(district) for n, v in {"dt": t, "dy": y}.items()})
    )
    products = {"spread_t": F.col("_dt") ** 2, "spread_y": F.col("_dy") ** 2, "both": F.col("_dt") * F.col("_dy")}
    sums = known.groupBy("district_id").agg(
        F.max("date").alias("last_date"),
        F.max_by("incidence", "date").alias("last_incidence"),
        F.count(F.lit(1)).alias("fit_rows"),
        F.sum(w).alias("weight"),
        F.max_by("population", "date").alias("population"),
        (F.sum(w * F.col("_cases")) / F.sum(w)).alias("daily_cases"),
        (F.count(F.lit(1)) / (1 - F.min(t))).alias("report_share"),
        F.collect_list(F.when(F.col("_age") < REPORTS, F.struct("_age", "_cases"))).alias("latest"),
        *[F.sum(w * v).alias(n) for n, v in products.items()],
    )
    both, spread_t, spread_y = F.col("both"), F.col("spread_t"), F.col("spread_y")
    # Slope times r². A single date or a constant incidence has no trend, nor have
    # dates so far apart that the fading weights leave only the last of them.
    rate = F.when(F.least(spread_t, spread_y) * F.col("weight") > 1e-12, both / spread_t * (both * both / (spread_t * spread_y)))
    fits = sums.withColumn("growth_rate", F.coalesce(rate, F.lit(0.0)))
    latest_coverage = (
        coverage.where(F.col("district_id").isNotNull())
        .groupBy("district_id")
        .agg(F.max_by("complete_vaccination_ratio", "vaccination_date").alias("complete_vaccination_ratio"))
    )
    joined = fits.join(latest_coverage, "district_id", "left")
    unvaccinated = F.lit(1.0) - F.least(F.coalesce(F.col("complete_vaccination_ratio"), F.lit(0.0)), F.lit(1.0))
    rate = F.when(F.col("growth_rate") > 0, F.col("growth_rate") * unvaccinated).otherwise(F.col("growth_rate"))
    new = F.lit(1.0) + (F.col("horizon_days") - 1) * F.col("report_share")

    def staying(report):
        """The cases of one of the latest reports, as far as the sum still holds it."""
        return report["_cases"] * F.greatest(F.lit(0.0), F.least(F.lit(1.0), REPORTS - F.col("new_reports") - report["_age"]))

    known = F.aggregate(F.sort_array("latest"), F.lit(0.0), lambda total, report: total + staying(report))
    growth = F.exp(F.col("damped_growth_rate") * (F.col("horizon_days") + 1) / 2)
    return (
        joined.withColumn("damped_growth_rate", rate)
        .withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .withColumn("new_reports", F.least(new, F.lit(float(REPORTS))))
        .withColumn("_expected", known + F.col("new_reports") * F.col("daily_cases") * growth)
        .select(
            "district_id",
            F.date_add("last_date", F.col("horizon_days")).alias("forecast_date"),
            F.col("horizon_days").cast("int"),
            per_capita("_expected", "population", INCIDENCE_SCALE).alias("incidence_forecast"),
            "last_date",
            "last_incidence",
            "daily_cases",
            "new_reports",
            "growth_rate",
            "damped_growth_rate",
            "complete_vaccination_ratio",
            "fit_rows",
        )
    )


def incidence_forecast(
    spark: SparkSession, source_dir: str | None, horizon_days: int = 7, fade_days: float = 28.0, inputs: Inputs | None = None
) -> DataFrame:
    """Forecast each district's seven-day incidence for the next ``horizon_days`` days."""
    inp = resolve(spark, source_dir, inputs)
    return forecast_incidence(
        incidence_from_source(spark, source_dir, inputs=inp), coverage_from_source(spark, source_dir, inputs=inp), horizon_days, fade_days
    )


def backtest_forecast(incidence: DataFrame, coverage: DataFrame, holdout_days: int = 7, fade_days: float = 28.0) -> DataFrame:
    """Held-out accuracy of the forecast per horizon.

    The last ``holdout_days`` calendar days are held out: the model is fitted
    on rows dated up to the cut-off and its forecasts are compared with the
    incidence later reported for the same district and day. ``persistence_mae``
    is the error of carrying the last known value forward, and ``skill`` is
    one minus the ratio of the two errors (positive when the model beats
    persistence).
    """
    known = incidence.where(F.col("incidence").isNotNull() & F.col("district_id").isNotNull())
    cutoff = F.date_sub(known.select(F.max("date")).scalar(), holdout_days)
    forecasts = forecast_incidence(
        known.where(F.col("date") <= cutoff), coverage.where(F.col("vaccination_date") <= cutoff), holdout_days, fade_days
    )
    actual = known.select("district_id", F.col("date").alias("forecast_date"), F.col("incidence").alias("actual"))
    scored = forecasts.join(actual, ["district_id", "forecast_date"], "inner")
    errors = scored.groupBy("horizon_days").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("incidence_forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("last_incidence") - F.col("actual"))).alias("persistence_mae"),
    )
    return errors.withColumn(
        "skill", F.when(F.col("persistence_mae") > 0, F.lit(1.0) - F.col("mae") / F.col("persistence_mae"))
    )


def incidence_forecast_backtest(
    spark: SparkSession, source_dir: str | None, holdout_days: int = 7, fade_days: float = 28.0, inputs: Inputs | None = None
) -> DataFrame:
    """Accuracy of the incidence forecast on the last ``holdout_days`` days, per horizon."""
    inp = resolve(spark, source_dir, inputs)
    return backtest_forecast(
        incidence_from_source(spark, source_dir, inputs=inp),
        coverage_from_source(spark, source_dir, inputs=inp),
        holdout_days,
        fade_days,
    )
