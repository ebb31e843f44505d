"""Forecast encounter volumes by department."""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, datediff, inline, lit, try_divide

from wardledger.functions.measures import or_zero
from wardledger.models.learning import DEFAULT_CUTOFF
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, open_warehouse

BASELINE_WEEKS = 3
SHARE_HALF_LIFE_DAYS = 120


def department_volume_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily encounter counts per department, starting at ``cutoff``.

    Daily counts for a single department are noisy, so the forecast is top-down: the health system's
    recent volume for that weekday, multiplied by the department's long-run share.
    """
    warehouse = open_warehouse(spark, source)
    valid_encounters = warehouse["encounters"].filter(
        "row_count = 1 AND encounter_key > 0 AND department_key > 0"
    )
    encounters = with_calendar_date(
        valid_encounters, warehouse["dates"], "date_key", "day"
    )
    daily_counts = stage(
        encounters.groupBy("department_key", "day").count(), "daily-volumes"
    )
    decay_weight = F.pow(0.5, datediff(lit(cutoff), "day") / SHARE_HALF_LIFE_DAYS)
    history = daily_counts.filter(col("day") < cutoff).withColumn(
        "weighted", col("count") * decay_weight
    )

    # Safe to collect: at most one row per calendar day.
    system_totals = (
        history.groupBy("day").agg(F.sum("count"), F.sum("weighted")).collect()
    )
    volumes = {day: count for day, count, _ in system_totals}
    forecast_dates = [cutoff + timedelta(offset) for offset in range(horizon_days)]
    system_forecast = arrays_zip(
        lit(forecast_dates),
        lit([_median_weekday_volume(volumes, d, cutoff) for d in forecast_dates]),
    )
    share = try_divide(
        F.sum("weighted"), lit(sum(weighted for _, _, weighted in system_totals))
    )
    return (
        history.groupBy("department_key")
        .agg(or_zero(share).alias("share"))
        .select("*", inline(system_forecast).alias("day", "system_volume"))
        .join(daily_counts, ["department_key", "day"], "left")
        .select(
            "department_key",
            col("day").alias("forecast_date"),
            or_zero("count").alias("actual_count"),
            (col("share") * col("system_volume")).alias("forecast"),
        )
    )


def _median_weekday_volume(volumes: dict[date, int], day: date, cutoff: date) -> float:
    """Return the recent median volume for the same weekday, which is robust to a single holiday."""
    first_date = min(volumes, default=cutoff)
    lookback_dates = [
        cutoff - timedelta(offset) for offset in range(1, 7 * BASELINE_WEEKS + 1)
    ]
    lookback_dates = [d for d in lookback_dates if d >= first_date]
    baseline_dates = [
        d for d in lookback_dates if d.weekday() == day.weekday()
    ] or lookback_dates
    return (
        float(median(volumes.get(d, 0) for d in baseline_dates))
        if baseline_dates
        else 0.0
    )
