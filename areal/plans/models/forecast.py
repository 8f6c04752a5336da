"""Monthly incident forecasts per neighborhood, backtested on the latest months.

A single neighborhood has too few incidents to estimate its own seasonality. The forecast therefore
estimates seasonality across the whole region and fits only a scale factor per neighborhood.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    min_by,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from areal.jobs import Outcome
from areal.operators.lookup import with_scalar_columns
from areal.plans.incidents.features import GRAIN, load_filled_months
from areal.sources.scratch import checkpoint

# Prior weight, in pseudo-observations, that shrinks a calendar month's mean to the overall mean.
_SEASON_PRIOR = 20


def _compute_seasonality(history: DataFrame) -> DataFrame:
    """Return one row: the neighborhood-month mean (`usual`) and calendar-month sums (`by_month`)."""
    monthly_totals = history.groupBy("file_month").agg(
        struct(F.sum("total_incidents").alias("total"), count("*").alias("rows")).alias(
            "seen"
        )
    )
    return monthly_totals.agg(
        (F.sum("seen.total") / F.sum("seen.rows")).alias("usual"),
        map_from_entries(collect_list(struct("file_month", "seen"))).alias("by_month"),
    )


def backtest(series: DataFrame, horizon: int = 3, half_life: float = 12) -> Outcome:
    """Forecast the last `horizon` months of the `fill_missing_months` output from earlier months.

    A month's weight halves every `half_life` months. Reports the mean absolute error of the
    forecast and of a naive baseline that repeats the last training month.
    """
    series = checkpoint(
        series.withColumn("age", col("last_month") - horizon - col("month"))
    )
    is_history = col("age") >= 0
    total = col("total_incidents")

    month_stats = try_element_at("by_month", "file_month")
    seasonal_mean = (
        zeroifnull(month_stats["total"]) + _SEASON_PRIOR * col("usual")
    ) / (zeroifnull(month_stats["rows"]) + _SEASON_PRIOR)
    months = with_scalar_columns(
        series, _compute_seasonality(series.filter(is_history))
    ).withColumn("seasonal", seasonal_mean)

    weight = F.pow(lit(0.5), col("age") / half_life)
    scale_factor = try_divide(F.sum(weight * total), F.sum(weight * col("seasonal")))
    levels = (
        months.filter(is_history)
        .groupBy("neighborhood")
        .agg(
            zeroifnull(scale_factor).alias("multiple"),
            min_by(total, "age").alias("last_known"),
        )
    )
    forecasts = checkpoint(
        months.filter(~is_history)
        .join(levels, "neighborhood")
        .select(
            *GRAIN,
            total.alias("actual_incidents"),
            col("last_known").alias("naive_forecast"),
            F.round(col("multiple") * col("seasonal"), 4).alias("forecast"),
        )
    )
    errors = forecasts.agg(
        *(
            avg(F.abs(col(name) - col("actual_incidents"))).alias(f"{name}_mae")
            for name in ("forecast", "naive_forecast")
        )
    )
    return Outcome(forecasts).report("incident forecast", **errors.first().asDict())


def incident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts and actuals for each residential neighborhood's last three months."""
    return backtest(load_filled_months(spark, data_dir)).table
