"""Forecast one day of hourly traffic per channel.

Each day of a channel's history is decomposed into a level and twelve harmonics (a Fourier series).
The forecast is their exponentially weighted mean, with each harmonic shrunk according to its
day-to-day variance. A large, stable channel therefore keeps its sharp evening peak, while a small,
noisy one gets a smooth curve, and one-off spikes are mostly ignored. No parameter needs tuning for
channel size.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from edgemeter.functions.clock import MIN_VALID_EPOCH_SECONDS, HOUR, format_timestamp
from edgemeter.sinks.reports import save_report
from edgemeter.sources.tables import read_table
from edgemeter.sources.traffic_store import get_dated_rows
from edgemeter.workspace import materialize, new_folder

logger = logging.getLogger(__name__)

HALF_LIFE_DAYS = 14

# A traffic level is recurring if reached at least twice and in at least 1 in N nonzero hours.
RECURRING_ONE_IN = 5
OUTLIER_FACTOR = 3

_FOURIER_ANGLE_SQL = "pi() * wave * hour / 12"


def compute_hourly_traffic(stored_traffic: DataFrame, day: date) -> DataFrame:
    """Aggregate ``traffic`` and ``rows`` per channel, ``hour`` and ``days_back`` from ``day``."""
    return (
        get_dated_rows(stored_traffic)
        .filter(
            (col("bucket") >= MIN_VALID_EPOCH_SECONDS)
            & (col("record_date") <= str(day))
        )
        .groupBy("sp_channel", expr(f"bucket div {HOUR} AS epoch_hour"))
        .agg(F.sum("traffic").cast("double").alias("traffic"), count("*").alias("rows"))
        .selectExpr(
            "sp_channel",
            f"{_epoch_day(day)} - epoch_hour div 24 AS days_back",
            "int(epoch_hour % 24) AS hour",
            "traffic",
            "rows",
        )
    )


def _with_recurring_level(
    hourly_traffic: DataFrame, output_col: str, *keys: str
) -> DataFrame:
    """Add the highest recurring traffic level per ``keys`` group, or null if there is none."""
    window = Window.partitionBy(*keys)
    magnitude = F.abs("traffic")
    min_occurrences = greatest(
        ceil(count_if(magnitude > 0).over(window) / RECURRING_ONE_IN), lit(2)
    )
    flagged = hourly_traffic.withColumn(
        output_col,
        row_number().over(window.orderBy(magnitude.desc())) == min_occurrences,
    )
    return flagged.withColumn(
        output_col,
        F.max(when(col(output_col) & (magnitude > 0), magnitude)).over(window),
    )


def _build_training_set(hourly_traffic: DataFrame) -> DataFrame:
    """Return hourly traffic before the forecast day, with outliers clipped.

    An hour is an outlier if it far exceeds the channel's recurring level both for that hour of day
    and across all hours. Outliers are scaled down to the threshold (Huber weighting), so a corrupt
    byte count cannot dominate the fit, while a daily peak of any size keeps its full weight.
    """
    history = _with_recurring_level(
        hourly_traffic.filter("days_back > 0"), "at_large", "sp_channel"
    )
    history = _with_recurring_level(history, "at_that_hour", "sp_channel", "hour")
    outlier_threshold = OUTLIER_FACTOR * greatest("at_large", "at_that_hour")
    weight = least(try_divide(outlier_threshold, F.abs("traffic")), lit(1))
    channel_window = Window.partitionBy("sp_channel")
    return history.withColumns(
        {
            "training_rows": F.sum("rows").over(channel_window),
            "days": F.max("days_back").over(channel_window),
            "traffic": col("traffic") * weight,
        }
    )


def forecast_hourly_traffic(
    hourly_traffic: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Predict each channel's traffic for the 24 hours of the forecast day from all earlier days.

    Missing days after a channel's first observation are treated as zero traffic.
    """
    channel_keys = ["sp_channel", "training_rows", "days"]
    decay = f"{0.5 ** (1 / half_life_days)!r}D"
    day_weight = (
        f"pow({decay}, days_back - 1) * (1 - {decay}) / (1 - pow({decay}, days))"
    )
    coefficients = (
        _build_training_set(hourly_traffic)
        .withColumn("wave", expr("explode(sequence(0, 12))"))
        .groupBy(*channel_keys, "wave", "days_back")
        .agg(
            expr(f"sum(traffic * cos({_FOURIER_ANGLE_SQL})) AS a"),
            expr(f"sum(traffic * sin({_FOURIER_ANGLE_SQL})) AS b"),
        )
        .groupBy(*channel_keys, "wave")
        .agg(
            expr(f"sum({day_weight} * a) AS a"),
            expr(f"sum({day_weight} * b) AS b"),
            expr(f"sum({day_weight} * (a * a + b * b)) AS mean_power"),
        )
    )
    # Estimate the fraction of each averaged harmonic's power explained by day-to-day noise alone.
    effective_days = f"(1 + {decay}) / (1 - {decay}) * tanh(-days * ln({decay}) / 2)"
    noise_ratio = f"""try_divide(mean_power - (a * a + b * b),
        (a * a + b * b) * if(days > 1, {effective_days} - 1, 0))"""
    shrinkage_factor = (
        f"if(wave = 0, 1, greatest(1 - 2 * coalesce({noise_ratio}, 0), 0))"
    )
    fourier_term = f"if(wave IN (0, 12), 1, 2) / 24 * (a * cos({_FOURIER_ANGLE_SQL}) + b * sin({_FOURIER_ANGLE_SQL}))"
    return (
        coefficients.withColumn("hour", expr("explode(sequence(0, 23))"))
        .groupBy("sp_channel", "hour", "training_rows")
        .agg(
            expr(
                f"greatest(sum({shrinkage_factor} * {fourier_term}), 0) AS forecast_traffic"
            )
        )
    )


def compute_forecast_errors(
    forecasts: DataFrame, hourly_traffic: DataFrame
) -> DataFrame:
    """Sum forecast-day squared errors for the model and the previous-day and weekly-mean baselines."""
    comparison = (
        hourly_traffic.filter("days_back <= 7")
        .unionByName(forecasts, allowMissingColumns=True)
        .groupBy("sp_channel", "hour")
        .agg(
            expr("max(forecast_traffic) AS model"),
            expr("sum(if(days_back = 0, traffic, 0)) AS actual"),
            expr("sum(if(days_back = 1, traffic, 0)) AS previous_day"),
            expr("sum(if(days_back > 0, traffic, 0)) / (7 * 24) AS weekly_mean"),
        )
        .filter("model IS NOT NULL")
        .withColumn(
            "weekly_mean", F.sum("weekly_mean").over(Window.partitionBy("sp_channel"))
        )
    )
    methods = ("model", "previous_day", "weekly_mean")
    return comparison.selectExpr(
        *(f"sum(pow({name} - actual, 2)) AS {name}_error" for name in methods)
    )


def _epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def channel_traffic_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2021, 11, 4)
) -> DataFrame:
    """Forecast each channel's hourly traffic for ``day``, and log and save the error metrics."""
    hourly_traffic = materialize(
        compute_hourly_traffic(read_table(spark, data_dir, "traffic_store"), day)
    )
    forecasts = materialize(forecast_hourly_traffic(hourly_traffic))
    errors = save_report(
        compute_forecast_errors(forecasts, hourly_traffic),
        new_folder(spark, "forecast_errors"),
    )
    logger.info(
        "Squared errors of the forecast for %s: %s", day, errors.first().asDict()
    )
    return forecasts.select(
        "sp_channel",
        format_timestamp(
            (col("hour") + _epoch_day(day) * 24).cast("bigint") * HOUR
        ).alias("hour_start"),
        "training_rows",
        "forecast_traffic",
    )
