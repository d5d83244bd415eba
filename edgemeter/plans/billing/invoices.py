"""Monthly invoices that price each channel's traffic using its effective tariff.

A tariff bills by volume, mean daily peak or 95th percentile, with day and month boundaries in the
customer's time zone. When tariffs overlap, the most recently entered one takes precedence. The
tariff in effect at the start of a month is the *opening* tariff, and its minimum charge applies.

Traffic is pre-aggregated per bucket, so the bucket count bounds a task's rows for each channel.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    convert_timezone,
    count,
    date_add,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    split,
    substring,
    timestamp_diff,
    when,
)

from edgemeter.functions.clock import BUCKET, floor_div, to_local_timestamp
from edgemeter.functions.measures import zero_if_null, sum_columns
from edgemeter.plans.billing.charges import BUCKETS_PER_PEAK
from edgemeter.schemas import BYTES_TYPE
from edgemeter.sinks.table_store import TableStore, new_store
from edgemeter.sources.tables import read_table
from edgemeter.sources.traffic_store import sum_traffic_by
from edgemeter.workspace import materialize

logger = logging.getLogger(__name__)

INVOICE_TABLE = "invoices"
INVALID_TARIFFS_TABLE = "unusable_tariffs"
UNPRICED_TABLE = "traffic_without_tariff"
BILLING_METHODS = ("p95", "daily_peak", "volume")
BYTES_PER_VOLUME_UNIT = 10**9
BYTES_PER_MEGABIT_BUCKET = 10**6 * BUCKET // 8

_INVOICE_LINE_KEY = ["sp_channel", "billing_month", "tariff"]
_REQUIRED_TARIFF_COLUMNS = (
    "tariff_id",
    "sp_channel",
    "billing_method",
    "unit_price",
    "time_zone",
    "valid_from",
)


def validate_tariffs(tariffs_df: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each tariff's validation error, or null if it is valid."""
    jvm_zone_ids = (
        tariffs_df.sparkSession.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    zones = [
        zone
        for zone in jvm_zone_ids.toString()[1:-1].split(", ")
        if _is_region_zone_or_utc(zone)
    ]
    is_valid_zone = array_contains(split(lit(" ".join(zones)), " "), col("time_zone"))
    return tariffs_df.withColumn(
        "fault",
        when(
            expr(" OR ".join(f"{name} IS NULL" for name in _REQUIRED_TARIFF_COLUMNS)),
            "missing_value",
        )
        .when(expr("unit_price < 0 OR minimum_charge < 0"), "negative_amount")
        .when(~col("billing_method").isin(*BILLING_METHODS), "unknown_method")
        .when(~is_valid_zone, "unknown_time_zone"),
    )


def _is_region_zone_or_utc(zone: str) -> bool:
    return zone == "UTC" or "/" in zone and not zone.startswith("SystemV/")


def compute_invoices(traffic_df: DataFrame, tariffs_df: DataFrame) -> DataFrame:
    """Compute one invoice line per channel, month and tariff with traffic.

    An opening tariff also gets a line without traffic, provided any channel has traffic that month.
    ``amount`` is computed exactly, rounded half up to cents and never negative. Traffic without a
    tariff uses UTC and gets a line with a null tariff, quantity and amount.
    """
    valid_tariffs_df = _get_valid_tariffs(tariffs_df)
    totals_df = sum_traffic_by(traffic_df, "sp_channel", "bucket").withColumnRenamed(
        "bucket", "second"
    )
    local_date = convert_timezone(
        lit("UTC"), _tariff_time_zone(), to_local_timestamp("second")
    ).cast("date")
    tariff_traffic_df = materialize(
        _with_effective_tariff(totals_df, valid_tariffs_df)
        .withColumn("day", local_date)
        .withColumn("billing_month", substring(col("day").cast("string"), 1, 7))
    )
    return (
        _compute_billable_usage(tariff_traffic_df)
        .unionByName(
            _get_month_opening_lines(tariff_traffic_df, valid_tariffs_df),
            allowMissingColumns=True,
        )
        .groupBy(*_INVOICE_LINE_KEY)
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in ("traffic", "billed")),
            expr("coalesce(max(per_unit), 1) AS per_unit"),
            expr("bool_or(opens) IS TRUE AS opens"),
        )
        .select(
            *("sp_channel", "billing_month", "tariff.tariff_id", "traffic"),
            expr("if(tariff IS NULL, NULL, double(billed) / per_unit) AS quantity"),
            when(isnotnull("tariff"), _invoice_amount()).alias("amount"),
        )
    )


def _get_valid_tariffs(tariffs_df: DataFrame) -> DataFrame:
    return materialize(
        validate_tariffs(tariffs_df)
        .filter("fault IS NULL")
        .selectExpr(
            "sp_channel AS customer",
            "unix_micros(valid_from) AS valid_from",
            "unix_micros(valid_until) AS valid_until",
            "struct(tariff_id, billing_method, unit_price, minimum_charge, time_zone) AS tariff",
        )
    )


def _with_effective_tariff(df: DataFrame, valid_tariffs_df: DataFrame) -> DataFrame:
    """Add the channel's ``tariff`` as of epoch ``second``, if any. Input rows must be distinct."""
    join_condition = expr("""sp_channel = customer AND second * 1000000 >= valid_from
           AND (second * 1000000 < valid_until OR valid_until IS NULL)""")
    candidates_df = df.join(valid_tariffs_df, join_condition, "left")
    return candidates_df.groupBy(*df.columns).agg(F.max("tariff").alias("tariff"))


def _tariff_time_zone() -> Column:
    return coalesce("tariff.time_zone", lit("UTC"))


def _local_midnight(day: Column) -> Column:
    """Return the start of ``day`` in the tariff's time zone, in epoch seconds."""
    start_utc = convert_timezone(
        _tariff_time_zone(), lit("UTC"), day.cast("timestamp_ntz")
    )
    return timestamp_diff(
        "SECOND", expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), start_utc
    )


def _compute_billable_usage(tariff_traffic_df: DataFrame) -> DataFrame:
    """Compute each invoice line's quantity as an exact ratio of bytes: ``billed`` / ``per_unit``.

    Missing buckets count as 0 in the percentile, so they rank ahead of negative totals.
    """
    neg_start, neg_end = (
        -_local_midnight(day) for day in (col("day"), date_add("day", 1))
    )
    buckets_in_day = floor_div(neg_start, BUCKET) - floor_div(neg_end, BUCKET)
    line_window = Window.partitionBy(*_INVOICE_LINE_KEY)
    traffic_desc = desc("traffic")
    is_day_peak = (
        row_number().over(
            Window.partitionBy(*_INVOICE_LINE_KEY, "day").orderBy(traffic_desc)
        )
        == 1
    )
    is_p95_bucket = f"rank + if(traffic < 0, buckets - reported, 0) = buckets div {BUCKETS_PER_PEAK} + 1"
    return (
        tariff_traffic_df.repartition(*_INVOICE_LINE_KEY)
        .withColumn("is_day_peak", is_day_peak)
        .withColumns(
            {
                "rank": row_number().over(line_window.orderBy(traffic_desc)),
                "reported": count("*").over(line_window),
                "buckets": F.sum(when(col("is_day_peak"), buckets_in_day)).over(
                    line_window
                ),
            }
        )
        .groupBy(*_INVOICE_LINE_KEY)
        .agg(
            *sum_columns("traffic"),
            expr(f"""sum(traffic) FILTER (WHERE CASE tariff.billing_method
                        WHEN 'p95' THEN {is_p95_bucket} WHEN 'daily_peak' THEN is_day_peak
                        ELSE true END) AS billed"""),
            expr(
                f"""CASE tariff.billing_method WHEN 'p95' THEN {BYTES_PER_MEGABIT_BUCKET}
                        WHEN 'daily_peak' THEN {BYTES_PER_MEGABIT_BUCKET} * count_if(is_day_peak)
                        ELSE {BYTES_PER_VOLUME_UNIT} END AS per_unit"""
            ),
        )
    )


def _get_month_opening_lines(
    tariff_traffic_df: DataFrame, valid_tariffs_df: DataFrame
) -> DataFrame:
    months = tariff_traffic_df.agg(collect_set("billing_month")).first()[0]
    month_starts_df = (
        valid_tariffs_df.withColumn(
            "billing_month", explode(lit(months).cast("array<string>"))
        )
        .withColumn("first_day", expr("try_cast(billing_month || '-01' AS date)"))
        .select(
            col("customer").alias("sp_channel"),
            "billing_month",
            col("tariff.tariff_id").alias("claimant"),
            _local_midnight(col("first_day")).alias("second"),
        )
    )
    opening_df = _with_effective_tariff(month_starts_df, valid_tariffs_df).filter(
        "tariff.tariff_id = claimant"
    )
    return opening_df.selectExpr(*_INVOICE_LINE_KEY, "true AS opens")


def _invoice_amount() -> Column:
    """Price 100-unit lots and the remainder separately, as decimal division loses precision."""
    lot_bytes = "(100 * per_unit)"
    cents_per_lot = "bigint(tariff.unit_price * 10000)"
    cents = f"""cast((billed - billed % {lot_bytes}) / {lot_bytes} AS {BYTES_TYPE}) * {cents_per_lot}
        + (cast(billed % {lot_bytes} AS {BYTES_TYPE}) * {cents_per_lot} + {lot_bytes} div 2) div {lot_bytes}"""
    min_charge = "coalesce(if(opens, tariff.minimum_charge, NULL), 0)"
    return expr(
        f"cast(greatest(if(billed > 0, {cents}, 0) * 0.01, {min_charge}) AS decimal(38,2))"
    )


def issue_invoices(
    traffic_df: DataFrame, tariffs_df: DataFrame, store: TableStore
) -> DataFrame:
    """Write invoices, plus invalid tariffs and unpriced traffic for review, in one transaction."""
    with store.transaction() as txn:
        txn.replace(INVOICE_TABLE, compute_invoices(traffic_df, tariffs_df))
        unpriced_df = txn.read(INVOICE_TABLE).filter("tariff_id IS NULL")
        txn.replace(
            UNPRICED_TABLE, unpriced_df.select("sp_channel", "billing_month", "traffic")
        )
        txn.replace(
            INVALID_TARIFFS_TABLE,
            validate_tariffs(tariffs_df).filter("fault IS NOT NULL"),
        )
    for table in (INVALID_TARIFFS_TABLE, UNPRICED_TABLE):
        if row_count := txn.read(table).count():
            logger.warning("Table %s of %s has %d rows.", table, store.root, row_count)
    return txn.read(INVOICE_TABLE)


def channel_monthly_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue each channel's monthly invoice, applying its tariff and minimum charge."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("traffic_store", "channel_tariffs")
    )
    return issue_invoices(*input_dfs, new_store(spark, "invoices"))
