"""Draw a small weighted sample of each day's log for traffic estimation.

Uses priority sampling (Duffield, Lund and Thorup, 2007): a record's priority is its traffic divided
by a uniform random number, and the highest-priority records are sampled. Each is weighted by the
greater of its traffic and the highest unsampled priority, giving unbiased subset-sum estimates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from edgemeter.operators.joins import join_aggregate
from edgemeter.schemas import MESSAGE_ID_COLUMNS
from edgemeter.sources.access_log import get_metered_records
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize

SAMPLE_SIZE = 1000
_BANDS_PER_DOUBLING = 16


def select_sample_candidates(
    messages: DataFrame, sample_size: int, seed: int = 0
) -> DataFrame:
    """Select each day's top records by ``priority``, exceeding ``sample_size`` by a few percent.

    The daily cutoff comes from a histogram of priorities, which avoids sorting the other records.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *MESSAGE_ID_COLUMNS), 11) + 1
    ) / float(1 << 53)
    records = materialize(
        get_metered_records(messages)
        .filter("traffic > 0")
        .select(*MESSAGE_ID_COLUMNS, "record_date", "sp_channel", "node_tag", "traffic")
    )
    binned = records.withColumn("priority", col("traffic").cast("double") / uniform)
    binned = binned.withColumn("band", floor(log2("priority") * _BANDS_PER_DOUBLING))
    band_desc_window = Window.partitionBy("record_date").orderBy(desc("band"))
    cutoffs = (
        binned.groupBy("record_date", "band")
        .count()
        .withColumn("higher", F.sum("count").over(band_desc_window) - col("count"))
        .filter(col("higher") <= sample_size)
        .groupBy("record_date")
        .agg(F.min("band").alias("cut_off"))
    )
    candidates = join_aggregate(binned, cutoffs, ["record_date"]).filter(
        "band >= cut_off"
    )
    return candidates.select(*records.columns, "priority")


def draw_weighted_sample(
    messages: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` metered records per day and add ``weighted_traffic``.

    Sampling is deterministic because the random numbers are hashes of the seed and message ID.
    """
    day_window = Window.partitionBy("record_date")
    rank = row_number().over(day_window.orderBy(desc("priority"), *MESSAGE_ID_COLUMNS))
    threshold = F.max(when(col("rank") > sample_size, col("priority"))).over(day_window)
    return (
        select_sample_candidates(messages, sample_size, seed)
        .withColumn("rank", rank)
        .withColumn(
            "weighted_traffic", greatest(col("traffic").cast("double"), threshold)
        )
        .filter(col("rank") <= sample_size)
        .drop("priority", "rank")
    )


def traffic_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 1,000 weighted records per day for estimating traffic by channel or node."""
    return draw_weighted_sample(read_table(spark, data_dir, "access_log"))
