"""Top-N rows per group.

For a ``row_number`` filter of up to 1000, Spark limits each task to its top ``n`` rows per group
before the shuffle, so a hot group is never sent to a single task in full.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, grouping_id

from edgemeter.functions.clock import ColumnOrName
from edgemeter.functions.measures import sum_columns


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based ``rank``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(col("rank") <= n)


def top_items_with_total(
    df: DataFrame,
    keys: Sequence[str],
    item_cols: Sequence[str],
    sum_cols: Sequence[str],
    n: int,
) -> DataFrame:
    """Sum ``sum_cols`` per key and item, and return each key's top ``n`` items.

    Items are ranked by the first sum, with ties broken by ``item_cols``. ``key_total`` is that sum
    over all the key's items, including those outside the top ``n``. It is computed as a subtotal
    row that sorts first, which avoids a second pass over ``df`` and a join on the key.
    """
    totals = df.groupingSets([[*keys, *item_cols], list(keys)], *keys, *item_cols).agg(
        grouping_id().alias("_is_total"), *sum_columns(*sum_cols)
    )
    order_by = [desc("_is_total"), desc(sum_cols[0]), *item_cols]
    rank_window = Window.partitionBy(*keys).orderBy("rank")
    return (
        top_n_per_key(totals, keys, order_by, n + 1)
        .withColumn("key_total", first(sum_cols[0]).over(rank_window))
        .filter("rank > 1")
        .withColumn("rank", col("rank") - 1)
        .drop("_is_total")
    )
