import math
from random import Random

from pyspark.sql.functions import col, lit

from edgemeter.operators.percentiles import percentiles_with_sums
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df, collect_sorted_rows

PERCENTILES = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}


def test_percentiles_use_nearest_rank(spark):
    rng = Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 6) * rng.choice([1, -1]) for _ in range(999)],
        "close": [1 + rng.random() / 1e6 for _ in range(100)],
        "tied": [rng.choice([0.0, 2.0, None]) for _ in range(60)],
        "unmeasured": [None],
        None: [7.0],
    }
    expected = []
    for key, values in groups.items():
        non_null = sorted(value for value in values if value is not None)
        ranks = [
            math.ceil(percent * len(non_null) / 100) for percent in PERCENTILES.values()
        ]
        percentile_values = [non_null[rank - 1] if non_null else None for rank in ranks]
        expected.append((key, len(non_null), len(values), *percentile_values))

    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, "key string, value double", rows)
    result_df = percentiles_with_sums(
        df, ["key"], col("value"), PERCENTILES, {"rows": lit(1)}
    )
    assert_same_rows(result_df.collect(), expected)


def test_sum_ignores_null_in_row_near_percentile(spark):
    rows = [("k", 1.0, 5), ("k", 1.0000001, None)]
    df = make_df(spark, "key string, value double, extra int", rows)
    result_df = percentiles_with_sums(
        df, ["key"], col("value"), {"p50": 50}, {"total": col("extra")}
    )
    assert collect_sorted_rows(result_df, "total") == [(5,)]
