"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from edgemeter.operators.joins import join_aggregate
from edgemeter.plans.models.sampling import (
    select_sample_candidates,
    draw_weighted_sample,
)
from tests.support.rows import make_log_line, make_messages_df


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final AQE physical plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_sampling_bounds_candidates_and_keeps_plan_shape_across_sizes(
    spark, final_plan
):
    offsets = expr("explode(sequence(1, 60000))")
    log_df = make_messages_df(spark, make_log_line()).withColumn("msg_offset", offsets)
    plan_shapes = []
    for sample_size in (1000, 5000):
        assert (
            sample_size
            < select_sample_candidates(log_df, sample_size).count()
            < 1.1 * sample_size
        )
        plan = final_plan(draw_weighted_sample(log_df, sample_size))
        plan_shapes.append(re.findall(r"(?m)^[ :+*()0-9-]*([A-Za-z]+)", plan))
    assert plan_shapes[0] == plan_shapes[1]


def test_uses_skew_join_when_aggregate_is_too_large_to_broadcast(spark, final_plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    df = session.range(0, 30_000, 1, 8).selectExpr("id", "if(id % 3 = 0, id, 0) AS key")
    plan = final_plan(
        join_aggregate(df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"])
    )
    assert "skew=true" in plan and "Broadcast" not in plan
