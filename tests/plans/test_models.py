"""Evaluate models on held-out data or on synthetic data with a known pattern."""

import logging
from datetime import date

import numpy as np
import pandas as pd
import pytest

from edgemeter.functions.clock import DAY, HOUR
from edgemeter.plans.audience.abuse import abusive_client_detection
from edgemeter.plans.models import cache_misses, day_shapes, forecast
from edgemeter.schemas import MESSAGE_SCHEMA, STORED_TRAFFIC_SCHEMA
from tests.support.compare import run_reference_query
from tests.support.rows import (
    MIDNIGHT,
    make_df,
    to_utc_datetime,
    make_log_line,
    make_messages_df,
    make_messages,
    collect_sorted_rows,
    write_rows,
)


def make_stored_traffic_df(spark, rows):
    """Build a stored-traffic DataFrame from (channel, epoch second, bytes) tuples."""
    format_timestamp = "{:%Y-%m-%d %H:%M:%S}".format
    return make_df(
        spark,
        STORED_TRAFFIC_SCHEMA,
        [
            (1, channel, "edge", format_timestamp(to_utc_datetime(second)), size)
            for channel, second, size in rows
        ],
    )


def test_predicts_cache_misses_on_held_out_dates(spark, sample_data, caplog):
    caplog.set_level(logging.INFO, "edgemeter")
    data_dir = str(sample_data / "sf0.01")
    scored_rows = collect_sorted_rows(
        cache_misses.cache_miss_classifier(spark, data_dir)
    )
    holdout_query = """SELECT topic, partition_num, msg_offset, NOT cache_hit FROM requests
                  WHERE msec > 0 AND is_hit NOT IN ('-', '') AND record_date >= '2021-11-08'"""
    assert [row[:4] for row in scored_rows] == sorted(
        run_reference_query(data_dir, holdout_query)
    )

    miss_scores, hit_scores = (
        np.array([row[4] for row in scored_rows if row[3] == label]) for label in (1, 0)
    )
    roc_auc = (1 + np.sign(miss_scores[:, None] - hit_scores).mean()) / 2
    assert roc_auc >= 0.75
    assert all(0 <= row[4] <= 1 for row in scored_rows)
    assert "Held-out area under the ROC curve" in caplog.text


def test_model_trained_without_misses_scores_unseen_requests(spark, tmp_path):
    train_df = cache_misses.build_labelled_requests(
        make_messages_df(spark, make_log_line(is_hit="HIT"))
    )
    unseen_df = make_messages_df(
        spark, make_log_line(is_hit="MISS", sp_channel="new", content_type="")
    )
    cache_misses.train(train_df, str(tmp_path / "model"))
    scored_df = cache_misses.score(
        cache_misses.build_labelled_requests(unseen_df), str(tmp_path / "model")
    )
    assert 0 < scored_df.first().miss_probability < 1


def test_miss_probability_has_no_target_leakage(spark, tmp_path):
    train_lines = [
        make_log_line(is_hit="HIT", cache_control="public"),
        make_log_line(is_hit="MISS", cache_control="no"),
    ] * 9
    holdout_day = MIDNIGHT + 3 * DAY
    holdout_lines = [
        make_log_line(is_hit=hit, cache_control="no", msec=holdout_day)
        for hit in ("HIT", "MISS")
    ]
    probabilities = set()
    for lines_to_score in (holdout_lines, [holdout_lines[0]] * 40):
        write_rows(
            tmp_path / "access_log.parquet",
            MESSAGE_SCHEMA,
            make_messages(*train_lines, *lines_to_score),
        )
        scored_rows = cache_misses.cache_miss_classifier(spark, str(tmp_path)).collect()
        probabilities |= {round(row.miss_probability, 9) for row in scored_rows}
    assert len(probabilities) == 1 and min(probabilities) > 0.5


def test_forecast_beats_both_baselines(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    query = "SELECT sp_channel, bucket // 3600, sum(traffic)::DOUBLE FROM dated GROUP BY ALL"
    hourly = {
        (channel, hour): traffic
        for channel, hour, traffic in run_reference_query(data_dir, query)
    }
    first_hour = (MIDNIGHT - DAY) // HOUR
    squared_errors = np.zeros(3)
    for channel, hour_start, _, predicted in collect_sorted_rows(
        forecast.channel_traffic_forecast(spark, data_dir)
    ):
        hour = first_hour + int(hour_start[11:13])
        prior_week = [
            hourly.get((channel, past_hour), 0)
            for past_hour in range(first_hour - 7 * 24, first_hour)
        ]
        predictions = np.array(
            [
                predicted,
                hourly.get((channel, hour - 24), 0),
                sum(prior_week) / len(prior_week),
            ]
        )
        squared_errors += (predictions - hourly.get((channel, hour), 0)) ** 2
        assert hour_start.startswith("2021-11-04") and 0 <= predicted < np.inf
    assert squared_errors[0] < min(squared_errors[1:])


def test_forecast_reproduces_daily_seasonality_and_ignores_future_data(spark):
    seasonal_rows = [
        ("news", MIDNIGHT - day * DAY + 20 * HOUR, 900) for day in range(1, 5)
    ]
    ignored_rows = [
        ("news", MIDNIGHT, 10**9),
        ("future", MIDNIGHT + DAY, 1),
        ("unclocked", 0, 1),
    ]
    dormant_rows = [("dormant", MIDNIGHT - 400 * DAY, 5)]
    hourly_df = forecast.compute_hourly_traffic(
        make_stored_traffic_df(spark, seasonal_rows + ignored_rows + dormant_rows),
        date(2021, 11, 5),
    )
    result = collect_sorted_rows(forecast.forecast_hourly_traffic(hourly_df))
    assert [row[:3] for row in result] == [
        (channel, hour, row_count)
        for channel, row_count in (("dormant", 1), ("news", 4))
        for hour in range(24)
    ]
    assert [row[3] for row in result] == pytest.approx(
        [0] * 44 + [900, 0, 0, 0], abs=1e-6
    )


def test_forecast_includes_old_history_and_preserves_recurring_peaks(spark):
    old_rows = [
        ("old", MIDNIGHT - hour * HOUR, 100) for hour in range(28 * 24 + 1, 56 * 24 + 1)
    ]
    daily_peak_rows = [
        ("peaky", MIDNIGHT + n * HOUR, 10**5 if n % 24 == 20 else 100)
        for n in range(-96, 0)
    ]
    hourly_df = forecast.compute_hourly_traffic(
        make_stored_traffic_df(spark, old_rows + daily_peak_rows), date(2021, 11, 5)
    )
    # The four 14-day periods have weights 8, 4, 2 and 1, and only the oldest two have traffic.
    expected = [100 * 3 / 15] * 24 + [100] * 20 + [10**5] + [100] * 3
    assert [
        row[3]
        for row in collect_sorted_rows(forecast.forecast_hourly_traffic(hourly_df))
    ] == pytest.approx(expected)


def test_computes_squared_errors_for_forecast_and_baselines(spark):
    rows = [
        ("news", MIDNIGHT - DAY, 168),
        ("news", MIDNIGHT + HOUR, 10),
        ("new", MIDNIGHT, 99),
    ]
    hourly_df = forecast.compute_hourly_traffic(
        make_stored_traffic_df(spark, rows), date(2021, 11, 5)
    )
    predictions = [("news", hour, 2.0) for hour in range(24)]
    forecasts_df = make_df(
        spark, "sp_channel string, hour int, forecast_traffic double", predictions
    )
    errors = collect_sorted_rows(
        forecast.compute_forecast_errors(forecasts_df, hourly_df)
    )
    assert errors == [(23 * 2**2 + 8**2, 168**2 + 10**2, 23 * 1**2 + 9**2)]


def test_forecast_is_robust_to_corrupt_byte_count(spark):
    steady_rows = [("news", MIDNIGHT - hour * HOUR, 100) for hour in range(1, 97)]
    corrupt_rows = [("news", MIDNIGHT - 30 * HOUR, 2**63)]
    hourly_df = forecast.compute_hourly_traffic(
        make_stored_traffic_df(spark, steady_rows + corrupt_rows), date(2021, 11, 5)
    )
    assert [
        row[3]
        for row in collect_sorted_rows(forecast.forecast_hourly_traffic(hourly_df))
    ] == pytest.approx([100] * 24, 0.05)


def test_assigns_channels_to_nearest_centroid(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    query = """SELECT sp_channel, bucket % 86400 // 3600, sum(traffic)::DOUBLE FROM dated
               WHERE traffic > 0 AND record_date >= '1971' GROUP BY 1, 2
               QUALIFY sum(count(DISTINCT bucket)) OVER (PARTITION BY sp_channel) >= 24"""
    hourly_traffic = (
        pd.DataFrame(run_reference_query(data_dir, query))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    profiles = hourly_traffic.div(hourly_traffic.sum(axis=1), axis=0)

    result = pd.DataFrame(
        collect_sorted_rows(day_shapes.channel_profile_clusters(spark, data_dir))
    ).set_index(0)
    peak_hour = result[1]
    cluster = result[2]
    distance = result[3]

    assert peak_hour.to_dict() == profiles.idxmax(axis=1).to_dict()
    assert set(cluster) <= {0, 1, 2, 3}
    assigned_centroids = profiles.groupby(cluster).transform("mean")
    assert np.allclose(
        distance, np.linalg.norm(profiles - assigned_centroids, axis=1), atol=1e-6
    )
    for centroid in profiles.groupby(cluster).mean().to_numpy():
        assert (distance <= np.linalg.norm(profiles - centroid, axis=1) + 0.01).all()
    assert (distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("peaks", [{"a": 8, "b": 8}, {"a": 8, "b": 8, "c": 21}])
def test_channels_with_same_profile_share_cluster_regardless_of_volume(
    spark, tmp_path, peaks
):
    rows = [
        (channel, MIDNIGHT + hour * HOUR, 1024**index * (9 if hour == peak else 1))
        for index, (channel, peak) in enumerate(peaks.items())
        for hour in range(24)
    ]
    result = collect_sorted_rows(
        day_shapes.cluster_channels(
            make_stored_traffic_df(spark, rows), str(tmp_path / "means")
        )
    )
    assert [row[:2] for row in result] == list(peaks.items())
    assert result[0][2] == result[1][2]
    assert [row[3] for row in result] == pytest.approx([0] * len(peaks))
    assert spark.read.parquet(str(tmp_path / "means")).count() == len(
        set(peaks.values())
    )


def test_flags_scraper_but_not_busy_viewer_or_cache_server(spark, tmp_path):
    viewer_lines = [
        make_log_line(remote_addr=f"viewer{i}", status_auth="ok") for i in range(200)
    ]
    single_error_lines = [make_log_line(remote_addr="unlucky", status=404)]
    busy_lines = [
        make_log_line(remote_addr="busy", msec=MIDNIGHT + i) for i in range(300)
    ]
    scraping_lines = [
        make_log_line(
            remote_addr=client, request_uri=f"/{i}", status=403, status_auth="denied"
        )
        for client in ("scraper", "cache")
        for i in range(100)
    ]
    lines = [
        *viewer_lines,
        *single_error_lines,
        *busy_lines,
        *scraping_lines,
        make_log_line(server_addr="cache"),
        None,
    ]
    write_rows(tmp_path / "access_log.parquet", MESSAGE_SCHEMA, make_messages(*lines))

    scores_df = abusive_client_detection(spark, str(tmp_path))

    assert scores_df.count() == 203
    assert collect_sorted_rows(
        scores_df.where("suspect"), "remote_addr", "requests", "objects"
    ) == [("scraper", 100, 100)]
