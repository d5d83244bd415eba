"""Registries of live tables and of jobs that run on a data directory, keyed by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from edgemeter.plans.audience import abuse, reach, token_rings
from edgemeter.plans.billing import charges, disputes, invoices
from edgemeter.plans.capacity import cache_sizing, curves, load, rollups
from edgemeter.plans.delivery import caching, content, customer_logs, performance
from edgemeter.plans.devices import reported, whereabouts
from edgemeter.plans.metering import backfill, traffic, upkeep
from edgemeter.plans.models import (
    cache_misses,
    day_shapes,
    download_time,
    forecast,
    sampling,
)
from edgemeter.plans.offsets import ranges, replay, resume, submissions
from edgemeter.plans.quality import log_health, parsing, salvage
from edgemeter.plans.topology import hierarchy, offload
from edgemeter.sinks.table_store import TableStore
from edgemeter.streaming import (
    alerts,
    archive,
    channel_usage,
    corrections,
    device_bandwidth,
    device_watch,
    heavy_clients,
    node_traffic,
    recovery,
    sessions,
)
from edgemeter.streaming.runner import StreamJob

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        alerts.stream_error_alerts,
        archive.raw_log_archive,
        channel_usage.stream_channel_daily_totals,
        channel_usage.stream_sliding_bandwidth,
        channel_usage.stream_quota_crossings,
        corrections.stream_traffic_deduplicated,
        corrections.stream_traffic_late_split,
        device_bandwidth.device_bandwidth_stream,
        device_bandwidth.bandwidth_event_publish,
        device_watch.stream_device_latest,
        device_watch.stream_reported_vs_metered,
        heavy_clients.approx_heavy_clients,
        node_traffic.node_traffic_stream,
        node_traffic.node_traffic_database_commit,
        node_traffic.metering_health_journal,
        recovery.lost_offset_recovery,
        sessions.stream_viewer_sessions,
        abuse.abusive_client_detection,
        reach.approx_unique_clients,
        reach.approx_returning_clients,
        token_rings.shared_token_rings,
        charges.channel_p95_billing,
        charges.channel_daily_peak,
        charges.node_peak_cost_share,
        disputes.metered_line_items,
        disputes.metering_reconciliation,
        disputes.resent_line_overbilling,
        disputes.late_traffic_restatement,
        invoices.channel_monthly_invoice,
        cache_sizing.cache_capacity_curve,
        curves.node_bandwidth_curve,
        curves.channel_traffic_spikes,
        curves.node_silence_gaps,
        curves.traffic_prorated,
        load.top_channels_per_node,
        load.server_load_balance,
        load.peak_concurrent_downloads,
        rollups.traffic_rollups,
        caching.byte_range_coverage,
        caching.object_reuse_intervals,
        caching.next_object_prefetch,
        content.top_objects,
        content.hotlink_traffic,
        customer_logs.customer_log_delivery,
        performance.cache_hit_ratio,
        performance.channel_service_levels,
        performance.upstream_health,
        performance.approx_latency_quantiles,
        reported.device_bandwidth_daily,
        whereabouts.device_state_history,
        whereabouts.traffic_by_device_location,
        backfill.node_traffic_backfill,
        traffic.traffic_partials_by_batch,
        traffic.traffic_local_time,
        upkeep.traffic_store_compaction,
        upkeep.traffic_totals_upsert,
        cache_misses.cache_miss_classifier,
        day_shapes.channel_profile_clusters,
        download_time.download_time_regression,
        forecast.channel_traffic_forecast,
        sampling.traffic_weighted_sample,
        ranges.batch_offset_ranges,
        ranges.traffic_by_offset_range,
        ranges.offset_coverage_audit,
        replay.ledger_commit_replay,
        resume.offset_resume_points,
        resume.ledger_compare_and_set,
        submissions.submit_id_audit,
        log_health.log_arrival_delay,
        log_health.log_field_profile,
        log_health.download_reassembly,
        parsing.log_records_typed,
        parsing.log_lines_quarantine,
        parsing.bandwidth_events_typed,
        parsing.strict_batch_validation,
        salvage.quarantine_salvage,
        offload.origin_offload,
        hierarchy.upstream_chain_roots,
        hierarchy.upstream_failure_reach,
    )
}


class LiveJob(NamedTuple):
    """Functions to update a live table from the message streams in ``inputs`` and to read it."""

    start: Callable[..., StreamJob]
    read: Callable[[TableStore], DataFrame]
    inputs: tuple[str, ...] = ("access_log",)


LIVE_TABLES: dict[str, LiveJob] = {
    "daily_totals": LiveJob(
        channel_usage.start_daily_totals, channel_usage.read_daily_totals
    ),
    "sliding_bandwidth": LiveJob(
        channel_usage.start_sliding_bandwidth, channel_usage.read_sliding_bandwidth
    ),
    "quota_crossings": LiveJob(
        channel_usage.start_quota_crossings, channel_usage.read_quota_crossings
    ),
    "deduplicated_traffic": LiveJob(
        corrections.start_deduplicated_metering, corrections.read_deduplicated_traffic
    ),
    "late_split": LiveJob(corrections.start_late_split, corrections.read_late_split),
    "incidents": LiveJob(alerts.start_error_alerts, alerts.read_incidents),
    "viewer_sessions": LiveJob(sessions.start_viewer_sessions, sessions.read_sessions),
    "heavy_clients": LiveJob(
        heavy_clients.start_heavy_clients, heavy_clients.read_heavy_clients
    ),
    "device_latest": LiveJob(
        device_watch.start_device_latest,
        device_watch.read_device_latest,
        ("bandwidth_feed",),
    ),
    "reported_vs_metered": LiveJob(
        device_watch.start_reported_vs_metered,
        device_watch.read_reported_vs_metered,
        ("access_log", "bandwidth_feed"),
    ),
}
