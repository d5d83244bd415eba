"""Explicit schemas for the log line and every input table. Schemas are never inferred."""

from typing import NamedTuple

BYTES_TYPE = "decimal(38,0)"
"""SQL type for byte counts. Individual values fit in 64 bits, but their sums can overflow."""

BLANK_VALUES = ("-", "")
"""Placeholders for a missing value in a log line's text field."""

TOPIC_PARTITION_KEY = ("topic", "partition_num")
MESSAGE_ID_COLUMNS = (*TOPIC_PARTITION_KEY, "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_ID_COLUMNS)
TRAFFIC_KEY = ("sp_channel", "node_tag", "record_time")

MESSAGE_SCHEMA = (
    "topic string, partition_num bigint, msg_offset bigint, arrived_at timestamp, "
    "msg_key string, payload string"
)
DEVICE_READINGS_SCHEMA = "uuid string, sp string, bandwidth double, location array<int>"
OFFSET_LEDGER_SCHEMA = "topic string, partition_num bigint, from_offset bigint"
BATCH_RANGES_SCHEMA = (
    "attempt_id bigint, batch_time timestamp, topic string, partition_num bigint, "
    "from_offset bigint, until_offset bigint"
)
STORED_TRAFFIC_SCHEMA = f"submit_id bigint, sp_channel string, node_tag string, record_time string, traffic {BYTES_TYPE}"
CHANNEL_TARIFFS_SCHEMA = (
    "tariff_id bigint, sp_channel string, billing_method string, unit_price decimal(12,4), "
    "minimum_charge decimal(12,2), time_zone string, valid_from timestamp, valid_until timestamp"
)

TABLE_SCHEMAS = {
    "access_log": MESSAGE_SCHEMA,
    "bandwidth_feed": MESSAGE_SCHEMA,
    "device_readings": DEVICE_READINGS_SCHEMA,
    "offset_ledger": OFFSET_LEDGER_SCHEMA,
    "batch_ranges": BATCH_RANGES_SCHEMA,
    "traffic_store": STORED_TRAFFIC_SCHEMA,
    "channel_tariffs": CHANNEL_TARIFFS_SCHEMA,
}


class LogField(NamedTuple):
    """An access-log field and the SQL type that its raw text must parse as."""

    position: int
    name: str
    kind: str

    @property
    def column_type(self) -> str:
        return BYTES_TYPE if self.kind == "bigint" else self.kind


# The access-log format: name and type of each pipe-separated field, in line order.
_LOG_FORMAT = """
    http_x_session_id string, sp_channel string, msec double, request_method string,
    request_uri string, status int, response_time double, response_header_length int,
    segment_bytes_sent bigint, is_hit string, remote_port int, remote_addr string,
    device_id string, device_node string, http_referer string, upstream_response_time double,
    request_length int, http_user_agent string, host string, upstream_connect_time double,
    scheme string, duration double, remote_user string, server_addr string, server_port string,
    msec_first double, bytes_sent bigint, segment_type int, upstream_addr string,
    status_auth string, http_range string, server_protocol string, body_bytes_sent bigint,
    request_time double, ant_auth_info string, content_type string, cache_control string,
    ant_log_append string, unknown string
"""

LOG_FIELDS = tuple(
    LogField(position, *entry.split())
    for position, entry in enumerate(_LOG_FORMAT.split(","))
)
LOG_FIELD_NAMES = tuple(field.name for field in LOG_FIELDS)
NUMERIC_LOG_FIELDS = tuple(field for field in LOG_FIELDS if field.kind != "string")

TYPED_RECORD_SCHEMA = (
    "topic string, partition_num bigint, msg_offset bigint, "
    + ", ".join(f"`{field.name}` {field.column_type}" for field in LOG_FIELDS)
)
