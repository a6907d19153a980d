"""Explicit schemas for the feeds and the two main tables. No job uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()


def _column(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


# A single delivery of a queue message.
MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LONG),
        StructField("received_at", TIME),
        StructField("json", TEXT),
    ]
)

# The Avro record that the collectors write for both Apache and IIS, in field order.
LOG_ENTRY_SCHEMA = StructType(
    [
        StructField("client_ip", TEXT),
        StructField("client_id", TEXT),
        StructField("remote_user", TEXT),
        StructField("request_time", TEXT),
        StructField("method", TEXT),
        StructField("uri_stem", TEXT),
        StructField("uri_query", TEXT),
        StructField("http_version", TEXT),
        StructField("status", INT),
        StructField("bytes_sent", LONG, nullable=False),
        StructField("bytes_received", LONG, nullable=False),
        StructField("referrer", TEXT),
        StructField("user_agent", TEXT),
        StructField("keepalive_reqs", INT),
        StructField("handler", TEXT),
        StructField("file_name", TEXT),
        StructField("proc_time_us", LONG),
        StructField("customer_id", TEXT),
        StructField("site_name", TEXT),
        StructField("server_name", TEXT),
        StructField("server_port", INT),
        StructField("log_source", TEXT),
        StructField("log_type", TEXT),
        StructField("record_uniq", TEXT),
    ]
)

# An operator's request to reload a range of hours.
RELOAD_ORDER_SCHEMA = StructType(
    [
        StructField("request_id", LONG),
        StructField("start_time", TEXT),
        StructField("end_time", TEXT),
        StructField("notify", TEXT),
    ]
)

# The common schema that all six request feeds are normalized to.
REQUEST_SCHEMA = StructType(
    [
        _column("product", TEXT, "Hosting product that served the request"),
        _column("account_id", TEXT, "Customer account that owns the site"),
        _column("hostname", TEXT, "Machine that served the request"),
        _column("client_ip", TEXT, "Client address as logged"),
        _column("event_time", TIME, "Start of the request, to the millisecond"),
        _column("method", TEXT, "HTTP method"),
        _column("uri_request", TEXT, "Requested URL with its query string"),
        _column("http_version", TEXT, "Protocol version"),
        _column("response_code", INT, "HTTP status"),
        _column("response_size", LONG, "Bytes sent to the client"),
        _column("referrer", TEXT, "Referring URL as the client sent it"),
        _column("user_agent", TEXT, "User agent as the client sent it"),
        _column(
            "request_duration",
            LONG,
            "Whole part of the duration, in the unit of the sender",
        ),
        _column("additional", TEXT, "Rest of the log line"),
    ]
)
REQUEST_COLUMNS = tuple(REQUEST_SCHEMA.names)

ACCESS_LOGS_SCHEMA = StructType(
    [
        *REQUEST_SCHEMA,
        _column("job_id", TEXT, "Local hour that was loaded, as yyyyMMddHH"),
    ]
)

PLUGIN_MAP_TYPE = MapType(
    TEXT, StructType([StructField("pnum", TEXT), StructField("pname", TEXT)])
)

SITE_INVENTORY_SCHEMA = StructType(
    [
        _column("product", TEXT, "Hosting product of the install"),
        _column("hostname", TEXT, "Machine that runs the install"),
        _column("event_time", TIME, "When the install was scanned"),
        _column("database_host", TEXT, "Database server, possibly localhost"),
        _column("database_name", TEXT, "Database of the install"),
        _column("database_port", TEXT, "Database port, kept as text"),
        _column("database_socket", TEXT, "Socket of a local database"),
        _column("database_version", TEXT, "Version of the database server"),
        _column("last_post", TIME, "Time of the newest post"),
        _column("number_comments", INT, "Comments so far"),
        _column("number_posts", INT, "Posts so far"),
        _column("number_users", INT, "Registered users"),
        _column("options_table", TEXT, "Table that holds the settings of the install"),
        _column(
            "plugins_map",
            PLUGIN_MAP_TYPE,
            "Slot and name of each plugin in one element of the plugin list",
        ),
        _column("theme", TEXT, "Active theme"),
        _column("url", TEXT, "Address that names the install"),
        _column("version", TEXT, "Version of the blog software"),
        _column("job_id", TEXT, "Local day that was loaded, as yyyyMMdd"),
    ]
)

# The scalar fields of a site report.
SITE_REPORT_SCHEMA = StructType(
    [
        field
        for field in SITE_INVENTORY_SCHEMA
        if field.name not in ("plugins_map", "job_id")
    ]
)
SITE_REPORT_COLUMNS = tuple(SITE_REPORT_SCHEMA.names)
