"""Column expressions over HTTP request rows, shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    lower,
    substring_index,
    when,
)

from logweir.functions import ColumnOrName, as_column, urls

# User agent substrings that identify bots.
BOT_KEYWORDS = ("bot", "crawl", "spider")

# Case-insensitive suffix of the WordPress login path.
_LOGIN_PATH = r"(?i)/wp-login\.php\z"
_IPV4 = r"\A\d{1,3}(?:\.\d{1,3}){3}\z"


def site() -> Column:
    """Return the requested site, aliased as ``site``."""
    return urls.url_site("uri_request").alias("site")


def path() -> Column:
    """Return the requested path, aliased as ``path``."""
    return urls.url_path("uri_request").alias("path")


def has_site() -> Column:
    """Return whether the request URL includes a site."""
    return urls.has_site("uri_request")


def has_client_and_site() -> Column:
    """Return whether the request has both a client IP and a site."""
    return col("client_ip").isNotNull() & has_site()


def bytes_served() -> Column:
    """Return the response size. Servers log an unknown size as negative or null; both are treated as 0."""
    return greatest("response_size", lit(0))


def has_status(code: int) -> Column:
    """Return whether the response has the given status code."""
    return col("response_code") == code


def is_client_error() -> Column:
    """Return whether the response has a 4xx status code."""
    return col("response_code").between(400, 499)


def is_server_error() -> Column:
    """Return whether the response has a 5xx status code."""
    return col("response_code").between(500, 599)


def status_class() -> Column:
    """Return the first digit of the status code, or null for codes outside 100-599."""
    code = col("response_code")
    return when(code.between(100, 599), (code / 100).cast("int"))


def is_successful_get() -> Column:
    """Return whether the request is a GET with status 200."""
    return (col("method") == "GET") & has_status(200)


def is_page_view() -> Column:
    """Return whether the request is a successful GET on a known site, excluding static assets."""
    return is_successful_get() & urls.is_page("uri_request")


def is_login_page() -> Column:
    """Return whether the requested path is a WordPress login page."""
    return path().rlike(_LOGIN_PATH)


def is_login_attempt() -> Column:
    """Return whether the request is a login page POST with a client IP and a site, regardless of status."""
    return (col("method") == "POST") & has_client_and_site() & is_login_page()


def is_bot_user_agent(user_agent: ColumnOrName) -> Column:
    """Return whether a user agent contains any of ``BOT_KEYWORDS`` (case-insensitive); false for null."""
    return coalesce(lower(user_agent).rlike("|".join(BOT_KEYWORDS)), lit(False))


def mask_address(address: ColumnOrName) -> Column:
    """Zero the last octet of an IPv4 address. Any other value becomes null because it could identify a client."""
    return when(
        as_column(address).rlike(_IPV4),
        concat(substring_index(address, ".", 3), lit(".0")),
    )
