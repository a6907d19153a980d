"""Extract components from logged URLs without trimming or decoding. Malformed URLs are tolerated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from logweir.functions import ColumnOrName, as_column

# File extensions that distinguish static assets from pages.
ASSET_EXTENSIONS = ("css", "js", "png", "jpg", "gif", "ico", "woff")

_SCHEME_PATTERN = r"(?i:https?)://"
_SITE_URL_PATTERN = rf"\A{_SCHEME_PATTERN}[^/?#:]"
_SITE_PATTERN = rf"\A{_SCHEME_PATTERN}([^/?#:]*)"
_PATH_PATTERN = rf"\A(?:{_SCHEME_PATTERN}[^/?#]*)?([^?#]*)"
_QUERY_PATTERN = r"\A[^?#]*+\?([^#]*)"
_ASSET_SUFFIX_PATTERN = rf"\.(?i:{'|'.join(ASSET_EXTENSIONS)})"
# Matches a host followed by either no path or a path that does not end in an asset extension.
_PAGE_URL_PATTERN = (
    rf"{_SITE_URL_PATTERN}[^/?#]*+(?:(?!/)|[^?#]*+(?<!{_ASSET_SUFFIX_PATTERN}))"
)


def has_site(url: ColumnOrName) -> Column:
    """Return whether a URL has a host. Cheaper in a filter than a null check on ``url_site``."""
    return as_column(url).rlike(_SITE_URL_PATTERN)


def url_site(url: ColumnOrName) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without the port; null if there is no host."""
    return nullif(lower(regexp_extract(url, _SITE_PATTERN, 1)), lit(""))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path from a URL or bare request target, defaulting to ``/`` if empty."""
    return coalesce(
        nullif(regexp_extract(url, _PATH_PATTERN, 1), lit("")),
        when(isnotnull(url), "/"),
    )


def url_query(url: ColumnOrName) -> Column:
    """Extract the query string between the first ``?`` and any fragment; null if there is no ``?``."""
    return when(
        as_column(url).rlike(_QUERY_PATTERN), regexp_extract(url, _QUERY_PATTERN, 1)
    )


def is_asset(path: ColumnOrName) -> Column:
    """Return whether a path ends in one of ``ASSET_EXTENSIONS`` (case-insensitive)."""
    return as_column(path).rlike(_ASSET_SUFFIX_PATTERN + r"\z")


def is_page(url: ColumnOrName) -> Column:
    """Return whether a URL has a host and is not a static asset, using a single regex match."""
    return as_column(url).rlike(_PAGE_URL_PATTERN)
