"""Report entry points that run on a feed directory or on stored requests. Each decodes only the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.inputs import (
    InputSource,
    get_feed_source,
    read_input_installs,
    read_input_requests,
    read_input_site_reports,
    get_warehouse,
)
from logweir.operators.requests import request_records
from logweir.plans.archive import read_log_entries
from logweir.reports import (
    accounts,
    incidents,
    installs,
    pages,
    plugins,
    security,
    servers,
    sketches,
    traffic,
    visitors,
)
from logweir.sources.feeds import CACHE_MESSAGES

# Columns required to classify a request as a page view.
_PAGE_VIEW_COLUMNS = ("uri_request", "method", "response_code")


def traffic_cube(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute dashboard totals for every combination of day, product and status class."""
    return traffic.cube(
        read_input_requests(
            spark, data, "product", "account_id", "response_code", "response_size"
        )
    )


def user_agent_share(spark: SparkSession, data: InputSource) -> DataFrame:
    """Break down each product's traffic by user agent family and type, such as mobile or bot."""
    return traffic.compute_user_agent_share(
        read_input_requests(spark, data, "product", "user_agent", "response_size")
    )


def cache_hit_ratio(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the cache hit ratio per site and day, regardless of which directory the cache messages landed in."""
    source = get_feed_source(spark, data)
    return traffic.compute_cache_stats(
        request_records(
            [CACHE_MESSAGES],
            source.read,
            ["uri_request", "response_size", "additional"],
        )
    )


def account_daily_usage(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute daily and month-to-date data transfer per account."""
    return accounts.daily_usage(
        read_input_requests(spark, data, "account_id", "product", "response_size")
    )


def account_burst_bandwidth(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each account's daily peak and 95th-percentile five-minute transfer, for burstable billing."""
    return accounts.burst_bandwidth(
        read_input_requests(spark, data, "account_id", "response_size")
    )


def account_traffic_spikes(spark: SparkSession, data: InputSource) -> DataFrame:
    """Detect hours in which an account's traffic spikes relative to the previous day."""
    return accounts.traffic_spikes(
        read_input_requests(spark, data, "account_id", "client_ip")
    )


def unbilled_traffic(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find traffic not billed to any account, along with the most likely owner of each site."""
    return accounts.unbilled(
        read_input_requests(spark, data, "uri_request", "account_id", "response_size")
    )


def split_request_urls(spark: SparkSession, data: InputSource) -> DataFrame:
    """Build a lookup table of requested URLs, parsed into site, path and query."""
    return pages.url_dictionary(read_input_requests(spark, data, *_PAGE_VIEW_COLUMNS))


def site_top_pages(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each site's ten most viewed pages."""
    return pages.top_pages(
        read_input_requests(spark, data, *_PAGE_VIEW_COLUMNS, "client_ip")
    )


def site_referrers(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find the external referrers that send visitors to each site or hotlink its files."""
    return pages.referrers(
        read_input_requests(
            spark, data, *_PAGE_VIEW_COLUMNS, "referrer", "response_size"
        )
    )


def site_referral_rank(spark: SparkSession, data: InputSource) -> DataFrame:
    """Rank sites by their importance in the referral graph."""
    return pages.referral_rank(
        read_input_requests(
            spark, data, *_PAGE_VIEW_COLUMNS, "referrer", "response_size"
        )
    )


def broken_links(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find linked URLs that return 404 and report whether they ever succeeded."""
    return pages.broken_links(
        read_input_requests(spark, data, "uri_request", "response_code", "referrer")
    )


def page_click_depth(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each page's click depth from its site's home page."""
    return pages.click_depth(
        read_input_requests(spark, data, *_PAGE_VIEW_COLUMNS, "referrer")
    )


def visitor_sessions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Group requests into visitor sessions."""
    return visitors.sessions(
        read_input_requests(
            spark, data, *_PAGE_VIEW_COLUMNS, "client_ip", "user_agent", "response_size"
        )
    )


def page_transitions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count page-to-page transitions and exits for each page."""
    return visitors.compute_page_transitions(
        read_input_requests(spark, data, *_PAGE_VIEW_COLUMNS, "client_ip", "user_agent")
    )


def visitor_retention(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute retention for each daily cohort of new visitors."""
    return visitors.compute_retention(
        read_input_requests(spark, data, *_PAGE_VIEW_COLUMNS, "client_ip")
    )


def server_latency_percentiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute exact processing time percentiles per server and handler."""
    return servers.compute_latency_percentiles(
        read_log_entries(get_feed_source(spark, data))
    )


def server_peak_concurrency(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each server's peak concurrency and busy time, for sizing worker pools."""
    return servers.compute_peak_concurrency(
        read_log_entries(get_feed_source(spark, data))
    )


def noisy_accounts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the top three accounts by processing time per shared server and day."""
    return servers.find_noisy_accounts(read_log_entries(get_feed_source(spark, data)))


def host_error_incidents(spark: SparkSession, data: InputSource) -> DataFrame:
    """Detect consecutive hours in which a host's server error rate was at least 50%."""
    return servers.detect_error_incidents(
        read_input_requests(spark, data, "hostname", "account_id", "response_code")
    )


def silent_hosts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find hosts with log gaps of three hours or more."""
    return servers.detect_log_gaps(read_input_requests(spark, data, "hostname"))


def login_attack_bursts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Detect clients that POST to a site's login page many times within minutes."""
    return security.detect_login_bursts(
        read_input_requests(spark, data, *_PAGE_VIEW_COLUMNS, "client_ip")
    ).drop("first_attempt", "last_attempt")


def site_takeover_triage(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report takeover indicators for installs hit by brute-force attacks: login redirects, new users, new plugins."""
    bursts = security.detect_login_bursts(
        read_input_requests(spark, data, *_PAGE_VIEW_COLUMNS, "client_ip")
    )
    return incidents.takeover_indicators(
        bursts, read_input_site_reports(spark, data, "url", "plugins", "number_users")
    )


def login_attack_rings(spark: SparkSession, data: InputSource) -> DataFrame:
    """Group brute-force clients into attack rings based on shared target sites."""
    return security.find_attack_rings(login_attack_bursts(spark, data))


def scanning_clients(spark: SparkSession, data: InputSource) -> DataFrame:
    """Detect clients that scan many sites for nonexistent files."""
    return security.detect_scanners(
        read_input_requests(spark, data, "uri_request", "response_code", "client_ip")
    )


def plugin_adoption_daily(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the installs running each plugin per day."""
    return plugins.daily_adoption(
        read_input_site_reports(spark, data, "url", "plugins")
    )


def plugin_changes(spark: SparkSession, data: InputSource) -> DataFrame:
    """Detect plugin installations and removals by comparing consecutive site reports."""
    return plugins.detect_plugin_changes(
        read_input_site_reports(spark, data, "url", "plugins")
    )


def plugin_change_impact(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find plugins that break sites by comparing server errors a day before and after each installation or removal."""
    requests = read_input_requests(spark, data, "uri_request", "response_code")
    return incidents.change_impact(plugin_changes(spark, data), requests)


def frequent_plugin_sets(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find frequent plugin combinations that are worth testing together."""
    return plugins.mine_frequent_plugin_sets(
        read_input_installs(spark, data, "plugins")
    )


def outdated_sites(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find installs running a version older than the latest in the fleet."""
    return installs.find_outdated_installs(
        read_input_installs(spark, data, "hostname", "version")
    )


def dormant_sites(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find installs with no recent posts and report whether they still receive page views."""
    return installs.find_dormant_installs(
        read_input_installs(spark, data, "last_post"),
        read_input_requests(spark, data, *_PAGE_VIEW_COLUMNS),
    )


def unreported_blogs(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find blog sites missing from the nightly scan, and therefore from all software checks."""
    requests = read_input_requests(
        spark, data, "uri_request", "response_code", "hostname", "account_id"
    )
    return installs.find_unreported_sites(
        read_input_site_reports(spark, data, "url"), requests
    )


def database_host_load(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarize the load on each database server, for capacity and migration planning."""
    columns = (
        "hostname",
        "database_host",
        "database_name",
        "database_version",
        "number_posts",
        "number_comments",
    )
    return installs.database_load(read_input_installs(spark, data, *columns))


def comment_surges(spark: SparkSession, data: InputSource) -> DataFrame:
    """Detect spikes in an install's comment count, which usually indicate spam."""
    return installs.comment_surges(
        read_input_site_reports(spark, data, "url", "number_comments", "number_posts")
    )


def traffic_by_site_version(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count requests and server errors by each site's version and theme as of the request time."""
    reports = read_input_site_reports(spark, data, "url", "version", "theme")
    return installs.traffic_by_version(
        reports, read_input_requests(spark, data, "uri_request", "response_code")
    )


def approx_site_visitors(spark: SparkSession, data: InputSource) -> DataFrame:
    """Store visitor sketches and use them to estimate distinct visitors per site, per day and overall."""
    table = get_warehouse(spark, data).table(sketches.VISITOR_SKETCHES_TABLE)
    sketches.store_visitor_sketches(
        read_input_requests(spark, data, "uri_request", "client_ip"), table
    )
    return sketches.estimate_distinct_visitors(table.read())


def approx_response_size_quantiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate response size quantiles per product and day."""
    return sketches.estimate_response_size_quantiles(
        read_input_requests(spark, data, "product", "response_size")
    )


def approx_heavy_clients(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate each day's heavy-hitter clients without keeping a count for every IP address."""
    return sketches.find_heavy_hitters(read_input_requests(spark, data, "client_ip"))
