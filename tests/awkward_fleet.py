"""Generate fleet feeds that combine all edge cases. All data, including the malformed payloads, is synthetic.

Values have low cardinality to produce many ties. Timestamps fall on and around hour, window and session
boundaries. A single duplicated request accounts for a third of all rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from logweir.sources.feeds import (
    ACCESS_MESSAGES,
    APACHE_4GH_LOG,
    CACHE_MESSAGES,
    IIS6_LOG,
    IIS7_LOG,
    MESSAGE_FEEDS,
    REQUEST_FEEDS,
    SITE_MESSAGES,
    Feed,
    Folder,
    ServerLogFeed,
)
from tests.building import FeedBuilder, local_time

DAYS = (
    "2014-11-18",
    "2014-11-19",
    "2014-11-20",
    "2014-11-25",
    "2014-11-30",
    "2014-12-01",
)
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = ("a", "A", " a", "", "-", "é", "～", "😀")
SITES = (
    "a.example",
    "A.Example",
    "www.a.example",
    "b.example:8080",
    "É.example",
    "😀.example",
    "10.0.0.1",
    "",
    ":80",
)
PAGES = (
    "/",
    "/",
    "",
    "/a",
    "/A",
    "/b/",
    "/b/c",
    "/😀",
    "/～",
    "/a#top?x",
    "/x.CSS",
    "/y.js\n",
    "/tab\there",
    "/12",
)
LOGINS = (
    "/wp-login.php",
    "/wp-login.php",
    "/blog/WP-Login.PHP",
    "/wp-login.php/",
    "/wp-login.php\n",
)
CLIENTS = (
    "10.0.0.1",
    "10.0.0.2",
    "10.0.0.300",
    "10.0.0.3\n",
    "2001:db8::1",
    "10.0.0.1, 10.0.0.2",
    "",
    "😀",
    "～",
)
AGENTS = (
    "Lark/1 Mobile",
    " lark/2 ",
    "SomeBOT/1 mobile",
    "/odd",
    "plain",
    "-",
    " ",
    "",
    "a\tb\r\nc",
)
NUMBERS = (
    0,
    7,
    7,
    -3,
    "12",
    "+5",
    2.9,
    -2.9,
    "1.5e2",
    "1e-2",
    2**31,
    2**40,
    10**19 + 7,
    "1,024",
    "",
    True,
    None,
)
BAD_TIMES = (
    "13:05:00",
    "2014-02-30 10:00:00",
    "2014-02-30T10:00:00",
    "2014-11-20T24:00:00",
    "2014-11-20",
    "",
    None,
)
BAD_PAYLOADS = (
    None,
    "",
    "null",
    "17",
    '"text"',
    "oops",
    "{",
    '{"dl":"x"',
    '[{"dl":"x"},',
    "{} {}",
    "{}",
    "[]",
    "[[]]",
)
GAP_SECONDS = (0, 0, 0.001, 1, 1, 59.999, 60, 299, 300, 1800, 1800.001, 1801, 3600)
PLUGIN_VALUES = (
    None,
    [],
    {},
    ["a", "b"],
    "a",
    3,
    [None, {}],
    {"0": 7, "1": True, "2": None, "3": ["a"], "4": 1.5},
)
RELOAD_ORDERS = (
    ("2014-11-20 13:20 -0700\n", "2014-11-20 15:00"),
    ("2014-11-21 02:29 +0530", "2014-11-20 22:01 +0000"),
    ("2014-11-30 23:00", "2014-12-01 00:01"),
    ("2014-12-31 23:00", "2015-01-01 02:00"),
    ("2014-11-20 13:40", "2014-11-20 13:10"),
    ("2014-11-20 13:00", "2014-11-20 13:00"),
    ("2014-11-31 13:00", "2014-12-01 13:00"),
    ("", "2014-11-20 13:00"),
    ("2014-11-20 13:00", None),
)


class _FleetGenerator:
    def __init__(self, feeds: FeedBuilder, seed: int):
        self.feeds = feeds
        self.random = Random(seed)
        self.pick = self.random.choice

    def rarely(self) -> bool:
        return self.random.random() < 0.04

    def or_null(self, value):
        return None if self.rarely() else value

    def with_gaps(self, fields: dict) -> dict:
        return {
            key: self.or_null(value)
            for key, value in fields.items()
            if not self.rarely()
        }

    def moment(self) -> datetime:
        return local_time(
            f"{self.pick(DAYS)} {self.pick((0, 12, 13, 14, 23)):02}:{self.pick((0, 29, 30, 59)):02}"
        )

    def folder(self, feed: Feed, time: datetime) -> Folder:
        if self.rarely():
            return self.pick(((2014, 11, 31, 0), (2014, 13, 1, 0), (2014, 11, 20, 24)))[
                : len(feed.levels)
            ]
        offset_hours = (
            self.pick((-7, -1, 1, 24, 48, 49, 9000))
            if self.random.random() < 0.1
            else 0
        )
        return feed.folder_for(time + timedelta(hours=offset_hours))

    def iso(self, time: datetime) -> str | None:
        if self.rarely():
            return self.pick(BAD_TIMES)
        other_zone = time.astimezone(
            timezone(timedelta(hours=5, minutes=30))
        ).isoformat()
        utc = f"{time.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%S.%f}Z"
        return self.pick(
            (
                other_zone,
                utc,
                f"{time:%Y-%m-%dT%H:%M:%S.%f}999-0700",
                time.replace(tzinfo=None).isoformat(),
            )
        )

    def send(self, feed: Feed, time: datetime, payload: object) -> None:
        received_at = time + timedelta(
            hours=self.pick((0, 0, 0, 1, 30, -7)),
            microseconds=self.pick((0, 999, 2500)),
        )
        text = json.dumps(
            payload, ensure_ascii=self.pick((True, False)), indent=self.pick((None, 1))
        )
        for _ in range(2 if self.rarely() else 1):
            self.feeds.message(
                received_at.isoformat(), feed, text, self.folder(feed, time)
            )
        self.feeds.repeat_last(feed, int(self.rarely()))

    def log(
        self, feed: ServerLogFeed, time: datetime, site: str, path: str, request: dict
    ) -> None:
        uri_prefix = {IIS6_LOG: self.pick((f"HTTPS://{site}", "")), IIS7_LOG: ""}.get(
            feed, site
        )
        fields = {
            "site_name": site,
            "uri_stem": uri_prefix + path,
            "uri_query": self.pick(("", "", "?q=1?2", "?")),
            "proc_time_us": self.pick(
                (-1, 0, 1, 1000, 10**6, 10**6, 6 * 10**7, 4 * 10**9)
            ),
            "handler": self.pick(NAMES[:2]),
            "record_uniq": self.pick(NAMES),
            **request,
        }
        fields = {name: self.or_null(value) for name, value in fields.items()}
        if self.rarely():
            fields["request_time"] = self.pick(BAD_TIMES)
        size = self.pick((-1, 0, 7, 7, 2**33))
        for _ in range(2 if self.rarely() else 1):
            self.feeds.log(
                time.isoformat(),
                feed,
                self.folder(feed, time),
                bytes_sent=size,
                **fields,
            )

    def event(self, time: datetime, site: str, path: str, request: dict) -> dict:
        fields = {
            "event_time_iso8601": self.iso(time),
            "prnm": self.pick(NAMES[:3]),
            self.pick(("xid", "cid")): self.pick((request["customer_id"], 42)),
            self.pick(("ua", "us", "UA")): request["user_agent"],
            "fqdn": request["server_name"],
            "uip": request["client_ip"],
            "http_method": request["method"],
            "dl": f"http://{site}{path}",
            "dr": request["referrer"],
            "res_code": self.pick(NUMBERS) if self.rarely() else request["status"],
            "res_size": self.pick(NUMBERS),
            "duration": self.pick(NUMBERS),
            "residual": self.pick(
                (
                    "cache=HIT",
                    "a Cache=miss cache=hit",
                    "xcache=hit",
                    "cache=",
                    "cache=hit\tb",
                )
            ),
            "extra": self.pick(({"on": False}, [1])),
        }
        return self.with_gaps(fields)

    def episode(self) -> None:
        """Generate one client's requests for a random scenario: a visit, brute-force logins, a scan or a host outage."""
        scenario = self.pick(("visit", "visit", "guess", "scan", "outage"))
        feed = self.pick(REQUEST_FEEDS)
        time = self.moment()
        site = self.pick(SITES)
        path = "/"
        client = {
            "client_ip": self.pick(CLIENTS),
            "user_agent": self.pick(AGENTS),
            "customer_id": self.pick(NAMES),
            "server_name": self.pick(NAMES),
        }
        for _ in range(self.pick((1, 3, 8, 30))):
            time += timedelta(
                seconds=self.pick(
                    GAP_SECONDS if scenario == "visit" else GAP_SECONDS[:9]
                )
            )
            request = client | {
                "method": (
                    "POST"
                    if scenario == "guess"
                    else self.pick(("GET", "GET", "GET", "get"))
                ),
                "status": self.pick(
                    {"scan": (404,), "outage": (500, 599, 600)}.get(
                        scenario, (200, 200, 200, 302, 99)
                    )
                ),
                "referrer": self.pick(
                    (
                        f"http://{site}{path}",
                        f"HTTP://{self.pick(SITES)}?x",
                        "-",
                        "ftp://a.example",
                    )
                ),
            }
            site = self.pick(SITES) if scenario == "scan" else site
            path = self.pick(LOGINS if scenario == "guess" else PAGES)
            if isinstance(feed, ServerLogFeed):
                self.log(feed, time, site, path, request)
            else:
                event = self.event(time, site, path, request)
                batch = self.pick(
                    ([event], [event, event], [None, event, "stray", [event], {}])
                )
                self.send(
                    feed,
                    time,
                    batch if (feed is ACCESS_MESSAGES) != self.rarely() else event,
                )

    def plugins(self) -> object:
        names = self.random.choices(NAMES, k=self.pick((1, 3, 6)))
        entries = {
            str(index): {"pnum": index, "pname": self.or_null(name)}
            for index, name in enumerate(names, start=8)
        }
        variants = (
            entries,
            [{key: entry} for key, entry in entries.items()],
            dict(zip(NAMES, names)),
        )
        return self.pick((*variants, self.pick(PLUGIN_VALUES)))

    def report(self) -> None:
        time = self.moment() + timedelta(milliseconds=self.pick((0, 0, 1)))
        fields = {
            "event_time_iso8601": self.iso(time),
            "url": self.pick(
                (
                    f"http://{self.pick(SITES)}{self.pick(('', '/', '/blog'))}",
                    "http://a.example",
                )
            ),
            "fqdn": self.pick(NAMES),
            "db_host": self.pick(("LocalHost", "db", "db", "db", "DB", " db")),
            "db_name": self.pick(NAMES),
            "db_port": self.pick((3306, "3306")),
            "db_version": self.pick(NAMES),
            "last_post": self.iso(
                time
                - timedelta(
                    days=self.pick((-1, 180, 999)), milliseconds=self.pick((-1, 0))
                )
            ),
            "num_comments": self.pick((0, 99, 100, 200, 2**31 - 1, -5, "x")),
            "num_posts": self.pick((*NUMBERS, -(2**31))),
            "theme": "plain",
            "version": self.pick(
                ("4.0",) * 6
                + ("4.0.0", " 4 ", "3.9.10", "3.9.2", "4.1-beta", "1.2.3.4", "4.2\n")
            ),
            "plugins": self.plugins(),
        }
        self.send(SITE_MESSAGES, time, self.with_gaps(fields))


def write_edge_case_fleet(output_dir: Path, seed: int = 1) -> str:
    """Write the fleet's tables to ``output_dir`` and return its path."""
    feeds = FeedBuilder(output_dir)
    generator = _FleetGenerator(feeds, seed)
    for _ in range(250):
        generator.episode()
    for _ in range(500):
        generator.report()
    for feed in MESSAGE_FEEDS:
        for payload in BAD_PAYLOADS:
            feeds.message("2014-11-20 13:00", feed, payload)

    feeds.cached(
        "2014-11-20 12:00",
        dl="http://never-reported.example/wp-login.php",
        res_code=302,
    )

    hot_key_fields = {
        "method": "GET",
        "status": 200,
        "client_ip": CLIENTS[0],
        "customer_id": "a",
        "server_name": "a",
    }
    feeds.log(
        "2014-11-20 13:59:30",
        uri_stem="a.example/",
        uri_query="",
        record_uniq="a",
        proc_time_us=5,
        **hot_key_fields,
    )
    feeds.cached(
        "2014-11-20 13:59:30",
        dl="http://a.example/",
        http_method="GET",
        res_code=200,
        uip=CLIENTS[0],
    )
    feeds.repeat_last(APACHE_4GH_LOG, 1000)
    feeds.repeat_last(CACHE_MESSAGES, 500)

    starts, ends = zip(*RELOAD_ORDERS)
    reprocess_requests = {
        "request_id": range(len(RELOAD_ORDERS)),
        "start_time": starts,
        "end_time": ends,
        "notify": ["-"] * len(RELOAD_ORDERS),
    }
    pq.write_table(
        pa.table(reprocess_requests), output_dir / "reprocess_requests.parquet"
    )
    return feeds.write_tables()
