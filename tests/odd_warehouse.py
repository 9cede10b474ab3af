"""Generate a small test warehouse of edge-case rows. All values are synthetic and many are deliberately corrupt.

Each field usually takes a typical value and is otherwise drawn from a pool of edge cases. The data is skewed:
one file, one visitor, one timestamp, one batch and one request id each account for about a third of their table.
"""

import datetime
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from hitmill.schema import LOG_FIELDS
from hitmill.sources.tables import SCHEMAS

BROWSERS = [
    "Navira/5.0 (Lumora OS 11) Vexlund/61.1",
    "Navira/5.0 (Droska 13) Sizizol/124.0 🦊",
]
BOTS = [
    "ZorpBot/1.2",
    "ZorpBot/٣",
    "Solo",
    "x Wing/1",
    "Quill/4",
    "Navira/5.0 (Droska 13) ZorpBot/2",
    "tail end",
]
OTHER_AGENTS = [
    None,
    "",
    "-",
    "ZorpBot",
    "zorpbot/1",
    "Solo 2",
    "HQ Wing/1",
    "QuillPad",
    "tail",
    "fetch-http/1",
    "Ã¼",
]
CLIENTS = [
    "203.0.113.5",
    "203.0.113.6",
    "203.0.114.255",
    "2001:DB8::1",
    "2001:db8:0:0:0:0:0:1",
]
EDGE_CASE_ADDRESSES = [
    *(
        "10.1.2.3",
        "10.255.255.255",
        "11.0.0.0",
        "192.0.2.7",
        "2001:db8:bad::9",
        "::ffff:10.1.2.3",
        "::",
        "1::",
    ),
    *(
        None,
        "",
        "-",
        "203.0.113.05",
        "fe80::1%eth0",
        "1.2.3.4%x",
        "[::1]",
        "1.2.3.4:80",
        " 1.2.3.4",
        "1.2.3.4\n",
    ),
]
EDGE_CASE_FORWARDED_HEADERS = [
    "203.0.113.5,10.0.0.1",
    "unknown, 203.0.113.5",
    ", 1.2.3.4",
    ",,",
    "203.0.113.6, ",
    "a , ::1 ,b",
]
PAGES = [
    "/",
    "/search?q=a+b",
    "/records/1",
    "/records/2/notes",
    "/download/1.pdf",
    "/help/",
    "/robots.txt",
]
EDGE_CASE_URIS = [
    *(
        None,
        "",
        "//items//42",
        "///a.js",
        "/app.js?v=3",
        "/places/mexico",
        "/a.css;v=1",
        "/a;b/c.png#x",
        "/logo.PNG",
    ),
    *(
        "/admin/a.png",
        "//admin/x\ny",
        "/d/7",
        "/d/a",
        "http://[::1]:80/x.js",
        "http://[bad/x",
        "x://h]/",
        " \t/a.j\ns",
    ),
    *(
        "/search?x=1&q=%C3%9C+%20b%&q=2",
        "/search?q=%ED%A0%80%F0%9F",
        "/search?q=+",
        "/search#?q=a",
        "/search?aq=1",
    ),
    *(
        "/search?q=ΟΔΟΣ",
        "/searching?q=1",
        "/caf\xc3\xa9",
        "/caf\xe9",
        "/a//b/",
        "/admin/mexico",
        "/" + "x/" * 300,
    ),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "-",
    "2024-02-30T00:00:00Z",
    "2024-03-05T10:00:00",
    "2024-03-05T24:00:00Z",
    "2024-3-5T1:00:00Z",
]
EDGE_CASE_NUMBERS = [
    *(None, "", "-", "099", "600", "200\n", " 1", "1e3", "٢٠٠"),
    *("-1", "1.5", "0.000", "9" * 13, "181.0", "90.0"),
]
REFERRERS = [
    "https://a.example/",
    "https://a.example/records/1?x#y",
    "https://find.example/?q=1",
    "",
    "-",
]
EDGE_CASE_REFERRERS = [
    *(
        None,
        "a.example",
        "://x",
        "https://",
        "HTTP://u@p@WWW.A.example:8080/",
        "app+x://www.www.b:/",
        "x://www.",
    ),
    *(f"https://a.example{uri}" for uri in EDGE_CASE_URIS),
]
ACCEPT_HEADERS = [
    "text/html",
    "*/*",
    "",
    "application/ld+json;q=0.9, TEXT/Html ; q=0.90",
]
EDGE_CASE_ACCEPT_HEADERS = [
    None,
    "a/b;q=0",
    "x, a/b;q=.5;q=0,c/d;q=1",
    "a/b;level=1; Q=2 ,c/d",
    "a%2Bb/c",
    "a/b;q=0.0x",
    ";q=3,a/b",
]
EDGE_CASE_LINES = [
    *(
        "",
        " ",
        "null",
        "[1]",
        "{}",
        "{ }",
        '{"a":1,}',
        '{"a":NaN}',
        "{'a':1}",
        '{"a":"\\xZZ"}',
        '{"a":{"b":1}',
    ),
    *(
        '{"a":1}]',
        '{"a":1} {"b":2}',
        '{"a":"x\ty"}',
        '{"a":"x\ny"}',
        '\ufeff{"request_uri":"/a.js"}',
        '{"a":01}',
    ),
    *('{"request_uri":\r"/a.js"}', '{"request_uri":null}'),
    '{"request_uri":1,"request_uri":"/a.js","\\u0061":[{}]," :":-1e3}',
]
RULES = [
    *(("path", glob) for glob in ("/admin/*", "/d/[!0-5a]", "/admin/*", "/never?")),
    *(("extension", suffix) for suffix in ("js", "png", "ico", "co", ".css")),
    *(
        ("bot", regex)
        for regex in (r"ZorpBot/[\d.]+", "^Solo$", "(?<!HQ)[ _]Wing/", "Quill(?!Pad)")
    ),
    *(("bot", regex) for regex in ("tail ", "(", ".*Bot/")),
    *(
        ("address", cidr)
        for cidr in ("10.1.0.0/16", "10.9.9.9/8", "192.0.2.7", "2001:db8:bad::/48")
    ),
    *(("address", cidr) for cidr in ("1.2.3.4/33", "x")),
    ("other", "*"),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}
_MARCH_START = datetime.datetime(2024, 3, 17, 22, tzinfo=datetime.UTC)
_FEBRUARY_START = datetime.datetime(2024, 2, 4, 22, tzinfo=datetime.UTC)


def write_warehouse(output_dir, tables):
    """Write lists of dicts as the warehouse's Parquet tables. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = (column.replace("`", "").split() for column in ddl.split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_warehouse(output_dir, seed=1):
    """Write the edge-case warehouse and return its path."""
    generator = _WarehouseGenerator(seed)
    return write_warehouse(
        output_dir, {name: getattr(generator, name)() for name in SCHEMAS}
    )


class _WarehouseGenerator(random.Random):
    def mostly(self, typical_values, edge_cases, edge_case_rate=0.2):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def moment(self, origin):
        """Return a random timestamp from a grid whose gaps often fall exactly on the jobs' time thresholds."""
        seconds = self.randrange(8) * 1800 + self.mostly(
            [0], [1, 59, 60, 300, 301], 0.5
        )
        return origin + datetime.timedelta(
            days=self.mostly([0], [-1, 1, 2, 3, 7, 8], 0.5), seconds=seconds
        )

    def time_text(self, timestamp):
        zone = datetime.timezone(
            datetime.timedelta(minutes=self.choice([0, 60, -300, 345, 1080]))
        )
        return self.mostly(
            [timestamp.astimezone(zone).isoformat().replace("+00:00", "Z")],
            EDGE_CASE_TIMESTAMPS,
            0.05,
        )

    def request(self, origin, edge_case_rate=0.2):
        is_hot_key = self.random() < 0.35
        timestamp = (
            origin if is_hot_key and self.random() < 0.7 else self.moment(origin)
        )
        remote_addr = self.mostly(CLIENTS, EDGE_CASE_ADDRESSES, edge_case_rate)
        return {
            "request_id": self.mostly(
                [f"r{self.randrange(400)}", f"r{self.randrange(400)}", "hot"],
                [None, "", "-"],
            ),
            "time_iso8601": self.time_text(timestamp),
            "remote_addr": CLIENTS[0] if is_hot_key else remote_addr,
            "http_x_forwarded_for": (
                ""
                if is_hot_key
                else self.mostly(
                    ["-", *CLIENTS],
                    EDGE_CASE_ADDRESSES + EDGE_CASE_FORWARDED_HEADERS,
                    edge_case_rate,
                )
            ),
            "scheme": self.mostly(["https"], [None, "http"], 0.05),
            "http_host": self.mostly(
                ["a.example"], [None, "", ":80", "A.Example:443", "b.example"]
            ),
            "request_uri": self.mostly(PAGES, EDGE_CASE_URIS, 2 * edge_case_rate),
            "status": self.mostly(
                ["200", "200", "304", "404", "410", "500"], EDGE_CASE_NUMBERS
            ),
            "bytes_sent": self.mostly(["0", "512", "9" * 12], EDGE_CASE_NUMBERS),
            "request_time": self.mostly(
                ["0.120", "1.000", "59.000", "4.097", "9000.000"], EDGE_CASE_NUMBERS
            ),
            "http_referer": self.mostly(REFERRERS, EDGE_CASE_REFERRERS, 0.4),
            "http_user_agent": (
                BROWSERS[0]
                if is_hot_key
                else self.mostly(BROWSERS, BOTS + OTHER_AGENTS, 0.6)
            ),
            "http_accept": self.mostly(
                ACCEPT_HEADERS, EDGE_CASE_ACCEPT_HEADERS, edge_case_rate
            ),
            "geoip_country_code": self.mostly(
                ["CH", "DE", ""], [None, "unknown"], edge_case_rate / 2
            ),
            "geoip_city": self.mostly(
                ["Bern", "Z\xc3\xbcrich"],
                [None, "", "Köln", "Ã¼ā", "\xed\xa0\x80", 'a"\\b'],
            ),
            "geoip_latitude": self.mostly(["46.9480", "-3"], EDGE_CASE_NUMBERS),
            "geoip_longitude": self.mostly(["7.4474", "-180"], EDGE_CASE_NUMBERS),
        }

    def access_log(self):
        requests = [self.request(_MARCH_START) for _ in range(700)]
        script_overrides = {
            "http_user_agent": "fetch-http/2",
            "http_referer": "-",
            "request_uri": "/records/1",
        }
        for crawler_ip in ("192.0.2.8", "192.0.2.9", "203.0.113.77", "2001:db8:7::1"):
            requests += [
                self.request(_MARCH_START)
                | {"http_x_forwarded_for": crawler_ip, "http_user_agent": BOTS[0]}
            ] * 20
        requests += [
            self.request(_MARCH_START) | script_overrides for _ in range(12)
        ] + self.choices(requests, k=60)
        return [
            {
                "record_id": 3 * index,
                "received_at": self.moment(_MARCH_START),
                **request,
            }
            for index, request in enumerate(requests)
        ]

    def tracked_hits(self):
        hits = []
        for hit_id in self.sample(range(5000), 900):
            request = self.request(_FEBRUARY_START)
            hits.append(
                {
                    "hit_id": hit_id,
                    "batch_id": self.mostly(range(2, 40), [1], 0.33),
                    "batch_pos": self.mostly(range(1, 400), [1], 0.1),
                    "received_at": self.moment(_FEBRUARY_START),
                    "url": f"{request['scheme']}://{request['http_host']}{request['request_uri'] or ''}",
                    "urlref": request["http_referer"],
                    "ua": request["http_user_agent"],
                    "dimension1": (request["http_accept"] or "").replace("+", "%2b"),
                    "dimension2": request["status"],
                    "cdt": request["time_iso8601"],
                    "cip": request["remote_addr"],
                    "country": (request["geoip_country_code"] or "").lower(),
                    "city": request["geoip_city"],
                    "lat": request["geoip_latitude"],
                    "long": request["geoip_longitude"],
                    "pf_srv": request["request_time"],
                    "bw_bytes": request["bytes_sent"],
                    "idsite": self.mostly(["1"], ["2", "01", "", "a/b"], 0.1),
                    **{"apiv": "1", "rec": "1", "queuedtracking": "0", "dp": "1"},
                }
            )
        return hits

    def log_files(self):
        return [
            {
                "file_id": file_id,
                "path": f"/logs/{self.randrange(12)}.log",
                "site_id": self.mostly([1, 2, 3], [None, 4, 99]) if file_id else 1,
                "arrived_at": self.moment(_MARCH_START).replace(minute=0, second=0),
                "readable": file_id % 9 != 8,
            }
            for file_id in range(70)
        ]

    def line(self, edge_case_rate):
        request = self.request(_MARCH_START, edge_case_rate)
        fields = {
            key: request[key]
            for key in LOG_FIELDS
            if request[key] is not None or self.random() < 0.5
        }
        edge_case_fields = {
            "status": 200,
            "Status": [1],
            "tls": {"request_uri": None},
            "scheme": True,
        }
        fields |= self.mostly([{}], [edge_case_fields], 0.1)
        text = json.dumps(
            fields, separators=self.mostly([(",", ":")], [(", ", " : ")])
        ).replace("\\u00", "\\x")
        return self.mostly([text], [f" {text}\t"], 0.1)

    def log_lines(self):
        lines_by_file = {0: [self.line(0) for _ in range(1700)]}
        lines_by_file |= {
            n: [self.line(0) for _ in range(n)] + self.sample(lines_by_file[0], n % 3)
            for n in range(2, 20)
        }
        lines_by_file |= {
            20 + n: [self.line(0), edge_case, lines_by_file[0][0]]
            for n, edge_case in enumerate(EDGE_CASE_LINES)
        }
        lines_by_file |= {n: [self.line(0.3) for _ in range(6)] for n in range(45, 72)}
        rows = [
            {"file_id": file_id, "line_no": 1 + 37 * index, "line": text}
            for file_id, file_lines in lines_by_file.items()
            for index, text in enumerate(file_lines)
        ]
        return self.sample(rows, len(rows))

    def log_uploads(self):
        fragments = [b"a", b"\n", b"\r", b"\r\n", b"\xff", b"\xc2\x85", b"\xe2\x80\xa8"]
        fragments += [b"\xed\xa0\x80", b"\xf0\x9f", b"\0"]
        contents = [
            b"",
            b"\n",
            b"\r\r\n",
            *(
                b"".join(self.choices(fragments, k=self.randrange(20)))
                for _ in range(25)
            ),
        ]
        return [
            {"upload_id": n, "file_name": "../_same.gz", "content": content}
            for n, content in enumerate(contents)
        ]

    def delivery_receipts(self):
        receipts = [
            {
                "receipt_id": receipt_id,
                "run_id": self.mostly(range(2, 40), [1], 0.4),
                "source_file": self.choice(["a", "A", "b"]),
                "batch_id": self.mostly(range(5, 45), [1], 0.33),
                "attempt": 1,
                "n_hits": self.choice([0, 1, 2, 15, 16]),
                "sent_at": self.moment(_FEBRUARY_START)
                + datetime.timedelta(microseconds=self.mostly([0], [-1, 1])),
                "http_status": self.mostly([200], [None, 204, 503], 0.45),
            }
            for receipt_id in self.sample(range(1000), 150)
        ]
        return receipts + self.choices(receipts, k=20)

    def tracker_replies(self):
        posts = [
            (file_id, batch, attempt)
            for file_id in range(30)
            for batch in range(3)
            for attempt in range(1, 5)
        ]
        return [
            {"file_id": file_id, "batch_no": batch, "attempt": attempt}
            | {"http_status": self.choice([200, 204, 500, 503])}
            for file_id, batch, attempt in self.sample(posts, 280)
        ]

    def visitor_labels(self):
        return [
            {
                "cip": self.choice(CLIENTS),
                "ua": self.choice(BROWSERS + OTHER_AGENTS),
                "automated": self.random() < 0.4,
                "holdout": self.random() < 0.2,
            }
            for _ in range(50)
        ]

    def exclusion_rules(self):
        return [
            {"rule_id": 100 - n, "kind": kind, "pattern": pattern}
            for n, (kind, pattern) in enumerate(RULES)
        ]

    def rule_changes(self):
        updates = [
            ("path", "/records/*"),
            ("extension", ".ico"),
            ("bot", "Vexlund"),
            ("address", "::/0"),
            (None, "x"),
        ]
        changes = [
            {
                "change_id": n,
                "rule_id": self.randrange(85, 104),
                "changed_at": self.choice([_MARCH_START, _FEBRUARY_START]),
            }
            | dict(
                zip(("kind", "pattern"), self.choice(updates), strict=True),
                deleted=self.random() < 0.3,
            )
            for n in range(16)
        ]
        return changes + changes[:3]

    def site_settings(self):
        columns = (
            "site_id",
            "batch_size",
            "exclude_bots",
            "paths",
            "extensions",
            "addresses",
        )
        sites = [
            (1, 7, True, ["/records/*", None], ["pdf"], ["203.0.113.6", None]),
            (2, 1, False, [], ["js"], None),
            (3, 600, True, ["*"], [], ["not an address"]),
            (4, 0, True, [], [], []),
        ]
        return [dict(zip(columns, site, strict=True)) for site in sites]
