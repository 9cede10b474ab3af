"""Column names shared across the library."""

# Fields that the web server writes in each JSON log line.
LOG_FIELDS = (
    "request_id",
    "time_iso8601",
    "remote_addr",
    "http_x_forwarded_for",
    "scheme",
    "http_host",
    "request_uri",
    "status",
    "bytes_sent",
    "request_time",
    "http_referer",
    "http_user_agent",
    "http_accept",
    "geoip_country_code",
    "geoip_city",
    "geoip_latitude",
    "geoip_longitude",
)

# Parameters of a single hit in the tracker's bulk API.
HIT_FIELDS = (
    "url",
    "urlref",
    "ua",
    "dimension1",
    "dimension2",
    "cdt",
    "cip",
    "country",
    "city",
    "lat",
    "long",
    "pf_srv",
    "bw_bytes",
    "apiv",
    "rec",
    "idsite",
    "queuedtracking",
    "dp",
)

# A visitor is identified by client IP and user agent; key comparisons are null-safe.
VISITOR_KEY = ("cip", "ua")
SITE_VISITOR_KEY = (*VISITOR_KEY, "idsite")

# Possible verdicts for a request. A dropped request's verdict is the kind of rule that excluded it.
KEPT_VERDICT = "kept"
DROP_VERDICTS = ("path", "extension", "bot", "address")
ERROR_VERDICTS = ("malformed", "error")

# Error codes and messages for invalid lines, in the order the checks are applied.
ERROR_MESSAGES = {
    "malformed": "not one JSON object",
    "null_uri": "request_uri is null",
    "bad_uri": "request_uri has a malformed host",
    "no_forwarded_for": "http_x_forwarded_for is missing",
    "no_remote_addr": "remote_addr is missing",
    "bad_client_address": "client address is unparsable",
    "no_uri": "request_uri is missing",
    "null_accept": "http_accept is null",
    "no_country": "geoip_country_code is missing",
}

# Maps each error message to the cause shown in reports. Null and malformed URIs are both reported as `bad_uri`.
ERROR_CAUSE_BY_MESSAGE = {message: code for code, message in ERROR_MESSAGES.items()} | {
    ERROR_MESSAGES["null_uri"]: "bad_uri"
}


def build_string_ddl(column_names: tuple[str, ...]) -> str:
    """Build a DDL schema in which every given column has type string."""
    return ", ".join(f"`{name}` string" for name in column_names)
