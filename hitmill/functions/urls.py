"""Parse and normalize request URIs and page URLs.

Spark's `parse_url` rejects spaces, pipes and malformed percent escapes, all of which are common in
real logs, so URL components are extracted with regexes that accept any input.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.addresses import IPV6_PATTERN
from hitmill.functions.text import ascii_lower

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*+:"
_BRACKETED_HOST_PATTERN = rf"(?:[^/?#\[\]]*@)?\[{IPV6_PATTERN}(?:%[^%/?#\[\]]++)?\](?::[^/?#\[\]]*+)?(?:[/?#]|\z)"

# Placeholder for a missing scheme or host in a hit's URL.
MISSING_URL_PART = "None"


def repair_slashes(request_uri: Column) -> Column:
    """Replace each `//` with `/`, in a single pass, if the URI starts with `//`. Null becomes an empty string."""
    collapsed = F.replace(request_uri, F.lit("//"), F.lit("/"))
    return F.when(request_uri.startswith("//"), collapsed).otherwise(
        F.coalesce(request_uri, F.lit(""))
    )


def build_page_url(scheme: Column, host: Column, uri: Column) -> Column:
    """Build the full URL of a request."""
    placeholder = F.lit(MISSING_URL_PART)
    return F.concat(
        F.coalesce(scheme, placeholder),
        F.lit("://"),
        F.coalesce(host, placeholder),
        uri,
    )


def uri_path(uri: Column) -> Column:
    """Extract the path, without the scheme, host, query, fragment or parameters of the last segment.

    Returns null if the host contains square brackets but is not a bracketed IPv6 address
    (with an optional zone id, userinfo and port).
    """
    cleaned = F.regexp_replace(uri, r"[\t\r\n]", "")
    prefix_pattern = rf"\A[\x00-\x20]*+(?:{_SCHEME_PATTERN})?+"
    has_invalid_host = cleaned.rlike(
        rf"{prefix_pattern}//(?!{_BRACKETED_HOST_PATTERN})[^/?#]*[\[\]]"
    )
    path = F.regexp_extract(
        cleaned, f"{prefix_pattern}(?://[^/?#]*+)?+((?:[^?#]*/)?+[^?#;]*+)", 1
    )
    is_simple_path = uri.rlike(r"\A/(?!/)[^\t\r\n;?#]*+(?:[?#]|\z)")
    return F.when(is_simple_path, strip_query_and_fragment(uri)).when(
        ~has_invalid_host, path
    )


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def extract_page_path(url: Column) -> Column:
    """Extract the path from the first slash after the host, defaulting to `/`."""
    return F.concat(
        F.lit("/"),
        F.regexp_extract(strip_query_and_fragment(url), "(?s)://[^/]*+/?(.*)", 1),
    )


def normalize_host(host: Column) -> Column:
    """Lowercase a host and remove its port."""
    return ascii_lower(F.regexp_replace(host, r":[0-9]++\z", ""))


def site_host(url: Column) -> Column:
    """Extract the normalized host of an absolute URL, without credentials or `www.`; empty if it has none."""
    return normalize_host(
        F.regexp_extract(
            url, rf"\A{_SCHEME_PATTERN}//(?:[^/?#]*@)?+(?i:www\.)?+([^/?#]*)", 1
        )
    )


def extract_query_parameter(url: Column, name: str) -> Column:
    """Return the decoded value of the first query parameter with this name, or an empty string if absent.

    A `%` that does not start a valid escape is kept as is, and invalid UTF-8 bytes become U+FFFD.
    """
    encoded = F.regexp_extract(
        url, rf"\A[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)", 1
    )
    sanitized = F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM emits a single U+FFFD for an encoded surrogate, whereas Unicode recommends one per byte.
    return F.url_decode(F.regexp_replace(sanitized, "(?i)%ED(?=%[AB])", "%FF"))
