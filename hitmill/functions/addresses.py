"""IP address validation, normalization, masking and X-Forwarded-For client resolution.

An *address key* is the normalized form of an address: `4` followed by 8 hex digits, or `6` followed by 32.
Keys sort in numeric order within an IP version, and IPv4 and IPv6 keys never interleave.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.values import bind_once, is_full_match

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}+"

IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"


def _build_ipv6_pattern() -> str:
    """Build the IPv6 regex per RFC 3986, section 3.2.2: eight groups, or up to seven around `::`."""

    def build_suffix(num_groups: int) -> str:
        if num_groups < 2:
            return _HEXTET_PATTERN * num_groups
        return f"(?:{_HEXTET_PATTERN}:){{{num_groups - 2}}}(?:{_HEXTET_PATTERN}:{_HEXTET_PATTERN}|{IPV4_PATTERN})"

    def build_prefix(max_groups: int) -> str:
        return (
            f"(?:{_HEXTET_PATTERN}(?::{_HEXTET_PATTERN}){{0,{max_groups - 1}}})?"
            if max_groups
            else ""
        )

    compressed_forms = [
        f"{build_prefix(7 - num_trailing)}::{build_suffix(num_trailing)}"
        for num_trailing in range(8)
    ]
    return f"(?:{'|'.join([build_suffix(8), *compressed_forms])})"


IPV6_PATTERN = _build_ipv6_pattern()


def is_ip_address(text: Column, allow_scope: bool = False) -> Column:
    """Check whether the text is an IPv4 or IPv6 address with no port, brackets or whitespace. Never null."""
    scope_pattern = "(?:%[^%/]+)?" if allow_scope else ""
    return text.isNotNull() & is_full_match(
        text, f"{IPV4_PATTERN}|(?=[0-9A-Fa-f]*+:){IPV6_PATTERN}{scope_pattern}"
    )


def extract_first_hop(forwarded_for: Column) -> Column:
    """Extract the client reported by an X-Forwarded-For header: the text before the first comma and space."""
    return F.substring_index(forwarded_for, ", ", 1)


def has_valid_first_hop(forwarded_for: Column) -> Column:
    """Check whether the header's first hop is a valid IP address. Never null."""
    return is_ip_address(extract_first_hop(forwarded_for), allow_scope=True)


def client_ip(forwarded_for: Column, remote_addr: Column) -> Column:
    """Return the first forwarded hop verbatim if it is valid, otherwise the unvalidated remote address."""
    return F.when(
        has_valid_first_hop(forwarded_for), extract_first_hop(forwarded_for)
    ).otherwise(remote_addr)


def to_address_key(text: Column) -> Column:
    """Normalize an address to its key; null if it is invalid or has a scope ID."""

    def to_ipv6_key(address: Column) -> Column:
        return F.when(
            is_full_match(address, IPV6_PATTERN),
            F.concat(F.lit("6"), _ipv6_to_hex(address)),
        )

    ipv4_key = F.concat(F.lit("4"), _ipv4_to_hex(text))
    return F.lower(
        F.when(is_full_match(text, IPV4_PATTERN), ipv4_key).otherwise(
            bind_once(text, to_ipv6_key)
        )
    )


def to_subnet_cidr(key: Column) -> Column:
    """Return the /24 subnet of an IPv4 key, or the /48 subnet of an IPv6 key, in CIDR notation."""
    ipv4 = F.concat(_format_leading_octets(key, 3), F.lit(".0/24"))
    return _select_by_ip_version(
        key, ipv4, F.concat(_format_leading_hextets(key, 3), F.lit("::/48"))
    )


def format_address(key: Column) -> Column:
    """Format a key as an IP address, using the fully expanded form for IPv6."""
    return _select_by_ip_version(
        key, _format_leading_octets(key, 4), _format_leading_hextets(key, 8)
    )


def mask_address(key: Column) -> Column:
    """Return the address with all but its first 16 bits (IPv4) or 48 bits (IPv6) set to zero."""
    ipv4 = F.concat(_format_leading_octets(key, 2), F.lit(".0.0"))
    return _select_by_ip_version(
        key, ipv4, F.concat(_format_leading_hextets(key, 3), F.lit("::"))
    )


def _select_by_ip_version(key: Column, ipv4: Column, ipv6: Column) -> Column:
    return F.when(key.startswith("4"), ipv4).when(key.startswith("6"), ipv6)


def _format_leading_octets(key: Column, count: int) -> Column:
    return F.concat_ws(
        ".", *(F.conv(F.substring(key, 2 + 2 * i, 2), 16, 10) for i in range(count))
    )


def _format_leading_hextets(key: Column, count: int) -> Column:
    return F.concat_ws(":", *(F.substring(key, 2 + 4 * i, 4) for i in range(count)))


def _ipv4_to_hex(text: Column) -> Column:
    """Convert a dotted-decimal address to 8 hex digits."""
    address_int = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(text, ".", position), ".", -1)
        address_int = address_int * 256 + octet.try_cast("bigint")
    return F.lpad(F.hex(address_int), 8, "0")


def _ipv6_to_hex(text: Column) -> Column:
    """Convert a valid IPv6 address to 32 hex digits, expanding `::` to zeros."""
    ipv4_hex = F.when(
        text.contains("."), _ipv4_to_hex(F.substring_index(text, ":", -1))
    ).otherwise("")
    trailing_groups = F.regexp_replace(
        F.substring_index(text, "::", -1), r"[0-9]+\..*", ""
    )
    suffix_hex = F.concat(_hextets_to_hex(trailing_groups), ipv4_hex)
    prefix_hex = _hextets_to_hex(F.substring_index(text, "::", 1))
    return F.concat(F.rpad(prefix_hex, 32 - F.length(suffix_hex), "0"), suffix_hex)


def _hextets_to_hex(groups: Column) -> Column:
    """Zero-pad each colon-separated group to four digits and remove the colons."""
    padded = F.regexp_replace(groups, "[^:]+", "000$0")
    return F.regexp_replace(padded, "[^:]*([^:]{4}):?", "$1")
