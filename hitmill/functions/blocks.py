"""Convert CIDR blocks to disjoint ranges of address keys, each within a single lookup prefix.

The same two steps (split by prefix, then build ranges) run on the driver for small rule lists and on executors for large ones.
"""

import ipaddress
import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

Network = ipaddress.IPv4Network | ipaddress.IPv6Network

# Prefix length in hex digits, by IP version. Small blocks are indexed by long prefixes and large blocks by short ones.
PREFIX_DIGITS = {"narrow": {4: 6, 6: 12}, "wide": {4: 3, 6: 3}}


def parse_network(pattern: str) -> Network | None:
    """Parse an address with an optional prefix length, ignoring host bits. Return None if it is invalid."""
    if not re.fullmatch(r"[0-9A-Fa-f:.]+(/[0-9]+)?", pattern):
        return None
    try:
        return ipaddress.ip_network(pattern, strict=False)
    except ValueError:
        return None


def split_network_by_prefix(rule_id: int, pattern: str) -> Iterator[dict]:
    """Yield one range per lookup prefix, with `width`, `prefix`, `rule_id`, `low` and `high`. Invalid blocks yield nothing."""
    if network := parse_network(pattern):
        version = network.version
        first_address = int(network.network_address)
        num_digits = network.max_prefixlen // 4
        width = (
            "narrow"
            if network.prefixlen >= 4 * (PREFIX_DIGITS["narrow"][version] - 1)
            else "wide"
        )
        range_size = min(
            16 ** (num_digits - PREFIX_DIGITS[width][version]), network.num_addresses
        )
        for start in range(
            first_address, first_address + network.num_addresses, range_size
        ):
            low, high = (
                f"{version}{address:0{num_digits}x}"
                for address in (start, start + range_size - 1)
            )
            prefix = low[: 1 + PREFIX_DIGITS[width][version]]
            yield {
                "width": width,
                "prefix": prefix,
                "rule_id": rule_id,
                "low": low,
                "high": high,
            }


def build_disjoint_ranges(key_ranges: Iterable[dict]) -> Iterator[dict]:
    """Split overlapping ranges into disjoint ones, each with its `low` and `high` key and the sorted `rules` covering it."""
    rules_by_boundary = defaultdict(set)
    for key_range in key_ranges:
        rules_by_boundary[int(key_range["low"], 16)].add(key_range["rule_id"])
        rules_by_boundary[int(key_range["high"], 16) + 1].add(key_range["rule_id"])
    active_rules: set[int] = set()
    for start, stop in itertools.pairwise(sorted(rules_by_boundary)):
        active_rules ^= rules_by_boundary[start]
        if active_rules:
            yield {
                "low": f"{start:x}",
                "high": f"{stop - 1:x}",
                "rules": sorted(active_rules),
            }
