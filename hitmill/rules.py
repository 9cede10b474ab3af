"""Exclusion rules that define which requests are filtered out of tracking."""

import functools
import hashlib
import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.blocks import parse_network
from hitmill.functions.matching import RulePatterns, is_valid_signature
from hitmill.limits import INLINE_ADDRESS_RULES, collect_config_table
from hitmill.operators.networks import NetworkRanges
from hitmill.schema import DROP_VERDICTS

logger = logging.getLogger(__name__)


class Rule(NamedTuple):
    """An exclusion rule: a `path` glob, an `extension` suffix, a `bot` regex or an `address` CIDR block."""

    rule_id: int
    kind: str
    pattern: str


@dataclass(frozen=True)
class RuleSet:
    """A validated set of rules. Rules in `invalid` never match and are logged during validation.

    Large lists of address rules are not collected into `rules`; they stay distributed in `stored_networks`.
    """

    rules: tuple[Rule, ...] = ()
    invalid: tuple[Rule, ...] = ()
    stored_networks: NetworkRanges | None = None

    @classmethod
    def checked(cls, rules: Iterable[Rule], origin: str = "the rules") -> Self:
        """Split rules into valid and invalid ones. `origin` identifies their source in log messages."""
        valid, invalid = [], []
        for rule in sorted(rules):
            (valid if _is_valid_rule(rule.kind, rule.pattern) else invalid).append(rule)
        for rule in invalid:
            logger.warning(
                "Ignoring invalid %s rule %s of %s: %r",
                rule.kind,
                rule.rule_id,
                origin,
                rule.pattern,
            )
        return cls(tuple(valid), tuple(invalid))

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> Self:
        """Load rules from a table of `rule_id`, `kind` and `pattern`. The number of address rules is unlimited."""
        rules_df, inline_limit = rules_df.select(
            *Rule._fields
        ), INLINE_ADDRESS_RULES.of(rules_df.sparkSession)
        if len(rows := rules_df.take(inline_limit + 1)) <= inline_limit:
            return cls.checked(map(Rule._make, rows))
        is_address = F.col("kind") == "address"
        non_address_rules = cls.checked(
            map(Rule._make, collect_config_table(rules_df.filter(~is_address)))
        )
        return replace(
            non_address_rules,
            stored_networks=NetworkRanges.from_table(rules_df.filter(is_address)),
        )

    @classmethod
    def from_lists(
        cls,
        paths: Iterable[str] = (),
        extensions: Iterable[str] = (),
        bots: Iterable[str] = (),
        addresses: Iterable[str] = (),
        origin: str = "the rules",
    ) -> Self:
        """Build a rule set from pattern lists, assigning sequential rule IDs starting at 1."""
        patterns_by_kind = zip(
            DROP_VERDICTS, (paths, extensions, bots, addresses), strict=True
        )
        entries = [
            (kind, pattern)
            for kind, patterns in patterns_by_kind
            for pattern in patterns
        ]
        return cls.checked(
            (Rule(rule_id, *entry) for rule_id, entry in enumerate(entries, 1)), origin
        )

    def patterns(self, kind: str) -> RulePatterns:
        """Return the `(rule_id, pattern)` pairs of the given kind from `rules`."""
        return tuple(
            (rule.rule_id, rule.pattern) for rule in self.rules if rule.kind == kind
        )

    @property
    def networks(self) -> NetworkRanges:
        """The address rules as IP ranges that can be joined against."""
        return self.stored_networks or NetworkRanges.from_patterns(
            self.patterns("address")
        )

    def digest(self) -> str:
        """Return a SHA-256 hex digest that changes whenever a valid rule changes."""
        networks_hash = (
            self.stored_networks.ranges.agg(F.bit_xor(F.xxhash64("*"))).first()[0]
            if self.stored_networks
            else 0
        )
        return hashlib.sha256(ascii((self.rules, networks_hash)).encode()).hexdigest()

    def without(self, kind: str) -> Self:
        """Return a copy without the rules of the given kind."""
        remaining = tuple(rule for rule in self.rules if rule.kind != kind)
        return type(self)(
            remaining, self.invalid, None if kind == "address" else self.stored_networks
        )


@functools.lru_cache(maxsize=1 << 16)
def _is_valid_rule(kind: str, pattern: str) -> bool:
    if kind == "bot":
        return is_valid_signature(pattern)
    if kind == "address":
        return parse_network(pattern) is not None
    return kind in DROP_VERDICTS
