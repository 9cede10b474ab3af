"""Import settings and their TOML loader."""

import json
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from hitmill.defaults import BOT_SIGNATURES, STATIC_EXTENSIONS
from hitmill.delivery.transport import Tracker
from hitmill.operators.batches import DEFAULT_BATCH_SIZE, validate_batch_size
from hitmill.rules import RuleSet

logger = logging.getLogger(__name__)

DEFAULT_SITE_ID = "1"


@dataclass(frozen=True)
class ImportSettings:
    """Exclusion rules, site ID and delivery settings for an import. `tracker` is optional for dry runs."""

    rules: RuleSet
    site_id: str = DEFAULT_SITE_ID
    exclude_bots: bool = True
    tracker: Tracker | None = None
    batch_size: int = DEFAULT_BATCH_SIZE

    def __post_init__(self) -> None:
        validate_batch_size(self.batch_size)

    @property
    def active_rules(self) -> RuleSet:
        """The effective rules, which omit the bot rules when `exclude_bots` is false."""
        return self.rules if self.exclude_bots else self.rules.without("bot")

    def required_tracker(self) -> Tracker:
        """Return the tracker or raise if unset. Posting is irreversible, so warn if only built-in bot rules apply."""
        if self.tracker is None:
            raise ValueError("posting needs a tracker in the settings")
        if {pattern for _, pattern in self.active_rules.patterns("bot")} == set(
            BOT_SIGNATURES
        ):
            logger.warning(
                "Only the short built-in list excludes bots, so many will become hits; set signatures_file"
            )
        return self.tracker


def parse_signatures(file_name: str, content: str) -> list[str]:
    """Return a signature file's valid patterns, untrimmed. Expects a JSON list for `.json` files, else one per line.

    Invalid patterns are logged with the file name and their position in the list.
    """
    raw_patterns = (
        json.loads(content)
        if file_name.endswith(".json")
        else filter(None, content.split("\n"))
    )
    return [
        pattern
        for _, pattern in RuleSet.from_lists(
            bots=raw_patterns, origin=file_name
        ).patterns("bot")
    ]


def merge_signatures(custom_signatures: Sequence[str], mode: str) -> tuple[str, ...]:
    """Return the effective signatures. Custom ones `extend` or `replace` the built-in list, depending on `mode`."""
    if mode not in ("extend", "replace"):
        raise ValueError(f'signatures_mode must be "extend" or "replace", not {mode!r}')
    return (
        (*BOT_SIGNATURES, *custom_signatures)
        if mode == "extend"
        else tuple(custom_signatures)
    )


def load_settings(path: str) -> ImportSettings:
    """Load import settings from a TOML file; see `settings.example.toml` for the format."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    tracker_config = dict(config.get("tracker", {}))
    exclude_config = config.get("exclude", {})
    site_id = str(tracker_config.pop("site_id", DEFAULT_SITE_ID))
    batch_size = tracker_config.pop("batch_size", DEFAULT_BATCH_SIZE)
    signatures = BOT_SIGNATURES
    if file_name := exclude_config.get("signatures_file"):
        custom_signatures = parse_signatures(
            file_name, (Path(path).parent / file_name).read_text(encoding="utf-8")
        )
        signatures = merge_signatures(
            custom_signatures, exclude_config.get("signatures_mode", "replace")
        )
    rules = RuleSet.from_lists(
        paths=exclude_config.get("paths", ()),
        extensions=exclude_config.get("extensions", STATIC_EXTENSIONS),
        bots=signatures,
        addresses=exclude_config.get("addresses", ()),
        origin=path,
    )
    return ImportSettings(
        rules,
        site_id,
        exclude_config.get("bots", True),
        Tracker(**tracker_config) if tracker_config else None,
        batch_size,
    )
