"""Prepare imports for multiple sites in a single pass, applying each site's settings to its files.

Settings are joined to the log lines as data, so the query plan is the same for any number of sites and no
pattern is compiled per line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.globs import matches_any_glob, parse_globs
from hitmill.operators.batches import batch_count, build_file_payloads
from hitmill.operators.files import null_unless_accepted, join_lines_to_files
from hitmill.operators.filters import FilterChain, matching_rules, with_chain_verdicts
from hitmill.operators.hits import outcome_columns
from hitmill.operators.networks import NetworkRanges
from hitmill.operators.records import parse_records
from hitmill.operators.skew import SkewedTable, join_lookup
from hitmill.plans.judging import ClassifiedLogs
from hitmill.rules import RuleSet
from hitmill.sources.log_files import TableLogs
from hitmill.storage.payloads import write_payloads
from hitmill.storage.scratch import materialize

MISCONFIGURED = "misconfigured"


def prepare_site_imports(
    logs: TableLogs, site_settings: DataFrame, shared_rules: RuleSet, output_dir: str
) -> DataFrame:
    """Write bulk request payloads for files that have a `site_id`, partitioned by site.

    Each site has its own path, extension and address rules, and may use the bot signatures in `shared_rules`.
    Returns each file's `state`, `idsite`, `found`, `to_submit` and `batches`. A file whose site is
    unknown or has a batch size below 1 is marked `misconfigured`, and its lines are not read.
    """
    sites, networks = _load_valid_sites(site_settings)
    # Materialize so the size is known. Otherwise Spark estimates the join as the product of files and sites.
    files = join_lookup(
        logs.files, sites.select("site_id", "batch_size"), ["site_id"], "left"
    )
    files = materialize(files, "site-files")
    site_id = F.col("site_id")
    is_configured = F.col("batch_size").isNotNull()
    lines = join_lines_to_files(
        logs.lines, files.filter(is_configured & F.col("readable")), ["site_id"]
    )

    # Site-specific rules have no IDs, so their matches are reported as rule 0.
    rule_matches = {
        "path": F.array(F.when(matches_any_glob(F.col("uri"), F.col("globs")), 0)),
        "extension": F.array(
            F.when(
                F.exists("extensions", lambda suffix: F.endswith("url_path", suffix)), 0
            )
        ),
        "bot": F.when(
            F.col("exclude_bots"), matching_rules("bot", shared_rules.patterns("bot"))
        ),
    }
    chain = FilterChain(rule_matches, networks, F.col("has_networks"), scope=site_id)
    verdicts = with_chain_verdicts(
        parse_records(SkewedTable(lines, ["site_id"]).join(sites)), chain
    )
    outcomes = verdicts.select("file_id", "line_no", *outcome_columns(site_id))
    classified = ClassifiedLogs.by(TableLogs(files, lines), lambda _: outcomes)

    batches = build_file_payloads(
        classified.hits(["batch_size"]), F.col("batch_size"), keys=["idsite", "file_id"]
    )
    write_payloads(batches, output_dir, partition_by=["idsite"])

    report_columns = null_unless_accepted(
        idsite=site_id.cast("string"),
        found=F.col("found"),
        to_submit=F.col("to_submit"),
        batches=batch_count(F.col("to_submit"), F.col("batch_size")),
    )
    file_states = classified.files.withColumn(
        "state", F.when(is_configured, F.col("state")).otherwise(MISCONFIGURED)
    )
    return file_states.withColumns(report_columns).select(
        "file_id", "state", *report_columns
    )


def _load_valid_sites(site_settings: DataFrame) -> tuple[DataFrame, NetworkRanges]:
    """Return the sites with a valid batch size, materialized with parsed `globs`, and their network ranges."""
    valid_settings = site_settings.filter(F.col("batch_size") >= 1)
    network_rules = valid_settings.select(
        "site_id",
        F.posexplode(F.array_compact("addresses")).alias("rule_id", "pattern"),
    )
    networks = NetworkRanges.from_table(network_rules, scope="site_id")
    sites_with_networks = (
        networks.ranges.select("scope", F.lit(True))
        .toDF("site_id", "has_networks")
        .distinct()
    )
    sites = valid_settings.withColumn("globs", parse_globs("paths")).drop(
        "paths", "addresses"
    )
    return (
        materialize(
            sites.join(sites_with_networks, "site_id", "left").fillna(
                {"has_networks": False}
            ),
            "sites",
        ),
        networks,
    )
