"""Machine learning models trained on the warehouse's traffic data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hitmill.learning import agents, clients, forecast, signatures, templates, visitors
from hitmill.sources.tables import read_hits, read_requests, read_rules, read_table
from hitmill.storage.scratch import new_scratch_path


def learn_bot_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier using signature matches as labels, and score every user agent to find unlisted bots."""
    requests = read_requests(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return agents.cross_validate_agents(
        requests, rules, new_scratch_path(spark, "agent-model")
    )


def learn_automated_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled visitors to detect bots that spoof browsers, using only behavioural features."""
    labels = read_table(spark, data_dir, "visitor_labels")
    return visitors.train_automation_classifier(
        read_hits(spark, data_dir), labels, new_scratch_path(spark, "visitor-model")
    )


def cluster_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors by behaviour, without labels, to separate human readers from scrapers and scanners."""
    return visitors.segment_visitors(read_hits(spark, data_dir))


def forecast_hourly_hits(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 26, tzinfo=UTC),
) -> DataFrame:
    """Forecast a week of hourly hits per site from the history before `start`, and return it with the actual counts."""
    return forecast.forecast_hourly_hits(read_hits(spark, data_dir), start)


def score_unusual_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each client IP address, to detect new scraping and probing patterns."""
    return clients.score_client_anomalies(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def suggest_bot_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest short signatures that match families of unlisted bot user agents without matching browsers."""
    labels = read_table(spark, data_dir, "visitor_labels")
    return signatures.suggest_signatures(
        read_requests(spark, data_dir), labels, read_rules(spark, data_dir)
    )


def learn_url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each site's URL templates, to group pages in reports and suggest path exclusions."""
    return templates.infer_url_templates(read_requests(spark, data_dir))
