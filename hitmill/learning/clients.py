"""Compute anomaly scores for client IPs based on how far their requests deviate from the average client's."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.values import is_present, status_code
from hitmill.operators.filters import with_verdicts
from hitmill.rules import RuleSet
from hitmill.storage.scratch import materialize

# Pseudo-count that smooths each client's rates toward the mean, so a single outlier request is not anomalous.
_PRIOR_REQUESTS = 5


def score_client_anomalies(requests: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each client's `requests`, anomaly `score`, top feature (`main_trait`) and `excluded_share` of requests.

    Each feature is converted to a z-score across all clients and clipped at zero, and the score is
    the L2 norm of those z-scores. A high score with a low excluded share suggests scraping or
    probing that the bot and address rules do not cover yet.
    """
    verdict = F.col("verdict")
    request_count = F.col("requests")
    rate_features = {
        "refused requests": status_code(F.col("status")).between(400, 499),
        "excluded paths": verdict == "path",
        "malformed URIs": ~F.col("uri").startswith("/")
        | F.col("uri").rlike(r"/\.|[\x00-\x1F]|%00"),
        "no referrer": ~is_present(F.col("http_referer")),
        "no assets": verdict != "extension",
        "no agent": ~is_present(F.col("http_user_agent")),
    }
    count_features = {
        "many requests": F.count("*"),
        "many paths": F.count_distinct(
            F.when(verdict != "extension", F.col("url_path"))
        ),
        "many agents": F.count_distinct("http_user_agent"),
    }
    clients = (
        with_verdicts(requests, rules)
        .filter(F.col("client_ip") != "")
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(verdict.isin("bot", "address")).alias("excluded"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in rate_features.items()
            ),
            *(F.log1p(count).alias(name) for name, count in count_features.items()),
        )
    )
    clients = materialize(clients, "client-traits")
    mean_rates = (
        clients.agg(
            *(F.avg(F.col(name) / request_count).alias(name) for name in rate_features)
        )
        .fillna(0)
        .first()
    )
    clients = clients.withColumns(
        {
            name: (F.col(name) + mean_rates[name] * _PRIOR_REQUESTS)
            / (request_count + _PRIOR_REQUESTS)
            for name in rate_features
        }
    )
    z_scores = _positive_z_scores(clients, [*rate_features, *count_features])
    top_feature = F.greatest(
        *(
            F.struct(z_score.alias("by"), F.lit(name).alias("name"))
            for name, z_score in z_scores.items()
        )
    )
    return clients.select(
        "client_ip",
        "requests",
        F.sqrt(sum(z_score**2 for z_score in z_scores.values())).alias("score"),
        F.when(top_feature["by"] > 0, top_feature["name"]).alias("main_trait"),
        (F.col("excluded") / request_count).alias("excluded_share"),
    )


def _positive_z_scores(
    clients: DataFrame, feature_names: list[str]
) -> dict[str, Column]:
    """Return each feature's z-score, or 0 if the value is below the mean or the feature has no variance."""
    stats = clients.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_names)
    ).first()
    return {
        name: (
            F.greatest((F.col(name) - mean) / stddev, F.lit(0.0))
            if (stddev or 0) > 1e-9
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(feature_names, stats, strict=True)
    }
