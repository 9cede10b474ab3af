"""Classify and cluster visitors by behaviour, never using their IP address or user agent as a feature."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.urls import strip_query_and_fragment
from hitmill.functions.values import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    is_present,
    status_code,
)
from hitmill.learning.classifier import Classifier, evaluate_holdout, fit_in_parallel
from hitmill.schema import VISITOR_KEY
from hitmill.storage.scratch import materialize

SEGMENT_FEATURES = ("log_hits", "referred_share", "error_share", "page_share")


def aggregate_visitor_behaviour(hits: DataFrame) -> DataFrame:
    """Return one row per visitor with non-null numeric features, all computed as simple aggregates."""
    accept = F.col("dimension1")
    url = F.col("url")
    timestamp = F.col("instant")

    def share(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    def log_scale(value: Column) -> Column:
        return F.log1p(F.coalesce(value, F.lit(0)))

    features = {
        "log_hits": F.log10(F.count("*")),
        "referred_share": share(is_present(F.col("urlref"))),
        "error_share": share(status_code(F.col("dimension2")) >= 400),
        "page_share": F.count_distinct(strip_query_and_fragment(url)) / F.count("*"),
        "cached_share": share(F.col("dimension2") == "304"),
        "query_share": share(url.contains("?")),
        "home_share": share(url.endswith("/")),
        "html_share": share(accept.startswith("text/html")),
        "indifferent_share": share(accept.isin("", "-", "*/*")),
        "mean_accept_length": log_scale(F.avg(F.length(accept))),
        "night_share": share(
            F.pmod(timestamp, F.lit(SECONDS_PER_DAY)) < 5 * SECONDS_PER_HOUR
        ),
        "time_per_hit": log_scale((F.max(timestamp) - F.min(timestamp)) / F.count("*")),
        "time_spread": log_scale(F.max(timestamp) - F.min(timestamp)),
    }
    timestamped_hits = hits.withColumn("instant", epoch_seconds(F.col("cdt")))
    return timestamped_hits.groupBy(*VISITOR_KEY).agg(
        *(feature.alias(name) for name, feature in features.items())
    )


def train_automation_classifier(
    hits: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train on labelled visitors, save the model, and return every visitor with its `label`, `role` and `score`.

    Visitors with conflicting labels are treated as unlabelled. Those marked `holdout` are used only for evaluation.
    """
    visitor_key = F.struct(*VISITOR_KEY).alias("visitor")
    consensus_label = F.when(
        F.bool_and("automated") == F.bool_or("automated"), F.bool_and("automated")
    )
    visitor_labels = labels.groupBy(visitor_key).agg(
        consensus_label.alias("label"), F.bool_or("holdout").alias("holdout")
    )
    role = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col("holdout"), "test")
        .otherwise("train")
    )
    visitors = (
        _with_features(aggregate_visitor_behaviour(hits))
        .select("*", visitor_key)
        .join(visitor_labels, "visitor", "left")
    )
    visitors = materialize(
        visitors.select(*VISITOR_KEY, "label", role.alias("role"), "features"),
        "visitor-features",
    )

    forest = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=3, seed=0
    )
    classifier = Classifier.train(forest, visitors.filter(F.col("role") == "train"))
    scored = classifier.score(visitors)
    classifier.save(
        hits.sparkSession,
        model_path,
        evaluate_holdout(scored.filter(F.col("role") == "test")),
    )
    return scored


def score_visitors(hits: DataFrame, model_path: str) -> DataFrame:
    """Return each visitor in `hits` with its `score` from a saved model."""
    return Classifier.load(hits.sparkSession, model_path).score(
        _with_features(aggregate_visitor_behaviour(hits))
    )


def _with_features(behaviour: DataFrame) -> DataFrame:
    feature_columns = behaviour.drop(*VISITOR_KEY).columns
    return behaviour.select(
        *VISITOR_KEY, array_to_vector(F.array(*feature_columns)).alias("features")
    )


def segment_visitors(
    hits: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Return each visitor with its `SEGMENT_FEATURES` and its k-means `segment`.

    Many visitors have identical features, so the model is fitted on the distinct points, weighted by
    visitor count. The lowest-cost of `num_restarts` runs is used, to guard against poor initialization.
    """
    visitors = materialize(
        aggregate_visitor_behaviour(hits).select(*VISITOR_KEY, *SEGMENT_FEATURES),
        "visitor-traits",
    )
    features = array_to_vector(F.array(*SEGMENT_FEATURES))
    points = materialize(visitors.groupBy(*SEGMENT_FEATURES).count(), "distinct-traits")
    if points.isEmpty():
        return visitors.withColumn("segment", F.lit(0))
    k_means = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", maxIter=50, tol=1e-3
    )
    training = points.withColumn("features", features)
    models = fit_in_parallel(
        hits.sparkSession,
        lambda seed: k_means.fit(training, {k_means.seed: seed}),
        range(num_restarts),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(visitors.withColumn("features", features)).drop(
        "features"
    )
