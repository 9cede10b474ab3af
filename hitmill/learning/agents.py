"""Train a bot classifier on user agents, using the signature list for labels."""

import functools

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.text import shingles
from hitmill.learning.classifier import Classifier, evaluate_holdout, fit_in_parallel
from hitmill.plans.crawlers import AGENT_COLUMN, distinct_agents
from hitmill.rules import RuleSet
from hitmill.storage.scratch import materialize

NUM_FOLDS = 3

_NUM_HASHED_FEATURES = 1 << 14


def cross_validate_agents(
    requests: DataFrame, rules: RuleSet, model_dir: str
) -> DataFrame:
    """Return an out-of-fold score for every distinct agent, and save a model trained on all agents.

    An unlisted agent with a high score is a likely gap in the signature list.
    """
    agents = distinct_agents(requests, rules).withColumnRenamed("listed", "label")
    agents = agents.withColumn(
        "fold", F.pmod(F.xxhash64(AGENT_COLUMN), F.lit(NUM_FOLDS)).cast("int")
    )
    features_df = materialize(_with_features(agents), "agent-features")
    fold = F.col("fold")

    def train_excluding_fold(holdout_fold: int) -> Classifier:
        estimator = LogisticRegression(regParam=1e-4, standardization=False, maxIter=20)
        return Classifier.train(estimator, features_df.filter(fold != holdout_fold))

    *fold_classifiers, final_classifier = fit_in_parallel(
        requests.sparkSession, train_excluding_fold, range(NUM_FOLDS + 1)
    )
    scored_folds = [
        classifier.score(features_df.filter(fold == i))
        for i, classifier in enumerate(fold_classifiers)
    ]
    scored_df = functools.reduce(DataFrame.union, scored_folds)
    final_classifier.save(requests.sparkSession, model_dir, evaluate_holdout(scored_df))
    return scored_df.withColumnRenamed("label", "listed")


def score_agents(agents: DataFrame, model_dir: str) -> DataFrame:
    """Add `score` to rows with a non-null `http_user_agent`, using a saved model."""
    return Classifier.load(agents.sparkSession, model_dir).score(_with_features(agents))


def _with_features(agents: DataFrame) -> DataFrame:
    """Add hashed `features` from the agent's words and word-shape n-grams (`ZorpBot/2.1` has shape `AaAa/0.0`)."""
    shape = F.concat(F.lit("^"), F.col(AGENT_COLUMN), F.lit("$"))
    for pattern, replacement in (("[0-9]+", "0"), ("[a-z]+", "a"), ("[A-Z]+", "A")):
        shape = F.regexp_replace(shape, pattern, replacement)
    terms = F.concat(
        F.regexp_extract_all(AGENT_COLUMN, F.lit("[A-Z]?[a-z]+"), 0), shingles(shape, 4)
    )
    hashing_tf = HashingTF(
        inputCol="_terms",
        outputCol="_counts",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    hashed_df = hashing_tf.transform(agents.withColumn("_terms", terms))
    return (
        Normalizer(inputCol="_counts", outputCol="features")
        .transform(hashed_df)
        .drop("_terms", "_counts")
    )
