"""Reports on delivery receipts: run status, reconciliation against the tracker, and outage detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.delivery.transport import HTTP_OK
from hitmill.functions.values import floor_to_multiple, total
from hitmill.operators.ordering import OrderedGroups, running_sum
from hitmill.operators.skew import with_group_aggregates
from hitmill.operators.spans import sessionize_events
from hitmill.storage.scratch import materialize

_MICROS_PER_SECOND = 1_000_000


def is_acknowledged() -> Column:
    """Return whether a receipt records success. A post with no response counts as failed."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def compute_run_status(receipts: DataFrame) -> DataFrame:
    """Count posts, batches and hits per run and file, and flag whether the file and the run were fully delivered."""
    is_delivered = F.col("delivered")
    batches = receipts.groupBy("run_id", "source_file", "batch_id").agg(
        F.count_distinct("receipt_id").alias("posts"),
        F.max("n_hits").alias("size"),
        F.bool_or(is_acknowledged()).alias("delivered"),
    )
    files = batches.groupBy("run_id", "source_file").agg(
        total("posts").alias("posts"),
        F.count("*").alias("batches"),
        F.count_if(~is_delivered).alias("failed_batches"),
        total("size").alias("hits_submitted"),
        total(F.when(is_delivered, F.col("size"))).alias("hits_delivered"),
        F.bool_and(is_delivered).alias("file_ok"),
    )
    return with_group_aggregates(
        materialize(files, "file-status"), ["run_id"], run_ok=F.bool_and("file_ok")
    )


def reconcile(receipts: DataFrame, hits: DataFrame) -> DataFrame:
    """Compare the hits sent with the hits the tracker stored, and classify each batch in `finding`."""
    sent_counts = receipts.groupBy("batch_id").agg(
        F.max("n_hits").cast("bigint").alias("sent_hits"),
        F.bool_or(is_acknowledged()).alias("acknowledged"),
    )
    stored_counts = hits.groupBy("batch_id").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("batch_pos").alias("stored_hits"),
    )
    finding = (
        F.when(F.isnull("sent_hits"), "unrecorded")
        .when(F.col("stored_rows") == 0, "missing")
        .when(F.col("stored_hits") < F.col("sent_hits"), "partial")
        .when(F.col("stored_rows") > F.col("sent_hits"), "surplus")
        .otherwise("complete")
    )
    batches = sent_counts.join(stored_counts, "batch_id", "full").fillna(
        {"acknowledged": False, "stored_rows": 0, "stored_hits": 0}
    )
    return batches.withColumn("finding", finding)


def detect_outages(receipts: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failed posts across all runs, with the recovery time of each.

    This is a gaps-and-islands query. The failures in an outage and the success that ends it share the
    same count of earlier successes, so that count is the grouping key.
    """
    posts = receipts.select(
        "receipt_id", "sent_at", "batch_id", "http_status"
    ).distinct()
    timeline = OrderedGroups.in_ranges(
        posts.withColumn("tracker", F.lit(0)), ["tracker"], ["sent_at", "receipt_id"]
    )
    success_flag = is_acknowledged().cast("int")
    is_failure = ~is_acknowledged()
    streaks = (
        timeline.with_columns(successes=running_sum(success_flag))
        .rows.groupBy((F.col("successes") - success_flag).alias("earlier_successes"))
        .agg(
            F.min(F.struct("sent_at", "receipt_id"))["receipt_id"].alias(
                "first_receipt_id"
            ),
            F.min("sent_at").alias("started_at"),
            F.max(F.when(is_failure, F.col("sent_at"))).alias("ended_at"),
            F.count_if(is_failure).alias("failed_posts"),
            F.count_if(F.isnull("http_status")).alias("unanswered_posts"),
            F.count_distinct(F.when(is_failure, F.col("batch_id"))).alias("batches"),
            F.max(F.when(~is_failure, F.col("sent_at"))).alias("recovered_at"),
        )
    )
    return streaks.filter(F.col("failed_posts") >= min_failures).drop(
        "earlier_successes"
    )


def confirm_receipts(
    receipts: DataFrame, hits: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Count the batch positions stored within `tolerance_seconds` of each post, and flag fully matched receipts.

    Joining on the batch would produce the cross product of its receipts and hits, so this uses a sweep
    line instead. Each position emits +1 and -1 at the bounds of the intervals in which a post would
    match it, and a running sum in time order gives the count at each receipt.
    """
    tolerance_micros = tolerance_seconds * _MICROS_PER_SECOND
    hit_events = hits.withColumn("at", F.unix_micros("received_at"))
    intervals = sessionize_events(
        hit_events, ["batch_id", "batch_pos"], "at", tolerance_micros, {}
    )
    boundary_events = F.stack(
        F.lit(2),
        F.col("start") - tolerance_micros,
        F.lit(1),
        F.col("end") + 1,
        F.lit(-1),
    )
    deltas = intervals.select("batch_id", boundary_events.alias("at", "change"))
    posts = receipts.select(
        "batch_id", F.unix_micros("sent_at").alias("at"), "receipt_id", "n_hits"
    )
    # Deltas have a null receipt id, so they sort before receipts in the same microsecond.
    timeline = (
        deltas.unionByName(posts, allowMissingColumns=True)
        .groupBy("batch_id", "at", "receipt_id", "n_hits")
        .agg(total("change").alias("change"))
        .withColumn("second", floor_to_multiple(F.col("at"), _MICROS_PER_SECOND))
    )
    ordered_groups = OrderedGroups.sliced_by(
        timeline, ["batch_id"], ["at", "receipt_id"], "second"
    )
    return (
        ordered_groups.with_columns(matched_hits=running_sum(F.col("change")))
        .rows.filter(F.isnotnull("receipt_id"))
        .select(
            "receipt_id",
            "batch_id",
            "n_hits",
            F.timestamp_micros("at").alias("sent_at"),
            "matched_hits",
        )
        .withColumn("confirmed", F.col("matched_hits") >= F.col("n_hits"))
    )
