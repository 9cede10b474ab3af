"""Filter a request stream against rules that change over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.values import to_utc_date
from hitmill.operators.rule_history import with_point_in_time_verdicts
from hitmill.schema import build_string_ddl
from hitmill.sources.tables import SCHEMAS
from hitmill.storage.scratch import materialize
from hitmill.streaming.job import StreamJob

# The fields that a verdict depends on.
_FILTER_FIELDS = (
    "request_uri",
    "http_user_agent",
    "http_x_forwarded_for",
    "remote_addr",
    "geoip_country_code",
)


class LiveFilter(StreamJob):
    """Maintain `verdicts`, evaluating each request against the rules in effect when it was received.

    Pass the request stream to `start` first, then the rule change stream. Neither stream waits for the other.
    When a rule change arrives late, only the requests it applies to are re-evaluated.
    """

    def __init__(self, spark: SparkSession, folder: str, rules_df: DataFrame):
        super().__init__(spark, folder)
        self._rule_table = rules_df
        self._changes = self.table("changes", SCHEMAS["rule_changes"])
        request_ddl = f"record_id bigint, received_at timestamp, day date, {build_string_ddl(_FILTER_FIELDS)}"
        outcome_ddl = "verdict string, rule_id bigint, rules_as_of timestamp"
        self.verdicts = self.table(
            "verdicts", f"{request_ddl}, {outcome_ddl}", partition_by="day"
        )

    def transform(self, requests_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        day = to_utc_date(F.unix_seconds("received_at")).alias("day")
        return requests_df.select(
            "record_id", "received_at", day, *_FILTER_FIELDS
        ).unionByName(changes_df, True)

    def store(self, micro_batch_df: DataFrame, load_id: str) -> None:
        incoming_df = materialize(micro_batch_df, "arrivals")
        request_columns = ["record_id", "received_at", "day", *_FILTER_FIELDS]
        requests_df = incoming_df.filter(F.isnotnull("record_id")).select(
            request_columns
        )
        affected_days = set()
        unaffected_df = self.verdicts.read(affected_days)
        if (
            earliest_change_micros := incoming_df.agg(
                F.min(F.unix_micros("changed_at"))
            ).first()[0]
        ) is not None:
            self._changes.append(incoming_df.filter(F.isnotnull("changed_at")), load_id)
            since = F.timestamp_micros(F.lit(earliest_change_micros))
            is_affected = (F.col("day") >= to_utc_date(F.unix_seconds(since))) & (
                F.col("received_at") >= since
            )
            affected_days = self.verdicts.partitions_of(
                self.verdicts.read().filter(is_affected)
            )
            existing_df = self.verdicts.read(affected_days)
            requests_df = requests_df.union(
                existing_df.filter(is_affected).select(request_columns)
            )
            unaffected_df = existing_df.filter(~is_affected)
        evaluated_df = with_point_in_time_verdicts(
            requests_df, self._rule_table, self._changes.read()
        )
        self.verdicts.replace(
            unaffected_df.union(evaluated_df.select(unaffected_df.columns)),
            affected_days,
            load_id,
        )
