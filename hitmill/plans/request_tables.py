"""Tables of unfiltered requests: one with real types, and one with a single row per request."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions import values
from hitmill.schema import LOG_FIELDS, build_string_ddl
from hitmill.storage.table import StoredTable, compute_load_name


def typed_requests(requests: DataFrame) -> DataFrame:
    """Add time, numbers and coordinates as real types, `day`, and the `invalid_fields` that would not convert."""
    conversions = {
        "requested_at": (
            "time_iso8601",
            lambda text: F.timestamp_seconds(values.epoch_seconds(text)),
        ),
        "status_code": ("status", values.status_code),
        "bytes": ("bytes_sent", values.byte_count),
        "server_ms": ("request_time", values.milliseconds),
        "latitude": ("geoip_latitude", values.latitude),
        "longitude": ("geoip_longitude", values.longitude),
    }
    typed = requests.withColumns(
        {
            name: convert(F.col(source))
            for name, (source, convert) in conversions.items()
        }
    )
    by_source = sorted((source, name) for name, (source, _) in conversions.items())
    invalid = [
        F.when(F.isnull(name) & values.is_present(F.col(source)), source)
        for source, name in by_source
    ]
    day = values.to_utc_date(F.unix_seconds("requested_at"))
    return typed.withColumns({"day": day, "invalid_fields": F.concat_ws(",", *invalid)})


def write_typed_requests(requests: DataFrame, path: str) -> StoredTable:
    """Write `typed_requests` as the whole content of a table partitioned by day."""
    typed = typed_requests(requests)
    table = StoredTable(requests.sparkSession, path, typed.schema, partition_by="day")
    table.replace(typed)
    return table


class RequestTable:
    """One row per request: its latest record, the number of `copies` and when the first was received.

    The table is partitioned by the day of that first copy. Repeats follow within days, so a load
    rewrites only recent partitions, however long the history is.
    """

    _RECORD = ("received_at", "record_id", *LOG_FIELDS)

    def __init__(self, spark: SparkSession, path: str):
        record = (
            f"record_id bigint, received_at timestamp, {build_string_ddl(LOG_FIELDS)}"
        )
        schema = f"{record}, copies bigint, first_received_at timestamp, first_day date"
        self._table = StoredTable(spark, path, schema, partition_by="first_day")

    def read(self) -> DataFrame:
        """The current requests."""
        return self._table.read()

    def merge(self, records: DataFrame) -> None:
        """Insert new requests and update known ones. A load is known by its records, and is taken only once."""
        load = compute_load_name(records, "record_id")
        if self._table.has_load(load):
            return
        ids = (
            records.filter(values.is_present(F.col("request_id")))
            .select("request_id")
            .distinct()
        )
        stored = self._table.read().filter(values.is_present(F.col("request_id")))
        updated_days = self._table.partitions_of(
            stored.join(ids, "request_id", "left_semi")
        )
        arrivals = records.select(*self._RECORD).withColumns(
            {"copies": F.lit(1), "first_received_at": F.col("received_at")}
        )
        merged = (
            arrivals.unionByName(self._table.read(updated_days).drop("first_day"))
            .groupBy(*_request_key())
            .agg(
                F.max(F.struct(*self._RECORD)).alias("latest"),
                F.sum("copies").alias("copies"),
                F.min("first_received_at").alias("first_received_at"),
            )
            .select("latest.*", "copies", "first_received_at")
        )
        first_day = values.to_utc_date(F.unix_seconds("first_received_at"))
        self._table.replace(
            merged.withColumn("first_day", first_day), updated_days, load
        )


def _request_key() -> tuple[Column, Column]:
    """Records are one request if they share a request id; a record without one stands alone."""
    has_id = values.is_present(F.col("request_id"))
    return F.when(has_id, F.col("request_id")), F.when(~has_id, F.col("record_id"))
