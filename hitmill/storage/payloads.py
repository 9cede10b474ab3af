"""Store bulk request payloads as JSON Lines, to be posted later or from another system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.operators.batches import with_payload_size

_HEADER_COLUMNS = (
    "file_id",
    "batch_no",
    "n_hits",
    "first_line",
    "last_line",
    "submitted_so_far",
)

PAYLOAD_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _HEADER_COLUMNS), "body string"]
)


def write_payloads(
    batches_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the batches from `build_file_payloads` to a new directory, with each request nested under `body`."""
    header = F.substring_index(F.to_json(F.struct(*_HEADER_COLUMNS)), "}", 1)
    document = F.concat(header, F.lit(',"body":'), F.col("body"), F.lit("}"))
    batches_df.select(*partition_by, document).write.partitionBy(*partition_by).text(
        path
    )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the batches written by `write_payloads`, ready for a `DeliveryLedger`."""
    return with_payload_size(
        spark.read.schema(PAYLOAD_SCHEMA).option("mode", "FAILFAST").json(path)
    )
