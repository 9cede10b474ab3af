"""The single classification pass shared by all imports: parse, filter, build hits and count lines per file."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.text import fingerprint
from hitmill.operators.files import (
    compute_file_states,
    aggregate_file_stats,
    is_accepted,
    join_lines_to_files,
)
from hitmill.operators.hits import classify_lines, select_kept_hits
from hitmill.schema import HIT_FIELDS
from hitmill.settings import ImportSettings
from hitmill.sources.log_files import Logs
from hitmill.sources.scanning import Step
from hitmill.storage.scratch import materialize


@dataclass(frozen=True)
class ClassifiedLogs:
    """Materialized output of `compute_file_states` and `classify_lines` from one pass through the filter chain."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def of(
        cls,
        logs: Logs,
        settings: ImportSettings,
        hit_fields: Sequence[str] = HIT_FIELDS,
        digests: bool = False,
    ) -> Self:
        """Classify logs. Pass only the required `hit_fields` to keep the materialized data small."""
        unused_fields = [name for name in HIT_FIELDS if name not in hit_fields]

        def classify(lines: DataFrame) -> DataFrame:
            classified = classify_lines(lines, settings.active_rules, settings.site_id)
            return (
                classified.withColumn("hit", F.col("hit").dropFields(*unused_fields))
                if unused_fields
                else classified
            )

        return cls.by(logs, classify, digests)

    @classmethod
    def by(cls, logs: Logs, classify: Step, digests: bool = False) -> Self:
        """Apply `classify` and materialize the lines without their raw text, adding a `digest` if `digests` is set."""

        def classify_and_drop_text(lines: DataFrame) -> DataFrame:
            return classify(
                lines.withColumn("digest", fingerprint(F.col("line")))
                if digests
                else lines
            ).drop("line")

        lines = logs.numbered(logs.scan(classify_and_drop_text))
        return cls(
            materialize(
                compute_file_states(logs.files, aggregate_file_stats(lines)),
                "file-states",
            ),
            lines,
        )

    def hits(self, file_columns: Sequence[str] = ()) -> DataFrame:
        """Return the kept lines of accepted files, with the hit fields as top-level columns."""
        return join_lines_to_files(
            select_kept_hits(self.lines), self.files.filter(is_accepted()), file_columns
        )
