"""Import logs into hit tables instead of posting them to a tracker."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.operators.files import is_accepted, join_lines_to_files
from hitmill.operators.hits import (
    filter_bad_lines,
    classify_lines,
    select_kept_hits,
    with_day,
)
from hitmill.operators.line_keys import LINE_KEY, key_by_hash_chain
from hitmill.operators.skew import join_lookup
from hitmill.plans.judging import ClassifiedLogs
from hitmill.schema import DROP_VERDICTS, HIT_FIELDS, KEPT_VERDICT, build_string_ddl
from hitmill.settings import ImportSettings
from hitmill.sources.log_files import FileLogs, Logs
from hitmill.storage.scratch import materialize, scratch_scope
from hitmill.storage.table import StoredTable

HIT_SCHEMA = f"file_id bigint, line_no bigint, day date, {build_string_ddl(HIT_FIELDS)}"
QUARANTINE_SCHEMA = (
    "file_id bigint, line_no bigint, verdict string, reason string, line string"
)

_DROPPED_SCHEMA = (
    "file_id bigint, line_no bigint, verdict string, rule_id bigint, line string"
)
_FILE_SCHEMA = (
    "file_id bigint, path string, arrived_at timestamp, state string, "
    "found bigint, to_submit bigint, malformed_lines bigint, error_lines bigint, first_bad_line bigint"
)


class HitStore:
    """A `hits` table partitioned by day, a ledger of processed `files`, and a table of files `not_imported`.

    The ledger records each file's day partitions, so a run reads only the partitions it deletes from.
    A run first marks its files as in progress and commits the ledger last. If it is interrupted, the
    next run deletes the partial output and starts over, so no hits are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.hits = StoredTable(spark, f"{folder}/hits", HIT_SCHEMA, partition_by="day")
        self.files = StoredTable(
            spark,
            f"{folder}/files",
            f"{_FILE_SCHEMA}, days array<date>, last_key binary",
        )
        self.not_imported = StoredTable(spark, f"{folder}/not-imported", _FILE_SCHEMA)
        self._begun = StoredTable(
            spark, f"{folder}/begun", "file_id bigint, days array<date>"
        )

    def add(
        self, logs: Logs, settings: ImportSettings, replace_paths: bool = False
    ) -> None:
        """Store the hits of accepted files that have not been processed yet.

        With `replace_paths`, each path keeps only the hits of its latest accepted file. Otherwise, file-based
        logs are deduplicated by content: a file that has an earlier file as its prefix adds only the lines after
        that prefix, so files can safely be appended to, touched, copied or rotated.
        """
        with scratch_scope(self.hits.spark):
            processed_files = self.files.read()
            new_files = materialize(
                logs.files.join(processed_files, "file_id", "left_anti"), "new-files"
            )
            if new_files.isEmpty():
                return
            dedupe_by_content = isinstance(logs, FileLogs) and not replace_paths
            classified = ClassifiedLogs.of(
                logs.only(new_files), settings, digests=dedupe_by_content
            )
            unkeyed = replace(
                classified,
                files=classified.files.withColumn(
                    "last_key", F.lit(None).cast("binary")
                ),
            )
            self._store(
                (
                    _skip_imported_prefixes(classified, processed_files)
                    if dedupe_by_content
                    else unkeyed
                ),
                processed_files,
                replace_paths,
            )

    def _store(
        self,
        classified: ClassifiedLogs,
        processed_files: DataFrame,
        replace_paths: bool,
    ) -> None:
        # Wrap the day in a struct because collect_set would drop the null day of hits without a valid timestamp.
        distinct_days = F.collect_set(F.struct("day"))["day"].alias("days")
        file_days = (
            with_day(select_kept_hits(classified.lines))
            .groupBy("file_id")
            .agg(distinct_days)
        )
        states = materialize(
            classified.files.join(file_days, "file_id", "left").select(
                processed_files.columns
            ),
            "file-days",
        )
        uncommitted_files = self._begun.read().join(
            processed_files, "file_id", "left_anti"
        )
        files_to_load = states.filter(is_accepted())
        obsolete_files = uncommitted_files
        if replace_paths:
            stored_versions = _get_latest_per_path(
                processed_files.filter(is_accepted()).join(
                    files_to_load, "path", "left_semi"
                )
            )
            latest_versions = materialize(
                _get_latest_per_path(stored_versions.unionByName(files_to_load)),
                "newest-files",
            )
            obsolete_files = obsolete_files.union(
                stored_versions.join(latest_versions, "file_id", "left_anti").select(
                    "file_id", "days"
                )
            )
            files_to_load = files_to_load.join(latest_versions, "file_id", "left_semi")
        self._begun.replace(
            uncommitted_files.union(files_to_load.select("file_id", "days"))
        )
        self._swap_hits(obsolete_files, replace(classified, files=files_to_load).hits())
        self.not_imported.append(
            states.filter(~is_accepted()).join(
                self.not_imported.read(), "file_id", "left_anti"
            )
        )
        self.files.append(states)

    def paths(self) -> DataFrame:
        """Return each path's number of processed `versions`, `current_file_id`, and stored `n_hits` and `last_line`."""
        hit_stats = (
            self.hits.read()
            .groupBy("file_id")
            .agg(F.count("*").alias("n"), F.max("line_no").alias("last"))
        )
        arrival_order = F.when(is_accepted(), F.struct("arrived_at", "file_id"))
        return (
            self.files.read()
            .join(hit_stats, "file_id", "left")
            .groupBy("path")
            .agg(
                F.count("*").alias("versions"),
                F.max(arrival_order)["file_id"].alias("current_file_id"),
                F.sum(F.coalesce("n", F.lit(0))).alias("n_hits"),
                F.max("last").alias("last_line"),
            )
        )

    def _swap_hits(self, obsolete_files: DataFrame, new_hits: DataFrame) -> None:
        """Atomically add new hits and delete those of obsolete files, rewriting only partitions with deletions."""
        affected_partitions = self.hits.partitions_of(
            obsolete_files.select(F.explode("days").alias("day"))
        )
        rows = with_day(new_hits).select(self.hits.schema.names)
        if affected_partitions:
            obsolete_ids = materialize(
                obsolete_files.select("file_id").distinct(), "obsolete-files"
            )
            rows = rows.unionByName(
                join_lookup(
                    self.hits.read(affected_partitions),
                    obsolete_ids,
                    ["file_id"],
                    "left_anti",
                )
            )
        self.hits.replace(rows, affected_partitions)


def _skip_imported_prefixes(
    classified: ClassifiedLogs, processed_files: DataFrame
) -> ClassifiedLogs:
    """Add each file's `last_key` and drop its longest prefix that matches the full content of another accepted file."""
    line_keys = materialize(
        key_by_hash_chain(classified.lines.select(*LINE_KEY, "digest")), "line-keys"
    )
    last_keys = line_keys.groupBy("file_id").agg(
        F.max_by("key", "line_no").alias("last_key")
    )
    files = materialize(
        classified.files.join(last_keys, "file_id", "left"), "keyed-files"
    )

    def select_file_ends(df: DataFrame, is_new: bool) -> DataFrame:
        end = F.struct(F.lit(is_new).alias("is_new"), "file_id").alias("end")
        return df.filter(is_accepted()).select(F.col("last_key").alias("key"), end)

    # Among identical files, prefer one that was already processed, then the lowest file id.
    file_ends = (
        select_file_ends(processed_files, False)
        .union(select_file_ends(files, True))
        .groupBy("key")
        .agg(F.min("end").alias("end"))
    )
    matched_ends = join_lookup(line_keys, materialize(file_ends, "file-ends"), ["key"])
    prefix_lengths = (
        matched_ends.filter("end.file_id != file_id")
        .groupBy("file_id")
        .agg(F.max("line_no").alias("known"))
    )
    prefix_lengths = materialize(
        files.select("file_id").join(prefix_lengths, "file_id", "left").fillna(0),
        "known-lines",
    )
    return ClassifiedLogs(
        files,
        join_lines_to_files(classified.lines, prefix_lengths, ["known"])
        .filter("line_no > known")
        .drop("known", "digest"),
    )


def _get_latest_per_path(files: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*files.columns), F.struct("arrived_at", "file_id"))
    return files.groupBy("path").agg(latest.alias("file")).select("file.*")


class ClassifiedLineTables:
    """Routes every line to one of three tables: `hits`, `dropped` requests or a `quarantine` of bad lines.

    Files are never rejected here. Bad lines are stored verbatim. Hits extracted from them by
    `recover_quarantined_lines` go to a separate `recovered` table, since one line may yield several.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.hits = StoredTable(spark, f"{folder}/hits", HIT_SCHEMA, partition_by="day")
        self.dropped = StoredTable(spark, f"{folder}/dropped", _DROPPED_SCHEMA)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.recovered = StoredTable(
            spark,
            f"{folder}/recovered",
            f"record_no int, {HIT_SCHEMA}",
            partition_by="day",
        )

    def add(self, lines: DataFrame, settings: ImportSettings, load_name: str) -> None:
        """Route numbered lines to the tables. Rerunning a `load_name` completes that load without duplicating rows."""
        verdict = F.col("verdict")
        classified = classify_lines(
            lines.select("file_id", "line_no", "line"),
            settings.active_rules,
            settings.site_id,
        )
        with scratch_scope(self.hits.spark):
            classified = materialize(
                classified.withColumn(
                    "line", F.when(verdict != KEPT_VERDICT, F.col("line"))
                ),
                "judged-lines",
            )
            self.hits.append(with_day(select_kept_hits(classified)), load_name)
            self.dropped.append(
                classified.filter(verdict.isin(*DROP_VERDICTS)), load_name
            )
            self.quarantine.append(filter_bad_lines(classified), load_name)

    def destinations(self) -> DataFrame:
        """Return each line's destination table, with `url` and `cip` for hits and `raw_line` for bad lines."""
        common_columns = ("file_id", "line_no", "verdict", "destination")
        hits = self.hits.read().withColumns(
            {"verdict": F.lit(KEPT_VERDICT), "destination": F.lit("hits")}
        )
        dropped = self.dropped.read().withColumn("destination", F.lit("dropped"))
        quarantined = self.quarantine.read().withColumn(
            "destination", F.lit("quarantine")
        )
        return (
            hits.select(*common_columns, "url", "cip")
            .unionByName(dropped.select(*common_columns), allowMissingColumns=True)
            .unionByName(
                quarantined.select(*common_columns, F.col("line").alias("raw_line")),
                allowMissingColumns=True,
            )
        )
