"""Predefined corpus-level reports. Each takes a SparkSession and the directory containing the `llm.tables` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.llm.decontamination import find_leaks_by_document, split_answers
from hitmill.llm.labels import is_held_out
from hitmill.llm.language_model import fit_language_model
from hitmill.llm.licenses import LICENSE_NAMES, scan_licenses
from hitmill.llm.main_text import main_text
from hitmill.llm.near_duplicates import near_duplicate_groups
from hitmill.llm.packing import pack_documents
from hitmill.llm.quality import score_quality
from hitmill.llm.secrets import SECRET_PATTERNS, find_secret_spans
from hitmill.llm.tables import read_table, read_text_table
from hitmill.llm.toxicity import fit_toxicity
from hitmill.llm.toxicity.scoring import THRESHOLD
from hitmill.llm.warc import build_page_index, read_warc, write_warc
from hitmill.storage.scratch import new_scratch_path

# Dropping a good document is worse than keeping a poor one, so the threshold is below 0.5.
_QUALITY_THRESHOLD = 0.3

# The language model is evaluated on a different held-out fold than the classifiers.
_LANGUAGE_MODEL_FOLD = 1

# DuckDB reference query: the expected output of `archived_pages` if the WARC round trip is lossless.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       nullif(original, page_id) AS refers_to, CAST(NULL AS TEXT) AS problem
FROM originals
"""


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the known-pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    scanned = read_text_table(spark, data_dir, "documents").select(
        "doc_id", find_secret_spans("text").alias("found")
    )
    return scanned.select(
        "doc_id",
        *(
            _size_as_bigint(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
        _size_as_bigint(filter_by_kind("random")).alias("n_random"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label, and whether it was held out from training."""
    scores = score_quality(
        read_text_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
    )
    return _with_predictions(scores, _QUALITY_THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, and whether it was held out from training."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _with_predictions(
        docs.select("doc_id", model.score("text").alias("score")), THRESHOLD
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicate_groups(read_text_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token training sequences."""
    return pack_documents(read_text_table(spark, data_dir, "documents"), with_ids=False)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = read_text_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in scratch space, read them back with verification, and return the page index."""
    archives = write_warc(
        read_text_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    return build_page_index(read_warc(archives, with_payloads=False)).drop(
        "url", "path", "offset"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses: positions of exact matches of common license names, and labels of all notices."""

    def format_labels(findings: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(findings["label"])), ",")

    def is_exact_name_match(finding: Column) -> Column:
        return (
            finding["notice"].isin(*LICENSE_NAMES)
            & (finding["edits"] == 0)
            & finding["is_plain"]
        )

    scanned = read_text_table(spark, data_dir, "documents").select(
        "doc_id", scan_licenses("text").alias("scan")
    )
    findings = F.col("scan.findings")
    name_matches = F.filter(findings, is_exact_name_match)
    span_strings = F.transform(
        findings,
        lambda x: F.concat_ws(":", x["label"], x["start"], x["end"], x["edits"]),
    )
    return scanned.select(
        "doc_id",
        "scan.n_words",
        _size_as_bigint(name_matches).alias("n_base"),
        F.array_min(name_matches["word"]).alias("first_word"),
        F.array_max(name_matches["word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(
            F.filter(
                findings,
                lambda finding: is_exact_name_match(finding) | ~finding["superseded"],
            )
        ).alias("labels"),
        F.coalesce(F.array_max(findings["score"]), F.lit(0.0)).alias("score"),
        F.array_join(span_strings, ",").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: a flag, the leaked item ids, and the maximum overlaps."""
    items = split_answers(read_table(spark, data_dir, "benchmark"))
    leaks = F.col("leaks")
    overlap_fields = ("overlap", "question_overlap", "answer_overlap")
    return find_leaks_by_document(
        read_text_table(spark, data_dir, "documents"), items
    ).select(
        "doc_id",
        (F.size(leaks) > 0).alias("contaminated"),
        _size_as_bigint(leaks).alias("n_items"),
        F.array_join(leaks["item_id"].cast("array<string>"), ",").alias("items"),
        *(
            F.coalesce(F.array_max(leaks[name]), F.lit(0.0)).alias(name)
            for name in overlap_fields
        ),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 80% of the corpus."""
    docs = read_text_table(spark, data_dir, "documents")
    held_out = is_held_out(_LANGUAGE_MODEL_FOLD)
    scores = fit_language_model(docs.filter(~held_out)).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def _size_as_bigint(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
