"""Infer the URL templates of each site, such as `/records/{id}/notes`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.globs import matches_any_glob, parse_globs
from hitmill.functions.text import fingerprint
from hitmill.functions.urls import normalize_host
from hitmill.functions.values import status_code, total
from hitmill.operators.filters import with_request_parts
from hitmill.operators.projection import with_computed
from hitmill.operators.skew import SkewedTable, with_group_aggregates
from hitmill.storage.scratch import materialize

# Matches a number, long hexadecimal token or UUID that spans a whole path segment or the part before a dot.
_IDENTIFIER_PATTERN = (
    r"(?<=/)(?:[0-9]++|(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{16,}+)(?=[/.]|\z)"
)
_FILE_EXTENSION_PATTERN = r"(?<=.)\.[A-Za-z][A-Za-z0-9]{0,11}\z"


def infer_url_templates(
    requests: DataFrame, min_values: int = 8, min_section_requests: int = 3
) -> DataFrame:
    """Return one row per host and `template` with `paths`, `requests`, `error_share`, `example` and path-rule `globs`.

    Identifiers are matched by pattern and replaced with `{id}`. Other variable segments are inferred:
    when same-length paths in a section have at least `min_values` distinct segments at one position,
    those segments become `{name}`, keeping their file extension. A segment shared by a large fraction
    of those paths stays literal, as does the section (the first path segment) unless it is rare.

    A glob's `*` also matches slashes, so the globs are evaluated against all of the host's URIs. They
    would drop `dropped_requests` requests from their own template and `other_requests` requests from
    `other_templates` other templates. They are `safe` if they match no other template's requests and
    start with a literal section rather than a placeholder.
    """
    uris = materialize(_aggregate_by_uri(requests), "uris")
    shapes = materialize(_aggregate_by_path_shape(uris), "path-shapes")
    segments = _explode_segments(shapes)
    name_placeholder = F.concat(
        F.lit("{name}"), F.regexp_extract("segment", _FILE_EXTENSION_PATTERN, 0)
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("position", "segment")))[
        "segment"
    ]
    templates = (
        SkewedTable(segments, ["slot", "segment"])
        .join(
            _find_variable_segments(segments, min_values, min_section_requests), "left"
        )
        .withColumn(
            "segment",
            F.when(F.col("variable"), name_placeholder).otherwise(F.col("segment")),
        )
        .groupBy("host", "shape_id")
        .agg(F.concat(F.lit("/"), F.array_join(sorted_segments, "/")).alias("template"))
    )
    templates = materialize(templates, "shape-templates")
    summaries = (
        shapes.join(templates, ["host", "shape_id"])
        .groupBy("host", "template")
        .agg(
            F.sum("paths").alias("paths"),
            F.sum("requests").alias("requests"),
            (F.sum("errors") / F.sum("requests")).alias("error_share"),
            F.max("example")["path"].alias("example"),
            F.bool_or("has_hex_id").alias("has_hex_id"),
        )
    )
    summaries = materialize(
        summaries.withColumn("globs", _build_template_globs()).drop("has_hex_id"),
        "templates",
    )
    glob_impact = _measure_glob_impact(
        summaries, SkewedTable(uris, ["host", "shape_id"]).join(templates)
    )
    is_safe = (F.col("other_requests") == 0) & ~F.col("template").rlike(
        r"\A/\{(?:id|name)\}"
    )
    return (
        summaries.join(glob_impact, ["host", "template"], "left")
        .fillna(0)
        .withColumn("safe", is_safe)
    )


def _build_template_globs() -> Column:
    """Build globs that match a template's paths, with or without a query, fragment or parameters."""
    escaped_template = F.regexp_replace("template", r"[*?\[]", "[$0]")
    id_glob = F.when(F.col("has_hex_id"), "[0-9a-fA-F-]*").otherwise("[0-9]*")
    path_glob = F.replace(
        F.replace(escaped_template, F.lit("{id}"), id_glob),
        F.lit("{name}"),
        F.lit("?*"),
    )
    return F.when(path_glob.endswith("*"), F.array(path_glob)).otherwise(
        F.array(path_glob, F.concat(path_glob, F.lit("[?#;]*")))
    )


def _join_candidate_templates(templates: DataFrame, uris: DataFrame) -> DataFrame:
    """Join each URI to the parsed globs of its candidate templates, using host, `prefix` and `marker` as join keys.

    A template's prefix is the directory before its first placeholder, or the whole template if it has none. Its
    marker is the last literal segment after the prefix, which distinguishes the many templates in one directory.
    """
    template, uri = F.col("template"), F.col("uri")
    prefix = F.regexp_replace(template, r"(?s)(?<=/)[^/]*?(?:\{(?:id|name)\}|;).*", "")
    markers = F.regexp_extract_all(
        F.substr(template, F.length(prefix) + 1), F.lit(r"/([^/?#;{]++)(?!\{)"), 1
    )
    marker = F.coalesce(F.try_element_at(markers, F.lit(-1)), F.lit(""))
    rule_columns = {"prefix": prefix, "marker": marker, "globs": parse_globs("globs")}
    rules = materialize(
        templates.withColumns(rule_columns).select("host", template, *rule_columns),
        "glob-rules",
    )

    def prefix_at_depth(depth: Column) -> Column:
        return F.concat(
            F.call_function("substring_index", uri, F.lit("/"), depth), F.lit("/")
        )

    depths = F.lit(
        rules.agg(F.collect_set(F.regexp_count("prefix", F.lit("/")))).first()[0]
    ).cast("array<int>")
    prefixes = F.array_distinct(
        F.array_append(
            F.transform(depths, prefix_at_depth), F.regexp_extract(uri, r"\A[^?#;]*", 0)
        )
    )
    uri_prefixes = uris.select(
        "host",
        uri,
        "requests",
        template.alias("own"),
        F.explode(prefixes).alias("prefix"),
    )
    by_prefix = SkewedTable(
        materialize(uri_prefixes, "exposed-uris"), ["host", "prefix"]
    )
    matched_prefixes = by_prefix.join(rules.select("host", "prefix").distinct())
    segments = F.array_distinct(
        F.array_append(F.regexp_extract_all(uri, F.lit("/([^/?#;]++)"), 1), "")
    )
    uri_markers = materialize(
        matched_prefixes.withColumn("marker", F.explode(segments)), "marked-uris"
    )
    return SkewedTable(uri_markers, ["host", "prefix", "marker"]).join(rules)


def _measure_glob_impact(templates: DataFrame, uris: DataFrame) -> DataFrame:
    """Count the requests that each template's globs would drop, from that template and from others."""
    template = F.col("template")
    candidates = _join_candidate_templates(templates, uris)
    is_own_template = F.col("own") == template
    return (
        candidates.filter(matches_any_glob(F.col("uri"), F.col("globs")))
        .groupBy("host", template)
        .agg(
            total(F.when(is_own_template, F.col("requests"))).alias("dropped_requests"),
            total(F.when(~is_own_template, F.col("requests"))).alias("other_requests"),
            F.count_distinct(F.when(~is_own_template, F.col("own"))).alias(
                "other_templates"
            ),
        )
    )


def _aggregate_by_uri(requests: DataFrame) -> DataFrame:
    """Count requests and errors per host and `uri`, adding `path` and `shape` (the path with identifiers masked)."""
    return (
        with_computed(with_request_parts(requests), path=F.col("url_path"))
        .filter(F.col("path").startswith("/") & (F.col("http_host") != ""))
        .groupBy(normalize_host(F.col("http_host")).alias("host"), "uri", "path")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status_code(F.col("status")) >= 400).alias("errors"),
        )
        .withColumn("shape", F.regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"))
        .withColumn("shape_id", fingerprint(F.col("shape")))
    )


def _aggregate_by_path_shape(uris: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("requests", "errors")]
    identifiers = F.regexp_extract_all("path", F.lit(_IDENTIFIER_PATTERN), 0)
    return (
        uris.groupBy("host", "shape_id", "shape", "path")
        .agg(*sums)
        .groupBy("host", "shape_id", "shape")
        .agg(
            F.count("*").alias("paths"),
            *sums,
            F.max(F.struct("requests", "path")).alias("example"),
            F.bool_or(
                F.exists(identifiers, lambda identifier: identifier.rlike(r"\A[^0-9]"))
            ).alias("has_hex_id"),
        )
    )


def _explode_segments(shapes: DataFrame) -> DataFrame:
    """Explode shapes into one row per `segment`, with `slot` as the grouping key for comparing segments across shapes."""
    parts = F.split("shape", "/")
    segments = shapes.withColumns(
        {"section": F.xxhash64(parts[1]), "length": F.size(parts)}
    ).select(
        "host",
        "shape_id",
        "paths",
        "requests",
        "section",
        "length",
        F.posexplode(parts).alias("position", "segment"),
    )
    slot_scope = F.when(F.col("position") > 1, F.struct("section", "length")).alias(
        "within"
    )
    return segments.filter(F.col("position") > 0).withColumn(
        "slot", F.struct("host", "position", slot_scope)
    )


def _find_variable_segments(
    segments: DataFrame, min_values: int, min_section_requests: int
) -> DataFrame:
    """Return the (`slot`, `segment`) pairs that are path parameters rather than fixed parts of a route."""
    literal_segments = segments.filter(
        ~F.col("segment").startswith("{id}") & (F.col("segment") != "")
    )
    usage = literal_segments.groupBy("slot", "segment").agg(
        F.sum("paths").alias("paths"), F.sum("requests").alias("requests")
    )
    usage = materialize(usage, "segment-usage")
    usage = with_group_aggregates(
        usage, ["slot"], values=F.count("*"), all_paths=F.sum("paths")
    )
    is_structural = (F.col("paths") > 1) & (
        F.col("paths") * min_values >= F.col("all_paths")
    )
    is_candidate = (F.col("values") >= min_values) & ~is_structural
    is_rare_section = F.col("requests") < min_section_requests
    is_variable = is_candidate & ((F.col("slot.position") > 1) | is_rare_section)
    return usage.filter(is_variable).select(
        "slot", "segment", F.lit(True).alias("variable")
    )
