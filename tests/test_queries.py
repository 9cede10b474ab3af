"""Tests that compare the exact queries with reference SQL, or with plain Python where SQL cannot express them."""

import hashlib
import hmac
import inspect
import json
import re
import urllib.parse
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from hitmill.plans.hit_exports import anonymize_hits
from hitmill.queries import (
    audits,
    estimates,
    filtering,
    imports,
    models,
    reports,
    streams,
    upkeep,
)
from hitmill.queries.sql import load_statement, list_statement_names
from hitmill.schema import HIT_FIELDS
from hitmill.sources.tables import read_hits
from tests.odd_warehouse import write_warehouse
from tests.support import (
    LARGE_SCALE_PLAN_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    parse_reference_address,
    get_explain_output,
    run_sql,
    read_stored_rows,
)

QUERIES = {
    name: function
    for module in (
        imports,
        filtering,
        audits,
        upkeep,
        reports,
        streams,
        estimates,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and name[0] != "_"
    and function.__annotations__["return"] is DataFrame
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_dir):
    """Run the selected comparisons concurrently, since query planning rather than data volume dominates their runtime."""
    warehouses = {
        "sample": (spark.newSession(), sample_dir(0.001)),
        "odd": (spark.newSession(), odd_dir),
    }
    for setting, value in LARGE_SCALE_PLAN_SETTINGS.items():
        warehouses["odd"][0].conf.set(setting, value)

    def compare(warehouse, name):
        session, data_dir = warehouses[warehouse]
        result = QUERIES[name](session, data_dir)
        assert_matches_sql(result, data_dir, name)
        return result

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["warehouse"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("warehouse", ["sample", "odd"])
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(comparisons, warehouse, name):
    result_df = comparisons[warehouse, name].result()
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", get_explain_output(result_df)
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently against an empty warehouse."""
    data_dir = write_warehouse(tmp_path_factory.mktemp("empty"), {})
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "empty_results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda name: QUERIES[name](spark, data_dir).collect(), name
            )
            for name in names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(empty_results, name):
    assert empty_results[name].result() == []


def test_import_failure_report(spark, data_dir):
    states, posts = (
        run_sql(data_dir, load_statement(name))
        for name in ("validate_log_files", "deliver_batches")
    )
    rejected = [row for row in states if row["state"] != "accepted"]
    failed = [row for row in posts if not row["ok"]]
    expected = [
        (row["file_id"], row["first_bad_line"], None, None, None) for row in rejected
    ]
    expected += [
        (row["file_id"], None, row["batch_no"], row["n_hits"], row["http_status"])
        for row in failed
    ]
    failures = imports.import_failure_report(spark, data_dir).collect()
    assert Counter((row.file_id, *row[3:7]) for row in failures) == Counter(expected)
    assert all(row.cause and row.detail for row in failures)


def test_scan_log_files(spark, data_dir):
    expected = [
        {
            "upload_id": upload["upload_id"],
            "line_no": line_no,
            "line": line.decode(errors="replace"),
        }
        for upload in read_stored_rows(data_dir, "log_uploads")
        for line_no, line in enumerate(upload["content"].splitlines(), 1)
    ]
    assert_same_rows(collect_dicts(imports.scan_log_files(spark, data_dir)), expected)


def test_export_bulk_payloads(spark, data_dir):
    hits_by_file = defaultdict(list)
    for hit in run_sql(
        data_dir, f"FROM ({load_statement('import_hits_table')}) ORDER BY line_no"
    ):
        hits_by_file[hit["file_id"]].append(hit)
    expected = {
        (file_id, n // 600): hits[n : n + 600]
        for file_id, hits in hits_by_file.items()
        for n in range(0, len(hits), 600)
    }
    batches = imports.export_bulk_payloads(spark, data_dir).collect()
    assert sorted((batch.file_id, batch.batch_no) for batch in batches) == sorted(
        expected
    )
    for batch in batches:
        hits = expected[batch.file_id, batch.batch_no]
        assert (batch.n_hits, batch.first_line, batch.last_line) == (
            len(hits),
            hits[0]["line_no"],
            hits[-1]["line_no"],
        )
        assert json.loads(batch.body) == {
            "requests": [{name: hit[name] for name in HIT_FIELDS} for hit in hits]
        }
        assert batch.size_kb == len(batch.body.encode()) * 0.001


def test_repair_escaped_text(spark, data_dir):
    def repair_encoding(value):
        try:
            return value and value.encode("latin-1").decode()
        except UnicodeError:
            return value

    expected = []
    for hit in read_stored_rows(data_dir, "tracked_hits"):
        fields = {
            name: repair_encoding(hit[name]) for name in ("url", "urlref", "ua", "city")
        }
        if changed_count := sum(value != hit[name] for name, value in fields.items()):
            expected.append(
                {"hit_id": hit["hit_id"], **fields, "repaired_fields": changed_count}
            )
    assert_same_rows(
        collect_dicts(upkeep.repair_escaped_text(spark, data_dir)), expected
    )


def test_site_search_terms(spark, data_dir):
    visitors_by_term = defaultdict(list)
    typed_hits = load_statement("shared/typed_hits")
    for hit in run_sql(
        data_dir,
        f"SELECT idsite, cip, ua, url FROM ({typed_hits}) WHERE page_path = '/search'",
    ):
        query_params = hit["url"].partition("#")[0].partition("?")[2].split("&")
        encoded = next(
            (param[2:] for param in query_params if param.startswith("q=")), ""
        )
        if term := re.sub(
            " +", " ", urllib.parse.unquote_plus(encoded).lower().strip(" ")
        ):
            visitors_by_term[hit["idsite"], term].append((hit["cip"], hit["ua"]))
    expected = [
        {
            "idsite": site,
            "term": term,
            "searches": len(visitors),
            "visitors": len(set(visitors)),
        }
        for (site, term), visitors in visitors_by_term.items()
    ]
    assert_same_rows(
        collect_dicts(reports.site_search_terms(spark, data_dir)), expected
    )


def test_client_software(spark, data_dir):
    def parse_user_agent(agent):
        outside_parens, depth = "", 0
        for character in agent:
            outside_parens += "" if depth else character.replace("(", " ")
            depth = max(depth + (character == "(") - (character == ")"), 0)
        platform = re.split("[;()]", agent.partition("(")[2])[0].strip(" ") or None
        matches = (
            re.match("([^/]+)/([0-9]+)", token) for token in outside_parens.split(" ")
        )
        return {(platform, *match.groups()) for match in matches if match} or {
            (platform, None, None)
        }

    hits = read_stored_rows(data_dir, "tracked_hits")
    visitors_by_software = defaultdict(list)
    for hit in hits:
        for software in parse_user_agent(hit["ua"] or ""):
            visitors_by_software[hit["idsite"], *software].append(
                (hit["cip"], hit["ua"])
            )
    site_hits = Counter(hit["idsite"] for hit in hits)
    expected = [
        (*key, len(visitors), len(set(visitors)), len(visitors) / site_hits[key[0]])
        for key, visitors in visitors_by_software.items()
    ]
    assert Counter(
        map(tuple, reports.client_software(spark, data_dir).collect())
    ) == Counter(expected)


def test_anonymize_hits(spark, data_dir):
    # Dummy secret, used only in this test.
    secret = b"made-up secret"

    def mask_ip(raw_ip):
        address = None if "%" in (raw_ip or "") else parse_reference_address(raw_ip)
        if address is None:
            return None
        return (
            "{}.{}.0.0".format(*address.packed)
            if address.version == 4
            else f"{address.packed[:6].hex(':', 2)}::"
        )

    def pseudonymize(*parts):
        message = json.dumps(parts, separators=(",", ":"), ensure_ascii=False)
        return hmac.new(secret, message.encode(), hashlib.sha256).hexdigest()

    columns = "hit_id, idsite, cdt, country, cip, ua, page, referring_page, CAST(day AS TEXT) AS day"
    expected = [
        {name: hit[name] for name in ("hit_id", "idsite", "cdt", "country")}
        | {
            "masked_ip": mask_ip(hit["cip"]),
            "page": hit["page"],
            "referrer_page": hit["referring_page"],
        }
        | {"visitor_key": pseudonymize(hit["cip"], hit["ua"], hit["day"])}
        for hit in run_sql(
            data_dir, f"SELECT {columns} FROM ({load_statement('shared/typed_hits')})"
        )
    ]
    assert_same_rows(
        collect_dicts(upkeep.anonymize_hits(spark, data_dir, secret)), expected
    )
    plan = get_explain_output(
        anonymize_hits(read_hits(spark, data_dir), secret), "extended"
    )
    assert not re.search("made-up|3636363636|5C5C5C5C5C", plan)
