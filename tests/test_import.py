"""End-to-end import tests from files on disk to a fake tracker. The corrupt files are synthetic."""

import contextlib
import gzip
import json
from dataclasses import replace
from pathlib import Path

import pytest
import requests
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hitmill.__main__ import main
from hitmill.defaults import BOT_SIGNATURES
from hitmill.delivery.ledger import DeliveryLedger
from hitmill.delivery.transport import HttpTransport
from hitmill.limits import BATCHES_PER_TASK
from hitmill.plans.importing import (
    ImportFailed,
    build_bulk_requests,
    run_import,
    validate_logs,
)
from hitmill.rules import RuleSet
from hitmill.schema import HIT_FIELDS
from hitmill.settings import ImportSettings, load_settings
from hitmill.sources.log_files import TableLogs, open_logs, read_numbered_lines
from tests.fake_tracker import TRACKER, FakeTracker
from tests.support import make_log_line, spark_settings, stopped_at_commit


@pytest.fixture
def settings(spark):
    return ImportSettings(
        RuleSet.from_lists(extensions=["js"], bots=["Bot"]),
        "9",
        tracker=TRACKER,
        batch_size=3,
    )


@pytest.fixture
def write_log(tmp_path):
    def write(name, *lines):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    return write


def make_page_lines(count, prefix=""):
    return [make_log_line(request_uri=f"/{prefix}{n}") for n in range(count)]


def urls(count, prefix=""):
    return [f"https://www.example.org/{prefix}{n}" for n in range(count)]


def collect_by_file_name(df, *columns):
    return {
        Path(row.path).name: tuple(row[column] for column in columns)
        for row in df.collect()
    }


def test_files_succeed_or_fail_independently(spark, settings, write_log, tmp_path):
    valid_path = write_log(
        "good [1] *%41 ü.log",
        *make_page_lines(4),
        make_log_line(request_uri="/a.js"),
        make_log_line(http_user_agent="Bot"),
    )
    paths = [
        valid_path,
        write_log("exact.log", *make_page_lines(3, "exact")),
        write_log("filtered.log", make_log_line(request_uri="/a.js")),
        write_log("empty.log"),
        write_log("bad.log", *make_page_lines(5, "bad"), "{", ""),
        write_log("_hidden.log", *make_page_lines(1, "hidden")),
        write_log("damaged.log.gz", *make_page_lines(1)),
        str(tmp_path / "missing.log"),
        str(tmp_path / "none*.log"),
        valid_path,
    ]
    tracker = FakeTracker(tmp_path / "posts")
    with pytest.raises(ImportFailed) as exc_info:
        run_import(spark, paths, settings, transport=tracker)
    unreadable = ("unreadable", None, None, None, None, None, False)
    columns = (
        "state",
        "found",
        "filtered",
        "submitted",
        "batches",
        "first_bad_line",
        "ok",
    )
    assert collect_by_file_name(exc_info.value.report.files, *columns) == {
        Path(valid_path).name: ("accepted", 6, 2, 4, 2, None, True),
        "exact.log": ("accepted", 3, 0, 3, 1, None, True),
        "filtered.log": ("accepted", 1, 1, 0, 0, None, True),
        "empty.log": ("accepted", 0, 0, 0, 0, None, True),
        "bad.log": ("rejected", None, None, None, None, 6, False),
        "_hidden.log": ("accepted", 1, 0, 1, 1, None, True),
        **dict.fromkeys(["damaged.log.gz", "missing.log", "none*.log"], unreadable),
    }
    assert sorted(tracker.urls()) == urls(4) + urls(3, "exact") + urls(1, "hidden")


def test_payload_contains_token_and_complete_hits_in_line_order(
    spark, settings, write_log, tmp_path
):
    tracker = FakeTracker(tmp_path / "posts")
    path = write_log(
        "a.log",
        *make_page_lines(6),
        make_log_line("http_referer", request_uri="/6", http_user_agent="Bot ü"),
    )
    ledger_dir = tmp_path / "led ger"
    settings_with_bots = replace(settings, exclude_bots=False)
    report = run_import(
        spark,
        [path],
        settings_with_bots,
        transport=tracker,
        ledger_folder=str(ledger_dir),
    )
    assert report.ok
    assert tracker.urls() == urls(7)
    assert [
        (post["token_auth"], len(post["requests"])) for post in tracker.posts()
    ] == [(TRACKER.token, size) for size in (3, 3, 1)]
    last_hit = tracker.posts()[-1]["requests"][0]
    assert (
        tuple(last_hit),
        last_hit["urlref"],
        last_hit["ua"],
        last_hit["idsite"],
    ) == (HIT_FIELDS, None, "Bot ü", "9")
    assert "made-up" not in repr(settings)
    assert not any(
        b"made-up" in file.read_bytes()
        for file in ledger_dir.rglob("*")
        if file.is_file()
    )


def test_import_continues_after_failed_batches_and_retries_only_those(
    spark, settings, write_log, tmp_path
):
    tracker = FakeTracker(
        tmp_path / "posts", {(0, 1): 204, (1, 1): ConnectionError(TRACKER.token)}
    )
    options = {
        "transport": tracker,
        "ledger_folder": str(tmp_path / "ledger"),
        "check": False,
    }
    paths = [write_log("a.log", *make_page_lines(7))]

    first_report = run_import(spark, paths, settings, **options)
    assert collect_by_file_name(
        first_report.files, "submitted", "delivered", "failed_batches", "run_ok"
    ) == {"a.log": (7, 1, 2, False)}
    receipts_df = (
        DeliveryLedger(spark, options["ledger_folder"]).receipts().orderBy("batch_no")
    )
    assert receipts_df.select("http_status", "error", "submitted_so_far").collect() == [
        (204, None, 3),
        (None, "ConnectionError: [token]", 6),
        (200, None, 7),
    ]
    assert run_import(spark, paths, settings, **options).ok
    assert tracker.urls() == urls(3) + urls(7)[6:] + urls(6)


def test_retry_after_task_failure_does_not_resend_delivered_batches(
    spark, settings, write_log, tmp_path
):
    batches_df = build_bulk_requests(
        open_logs(spark, [write_log("a.log", *make_page_lines(12))]), settings
    )
    ledger = DeliveryLedger(spark, str(tmp_path / "ledger"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        ledger.deliver(
            batches_df,
            TRACKER,
            FakeTracker(tmp_path / "posts", {(2, 1): SystemExit(1)}),
        )
    tracker = FakeTracker(tmp_path / "posts")
    assert (ledger.receipts().count(), tracker.urls()) == (0, urls(6))
    ledger.deliver(batches_df, TRACKER, tracker)
    assert (ledger.receipts().count(), tracker.urls()) == (4, urls(12))


def test_resumed_run_does_not_retry_its_own_failed_batches(
    spark, settings, write_log, tmp_path
):
    batches_df = build_bulk_requests(
        open_logs(spark, [write_log("a.log", *make_page_lines(9))]), settings
    )
    ledger = DeliveryLedger(spark, str(tmp_path / "ledger"))
    tracker = FakeTracker(tmp_path / "posts", {(0, 1): 500})
    ledger.deliver(batches_df, TRACKER, tracker, run="night", stop_after=2)
    assert tracker.urls() == urls(6)
    ledger.deliver(batches_df, TRACKER, tracker, run="night")
    assert tracker.urls() == urls(9)
    assert [row.batch_no for row in ledger.undelivered(batches_df).collect()] == [0]


def test_dry_run_reports_counts_and_invalid_files_without_posting(
    spark, settings, write_log, tmp_path
):
    paths = [
        write_log("a.log", *make_page_lines(2), make_log_line(request_uri="/a.js")),
        write_log("b.log", make_log_line("remote_addr")),
    ]
    tracker = FakeTracker(tmp_path / "posts")
    report = run_import(
        spark,
        paths,
        replace(settings, tracker=None),
        dry_run=True,
        transport=tracker,
        check=False,
    )
    counts = collect_by_file_name(
        report.files, "found", "by_extension", "to_submit", "ok"
    )
    assert counts == {"a.log": (3, 1, 2, True), "b.log": (None, None, None, False)}
    assert (report.ok, tracker.posts()) == (False, [])


def test_import_returns_report_when_no_file_is_readable(spark, settings, tmp_path):
    report = run_import(
        spark, [str(tmp_path / "missing.log"), ""], settings, check=False
    )
    assert [row.state for row in report.files.collect()] == ["unreadable"] * 2


def test_rejects_batch_size_below_one(settings):
    with pytest.raises(ValueError, match="at least 1"):
        replace(settings, batch_size=0)


def test_line_numbers_are_independent_of_input_splits(
    spark, settings, write_log, tmp_path
):
    lines = [str(n) * (n % 7) for n in range(1, 300)]
    line_endings = [b"\r\n", b"\n", b"\r"]
    content = b"".join(
        line.encode() + line_endings[n % 3] for n, line in enumerate(lines)
    )
    (tmp_path / "a.log").write_bytes(content + b"\xff\xc2\x85")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "17"}):
        numbered_df = read_numbered_lines(open_logs(spark, [str(tmp_path / "a.log")]))
        states_df = validate_logs(
            open_logs(spark, [write_log("b.log", *make_page_lines(4), "x", "y")]),
            settings.rules,
        )
    assert dict(numbered_df.select("line_no", "line").collect()) == dict(
        enumerate([*lines, "�\x85"], 1)
    )
    assert collect_by_file_name(states_df, "malformed_lines", "first_bad_line") == {
        "b.log": (2, 5)
    }


def test_http_transport_posts_json_to_endpoint_through_proxy(monkeypatch):
    sent = {}

    def fake_send(_, request, **kwargs):
        sent.update(
            kwargs,
            url=request.url,
            method=request.method,
            body=request.body,
            headers=request.headers,
        )
        response = requests.Response()
        response.status_code = 503
        return response

    monkeypatch.setattr(requests.Session, "send", fake_send)
    tracker = replace(
        TRACKER, https_proxy="http://proxy.invalid:3128", timeout_seconds=5
    )
    with HttpTransport().connect(tracker) as send:
        assert send(tracker.authorized('{"requests":["ü"]}'), {}) == 503
    assert (sent["method"], sent["url"], sent["timeout"]) == (
        "POST",
        "https://tracker.invalid/piwik.php",
        5,
    )
    assert (sent["headers"]["Content-Type"], sent["proxies"]["https"]) == (
        "application/json",
        tracker.https_proxy,
    )
    assert json.loads(sent["body"].decode("utf-8")) == {
        "token_auth": tracker.token,
        "requests": ["ü"],
    }


def test_loads_example_settings(spark):
    settings = load_settings(str(Path(__file__).parents[1] / "settings.example.toml"))
    assert (settings.site_id, settings.batch_size, settings.rules.invalid) == (
        "1",
        600,
        (),
    )
    assert {rule.kind for rule in settings.active_rules.rules} == {
        "path",
        "extension",
        "bot",
        "address",
    }


def test_cli_writes_report_and_exits_nonzero_on_failure(spark, write_log, tmp_path):
    write_log("bots.txt", "Zorp ")
    cli_args = [
        "--dry-run",
        "--settings",
        write_log("settings.toml", "[exclude]", 'signatures_file = "bots.txt"'),
    ]
    valid_path = write_log(
        "a.log",
        make_log_line(http_user_agent="Zorp 1"),
        make_log_line(http_user_agent="Zorp"),
    )
    assert main([valid_path, *cli_args, "--report", str(tmp_path / "report")]) == 0
    assert collect_by_file_name(
        spark.read.json(f"{tmp_path}/report/files"), "by_bot", "to_submit"
    ) == {"a.log": (1, 1)}
    assert main([valid_path, write_log("b.log", "{"), *cli_args]) == 1


def test_directories_and_globs_match_hidden_and_special_character_file_names(
    spark, tmp_path
):
    names = [
        "_a.log",
        ".old/.b.log",
        "web=1/c [1]%20T00:00.log",
        "old/2024/d.log.gz",
        "old/e.txt",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        content = f"\N{BYTE ORDER MARK}{name}\r\n".encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    (tmp_path / "old/loop").symlink_to(tmp_path)

    def discover_files(*paths):
        logs = open_logs(spark, [f"{tmp_path}/{path}" for path in paths])
        rows = read_numbered_lines(logs).join(logs.files, "file_id").collect()
        assert all(
            row.line == f"\N{BYTE ORDER MARK}{Path(row.path).relative_to(tmp_path)}"
            for row in rows
        )
        return sorted(row.line[1:] for row in rows)

    assert discover_files("", names[2]) == sorted(names)
    assert discover_files("*/*.log", "o?d/20[0-9][0-9]") == sorted(names[1:4])
    assert discover_files() == []


def test_file_rotated_or_truncated_after_listing_does_not_fail_other_files(
    spark, settings, write_log, tmp_path
):
    paths = [write_log(f"{name}.log", *make_page_lines(2, name)) for name in "abc"]
    (tmp_path / "d.gz").write_bytes(
        gzip.compress("\n".join(make_page_lines(900)).encode())[:-20]
    )
    logs = open_logs(spark, [*paths, str(tmp_path / "d.gz")])
    tracker = FakeTracker(tmp_path / "posts")
    Path(paths[0]).rename(tmp_path / "a.log.1")
    write_log("b.log")
    report = run_import(spark, logs, settings, transport=tracker, check=False)
    failures = collect_by_file_name(report.failures, "cause", "detail")
    assert collect_by_file_name(report.failures, "cause") == dict.fromkeys(
        ["a.log", "b.log", "d.gz"], ("unreadable",)
    )
    assert (
        "No such file" in failures["a.log"][1]
        and "cut or replaced" in failures["b.log"][1]
    )
    assert tracker.urls() == urls(2, "c")


def test_failure_causes_are_reported_in_dry_and_real_runs(
    spark, settings, write_log, tmp_path
):
    bad_lines = {
        "malformed": "{",
        "bad_uri": make_log_line(request_uri=None),
        "no_forwarded_for": make_log_line("remote_addr", http_x_forwarded_for=None),
        "no_remote_addr": make_log_line("remote_addr", "request_uri"),
        "bad_client_address": make_log_line(http_x_forwarded_for="", remote_addr=None),
        "no_uri": make_log_line("request_uri", http_accept=None),
        "null_accept": make_log_line("geoip_country_code", http_accept=None),
        "no_country": make_log_line("geoip_country_code"),
    }
    paths = [
        write_log(cause, *make_page_lines(2), line, "x")
        for cause, line in bad_lines.items()
    ] + [write_log("a", *make_page_lines(4))]
    settings = replace(settings, rules=RuleSet.from_lists(addresses=["10.0.0.0/8"]))
    options = {
        "transport": FakeTracker(tmp_path / "posts", {(1, 1): 403}),
        "check": False,
    }
    dry_run_df, real_run_df = (
        run_import(spark, paths, settings, dry_run=dry_run, **options).failures
        for dry_run in (True, False)
    )
    columns = ("cause", "line_no", "batch_no", "n_hits", "http_status")
    assert collect_by_file_name(dry_run_df, *columns) == {
        cause: (cause, 3, None, None, None) for cause in bad_lines
    }
    assert collect_by_file_name(real_run_df, *columns) == collect_by_file_name(
        dry_run_df, *columns
    ) | {"a": ("post_failed", None, 1, 1, 403)}


def test_connection_error_fails_one_batch_and_next_batch_reconnects(
    spark, settings, write_log, tmp_path
):
    class FlakyConnectionTracker(FakeTracker):
        tries = 0

        @contextlib.contextmanager
        def connect(self, tracker):
            self.tries += 1
            if self.tries == 1:
                raise OSError(
                    f"https://user:made-up@proxy.invalid refused {tracker.authorized('{}')!r}"
                )
            with super().connect(tracker) as send:
                yield send
            raise OSError("cannot hang up")

    tracker = FlakyConnectionTracker(tmp_path / "posts")
    report = run_import(
        spark,
        [write_log("a.log", *make_page_lines(5))],
        settings,
        transport=tracker,
        check=False,
    )
    (failure,) = report.failures.collect()
    assert (failure.cause, failure.batch_no, tracker.urls()) == (
        "post_failed",
        0,
        urls(5)[3:],
    )
    assert (
        failure.detail.startswith("OSError: https://proxy.invalid refused")
        and "made-up" not in failure.detail
    )


def test_ledger_rejects_settings_changes_that_affect_delivered_hits(
    spark, settings, write_log, tmp_path
):
    tracker = FakeTracker(tmp_path / "posts")
    file_logs = open_logs(spark, [write_log("a.log", *make_page_lines(7))])
    table_logs = TableLogs(file_logs.files, read_numbered_lines(file_logs))
    options = {
        "transport": tracker,
        "ledger_folder": str(tmp_path / "ledger"),
        "check": False,
    }
    original_settings = replace(settings, rules=RuleSet.from_lists(paths=["/[0-3]"]))
    assert run_import(spark, table_logs, original_settings, **options).ok
    other_tracker = replace(TRACKER, url="https://other.invalid")
    for overrides in (
        {"rules": RuleSet()},
        {"batch_size": 2},
        {"site_id": "8"},
        {"tracker": other_tracker},
    ):
        report = run_import(
            spark, table_logs, replace(original_settings, **overrides), **options
        )
        assert (report.ok, collect_by_file_name(report.failures, "cause")) == (
            False,
            {"a.log": ("settings_changed",)},
        )
    equivalent_settings = replace(
        original_settings, rules=RuleSet.from_lists(paths=["/[0-3]", "/other"])
    )
    assert run_import(spark, table_logs, equivalent_settings, **options).ok
    assert tracker.urls() == urls(7)[4:]


def test_receipts_are_committed_incrementally_and_journals_are_cleaned_up(
    spark, settings, write_log, tmp_path
):
    paths = [write_log(f"{n}.log", *make_page_lines(4, f"{n}-")) for n in range(8)]
    batches_df = build_bulk_requests(open_logs(spark, paths), settings)
    ledger = DeliveryLedger(spark, str(tmp_path / "ledger"))
    tracker = FakeTracker(tmp_path / "posts")
    with spark_settings(spark, {BATCHES_PER_TASK.setting: "2"}):
        with stopped_at_commit(2):
            ledger.deliver(batches_df, TRACKER, tracker)
        assert 0 < ledger.receipts().count() < len(tracker.posts())
        status_df = ledger.deliver(batches_df, TRACKER, tracker)
    assert [(row.attempts, row.delivered) for row in status_df.collect()] == [
        (1, True)
    ] * 16
    assert sorted(tracker.urls()) == [url for n in range(8) for url in urls(4, f"{n}-")]
    assert len([*(tmp_path / "ledger/journal").iterdir()]) == 1


def test_signatures_file_extends_or_replaces_defaults_and_omitting_it_warns(
    spark, write_log, caplog
):
    def load_bot_patterns(*lines):
        settings = replace(
            load_settings(write_log("settings.toml", "[exclude]", *lines)),
            tracker=TRACKER,
        )
        settings.required_tracker()
        return [pattern for _, pattern in settings.rules.patterns("bot")]

    write_log("bots.txt", "Zorp ", "", "a(")
    assert load_bot_patterns('signatures_file = "bots.txt"') == ["Zorp "]
    assert load_bot_patterns(
        'signatures_file = "bots.txt"', 'signatures_mode = "extend"'
    ) == [*BOT_SIGNATURES, "Zorp "]
    assert "of bots.txt: 'a('" in caplog.text and "built-in" not in caplog.text
    assert load_bot_patterns() == [*BOT_SIGNATURES] and "built-in" in caplog.text
