"""Incremental import of log files that grow, rotate or are deleted during tracker outages. All data is synthetic."""

import gzip
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest

from hitmill.delivery.outbox import Outbox
from hitmill.plans.hit_store import HitStore
from hitmill.plans.importing import ImportFailed, run_import
from hitmill.plans.judging import ClassifiedLogs
from hitmill.plans.reimports import LineLedger, OverlappingLogImporter
from hitmill.rules import RuleSet
from hitmill.settings import ImportSettings
from hitmill.sources import scanning
from hitmill.sources.log_files import FileLogs, open_logs
from tests.fake_tracker import TRACKER, FakeTracker
from tests.support import make_log_line, scratch_scans, stopped_at_commit


def text(pages):
    """Return log content as bytes with one line per character in `pages`; `!` produces a malformed line."""
    return "".join(
        f"{page if page == '!' else make_log_line(request_uri=f'/{page}')}\n"
        for page in pages
    ).encode()


class SiteHarness:
    """Test harness holding a log directory, its ledger, and a healthy and a failing fake tracker."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.logs = base_dir / "logs"
        self.ledger = str(base_dir / "ledger")
        self.settings = ImportSettings(
            RuleSet.from_lists(paths=["/x"]), tracker=TRACKER, batch_size=2
        )
        self.tracker = FakeTracker(base_dir / "taken")
        self.outage = FakeTracker(
            base_dir / "refused",
            {(batch, run): 503 for batch in range(9) for run in range(9)},
        )
        self.logs.mkdir()

    def write(self, **contents):
        for name, content in contents.items():
            (self.logs / name).write_bytes(content)

    def opened(self):
        return open_logs(self.spark, [str(self.logs)])

    def run(self, transport=None, check=False, **overrides):
        """Run a live import and return (state, new_hits, delivered, owed, ok) keyed by file name."""
        options = {
            "transport": transport or self.tracker,
            "ledger_folder": self.ledger,
            "live": True,
            "check": check,
        }
        report = run_import(
            self.spark, [str(self.logs)], replace(self.settings, **overrides), **options
        )
        rows = report.files.select(
            "path", "state", "new_hits", "delivered", "owed", "ok"
        ).collect()
        assert report.ok == all(row.ok for row in rows) == report.failures.isEmpty()
        return {Path(row.path).name: row[1:] for row in rows}

    def reading(self, live=True, transport=None):
        """Run an import and return the parsed line count and each file's (found, to_submit, first_bad_line, new_hits)."""
        parsed_counts, classify = [], ClassifiedLogs.of

        def classify_and_count(*args, **kwargs):
            classified = classify(*args, **kwargs)
            parsed_counts.append(classified.lines.count())
            return classified

        options = {
            "transport": transport or self.tracker,
            "ledger_folder": self.ledger,
            "live": live,
            "check": False,
        }
        with mock.patch.object(ClassifiedLogs, "of", classify_and_count):
            files_df = run_import(
                self.spark, [str(self.logs)], self.settings, **options
            ).files
        rows = files_df.select(
            "path", "found", "to_submit", "first_bad_line", "new_hits"
        ).collect()
        return sum(parsed_counts), {Path(row.path).name: row[1:] for row in rows}

    def received(self):
        return "".join(sorted(url[-1] for url in self.tracker.urls()))


@pytest.fixture
def site(spark, tmp_path):
    return SiteHarness(spark, tmp_path)


def test_hits_are_delivered_exactly_once_after_outage_append_and_rotation(site):
    site.write(log=text("aaxb") + text("c")[:50])
    assert site.run(site.outage) == {"log": ("accepted", 3, 0, 3, False)}
    site.write(log=text("aaxbc"))
    assert site.run() == {"log": ("accepted", 1, 4, 0, True)}
    site.write(**{"log.1.gz": gzip.compress(text("aaxbcd")), "log": text("ea")})
    assert site.run() == {
        "log.1.gz": ("accepted", 1, 1, 0, True),
        "log": ("accepted", 2, 2, 0, True),
    }
    assert site.received() == "aaabcde"
    receipts = (
        Outbox(site.spark, site.ledger)
        .ledger.receipts()
        .select("attempt", "n_hits", "http_status")
        .collect()
    )
    assert site.spark.read.parquet(f"{site.ledger}/claims").count() == 7
    assert sorted(receipts) == [
        (1, 1, 503),
        (1, 2, 503),
        (2, 2, 200),
        (2, 2, 200),
        (3, 1, 200),
        (3, 2, 200),
    ]


def test_keys_and_bookmarks_share_one_scan_and_first_run_writes_keys_once(site):
    site.write(log=text("axb") + text("c")[:50], empty=b"")
    with scratch_scans() as scans:
        assert site.run() == {
            "log": ("accepted", 2, 2, 0, True),
            "empty": ("accepted", 0, 0, 0, True),
        }
    # One scan each for line numbers, file states, hash chains and keys, plus two for the numbered hits.
    assert (scans["scanned"], scans["own-lines"]) == (6, 0)


def test_lines_are_deduplicated_across_files_only_within_common_prefix(
    site, large_scale_plans
):
    site.write(log=text("abcd"), copy=text("abcd"), short=text("ab"))
    assert sum(new_hits for _, new_hits, *_ in site.run().values()) == 4
    (site.logs / "log").touch()
    (site.logs / "copy").rename(site.logs / "moved")
    site.write(short=text("abed"), crlf=text("abcd").replace(b"\n", b"\r\n"))
    assert {name: row[1] for name, row in site.run().items()} == {
        "log": 0,
        "moved": 0,
        "short": 2,
        "crlf": 0,
    }
    assert site.received() == "abcdde"


def test_failed_hits_stay_pending_when_source_file_is_rejected_or_deleted(site):
    site.write(gone=text("ab"), spoiled=text("c"))
    site.run(site.outage)
    (site.logs / "gone").unlink()
    with pytest.raises(ImportFailed) as exc_info:
        site.run(site.outage, check=True)
    assert sorted(exc_info.value.report.files.select("state", "owed").collect()) == [
        ("absent", 2),
        ("accepted", 1),
    ]
    site.write(spoiled=text("cd!"))
    assert site.run() == {
        "gone": ("absent", 0, 2, 0, True),
        "spoiled": ("rejected", 0, 1, 0, False),
    }
    assert site.received() == "abc"


def test_file_is_reread_only_if_content_or_rules_may_have_changed(site):
    site.write(log=text("axb"))
    site.run()
    (site.logs / "log").rename(site.logs / "log.1")
    with mock.patch.object(scanning, "text_lines", side_effect=AssertionError):
        assert site.run(batch_size=1) == {"log.1": ("accepted", 0, 0, 0, True)}
    assert site.run(rules=RuleSet()) == {"log.1": ("accepted", 1, 1, 0, True)}
    for overrides in (
        {"site_id": "8"},
        {"tracker": replace(TRACKER, url="https://other.invalid")},
    ):
        with pytest.raises(ValueError, match="this ledger serves"):
            site.run(rules=RuleSet(), **overrides)
    assert site.received() == "abx"


def test_rejected_file_keeps_failing_without_rescan_until_fixed(site):
    def collect_failures():
        options = {
            "transport": site.tracker,
            "ledger_folder": site.ledger,
            "check": False,
        }
        report = run_import(site.spark, [str(site.logs)], site.settings, **options)
        return (
            report.files.columns,
            report.failures.select("cause", "line_no", "detail").collect(),
        )

    site.write(log=text("ab!"))
    first_result = collect_failures()
    (site.logs / "log").rename(site.logs / "log.1")
    with mock.patch.object(FileLogs, "scan", side_effect=AssertionError):
        assert collect_failures() == first_result and [
            row.line_no for row in first_result[1]
        ] == [3]
    site.write(**{"log.1": text("abc")})
    assert (
        site.run() == {"log.1": ("accepted", 3, 3, 0, True)}
        and site.received() == "abc"
    )


def test_run_without_input_files_still_delivers_pending_hits(site):
    site.write(log=text("abc"))
    site.run(site.outage)
    (site.logs / "log").unlink()
    assert site.run() == {"log": ("absent", 0, 3, 0, True)}
    assert site.run() == {} and site.received() == "abc"


def test_only_appended_lines_are_parsed_but_all_lines_are_counted(site):
    site.write(log=text("axb") + text("c")[:50])
    assert site.reading() == (3, {"log": (3, 2, None, 2)})
    site.write(log=text("axbcd"), copy=text("axb"))
    assert site.reading() == (2, {"log": (5, 4, None, 2), "copy": (3, 2, None, 0)})
    # The CRLF file matches no bookmark, so it is parsed from the start and must produce the same keys.
    site.write(**{"log.1.gz": gzip.compress(text("axbcde")), "log": text("axbcdf!")})
    site.write(crlf=text("axbcd").replace(b"\n", b"\r\n"))
    unchanged = {"copy": (3, 2, None, 0), "crlf": (5, 4, None, 0)}
    assert site.reading() == (
        1 + 2 + 5,
        {"log.1.gz": (6, 5, None, 1), "log": (None, None, 7, 0), **unchanged},
    )
    assert site.received() == "abcde"


def test_pending_lines_are_reparsed_only_to_reassign_them_when_source_file_is_missing(
    site,
):
    site.write(log=text("axb"))
    assert site.reading(transport=site.outage) == (3, {"log": (3, 2, None, 2)})
    site.write(other=text("c"))
    assert site.reading(transport=site.outage) == (
        1,
        {"log": (3, 2, None, 0), "other": (1, 1, None, 1)},
    )
    (site.logs / "log").rename(site.logs / "log.1")
    assert site.run() == {
        "log.1": ("accepted", 0, 2, 0, True),
        "other": ("accepted", 0, 1, 0, True),
    }
    assert site.received() == "abc"


def test_log_is_fully_reparsed_unless_appended_after_a_complete_known_line(
    site, large_scale_plans
):
    partial_crlf_line = text("e")[:-1] + b"\r"
    site.write(
        edited=text("abc"),
        crlf=partial_crlf_line,
        unended=text("gh")[:-1],
        grown=text("jk"),
        tripled=text("m"),
    )
    site.reading(live=False)
    site.write(
        edited=text("adc"),
        crlf=partial_crlf_line + b"\n" + text("f"),
        unended=text("ghi"),
    )
    site.write(grown=text("jkl"), tripled=text("mno"))
    _, files = site.reading(live=False)
    one_new_hit = dict.fromkeys(("unended", "grown"), (3, 3, None, 1))
    assert files == {
        "edited": (3, 3, None, 2),
        "crlf": (2, 2, None, 1),
        "tripled": (3, 3, None, 2),
        **one_new_hit,
    }
    assert site.received() == "abccdefghijklmno"


def test_log_replaced_after_bookmark_validation_is_not_posted_from_stale_offset(site):
    def rotate_then_classify(*args, **kwargs):
        site.write(log=text("defg"), busy=text("hijk"), fresh=text("ln"))
        return classify(*args, **kwargs)

    classify = ClassifiedLogs.of
    site.write(log=text("ab"), busy=text("hi"))
    site.run()
    site.write(log=text("abc"), busy=text("hij"), fresh=text("lm"))
    with mock.patch.object(ClassifiedLogs, "of", rotate_then_classify):
        states = {name: row[:2] for name, row in site.run().items()}
    assert states == {
        "log": ("unreadable", 0),
        "busy": ("accepted", 1),
        "fresh": ("accepted", 2),
    }
    site.write(**{"log.1": text("abc"), "fresh.1": text("lm")})
    assert (
        all(row[-1] for row in site.run().values())
        and site.received() == "abcdefghijklmn"
    )


@pytest.mark.parametrize(
    "commit",
    range(3, 8),
    ids=["dispatch", "claims", "receipts", "bookmarks", "finished files"],
)
def test_import_recovers_from_interruption_before_any_commit(site, commit):
    site.write(log=text("abc"))
    with stopped_at_commit(commit):
        site.run()
    site.write(log=text("abcd"))
    assert site.run()["log"][-2:] == (0, True) and site.received() == "abcd"


def test_overlapping_log_importer_retries_failed_hits_after_append(site):
    def import_logs(transport):
        status_df = OverlappingLogImporter(site.spark, site.ledger).add(
            site.opened(), site.settings, transport
        )
        return status_df.select(
            "known_hits", "new_hits", "delivered", "owed", "run_ok"
        ).collect()

    site.write(log=text("abc"))
    assert import_logs(site.outage) == [(0, 3, 0, 3, False)]
    site.write(log=text("abcd"))
    assert (
        import_logs(site.tracker) == [(3, 1, 4, 0, True)] and site.received() == "abcd"
    )


def test_backfill_recognizes_renamed_and_appended_files(site):
    site.write(log=text("axb"))
    LineLedger(site.spark, site.ledger).backfill(
        site.opened(), site.settings, site.tracker
    )
    (site.logs / "log").rename(site.logs / "log.1")
    site.write(grown=text("axbc"))
    new_settings = replace(site.settings, rules=RuleSet.from_lists(paths=["/a"]))
    actions_df = (
        LineLedger(site.spark, site.ledger)
        .backfill(site.opened(), new_settings, site.tracker)
        .actions
    )
    assert sorted(actions_df.select("line_no", "action").collect()) == [
        (1, "retract"),
        (2, "send"),
        (4, "send"),
    ]
    assert site.received() == "abcx"


def test_hit_store_ingests_only_new_lines_from_copied_rotated_or_appended_files(site):
    store = HitStore(site.spark, site.ledger)
    site.write(log=text("aab"), copy=text("aab"), early=text("a"))
    store.add(site.opened(), site.settings)
    (site.logs / "log").rename(site.logs / "log.1")
    site.write(copy=text("aabc"), log=text("b"))
    store.add(site.opened(), site.settings)
    assert (
        "".join(sorted(hit.url[-1] for hit in store.hits.read().collect())) == "aabbc"
    )
