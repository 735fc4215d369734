"""Tests for generating final reports via a batch endpoint. All replies, valid or not, are synthetic."""

import json
from pathlib import Path

from fieldbrief.models.stand_ins import build_chat_reply
from fieldbrief.operators.reports import REPORT_KEYS
from fieldbrief.plans.batches import export_batch_requests, load_batch_replies
from fieldbrief.sources.store import KeyedTable, StoredTable
from tests.builders import make_saved_file, style
from tests.compare import assert_rows_equal, collect_rows


def export_lines_by_text(spark, path: str) -> dict[str, str]:
    def extract_text(line: str) -> str:
        task = json.loads(json.loads(line)["request"]["messages"][1]["content"])
        return task["context"].removeprefix("Brief.\n\n")

    exported_df = StoredTable(spark, path, file_format="text").read()
    return {extract_text(line): line for (line,) in collect_rows(exported_df)}


def reply(request_line: str, content: str, status: int = 200) -> str:
    request_id = json.loads(request_line)["id"]
    return json.dumps(
        {"id": request_id, "status": status, "body": build_chat_reply(content)}
    )


def write_batch_results(folder: Path, *files: list[str]) -> str:
    folder.mkdir(parents=True)
    for i, lines in enumerate(files):
        (folder / f"{i}.jsonl").write_text("\r\n".join(lines))
    return str(folder)


def test_load_is_idempotent_and_retries_failed_or_unanswered_requests(
    spark, source_of, output, tmp_path
):
    texts = ["good", "twice", "refused", "cut", "lost", "blank", "long" * 9]
    files = [make_saved_file(trial_id, 1, text) for trial_id, text in enumerate(texts)]
    source = source_of(summary_files=files, report_styles=[style("plain")])
    export_batch_requests(spark, source, output, budget_chars=20)
    requests = export_lines_by_text(spark, f"{output}/requests")
    assert sorted(requests) == sorted(texts[:6])
    assert collect_rows(StoredTable(spark, f"{output}/over_budget").read()) == [
        (6, "plain", 44)
    ]

    replies_path = write_batch_results(
        tmp_path / "first",
        [
            reply(requests["twice"], "B"),
            reply(requests["good"], "no", 500),
            reply(requests["cut"], "C")[:70],
        ],
        [
            "[1]",
            reply(requests["good"], " A\n"),
            reply(requests["twice"], "B"),
            reply('{"id": "?"}', "D"),
        ],
        [reply(requests["refused"], "no", 500), reply(requests["blank"], " ")],
    )
    expected = [(0, 2, "ok", "A"), (1, 2, "ok", "B"), (2, 1, "failed", None)]
    expected += [
        (3, 0, "unanswered", None),
        (4, 0, "unanswered", None),
        (5, 1, "failed", None),
    ]
    expected += [(6, 0, "over_budget", None)]
    reports_table = KeyedTable(spark, f"{output}/reports", REPORT_KEYS)
    for _ in range(2):
        assert_rows_equal(
            load_batch_replies(spark, output, replies_path).drop("style"), expected
        )
        assert reports_table.latest_version() == 1
    quarantine_df = StoredTable(spark, f"{output}/quarantine").read()
    expected_reasons = [("unknown_id", "?"), ("unreadable", None), ("unreadable", None)]
    assert_rows_equal(quarantine_df.select("reason", "id"), expected_reasons)
    retry_requests = export_lines_by_text(spark, f"{output}/retry")
    assert retry_requests == {
        text: requests[text] for text in ("refused", "cut", "lost", "blank")
    }

    late_replies = [reply(line, text) for text, line in retry_requests.items()] + [
        reply(requests["good"], "0")
    ]
    write_batch_results(Path(output, "replies/day 2"), late_replies)
    assert load_batch_replies(spark, output).filter("status = 'ok'").count() == 6
    assert_rows_equal(
        reports_table.read().select("trial_id", "report"),
        enumerate(["A", "B", *texts[2:6]]),
    )
    assert export_lines_by_text(spark, f"{output}/retry") == {}


def test_ignores_stale_reply_after_request_changes(spark, source_of, output):
    def export(text: str) -> None:
        source = source_of(
            summary_files=[make_saved_file(1, 1, text)], report_styles=[style("plain")]
        )
        export_batch_requests(spark, source, output)

    export("old")
    old_line = export_lines_by_text(spark, f"{output}/requests")["old"]
    write_batch_results(Path(output, "replies"), [reply(old_line, "A")])
    assert load_batch_replies(spark, output).first().report == "A"
    export("old")
    assert export_lines_by_text(spark, f"{output}/requests") == {}
    export("new")
    assert list(export_lines_by_text(spark, f"{output}/requests")) == ["new"]
    assert collect_rows(load_batch_replies(spark, output)) == [
        (1, "plain", 0, "unanswered", None)
    ]
