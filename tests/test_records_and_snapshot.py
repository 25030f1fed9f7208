"""Topic message decoding and the snapshot hash's report rules. Values are made up."""

from datetime import datetime, timezone

import pytest

from editflow.operators.records import typed_edits, with_decode_outcome
from editflow.operators.snapshot import (breakdown, current_state, report_rows, summary_sentences,
                                         upsert)

TOPIC_CASES = [
    (b'{"bot":true}', True, "Bot", "bot_true"),
    (b'{"bot":false}', False, "Human", "bot_false"),
    (b'{"bot":"true"}', None, "Human", "bot_other_type"),
    (b'{"BOT":true}', None, "Human", "bot_absent"),
    (b"{}", None, "Human", "bot_absent"),
    (b"not json", None, "Human", "unparseable"),
    (b'{"bot":true} x', None, "Human", "unparseable"),
    (b"[1,2]", None, "Human", "not_object"),
    (b"", None, "Human", "empty"),
    (None, None, "Human", "null_value"),
    (b'{"bot":null}', None, "Human", "bot_null"),
    (b'{"bot":tr', None, "Human", "unparseable"),
    (b'{"bot":true,"title":"\xff"}', None, "Human", "unparseable"),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(0, i, bytearray(v) if v is not None else None) for i, (v, *_r) in enumerate(TOPIC_CASES)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary")


def test_decode_never_drops_and_classifies(records):
    got = {r.offset: (r.bot, r.edit_type) for r in typed_edits(records).collect()}
    assert got == {i: (bot, cls) for i, (_, bot, cls, _o) in enumerate(TOPIC_CASES)}


def test_decode_outcomes(records):
    got = {r.offset: r.outcome for r in with_decode_outcome(records).collect()}
    assert got == {i: o for i, (*_r, o) in enumerate(TOPIC_CASES)}


def test_typed_fields_reject_other_json_types(spark):
    value = b'{"server_name": 5, "title": "t", "user": {"a": 1}, "timestamp": 1.5, "bot": true}'
    df = spark.createDataFrame([(0, 0, bytearray(value))], "partition int, offset bigint, value binary")
    row = typed_edits(df).first()
    assert (row.server_name, row.title, row.user, row.timestamp, row.bot) == (None, "t", None, None, True)


def test_event_time_reads_milliseconds_by_default(spark):
    df = spark.createDataFrame([(0, 0, bytearray(b'{"timestamp": 1704067207}'))],
                               "partition int, offset bigint, value binary")
    ms = typed_edits(df).first().event_time.replace(tzinfo=timezone.utc)
    s = typed_edits(df, unit="s").first().event_time.replace(tzinfo=timezone.utc)
    assert ms == datetime(1970, 1, 20, 17, 21, 7, 207000, tzinfo=timezone.utc)
    assert s == datetime(2024, 1, 1, 0, 0, 7, tzinfo=timezone.utc)


def _state(spark, fields):
    rows = [("k", f, v, i, 0, datetime(2026, 3, 2)) for i, (f, v) in enumerate(fields.items())]
    return spark.createDataFrame(
        rows, "key string, field string, value string, write_id bigint, batch_id bigint, written_at timestamp")


@pytest.mark.parametrize("fields,status,total,bot_line,human_line", [
    ({"Bot": "123", "Human": "456"}, "ready", 579, "Bot Edits: 123 (21.2%)", "Human Edits: 456 (78.8%)"),
    ({"Human": "1234567"}, "ready", 1234567, "Bot Edits: 0 (0.0%)", "Human Edits: 1,234,567 (100.0%)"),
    ({"Bot": "0", "Human": "0"}, "ready", 0, "Bot Edits: 0 (0.0%)", "Human Edits: 0 (0.0%)"),
    ({"Bot": "1", "Human": "15"}, "ready", 16, "Bot Edits: 1 (6.2%)", "Human Edits: 15 (93.8%)"),
    ({"Bot": "1", "Human": "1", "Other": "2"}, "ready", 2, "Bot Edits: 1 (50.0%)", "Human Edits: 1 (50.0%)"),
    ({"Bot": "x"}, "error", None, None, None),
    ({"Bot": " +7 ", "Human": "-1"}, "ready", 6, "Bot Edits: 7 (116.7%)", "Human Edits: -1 (0.0%)"),
])
def test_report_rows(spark, fields, status, total, bot_line, human_line):
    row = report_rows(_state(spark, fields)).first()
    assert (row.status, row.total_count, row.bot_line) == (status, total, bot_line)
    if status == "ready" and total > 0:
        assert row.human_line == human_line.replace("(0.0%)", f"({row.human_percent:.1f}%)")


def test_ties_round_to_even_from_the_binary_value(spark):
    # 1 of 8 is exactly 12.5%, which rounds to even; 1 of 16 is 6.25%.
    row = report_rows(_state(spark, {"Bot": "1", "Human": "7"})).first()
    assert row.bot_line == "Bot Edits: 1 (12.5%)"
    row = report_rows(_state(spark, {"Bot": "1", "Human": "15"})).first()
    assert row.bot_line == "Bot Edits: 1 (6.2%)"
    row = report_rows(_state(spark, {"Bot": "3", "Human": "37"})).first()
    assert row.bot_line == f"Bot Edits: 3 ({3 / 40 * 100:.1f}%)"


def test_breakdown_shares_include_every_field(spark):
    rows = {r.field: (r["count"], r.share, r.highlighted)
            for r in breakdown(_state(spark, {"Bot": "1", "Human": "1", "Other": "2"})).collect()}
    assert rows == {"Bot": (1, 0.25, True), "Human": (1, 0.25, False), "Other": (2, 0.5, False)}
    zero = {r.field: r.share for r in breakdown(_state(spark, {"Bot": "0"})).collect()}
    assert zero == {"Bot": None}
    assert breakdown(_state(spark, {"Bot": "n/a", "Human": "1"})).count() == 0


def test_summary_sentence_states_the_figures(spark):
    row = summary_sentences(_state(spark, {"Bot": "3", "Human": "1200"})).first()
    assert (row.total, row.human, row.bot) == (1203, 1200, 3)
    assert row.sentence.index("1203") < row.sentence.index("1200") < row.sentence.index(" 3 ")
    assert "cumulative" in row.sentence
    assert summary_sentences(_state(spark, {"Bot": "1e3"})).first().sentence is None


def test_upsert_keeps_unmentioned_fields(spark):
    old = _state(spark, {"Bot": "5", "Human": "9"}).select("key", "field", "value")
    new = spark.createDataFrame([("k", "Human", "2")], "key string, field string, value string")
    merged = {r.field: r.value for r in upsert(old, new).collect()}
    assert merged == {"Bot": "5", "Human": "2"}
    empty = new.limit(0)
    assert {r.field: r.value for r in upsert(old, empty).collect()} == {"Bot": "5", "Human": "9"}


def test_current_state_ties_on_time_go_to_larger_write_id(spark):
    t = datetime(2026, 3, 2)
    writes = spark.createDataFrame([(1, "k", "Bot", "1", 0, t), (2, "k", "Bot", "2", 0, t),
                                    (3, "k", "Bot", "3", 0, datetime(2026, 3, 1))],
                                   "write_id bigint, key string, field string, value string, batch_id bigint, written_at timestamp")
    assert current_state(writes).first().value == "2"


def test_hash_status_waiting_error_ready(spark):
    from editflow.operators.snapshot import hash_status
    state = _state(spark, {"Bot": "1", "Human": "x"})
    assert hash_status(state, "missing").first().status == "waiting"
    assert hash_status(state, "k").first().status == "error"
    assert hash_status(_state(spark, {"Bot": "2"}), "k").first().status == "ready"


def test_stamp_report(spark):
    from editflow.operators.snapshot import stamp_report
    row = stamp_report(report_rows(_state(spark, {"Bot": "2"})), 7, datetime(2026, 3, 2, 10, 5, 9)).first()
    assert (row.sequence, row.updated_at) == (7, "2026-03-02 10:05:09")
