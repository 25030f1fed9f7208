"""Feed lines with every kind of flaw: which are accepted, and as which class.

All lines here are made up for the test.
"""

import json

import pytest

from editflow.operators.feed import accept_lines, reject_lines, triage_lines, valid_json_frames, extract_frames

CASES = [
    (b'data: {"server_name":"s","title":"t","bot":true}', "Bot"),
    ('data: {"server_name":"s","title":"é","bot":false,"type":"log"}'.encode(), "Human"),
    (b'data: {"server_name":"s","title":"t"}', "Human"),
    (b'data: {"server_name":"s","title":"t","bot":null}', "Human"),
    (b'data: {"server_name":"s","title":"t","bot":"true"}', "Human"),
    (b'data: {"server_name":"s","title":"t","bot":1}', "Human"),
    (b'data: {"server_name":null,"title":null,"bot":true}', "Bot"),
    (b'data: {"server_name":"s","bot":true}', None),
    (b'data: {"server_name":"s","x":{"title":"t"}}', None),
    (b'{"$schema":"x","server_name":"s","title":"t","bot":true}', "Bot"),
    (b'{"server_name":"s","title":"t"}', None),
    (b'data:{"server_name":"s","title":"t"}', None),
    (b":ok", None),
    (b"id: 17", None),
    (b'data: ["server_name","title"]', None),
    (b"data: 7", None),
    (b'data: {"server_name":"s","title":"t"', None),
    (b'data: {"server_name":"s","title":"t"} x', None),
    (b"data: {'server_name':'s','title':'t'}", None),
    (b'data: {"server_name":"s","title":"\xff"}', None),
    (b'data: {"server_name":"s","title":"t"}]', None),
    (b'data: {"server_name":"s","title":"t"},0]', None),
    (b'data: {"server_name":"s","title":"t"}\r', "Human"),
    (b'data:  {"server_name":"s","title":"t"} ', "Human"),
    (b"", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(7, i, None, bytearray(line)) for i, (line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "capture_id bigint, line_no bigint, received_at timestamp, line binary")


def test_accepted_lines_and_classes(lines):
    got = {r.line_no: r.edit_type for r in accept_lines(lines).select("line_no", "edit_type").collect()}
    want = {i: cls for i, (_, cls) in enumerate(CASES) if cls is not None}
    assert got == want


def test_rejects_cover_the_rest_with_first_failed_check(lines):
    reasons = {r.line_no: r.reason for r in reject_lines(lines).collect()}
    assert set(reasons) == {i for i, (_, cls) in enumerate(CASES) if cls is None}
    assert reasons[24] == "blank"
    assert reasons[19] == "not_utf8"
    assert reasons[12] == "not_frame" and reasons[11] == "not_frame" and reasons[10] == "not_frame"
    assert reasons[16] == "bad_json" and reasons[17] == "bad_json" and reasons[18] == "bad_json"
    assert reasons[20] == "bad_json" and reasons[21] == "bad_json"
    assert reasons[14] == "not_object" and reasons[15] == "not_object"
    assert reasons[7] == "missing_key" and reasons[8] == "missing_key"


def test_payload_keeps_json_types_and_defaults_bot(lines):
    payloads = {r.line_no: json.loads(r.payload) for r in accept_lines(lines).collect()}
    assert payloads[2] == {"server_name": "s", "title": "t", "bot": False, "user": None, "timestamp": None}
    assert payloads[3]["bot"] is None
    assert payloads[4]["bot"] == "true"
    assert payloads[5]["bot"] == 1
    assert payloads[1]["title"] == "é"


def test_frames_keep_trailing_cr_and_skip_invalid_utf8(lines):
    frames = {r.line_no: r.frame for r in extract_frames(lines).collect()}
    assert frames[22].endswith("\r")
    assert 19 not in frames and 11 not in frames
    assert frames[9].startswith('{"$schema"')


def test_valid_json_frames_kinds(spark):
    texts = ['{"a":1}', "[1]", '"s"', "12.5", "true", "null", " {} ", "{'a':1}", '{"a":1} x',
             '{"a":1}]', "", "[1,2", '{"a":"\u0001"}']
    frames = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)],
                                   "capture_id bigint, line_no bigint, frame string")
    kinds = {r.line_no: r.kind for r in valid_json_frames(frames).collect()}
    assert kinds == {0: "object", 1: "array", 2: "string", 3: "number", 4: "boolean", 5: "null", 6: "object"}


def test_triage_preview(spark):
    long = "data: " + "x" * 200
    rows = [(1, 0, None, bytearray(long.encode())), (1, 1, None, bytearray(b":ok")),
            (1, 2, None, bytearray(b'{"$schema":1}')), (1, 3, None, bytearray(b"")),
            (1, 4, None, bytearray(b"data: short"))]
    lines = spark.createDataFrame(rows, "capture_id bigint, line_no bigint, received_at timestamp, line binary")
    got = {r.line_no: (r.kind, r.preview) for r in triage_lines(lines).collect()}
    assert got[0] == ("data", long[:150] + "...")
    assert got[1] == ("other", ":ok")
    assert got[2] == ("other", '{"$schema":1}')
    assert 3 not in got
    assert got[4] == ("data", "data: short...")


def test_no_python_udf_in_acceptance_plan(lines):
    plan = accept_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_each_line_is_read_twice_at_most(lines):
    """Once for the check that it is one JSON value, and once for its fields."""
    def reads(df):
        return df._jdf.queryExecution().executedPlan().toString().count("from_json(")

    frames = extract_frames(lines)
    assert (reads(accept_lines(lines).select("edit_type")), reads(valid_json_frames(frames))) == (2, 1)


def test_payload_keeps_values_as_written(spark):
    frame = (r'{"server_name":"s\\\"é\/","bot":true,"user":"half \ud83d","timestamp":12345678901234567890123456789012345678901,'
             r'"title":"\\u0041 -5 \\","x":[1.0,{"y":"}"}]}')
    odd = '{"server_name":-1.50e+400,"title":["1",2,{"a":"b 7"}],"bot":"true","user":null,"timestamp":"5"}'
    lines = spark.createDataFrame([(1, i, None, bytearray(f"data: {t}".encode())) for i, t in enumerate([frame, odd])],
                                  "capture_id bigint, line_no bigint, received_at timestamp, line binary")
    first, second = (r.payload for r in accept_lines(lines).orderBy("line_no").collect())
    assert first == (r'{"server_name":"s\\\"é\/","title":"\\u0041 -5 \\","bot":true,"user":"half \ud83d",'
                     r'"timestamp":12345678901234567890123456789012345678901}')
    assert second == odd


def test_repeated_keys_count_with_their_last_value(spark):
    from editflow.operators.records import decode_edits, with_decode_outcome
    values = ['{"bot":true,"bot":true}', '{"bot":true,"title":"a","bot":false,"title":"b"}', '{"title":{"a":1,"a":2},"bot":true}']
    records = spark.createDataFrame([(0, i, bytearray(v.encode())) for i, v in enumerate(values)],
                                    "partition int, offset bigint, value binary")
    assert [(r.bot, r.title) for r in decode_edits(records).orderBy("offset").collect()] == [(True, None), (False, "b"), (True, None)]
    assert {r.outcome for r in with_decode_outcome(records).collect()} == {"bot_true", "bot_false"}


def test_text_feed_scan_splits_on_lf_crlf_and_cr(spark, tmp_path):
    from editflow.sources.feed import feed_line_scan
    path = tmp_path / "capture.txt"
    path.write_bytes(b'data: {"a":1}\nevent: message\r\n:ok\rdata: {"b":2}\n')
    lines = [bytes(r.line) for r in feed_line_scan(spark, str(path)).collect()]
    assert lines == [b'data: {"a":1}', b"event: message", b":ok", b'data: {"b":2}']


def test_require_keys_counts_null_values_as_present(spark):
    from editflow.operators.feed import require_keys
    texts = ['{"server_name":null,"title":null}', '{"server_name":"s"}', '{"x":{"title":1,"server_name":2}}',
             '["server_name","title"]', '{"server_name":"s","title":"t"} junk']
    frames = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)],
                                   "capture_id bigint, line_no bigint, frame string")
    assert [r.line_no for r in require_keys(frames).collect()] == [0]
