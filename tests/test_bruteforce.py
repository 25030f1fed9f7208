"""Jobs without reference SQL, checked against plain-Python versions over the
sf0.01 tables."""

import collections
import os
import ipaddress
import json
import math

import pyarrow.parquet as pq
import pytest

from editflow.plans import edits as edit_jobs
from editflow.plans import feed as feed_jobs


def _lines(folder):
    return pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()


def _producer_payload(raw: bytes):
    """The producer's rules, written directly in Python."""
    if not raw:
        return None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("data: "):
        frame = text[6:]
    elif text.startswith('{"$schema":'):
        frame = text
    else:
        return None
    try:
        event = json.loads(frame)
    except ValueError:
        return None
    if not isinstance(event, dict) or "server_name" not in event or "title" not in event:
        return None
    return {"server_name": event.get("server_name"), "title": event.get("title"),
            "bot": event.get("bot", False), "user": event.get("user"),
            "timestamp": event.get("timestamp")}


def _either_way(raw: bytes) -> bool:
    """Frames whose only flaw is a repeated key or a NaN literal may go either way."""
    text = raw.decode("utf-8", errors="replace")
    if "NaN" in text or "Infinity" in text:
        return True
    try:
        pairs = json.loads(text[6:] if text.startswith("data: ") else text, object_pairs_hook=lambda p: p)
    except ValueError:
        return False

    def has_dup(node):
        if isinstance(node, list) and node and all(isinstance(x, tuple) and len(x) == 2 for x in node):
            keys = [k for k, _ in node]
            return len(keys) != len(set(keys)) or any(has_dup(v) for _, v in node)
        if isinstance(node, list):
            return any(has_dup(x) for x in node)
        return False

    return has_dup(pairs)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_feed_ingest_matches_producer(spark, folder):
    sf001 = folder
    expected = {}
    either = set()
    for row in _lines(sf001):
        key = (row["capture_id"], row["line_no"])
        payload = _producer_payload(row["line"])
        if _either_way(row["line"]):
            either.add(key)
        elif payload is not None:
            expected[key] = payload
    got = {(r.capture_id, r.line_no): json.loads(r.payload)
           for r in feed_jobs.feed_ingest(spark, sf001).collect()}
    got = {k: v for k, v in got.items() if k not in either}
    assert got.keys() == expected.keys()
    assert got == expected


def test_multi_line_frames(spark, folder):
    sf001 = folder
    by_capture = collections.defaultdict(list)
    for row in _lines(sf001):
        by_capture[row["capture_id"]].append(row)
    expected = {}
    for capture, rows in by_capture.items():
        run = []
        for row in sorted(rows, key=lambda r: r["line_no"]) + [None]:
            text = None
            if row is not None:
                try:
                    text = row["line"].decode("utf-8")
                except UnicodeDecodeError:
                    text = None
            if text is not None and text.startswith("data: "):
                run.append((row["line_no"], text[6:]))
                continue
            if len(run) >= 2:
                joined = "\n".join(f for _, f in run)
                try:
                    obj = json.loads(joined)
                    ok = isinstance(obj, dict) and "server_name" in obj and "title" in obj
                except ValueError:
                    ok = False
                expected[(capture, run[0][0])] = (len(run), ok)
            run = []
    got = {(r.capture_id, r.first_line_no): (r.lines, r.recovers)
           for r in feed_jobs.multi_line_frames(spark, sf001).collect()}
    assert got == expected


def _is_address(user):
    if user is None:
        return False
    try:
        ipaddress.ip_address(user)
        return True
    except ValueError:
        return False


def test_logged_out_share(spark, folder):
    sf001 = folder
    rows = pq.read_table(f"{sf001}/edits.parquet").to_pylist()
    per_site = collections.defaultdict(lambda: [0, 0, set()])
    for r in rows:
        if r["server_name"] is None:
            continue
        site = per_site[r["server_name"]]
        site[0] += 1
        if _is_address(r["user"]):
            site[1] += 1
            site[2].add(r["user"])
    got = {r.server_name: (r.edits, r.logged_out_edits, r.logged_out_editors, r.logged_out_share)
           for r in edit_jobs.logged_out_share(spark, sf001).collect()}
    want = {s: (v[0], v[1], len(v[2]), v[1] / v[0]) for s, v in per_site.items()}
    assert got.keys() == want.keys()
    for site in want:
        assert got[site][:3] == want[site][:3], site
        assert math.isclose(got[site][3], want[site][3])
    assert any(v[1] for v in want.values())


def test_edits_to_topic_round_trip(spark, folder):
    sf001 = folder
    rows = pq.read_table(f"{sf001}/edits.parquet").to_pylist()
    want = collections.Counter(json.dumps(r, sort_keys=True) for r in rows)
    got = collections.Counter(json.dumps(json.loads(bytes(r.value).decode("utf-8")), sort_keys=True)
                              for r in edit_jobs.edits_to_topic(spark, sf001).collect())
    assert got == want


@pytest.mark.parametrize("text,expected", [
    ("192.168.0.1", True), ("255.255.255.255", True), ("256.1.1.1", False), ("1.2.3", False),
    ("2001:db8::1", True), ("::1", True), ("::", True), ("fe80::1:2:3:4:5:6", True),
    ("::ffff:10.0.0.1", True), ("1:2:3:4:5:6:7:8", True), ("1:2:3:4:5:6:7:8:9", False),
    ("1::2::3", False), ("Talk:Page", False), ("abc", False), ("12345::", False),
])
def test_address_pattern(spark, text, expected):
    from pyspark.sql import functions as F

    from editflow.functions.text import is_ip_address
    got = spark.range(1).select(is_ip_address(F.lit(text)).alias("a")).first().a
    assert got == expected


def _integer(text):
    import re
    return int(text.strip(" ")) if text is not None and re.fullmatch(r" *[+-]?[0-9]+ *", text) else None


def test_batch_history_ends_at_the_final_counts(spark, folder):
    from editflow.plans import topic as topic_jobs
    history = topic_jobs.batch_count_history(spark, folder).collect()
    last = max(r.batch_id for r in history)
    final = {r.edit_type: r["count"] for r in topic_jobs.topic_edit_counts(spark, folder).collect()}
    assert {r.edit_type: r["count"] for r in history if r.batch_id == last} == final


def test_co_edit_components_union_find(spark, folder):
    from editflow.plans import edits as edit_jobs
    rows = pq.read_table(f"{folder}/edits.parquet").to_pylist()
    parent = {}

    def find(x):
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    first_user = {}
    for r in rows:
        if r["user"] is None or r["server_name"] is None or r["title"] is None:
            continue
        find(r["user"])
        page = (r["server_name"], r["title"])
        if page in first_user:
            a, b = find(first_user[page]), find(r["user"])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_user[page] = r["user"]
    groups = collections.defaultdict(list)
    for user in parent:
        groups[find(user)].append(user)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    got = {r.user: (r.component, r.size) for r in edit_jobs.co_edit_components(spark, folder).collect()}
    assert got == want
