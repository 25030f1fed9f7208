"""Bucketed window helpers and connected components against brute-force answers."""

import random

import pytest
from pyspark.sql import functions as F

from editflow.operators.graph import co_edit_components
from editflow.operators.ordered import fill_forward, segment_start, with_previous


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = []
    for key in ("hot", "a", "b"):
        n = 400 if key == "hot" else 30
        positions = rng.sample(range(0, 5000), n)
        for p in positions:
            out.append((key, p, rng.choice([None, None, rng.randint(0, 9)])))
    return out


def test_with_previous_matches_sorted_neighbours(spark, rows):
    df = spark.createDataFrame(rows, "k string, pos bigint, v int")
    got = {(r.k, r.pos): (r.prev_pos, r.prev_v) for r in
           with_previous(df, ["k"], ["pos"], ["pos", "v"], F.floor(F.col("pos") / 97)).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        prev = (None, None)
        for r in ordered:
            want[(key, r[1])] = prev
            prev = (r[1], r[2])
    assert got == want


def test_fill_forward_matches_last_non_null(spark, rows):
    df = spark.createDataFrame(rows, "k string, pos bigint, v int")
    got = {(r.k, r.pos): r.v_so_far for r in
           fill_forward(df, ["k"], ["pos"], ["v"], F.floor(F.col("pos") / 53)).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        last = None
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            last = r[2] if r[2] is not None else last
            want[(key, r[1])] = last
    assert got == want


def test_segments_split_on_gaps(spark, rows):
    df = spark.createDataFrame(rows, "k string, pos bigint, v int")
    bucket = F.floor(F.col("pos") / 101)
    stepped = with_previous(df, ["k"], ["pos"], ["pos"], bucket)
    starts = F.col("prev_pos").isNull() | (F.col("pos") - F.col("prev_pos") > 20)
    got = {(r.k, r.pos): r.segment_start for r in segment_start(stepped, ["k"], "pos", starts, bucket).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        start, prev = None, None
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            if prev is None or r[1] - prev > 20:
                start = r[1]
            want[(key, r[1])] = start
            prev = r[1]
    assert got == want


def test_components_match_union_find(spark):
    rng = random.Random(11)
    users = [f"user{i:03d}" for i in range(60)]
    edits = []
    for _ in range(90):
        edits.append(("site", f"p{rng.randint(0, 70)}", None, rng.choice(users), 1))
    edits.append(("site", "lonely", None, "zz_alone", 1))
    edits.append((None, "p1", None, "zz_nosite", 1))
    df = spark.createDataFrame(edits, "server_name string, title string, bot boolean, user string, timestamp bigint")
    got = {r.user: (r.component, r.size) for r in co_edit_components(df).collect()}

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_page = {}
    for s, t, _, u, _ in edits:
        if s is None:
            continue
        find(u)
        if (s, t) in by_page:
            a, b = find(by_page[(s, t)]), find(u)
            parent[max(a, b)] = min(a, b)
        else:
            by_page[(s, t)] = u
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == want
    assert "zz_nosite" not in got and got["zz_alone"] == ("zz_alone", 1)


def test_running_total_matches_prefix_sums(spark, rows):
    from editflow.operators.ordered import running_total
    df = spark.createDataFrame([(k, p, v if v is not None else 1) for k, p, v in rows], "k string, pos bigint, v int")
    got = {(r.k, r.pos): r.running_total for r in
           running_total(df, ["k"], ["pos"], "v", F.floor(F.col("pos") / 77)).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        total = 0
        for k, p, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            total += v if v is not None else 1
            want[(k, p)] = total
    assert got == want


def test_session_windows_never_order_a_user_alone(spark, sf0001):
    """Per-user windows run over (user, bucket); a window partitioned by user alone
    may only order bucket summaries."""
    import re
    from editflow.plans import edits as edit_jobs
    plan = edit_jobs.editor_sessions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert specs
    for partition, order in specs:
        keys = [k.split("#")[0] for k in partition.split(", ")]
        if keys == ["user"]:
            assert order.startswith("_bucket"), (partition, order)
        else:
            assert "_bucket" in keys, (partition, order)


def test_with_neighbours_matches_sorted_neighbours(spark, rows):
    from editflow.operators.ordered import with_neighbours
    df = spark.createDataFrame(rows, "k string, pos bigint, v int")
    got = {(r.k, r.pos): (r.prev_pos, r.prev_v, r.next_pos, r.next_v) for r in
           with_neighbours(df, ["k"], ["pos"], ["pos", "v"], F.floor(F.col("pos") / 89)).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        for i, r in enumerate(ordered):
            before = ordered[i - 1] if i > 0 else (None, None, None)
            after = ordered[i + 1] if i + 1 < len(ordered) else (None, None, None)
            want[(key, r[1])] = (before[1], before[2], after[1], after[2])
    assert got == want
