"""Surges and follow-ups on pages against brute-force answers, and how often their edits are shuffled."""

import random
import re
from statistics import median

import pytest

from editflow.operators import pages
from editflow.streaming.tables import session_setting

START = 1_772_409_600
SCHEMA = "server_name string, title string, bot boolean, user string, timestamp bigint"


@pytest.fixture(scope="module")
def rows():
    """Made-up edits: a busy page and quiet ones, with nulls, repeated rows, and times in milliseconds or in no known unit."""
    rng = random.Random(7)
    out = []
    for _ in range(900):
        at = START + rng.randrange(1500)
        out.append((rng.choice(["a.example", "b.example", "b.example", None]), rng.choice(["Hot", "Hot", "Hot", "P", "Q", "", None]),
                    rng.choice([True, False, False, None]), rng.choice(["u1", "u2", "u3", "u4", "u5", "", None]),
                    rng.choice([at, at, at, at * 1000 + 7, 5, None])))
    out.append(("quiet.example", "Only people", False, "u1", START))
    return out + out[:200]


def seconds(rows):
    """Distinct edits of named pages as (page, is_bot, user, second)."""
    for site, title, bot, user, at in set(rows):
        if site is not None and title is not None and at is not None and at > 5:
            yield (site, title), bool(bot), user, at // 1000 if at >= 10**12 else at


def shuffles(df):
    """Shuffles and table scans of a plan, those that are used again counted once."""
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"[-*] Exchange ", plan)), len(re.findall(r"Scan ", plan))


@pytest.mark.parametrize("bucket", [60, 100, 5000])
def test_surges_match_every_span_counted(spark, rows, bucket):
    span, want = 60, {}
    people = [(page, user, s) for page, is_bot, user, s in seconds(rows) if not is_bot and user is not None]
    for page, _, opened in people:
        inside = [user for p, user, s in people if p == page and opened <= s < opened + span]
        if len(set(inside)) >= 3:
            want[page] = max(want.get(page, (0,)), (len(set(inside)), -opened, len(inside)))
    got = pages.page_surges(spark.createDataFrame(rows, SCHEMA), span=span, bucket_seconds=bucket).collect()
    assert want and {(r.server_name, r.title): (r.editors, -r.surge_start, r.edits) for r in got} == want
    assert len(got) == len(want)


def test_surges_shuffle_the_edits_once(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/edits")
    exchanges, scans = shuffles(pages.page_surges(spark.read.parquet(f"{tmp_path}/edits")))
    assert (exchanges, scans) == (2, 1)  # the edits, and the best spans of a page


@pytest.mark.parametrize("bucket", [10, 100, 5000])
def test_follow_ups_match_every_pair(spark, rows, bucket):
    edits, want = [*seconds(rows)], {}
    for page, is_bot, _, s in edits:
        if not is_bot:
            later = [t - s for p, b, _, t in edits if b and p == page and t > s]
            want.setdefault(page[0], []).append(min(later, default=None))
    got = pages.bot_follow_ups(spark.createDataFrame(rows, SCHEMA), bucket_seconds=bucket).collect()
    waits = {site: [w for w in all_waits if w is not None] for site, all_waits in want.items()}
    assert {r.server_name: (r.human_edits, r.followed_edits, r.median_wait) for r in got} == {
        site: (len(want[site]), len(w), median(w) if w else None) for site, w in waits.items()}


def test_follow_ups_read_and_shuffle_the_edits_once(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/edits")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        exchanges, scans = shuffles(pages.bot_follow_ups(spark.read.parquet(f"{tmp_path}/edits")))
    assert (exchanges, scans) == (4, 1)  # the edits, one row per page and bucket twice, the sites' totals
