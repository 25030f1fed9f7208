"""Approximate, sampled and learned answers stay within their stated bounds."""

import math

import pytest
from pyspark.sql import functions as F

from editflow.operators import ml, sketches
from editflow.sources.tables import read_table


@pytest.fixture(scope="module")
def edits(spark, sf001):
    return read_table(spark, sf001, "edits").cache()


def test_distinct_editor_estimates(edits):
    est = {r.server_name: r.editors_estimate for r in sketches.approx_distinct_editors(edits).collect()}
    exact = {r.server_name: r.n for r in edits.where(F.col("server_name").isNotNull() & F.col("user").isNotNull())
             .groupBy("server_name").agg(F.countDistinct("user").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[s] - exact[s]) / exact[s] for s in exact]
    assert max(errors) <= 0.2
    assert sum(e <= 0.1 for e in errors) >= 0.95 * len(errors)


def test_hourly_page_estimates(edits):
    est = {r.w: (r.edits, r.pages_estimate) for r in sketches.approx_hourly_distinct_pages(edits)
           .select(F.unix_seconds("window_start").alias("w"), "edits", "pages_estimate").collect()}
    complete = edits.where(F.col("server_name").isNotNull() & F.col("title").isNotNull() & F.col("timestamp").isNotNull())
    exact = {r.w: r.n for r in complete.groupBy(
        (F.floor(F.col("timestamp") / 3600) * 3600).alias("w"))
        .agg(F.countDistinct("server_name", "title").alias("n")).collect()}
    errors = [abs(est[w][1] - exact[w]) / exact[w] for w in exact]
    assert max(errors) <= 0.2 and sum(e <= 0.1 for e in errors) >= 0.95 * len(errors)


def test_quantiles_rank_error(edits):
    counts = sorted(r.n for r in edits.where(F.col("user").isNotNull()).groupBy("user")
                    .agg(F.count(F.lit(1)).alias("n")).collect())
    users = len(counts)
    for r in sketches.approx_editor_quantiles(edits).collect():
        below = sum(c < r.edits for c in counts) / users
        at_or_below = sum(c <= r.edits for c in counts) / users
        assert r.users == users
        assert below <= r.p + 0.01 and at_or_below >= r.p - 0.01


def test_heavy_hitters(edits):
    pages = edits.where(F.col("server_name").isNotNull() & F.col("title").isNotNull())
    n = pages.count()
    exact = {(r.server_name, r.title): r["count"] for r in pages.groupBy("server_name", "title").count().collect()}
    got = {(r.server_name, r.title): r.edits_estimate for r in sketches.heavy_hitter_pages(edits).collect()}
    assert {p for p, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[p] >= 0.0005 * n and abs(got[p] - exact[p]) <= 0.0005 * n for p in got)


def test_sampled_share(edits):
    n = edits.count()
    s = edits.where(F.col("bot")).count() / n
    row = sketches.sampled_bot_share(edits).first()
    assert abs(row.sampled_rows - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
    assert abs(row.bot_share_estimate - s) <= 4 * math.sqrt(s * (1 - s) / row.sampled_rows) + 0.001
    assert row.lower <= row.bot_share_estimate <= row.upper


def test_bot_classifier_auc(edits):
    scored = ml.bot_classifier(edits)
    sizes = edits.where(F.col("user").isNotNull()).groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    held = (scored.join(sizes, "user").where(F.col("held_out") & (F.col("n") >= 20))
            .select("label", "probability").collect())
    pos = [r.probability for r in held if r.label]
    neg = [r.probability for r in held if not r.label]
    assert pos and neg
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.85
    total = scored.count()
    assert total == edits.where(F.col("user").isNotNull()).select("user").distinct().count()
    labelled = scored.where(F.col("label").isNotNull())
    share = labelled.where("held_out").count() / labelled.count()
    assert 0.15 <= share <= 0.25


def test_hourly_sketches_merge_into_days(edits):
    daily = {r.period: r.pages_estimate for r in sketches.merge_page_sketches(
        sketches.hourly_page_sketches(edits), F.floor(F.unix_seconds("window_start") / 86400)).collect()}
    complete = edits.where(F.col("server_name").isNotNull() & F.col("title").isNotNull()
                           & F.col("timestamp").isNotNull())
    exact = {r.d: r.n for r in complete.groupBy(F.floor(F.col("timestamp") / 86400).alias("d"))
             .agg(F.countDistinct("server_name", "title").alias("n")).collect()}
    assert daily.keys() == exact.keys()
    assert all(abs(daily[d] - exact[d]) <= 0.1 * exact[d] for d in exact)
