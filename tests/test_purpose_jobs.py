"""Jobs whose output is fixed only by their purpose: sanity of shapes and totals."""

import pytest
from pyspark.sql import functions as F

from editflow.plans import edits as edit_jobs
from editflow.plans import topic as topic_jobs
from editflow.session import run_dir
from editflow.sources.tables import read_table, stream_table
from editflow.streaming.jobs import event_time_edits, run_late_drop_counts


@pytest.fixture(scope="module")
def edits(spark, sf001):
    return read_table(spark, sf001, "edits").cache()


def test_forecast_covers_the_next_day_for_both_classes(spark, sf001):
    rows = edit_jobs.edit_volume_forecast(spark, sf001).select(
        F.unix_seconds("window_start").alias("t"), "edit_type", "forecast", "lower", "upper").collect()
    assert len(rows) == 48
    hours = sorted({r.t for r in rows})
    assert len(hours) == 24 and all(b - a == 3600 for a, b in zip(hours, hours[1:]))
    assert {r.edit_type for r in rows} == {"Bot", "Human"}
    assert all(0 <= r.lower <= r.forecast <= r.upper for r in rows)


def test_imputation_keeps_every_row(spark, sf001, edits):
    rows = {r.edit_type: r for r in edit_jobs.bot_flag_imputation(spark, sf001).collect()}
    assert sum(r["count"] for r in rows.values()) == edits.count()
    assert sum(r.imputed for r in rows.values()) == edits.where(F.col("bot").isNull()).count()
    assert rows["Bot"].observed == edits.where(F.col("bot")).count()


def test_clusters_assign_every_editor_once(spark, sf001, edits):
    clusters = edit_jobs.editor_clusters(spark, sf001)
    users = edits.where(F.col("user").isNotNull()).select("user").distinct().count()
    assert clusters.count() == users == clusters.select("user").distinct().count()
    assert 1 < clusters.select("cluster").distinct().count() <= 4


def test_late_drop_counts_never_exceed_full_hourly_counts(spark, sf001):
    late = {(r.w, r.edit_type): r["count"] for r in topic_jobs.stream_late_drop_counts(spark, sf001)
            .select(F.unix_seconds("window_start").alias("w"), "edit_type", "count").collect()}
    hour = F.unix_seconds(F.window("event_time", "1 hour").start)
    full = {(r.w, r.edit_type): r["count"] for r in event_time_edits(read_table(spark, sf001, "topic_records"))
            .groupBy(hour.alias("w"), "edit_type").count().collect()}
    assert late and all(late[k] <= full.get(k, 0) for k in late)


def test_a_message_behind_the_watermark_is_dropped(spark):
    """The messages are made up: one per hour, then one that comes hours too late."""
    run, start = run_dir(spark, "late-message"), 1_772_409_600

    def land_and_drain(hours):
        rows = [(f'{{"server_name":"a.example","title":"T","bot":false,"user":"u","timestamp":{start + 3600 * h}}}', start + 3600 * 9)
                for h in hours]
        (spark.createDataFrame(rows, "value string, t bigint").coalesce(1)
         .select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"), F.lit("edits").alias("topic"),
                 F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                 F.timestamp_seconds("t").alias("timestamp"), F.lit(0).alias("timestampType"))
         .write.mode("append").parquet(f"{run}/landing"))
        path = run_late_drop_counts(stream_table(spark, f"{run}/landing", "topic_records"), run)
        return {r.h: r["count"] for r in spark.read.parquet(path).select(
            ((F.unix_seconds("window_start") - start) / 3600).cast("int").alias("h"), "count").collect()}

    assert land_and_drain([0, 1, 5]) == {0: 1, 1: 1}
    assert land_and_drain([0, 5, 8]) == {0: 1, 1: 1, 5: 2}


def test_session_windows_cover_edits_once(spark, sf001):
    sessions = topic_jobs.stream_session_windows(spark, sf001)
    assert sessions.count() > 0
    rows = sessions.select("user", "session_start", "session_end", "edits").collect()
    assert all(r.session_start < r.session_end and r.edits >= 1 for r in rows)
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user, []).append((r.session_start, r.session_end))
    for spans in by_user.values():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
