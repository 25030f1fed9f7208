"""Input that is late, extreme or unusually clean. The rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from editflow.functions.text import is_integer_text, is_ipv4
from editflow.functions.time import day_of_seconds, hour_of_seconds, seconds_to_timestamp, to_timestamp_in_unit
from editflow.operators.events import content_change
from editflow.operators.snapshot import bad_values, breakdown, report_of, report_rows, summary_sentences
from editflow.plans.feed import ingest_rejects
from editflow.schemas import TABLES
from editflow.session import run_dir
from editflow.sources.tables import stream_table


def test_a_file_with_an_old_time_still_arrives_after_a_restart(spark, tmp_path):
    landing, run = tmp_path / "landing", run_dir(spark, "late-file")
    landing.mkdir()

    def land(user, name, age_days):
        spark.createDataFrame([("a.example", "T", False, user, 1)], TABLES["edits"]).coalesce(1).write.parquet(f"{run}/{name}")
        part = next(p for p in os.listdir(f"{run}/{name}".removeprefix("file:")) if p.endswith(".parquet"))
        (landing / f"{name}.parquet").write_bytes(open(f"{run}/{name}/{part}".removeprefix("file:"), "rb").read())
        then = os.stat(landing / f"{name}.parquet").st_mtime - 86400 * age_days
        os.utime(landing / f"{name}.parquet", (then, then))

    def drain():
        query = (stream_table(spark, str(landing), "edits").writeStream.format("parquet")
                 .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start(f"{run}/out"))
        query.awaitTermination(120)
        return sorted(r.user for r in spark.read.parquet(f"{run}/out").collect())

    land("first", "new", 0)
    assert drain() == ["first"]
    land("late", "old", 30)
    assert drain() == ["first", "late"]


def test_extreme_times_are_null(spark):
    least = -(1 << 63)
    t = F.col("t")
    row = spark.createDataFrame([(least,)], "t bigint").select(
        seconds_to_timestamp(t).isNull(), to_timestamp_in_unit(t, "ms").isNull(), hour_of_seconds(t).isNull(),
        day_of_seconds(t).isNull()).first()
    assert all(row)


def test_a_feed_without_rejects_gives_no_rows(spark):
    folder = run_dir(spark, "clean-feed")
    spark.createDataFrame([], TABLES["feed_lines"]).write.parquet(f"{folder}/feed_lines.parquet")
    assert ingest_rejects(spark, folder).count() == 0


def test_line_breaks_do_not_pass_as_spaces(spark):
    row = spark.createDataFrame([("12\n", "1.2.3.4\n")], "n string, ip string").select(
        is_integer_text(F.col("n")), is_ipv4(F.col("ip"))).first()
    assert not any(row)


def test_counts_beyond_64_bits_are_an_error(spark):
    state = spark.createDataFrame([("k", "Bot", "9" * 20), ("k", "Human", "3")], "key string, field string, value string")
    assert report_rows(state).first().status == "error"
    assert summary_sentences(state).first().sentence is None


def test_bad_snapshot_values_are_found(spark):
    """Made-up hash writes: two values that are no integers, one of them replaced later."""
    rows = [(1, "k", "bot", "12"), (2, "k", "human", "many"), (3, "k", "human", "7"), (4, "k", "bot", "1.5"), (5, "j", "bot", " 3 ")]
    writes = (spark.createDataFrame(rows, "write_id bigint, key string, field string, value string")
              .withColumns({"batch_id": F.col("write_id"), "written_at": F.timestamp_seconds("write_id")}))
    assert sorted((r.write_id, r.value, r.is_current) for r in bad_values(writes).collect()) == [
        (2, "many", False), (4, "1.5", True)]


def test_one_huge_hash_affects_only_its_own_row(spark):
    """Made-up hashes: one whose counts fit 64 bits while their total does not, and a small one."""
    most = (1 << 63) - 1
    rows = [("huge", "Bot", str(most)), ("huge", "Human", "1"), ("small", "Bot", "1"), ("small", "Human", "3")]
    state = spark.createDataFrame(rows, "key string, field string, value string")
    report = {r.key: r for r in report_rows(state).collect()}
    assert report["huge"].status == "error" and report["huge"].total_count is None
    assert (report["small"].status, report["small"].total_count, report["small"].bot_percent) == ("ready", 4, 25.0)
    sentences = {r.key: r for r in summary_sentences(state).collect()}
    assert sentences["huge"].sentence is None and sentences["small"].total == 4
    shares = {(r.key, r.field): r.share for r in breakdown(state).collect()}
    assert shares == {("huge", "Bot"): 1.0, ("huge", "Human"): 2.0**-63, ("small", "Bot"): 0.25, ("small", "Human"): 0.75}


def test_one_huge_page_affects_only_its_own_site(spark):
    most = (1 << 63) - 1
    rows = [("a", "edit", True, "T", -5, most), ("a", "edit", True, "U", 5, 1), ("b", "new", None, "T", None, 7)]
    events = spark.createDataFrame(rows, "server_name string, type string, bot boolean, title string, old_length bigint, new_length bigint")
    assert sorted((r.server_name, r.bytes_added, r.bytes_removed, r.pages) for r in content_change(events).collect()) == [
        ("a", None, 4, 2), ("b", 7, 0, 1)]


def test_a_hash_without_fields_is_waiting(spark):
    state = spark.createDataFrame([("k", "Bot", "1")], "key string, field string, value string")
    assert report_of(state, "k").first().status == "ready"
    row = report_of(state, "other").first()
    assert (row.key, row.status, row.total_count) == ("other", "waiting", None)
