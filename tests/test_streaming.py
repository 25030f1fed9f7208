"""Streaming jobs give the one-pass answer however the input is split into batches,
and resume from their checkpoint without loss or double counting."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from editflow.operators.records import typed_edits
from editflow.sources.tables import read_table, stream_table
from editflow.streaming import jobs
from editflow.streaming.counts import  topic_label_counts
from editflow.streaming.tables import await_query


def _land(spark, df, files):
    """Write ``df`` as ``files`` Parquet files; return their paths in order."""
    staged = tempfile.mkdtemp(prefix="run-")
    df.repartitionByRange(files, "partition", "offset").write.mode("overwrite").parquet(staged + "/t")
    return sorted(os.path.join(staged, "t", p) for p in os.listdir(staged + "/t") if p.endswith(".parquet"))


def _release(paths, landing, start=0):
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths, start):
        target = os.path.join(landing, f"part-{i:05d}.parquet")
        os.link(path, target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def topic(spark, sf0001):
    return read_table(spark, sf0001, "topic_records")


@pytest.fixture(scope="module")
def files(spark, topic):
    return _land(spark, topic, 3)


def test_archive_restart_is_exactly_once(spark, topic, files):
    run = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(run, "landing")
    _release(files[:1], landing)
    await_query(jobs.archive_query(stream_table(spark, landing, "topic_records", max_files_per_trigger=1), run), 600)
    _release(files[1:], landing, start=1)
    await_query(jobs.archive_query(stream_table(spark, landing, "topic_records", max_files_per_trigger=1), run), 600)
    archived = spark.read.parquet(os.path.join(run, "archive"))
    expected = typed_edits(topic)
    assert archived.count() == topic.count()
    assert archived.select("partition", "offset").distinct().count() == topic.count()
    assert archived.exceptAll(expected.select(*archived.columns)).count() == 0


def test_dedup_and_hourly_match_batch(spark, topic, files):
    run = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(run, "landing")
    _release(files, landing)
    stream = stream_table(spark, landing, "topic_records", max_files_per_trigger=1)
    firsts = jobs.run_distinct_payloads(stream, run).current().select("value", "first_time")
    expected = topic.where(F.octet_length("value") > 0).groupBy("value").agg(F.min("timestamp").alias("first_time"))
    assert firsts.exceptAll(expected).count() == 0 and expected.exceptAll(firsts).count() == 0

    stream = stream_table(spark, landing, "topic_records", max_files_per_trigger=1)
    hourly = jobs.run_hourly_counts(stream, run).current()
    edits = typed_edits(topic).where(F.col("timestamp").isNotNull())
    batch = (edits.groupBy(F.timestamp_seconds(F.floor(F.col("timestamp") / 3600) * 3600).alias("window_start"),
                           "edit_type").agg(F.count(F.lit(1)).alias("count")))
    assert hourly.exceptAll(batch).count() == 0 and batch.exceptAll(hourly).count() == 0


def test_label_counts_plan_has_one_shuffle(spark, topic):
    plan = topic_label_counts(topic)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_rejects_and_accepted_cover_all_lines(spark, sf0001):
    from editflow.plans import feed

    lines = read_table(spark, sf0001, "feed_lines")
    accepted = feed.feed_ingest(spark, sf0001)
    rejected = feed.ingest_rejects(spark, sf0001)
    assert accepted.count() + rejected.count() == lines.count()
    keys = accepted.select("capture_id", "line_no").unionByName(rejected.select("capture_id", "line_no"))
    assert keys.distinct().count() == lines.count()


def test_dedup_edits_rerun_gives_same_table(spark, sf0001):
    from editflow.plans import edits

    first = edits.dedup_edits(spark, sf0001)
    second = edits.dedup_edits(spark, sf0001)
    assert first.count() == read_table(spark, sf0001, "edits").distinct().count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_versioned_table_ignores_uncommitted_versions(spark):
    from editflow.schemas import SNAPSHOT
    from editflow.sources.versioned import VersionedTable

    root = tempfile.mkdtemp(prefix="run-")
    table = VersionedTable(spark, root, SNAPSHOT, ["key", "field"])
    rows = spark.createDataFrame([("k", "Bot", "1", 1, 0, None)], SNAPSHOT)
    assert table.upsert(rows) == 1
    os.makedirs(table.version_path(2))  # a writer that died before committing
    assert table.latest_version() == 1
    assert table.upsert(rows.withColumn("value", F.lit("2"))) == 3
    assert [r.value for r in table.current().collect()] == ["2"]


def test_label_count_state_uses_few_partitions(spark, topic, files):
    import json as _json
    run = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(run, "landing")
    _release(files[:1], landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.run_topic_counts(stream_table(spark, landing, "topic_records"), run)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = os.path.join(run, "checkpoints", "counts", "offsets", "0")
    metadata = _json.loads(open(offsets).read().splitlines()[1])
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "4"


def test_feed_ingest_resumes_without_loss_or_repeats(spark, sf0001):
    from editflow.operators.feed import accept_lines

    lines = read_table(spark, sf0001, "feed_lines")
    staged = tempfile.mkdtemp(prefix="run-")
    lines.repartitionByRange(3, "capture_id", "line_no").write.parquet(staged + "/t")
    parts = sorted(os.path.join(staged, "t", p) for p in os.listdir(staged + "/t") if p.endswith(".parquet"))
    run = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(run, "landing")
    _release(parts[:1], landing)
    jobs.run_feed_ingest(stream_table(spark, landing, "feed_lines"), run)
    first = spark.read.parquet(os.path.join(run, "payloads")).count()
    _release(parts[1:], landing, start=1)
    jobs.run_feed_ingest(stream_table(spark, landing, "feed_lines"), run)
    out = spark.read.parquet(os.path.join(run, "payloads"))
    expected = accept_lines(lines).count()
    assert 0 < first < expected
    assert out.count() == expected
    assert out.select("capture_id", "line_no").distinct().count() == expected


def _bytes_under(path):
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names)


def test_an_upsert_writes_only_what_changes(spark):
    from editflow.schemas import SNAPSHOT
    from editflow.sources.versioned import VersionedTable

    root = tempfile.mkdtemp(prefix="run-")
    table = VersionedTable(spark, root, SNAPSHOT, ["key", "field"], keep=2)
    rows = spark.range(40_000).select(
        F.concat(F.lit("site"), F.col("id") % 4000).alias("key"), (F.col("id") / 4000).cast("int").cast("string").alias("field"),
        F.sha2(F.col("id").cast("string"), 256).alias("value"), F.col("id").alias("write_id"),
        F.lit(0).cast("bigint").alias("batch_id"), F.timestamp_seconds("id").alias("written_at"))
    table.upsert(rows)
    whole = _bytes_under(table.version_path(1))
    change = rows.where("key = 'site7' and field = '3'").withColumn("value", F.lit("new"))
    table.upsert(change)
    assert _bytes_under(table.version_path(2)) < whole / 16
    assert table.current().count() == 40_000
    assert {r.field: r.value for r in table.rows_of("site7").collect()}["3"] == "new"
    opened = {os.path.dirname(f) for f in table.rows_of("site7").inputFiles()}
    assert len(opened) == 1 and table.rows_of("site7").count() == 10 and table.rows_of(None).count() == 0
    for n in range(4):
        table.upsert(change.withColumn("value", F.lit(str(n))))
    assert len(os.listdir(os.path.join(root, "manifests"))) <= 2 * 2  # each with its checksum file
    assert _bytes_under(os.path.join(root, "data")) < 1.4 * whole
    reopened = VersionedTable(spark, root, SNAPSHOT, ["key", "field"], buckets=5)
    reopened.upsert(change.withColumn("value", F.lit("last")))
    assert reopened.current().where("value = 'last'").count() == 1 and reopened.current().count() == 40_000


def test_payload_table_has_one_row_per_payload_after_every_batch(spark):
    """Made-up messages: later batches bring copies, one of them stamped earlier, and a replay."""
    run = tempfile.mkdtemp(prefix="run-")
    table = jobs.VersionedTable(spark, f"{run}/t", jobs.PAYLOAD_TABLE, ["digest"], append_new=True)
    publish = jobs.PayloadPublisher(table, f"{run}/passed_on")

    def batch(*rows):
        return (spark.createDataFrame(rows, "value string, at bigint")
                .select(F.col("value").cast("binary").alias("value"), F.timestamp_seconds("at").alias("timestamp")))

    def stored():
        return sorted((bytes(r.value).decode(), r.at) for r in table.current().select("value", F.unix_seconds("first_time").alias("at")).collect())

    publish(batch(("a", 5), ("b", 6), ("a", 7), ("", 1), (None, 1)), 0)
    assert stored() == [("a", 5), ("b", 6)]
    for _ in range(2):  # the second time as after a failure
        publish(batch(("a", 3), ("b", 9), ("c", 4)), 1)
        assert stored() == [("a", 3), ("b", 6), ("c", 4)]
    publish(batch(("c", 4)), 2)
    passed = [(bytes(r.value).decode(), r.batch_id) for r in spark.read.parquet(f"{run}/passed_on").collect()]
    assert sorted(passed) == [("a", 0), ("b", 0), ("c", 1)]


def test_stored_payloads_are_read_once_a_batch(spark, monkeypatch):
    """Made-up messages. An empty table costs no join, and keys looked up once are not searched for again."""
    run, reads = tempfile.mkdtemp(prefix="run-"), []
    table = jobs.VersionedTable(spark, f"{run}/t", jobs.PAYLOAD_TABLE, ["digest"], append_new=True)
    read = table._read
    monkeypatch.setattr(table, "_read", lambda *args: reads.append(args) or read(*args))

    def batch(*values):
        rows = spark.createDataFrame([(v,) for v in values], "value string")
        return rows.select(F.col("value").cast("binary").alias("value"), F.timestamp_seconds(F.lit(5)).alias("timestamp"))

    found = batch("a").withColumn("digest", F.sha2("value", 256))
    assert "Join" not in found.join(table.rows_like(found), "digest", "left")._jdf.queryExecution().executedPlan().toString()
    publish = jobs.PayloadPublisher(table, f"{run}/passed_on")
    publish(batch("a", "b", "b"), 0)
    reads.clear()
    publish(batch("b", "c", "d"), 1)
    assert len(reads) == 1
    assert sorted(bytes(r.value) for r in table.current().collect()) == [b"a", b"b", b"c", b"d"]


def test_text_captures_are_read_once_across_a_restart(spark):
    """Made-up captures with all three line ends; one file lands after the first stop."""
    run = tempfile.mkdtemp(prefix="run-")
    good = b'data: {"server_name":"s","title":"%d","bot":true}'

    def land(capture, name, data):
        os.makedirs(f"{run}/landing/capture_id={capture}", exist_ok=True)
        with open(f"{run}/landing/capture_id={capture}/{name}", "wb") as file:
            file.write(data)

    def drain():
        path = jobs.run_text_ingest(spark, f"{run}/landing", run, max_files_per_trigger=1)
        return sorted((r.capture_id, r.title) for r in spark.read.parquet(path).select(
            "capture_id", F.get_json_object("payload", "$.title").alias("title")).collect())

    land(1, "a.txt", b"\r\n".join([good % 1, b":ok", good % 2]) + b"\r\n" + good % 2 + b"\r" + good % 3 + b"\n\xff\n")
    land(2, "a.txt", b"event: message\n\n" + good % 4)
    expected = [(1, "1"), (1, "2"), (1, "2"), (1, "3"), (2, "4")]
    assert drain() == expected == drain()
    land(1, "b.txt", good % 5 + b"\n")
    assert drain() == sorted([*expected, (1, "5")])


def test_text_ingest_equals_table_ingest(spark, sf0001):
    from editflow.plans import feed

    ends = F.col("line").cast("string").rlike(r"[\r\n](?s).")
    broken = read_table(spark, sf0001, "feed_lines").where(ends).select("capture_id").distinct()
    once = feed.feed_ingest(spark, sf0001).join(broken, "capture_id", "left_anti").select("capture_id", "payload")
    text = feed.landed_text_ingest(spark, sf0001).join(broken, "capture_id", "left_anti").select("capture_id", "payload")
    assert once.exceptAll(text).count() == text.exceptAll(once).count() == 0 < text.count()
