"""The external hash sink sends every field once per write, from the executors."""

import json
import os
import tempfile
import uuid

from editflow.sources.hash_sink import set_hash_fields


class FileClient:
    """A stand-in store client made up for the test: each hset appends a JSON line."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def hset(self, key, mapping):
        with open(self.path, "a") as out:
            out.write(json.dumps({"key": key, "mapping": mapping}) + "\n")


def test_fields_reach_the_store(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [("edit_counts", "Bot", "5"), ("edit_counts", "Human", "9"), ("site:a", "Bot", "1"),
            (None, "Bot", "3"), ("edit_counts", "Other", None)]
    fields = spark.createDataFrame(rows, "key string, field string, value string").repartition(3)
    set_hash_fields(fields, lambda: FileClient(folder))
    state = {}
    for name in os.listdir(folder):
        for line in open(os.path.join(folder, name)):
            call = json.loads(line)
            state.setdefault(call["key"], {}).update(call["mapping"])
    assert state == {"edit_counts": {"Bot": "5", "Human": "9"}, "site:a": {"Bot": "1"}}


def test_count_publisher_also_sets_external_hash(spark):
    from editflow.sources.snapshot_store import SnapshotStore
    from editflow.streaming.counts import CountPublisher

    folder = tempfile.mkdtemp(prefix="run-")
    store = SnapshotStore(spark, os.path.join(folder, "store"))
    counts = spark.createDataFrame([("Bot", 2), ("Human", 7)], "edit_type string, count bigint")
    CountPublisher(store, hash_client_factory=lambda: FileClient(folder))(counts, 0)
    sent = {}
    for name in os.listdir(folder):
        if name.endswith(".jsonl"):
            for line in open(os.path.join(folder, name)):
                sent.update(json.loads(line)["mapping"])
    assert sent == {"Bot": "2", "Human": "7"}


def test_count_publisher_can_log_each_batch(spark, caplog):
    import logging

    from editflow.sources.snapshot_store import SnapshotStore
    from editflow.streaming.counts import CountPublisher

    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="run-") + "/store")
    counts = spark.createDataFrame([("Bot", 3)], "edit_type string, count bigint")
    with caplog.at_level(logging.INFO, logger="editflow.streaming.counts"):
        CountPublisher(store, echo=True)(counts, 5)
    assert "batch 5 counts: {'Bot': 3}" in caplog.text
