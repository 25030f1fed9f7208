"""The options that the topic's source and sinks hand to Spark's broker connector, without a broker."""

from types import SimpleNamespace

from editflow.sources.topic import topic_sink, topic_source
from editflow.streaming import jobs


class Recorder:
    """Stands in for a reader or writer and keeps what it is told."""

    def __init__(self):
        self.options = {}

    def option(self, name, value):
        self.options[name] = value
        return self

    def format(self, name):
        return self.option("format", name)

    def trigger(self, **when):
        return self.option("trigger", when)

    def load(self):
        return self

    start = save = load


def test_source_subscribes_from_the_start():
    stream, batch = Recorder(), Recorder()
    spark = SimpleNamespace(readStream=stream, read=batch)
    topic_source(spark, "host:9092", "edits", max_offsets_per_trigger=10)
    topic_source(spark, "host:9092", "edits", max_offsets_per_trigger=10, streaming=False)
    common = {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "edits", "startingOffsets": "earliest"}
    assert stream.options == common | {"maxOffsetsPerTrigger": "10"}
    assert batch.options == common


def test_sink_names_servers_and_topic():
    writer = Recorder()
    topic_sink(SimpleNamespace(write=writer), "host:9092", "edits")
    assert writer.options == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "topic": "edits"}


def test_published_payloads_keep_their_progress(monkeypatch, spark):
    writer = Recorder()
    accepted = spark.createDataFrame([("{}",)], "payload string")
    monkeypatch.setattr(jobs, "accept_lines", lambda lines: accepted)
    monkeypatch.setattr(type(accepted), "writeStream", writer)
    jobs.publish_payloads(None, "host:9092", "edits", "/checkpoint", "5 seconds")
    assert writer.options == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "topic": "edits",
                              "checkpointLocation": "/checkpoint", "trigger": {"processingTime": "5 seconds"}}
