"""editflow: Spark-native processing of wiki change feeds.

The library turns landed feed lines and topic messages into typed edit records,
classifies every edit as Bot or Human, keeps running counts with Structured
Streaming, publishes them into a versioned snapshot store and derives the report
figures and the wider edit analytics, all as DataFrame jobs.

Packages:

- ``functions``: Column expressions (JSON validity, UTF-8, framing, formats).
- ``sources``: table readers with explicit schemas, topic and feed sources and
  sinks, the snapshot store.
- ``operators``: DataFrame to DataFrame building blocks.
- ``plans``: complete batch jobs taking ``(spark, folder)``.
- ``streaming``: streaming jobs with durable checkpoints.
"""

__version__ = "0.1.0"
