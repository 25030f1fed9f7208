"""Missing offsets of a topic. The rows are made up for the test."""

from editflow.operators.topic import offset_gaps


def test_gaps_within_and_across_buckets(spark):
    rows = [("t", 0, o) for o in (0, 1, 1, 4, 25)] + [("t", 1, 7), ("t", None, 3), ("t", 0, None)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    found = sorted(tuple(r) for r in offset_gaps(records, bucket_size=10).collect())
    assert found == [("t", 0, 2, 3, 2), ("t", 0, 5, 24, 20)]
