"""Setting hash fields in an external key-value store (a Redis-style ``hset``).

Rows ``(key, field, value)`` are grouped by key within each partition and sent
from the executors through a client made by ``client_factory`` (called once per
partition, so connections are not shipped from the driver). The client needs one
method, ``hset(key, mapping=dict)``. Values are set, never incremented, so
sending a batch again leaves the store as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields sent per ``hset`` call at most, to keep requests small.
FIELDS_PER_CALL = 1000


def _send(client_factory: Callable[[], object], rows: Iterable) -> None:
    client = None
    pending: dict[str, dict[str, str]] = {}
    count = 0
    for row in rows:
        if client is None:
            client = client_factory()
        pending.setdefault(row["key"], {})[row["field"]] = row["value"]
        count += 1
        if count >= FIELDS_PER_CALL:
            for key, mapping in pending.items():
                client.hset(key, mapping=mapping)
            pending, count = {}, 0
    for key, mapping in pending.items():
        client.hset(key, mapping=mapping)
    close = getattr(client, "close", None)
    if callable(close):
        close()


def set_hash_fields(fields: DataFrame, client_factory: Callable[[], object]) -> None:
    """Set every ``(key, field, value)`` row in the external store; null keys,
    fields and values are skipped."""
    clean = (fields.where(F.col("key").isNotNull() & F.col("field").isNotNull()
                          & F.col("value").isNotNull())
             .select("key", "field", "value"))
    clean.foreachPartition(lambda rows: _send(client_factory, rows))
