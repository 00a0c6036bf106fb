"""Expiring key-value writes.

Each partition opens one client and sends its entries through a pipeline in
batches: ``SET key value EX ttl`` sets the value and its lifetime in one step.
Replaying a batch is harmless because a key names its window, though the
lifetime restarts.

``client_factory`` returns an object with ``pipeline()``, whose result has
``set(key, value, ex=seconds)`` and ``execute()`` (the redis-py interface).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame


def redis_client_factory(url: str) -> Callable[[], object]:
    """A factory for redis-py clients; the package must be installed on the executors."""
    def make():
        import redis
        return redis.Redis.from_url(url)
    return make


def write_cache_entries(entries: DataFrame, client_factory: Callable[[], object], batch_size: int = 1000) -> None:
    """Send every (key, value, ttl_seconds) row, one pipelined client per partition."""
    def send(rows):
        client = None
        pipe = None
        pending = 0
        for row in rows:
            if client is None:
                client = client_factory()
                pipe = client.pipeline(transaction=False)
            pipe.set(row["key"], row["value"], ex=int(row["ttl_seconds"]))
            pending += 1
            if pending >= batch_size:
                pipe.execute()
                pending = 0
        if pipe is not None and pending:
            pipe.execute()
        if client is not None and hasattr(client, "close"):
            client.close()
    entries.select("key", "value", "ttl_seconds").foreachPartition(send)
