"""Writing cells from executors straight into an external wide-column store.

:func:`put_partitions` hands each task's cells to a client made by a
caller-supplied factory, in batches of at most ``batch_size`` puts, with one
client (one connection) per task.  Puts are keyed, so a task retried after an
executor loss re-puts the same cells with the same values and the store ends
up the same.

:class:`FileCellClient` is a client for stores reachable as a file system: each
task writes its puts as JSON lines to a file named after its partition, under a
temporary name renamed into place at the end, so a retried task replaces its
own file and two attempts never mix their lines.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from clickrank.sinks.fs import AtomicFile, open_filesystem, task_attempt
from clickrank.sinks.store import CELL_COLUMNS


def put_partitions(cells: DataFrame, client_factory: Callable[[], object], batch_size: int = 500,
                   columns=("table_name", *CELL_COLUMNS)) -> int:
    """Put every cell through a client per task; returns the number of cells put.

    The client needs ``put(batch: list[dict])`` and ``close()``; a client with an ``abandon()``
    gets that instead of ``close()`` when a batch fails.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        written = 0
        try:
            for pdf in batches:
                records = pdf.to_dict("records")
                for start in range(0, len(records), batch_size):
                    client.put(records[start:start + batch_size])
                written += len(records)
        except BaseException:
            getattr(client, "abandon", client.close)()
            raise
        client.close()
        yield pd.DataFrame({"written": [written]})

    result = cells.select(*columns).mapInPandas(write, "written long")
    return int(result.agg({"written": "sum"}).first()[0] or 0)


class FileCellClient:
    """Store client writing JSON lines under ``folder``, one file per task partition."""

    def __init__(self, folder: str):
        from pyspark import TaskContext

        context = TaskContext.get()
        part = context.partitionId() if context else 0
        filesystem, root = open_filesystem(folder)
        self.stream = AtomicFile(filesystem, f"{root.rstrip('/')}/part-{part:05d}.json", task_attempt())

    def put(self, batch: list[dict]) -> None:
        payload = "".join(json.dumps(cell, ensure_ascii=False) + "\n" for cell in batch)
        self.stream.write(payload.encode("utf-8"))

    def close(self) -> None:
        self.stream.close()

    def abandon(self) -> None:
        self.stream.abandon()
