"""Adding up counts within each task, also in streams.

A streaming query can aggregate only in its state. Rows that go to a state of another kind are added up
here first, so that frequent keys cost it a few rows and not one per click.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_AT_ONCE = 200_000


def sum_within_tasks(counts: DataFrame, keys: Sequence[str], keep: Callable[[pa.Table], pa.Table] | None = None) -> DataFrame:
    """The ``clicks`` of equal keys added up over stretches of each task's rows; the sums of different stretches stay apart.

    ``keep`` can drop sums of a stretch that no later step needs.
    """
    keys = list(keys)
    columns = counts.select(*keys, "clicks")

    def summed(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = pa.Table.from_batches(batches).group_by(keys, use_threads=False).aggregate([("clicks", "sum")])
        sums = sums.rename_columns([*keys, "clicks"])
        yield from (keep(sums) if keep else sums).to_batches()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= ROWS_AT_ONCE:
                yield from summed(waiting)
                waiting, rows = [], 0
        if waiting:
            yield from summed(waiting)

    return columns.mapInArrow(add_up, columns.schema)
