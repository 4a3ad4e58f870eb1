"""Tables of fixed size that every task fills for its own rows and that are then merged into one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = 64


def merged_table(
    df: DataFrame, fill: Callable[[Iterator[pa.RecordBatch]], np.ndarray], merge: np.ufunc, size: int, kind: type
) -> np.ndarray:
    """The merged table of all tasks. Blocks of it are merged in parallel; the driver gets each once."""
    width, schema = size // BLOCKS, "block int, cells binary"

    def rows(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int32()), pa.array([cells.tobytes() for cells in blocks.values()], pa.binary())],
            names=["block", "cells"],
        )

    def fill_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = fill(batches).astype(kind).reshape(BLOCKS, width)
        yield rows({i: cells for i, cells in enumerate(table) if cells.any()})

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells")):
                cells = np.frombuffer(cells.as_buffer(), kind)
                merged[block] = merge(merged[block], cells) if block in merged else cells.copy()
        yield rows(merged)

    table = np.zeros((BLOCKS, width), kind)
    for row in df.mapInArrow(fill_blocks, schema).repartition(BLOCKS, "block").mapInArrow(merge_blocks, schema).collect():
        table[row["block"]] = np.frombuffer(row["cells"], kind)
    return table.ravel()
