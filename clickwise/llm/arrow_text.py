"""Text columns of Arrow batches as flat UTF-8 bytes with row offsets, in bounded chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are handled together until their text reaches this many bytes, so that the working arrays
# of a task stay small whatever the batch size; a single longer text is a chunk of its own.
CHUNK_BYTES = 2_000_000


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, UTF-8 bytes of their texts, offsets of each text); a null text is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, ends_buffer, data_buffer = texts.buffers()
        ends = np.frombuffer(ends_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
        first = 0
        while first < len(batch):
            last = int(np.searchsorted(ends, ends[first] + chunk_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(batch))
            offsets = ends[first : last + 1]
            yield (
                batch.slice(first, last - first),
                data[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )
            first = last


def list_column(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
