"""Shared pieces of the functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a batch whose texts hold about `limit` bytes together, or one
    longer text: first row, end row, the bytes, and where each text starts
    (one more entry for the end). Null texts are empty."""
    texts = batch.column(batch.schema.get_field_index(column))
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    if texts.null_count:
        # a null entry may cover bytes; its length is taken as zero below
        if (np.diff(offsets)[np.asarray(texts.is_null())] != 0).any():
            texts = texts.fill_null("")
            buffers = texts.buffers()
            offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[
                texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def text_rows(batch: pa.RecordBatch, column: str, limit: int = BLOCK) -> Iterator[tuple[int, int, list]]:
    """The same slices with the texts as Python strings, null as None."""
    texts = batch.column(batch.schema.get_field_index(column))
    for first, end, _, _ in text_blocks(batch, column, limit):
        yield first, end, texts.slice(first, end - first).to_pylist()


def rows_of_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with equal `key`, put together across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = np.asarray(batch.column(batch.schema.get_field_index(key)))
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        edges = [0, *cuts.tolist(), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows in larger pieces, none of which ends within rows of equal `key`."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = np.asarray(batch.column(batch.schema.get_field_index(key)))
        others = np.flatnonzero(keys != keys[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if held and (cut or keys[0] != np.asarray(held[-1].column(batch.schema.get_field_index(key)))[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
