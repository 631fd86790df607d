"""Pack many small rows into a few blocks for shuffling between Python tasks.

Spark's cost to convert, sort and copy a row is about the same however small the row is. Rows with the same shuffle
key (``address``) are therefore serialized together as compressed, columnar Arrow blocks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "piece": pa.int64(),
        "size": pa.int64(),
        "content": pa.binary(),
    }
)
BLOCK_SCHEMA = from_arrow_schema(_BLOCK_ARROW_SCHEMA)


def _serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def pack_blocks(
    table: pa.Table | pa.RecordBatch,
    shuffle_keys: np.ndarray,
    limit: int | None = None,
    row_sizes: np.ndarray | None = None,
) -> pa.Table:
    """Pack rows by shuffle key into ``BLOCK_SCHEMA`` blocks of at most ``limit`` rows.

    The ``piece`` IDs for a key are consecutive, starting from a hash of its first block.
    A block's ``size`` is the sum of its ``row_sizes``, or its row count by default.
    """
    order = np.argsort(shuffle_keys, kind="stable")
    blocks = []
    group_starts = np.flatnonzero(np.diff(shuffle_keys.take(order))) + 1
    for group in np.split(order, group_starts) if len(order) else ():
        chunks = np.split(group, range(limit, len(group), limit) if limit else [])
        payloads = [_serialize_table(table.take(indices)) for indices in chunks]
        for chunk_id, (indices, payload) in enumerate(
            zip(chunks, payloads), zlib.crc32(payloads[0])
        ):
            blocks.append(
                (
                    shuffle_keys[indices[0]],
                    chunk_id,
                    (
                        len(indices)
                        if row_sizes is None
                        else row_sizes.take(indices).sum()
                    ),
                    payload,
                )
            )
    return pa.Table.from_pylist(
        [dict(zip(_BLOCK_ARROW_SCHEMA.names, block)) for block in blocks],
        _BLOCK_ARROW_SCHEMA,
    )


def unpack_blocks(blocks: pa.Table) -> pa.Table:
    """Deserialize blocks into a single table. Requires at least one block."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = (
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in blocks["content"]
    )
    return pa.concat_tables(tables).combine_chunks()
