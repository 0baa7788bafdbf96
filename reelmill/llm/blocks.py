"""Process Arrow batches in bounded blocks so that task memory does not grow with partition size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 20
# Added to each row's length when sizing a block, which also caps the number of rows per block.
ROW_OVERHEAD = 64

BlockFunction = Callable[[pa.Array], pa.Array]


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_SIZE
) -> Iterator[slice]:
    """Slice strings or lists into blocks of at most ``block_size`` bytes or items. A larger row gets its own block."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(
        lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_blocks(
    column: Column,
    make_block_fn: Callable[[], BlockFunction],
    return_type: str,
    block_size: int = BLOCK_SIZE,
) -> Column:
    """Compute a ``return_type`` column block by block, using a function created once per task by ``make_block_fn``."""

    @F.arrow_udf(return_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = make_block_fn()
        for batch in batches:
            for block_slice in iter_block_slices(batch, block_size):
                yield block_fn(batch[block_slice])

    # The UDF is deterministic, but marking it otherwise stops Catalyst from rerunning it for each filter on its result.
    return process_blocks.asNondeterministic()(column)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of null-free ``texts`` and their start offsets, plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]
