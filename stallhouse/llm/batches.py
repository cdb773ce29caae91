"""Vectorized NumPy helpers for slicing, tokenizing and hashing text in Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256
_RECYCLED_BYTES = 30 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Maps each byte to a class. A token is a run of bytes of one class; class 0 marks delimiters.
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[list(b" \t\n\v\f\r")] = 0


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices that exceed `limit` by at most one row's size."""
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    for start, stop in pairwise([*boundaries, len(batch)]):
        yield batch.slice(start, stop - start)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with about `limit` bytes of `column` each, to bound memory use."""
    # After freeing a block this large, glibc reuses smaller blocks instead of calling mmap for
    # each temporary array, which would take a third of the runtime.
    np.empty(_RECYCLED_BYTES, np.uint8)
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from slice_batch(batch, sizes + _ROW_BYTES, limit)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of `values`, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position in its row, given a ragged array's lengths."""
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    return row_idx, np.arange(len(row_idx)) - lengths_to_offsets(lengths)[row_idx]


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Each salt gives an independent hash."""
    values = values + (np.atleast_1d(salt).astype(np.uint64) + 1) * GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_tokens(
    texts: pa.Array, byte_classes: np.ndarray = WORD_CLASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all tokens, in order, and the token count of each text."""
    data, offsets = flatten_bytes(texts)
    class_ids = byte_classes.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    tokens = np.flatnonzero(class_ids[boundaries[:-1]])
    starts = boundaries[tokens]
    lengths = boundaries[tokens + 1] - boundaries[tokens]

    block_counts = (lengths + 7) // 8
    token_idx, block_idx = ragged_indices(block_counts)
    excess_bits = (8 * np.maximum(8 * block_idx + 8 - lengths[token_idx], 0)).astype(
        np.uint64
    )
    blocks = sliding_uint64(data)[starts[token_idx] + 8 * block_idx] << excess_bits
    sums = np.add.reduceat(
        mix_hash(blocks, block_idx), lengths_to_offsets(block_counts)[:-1]
    )
    return mix_hash(sums, lengths), np.diff(np.searchsorted(starts, offsets))


def hash_shingles(
    token_hashes: np.ndarray, token_counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each `size`-token shingle. Shorter texts get one each."""
    text_idx, positions = ragged_indices(np.maximum(token_counts - size + 1, 1))
    ends = lengths_to_offsets(token_counts)[1:]
    padded = np.insert(token_hashes, np.repeat(ends, size), 0)
    starts = lengths_to_offsets(token_counts + size)[text_idx] + positions
    hashes = padded[starts]
    for step in range(1, size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[starts + step]
    return text_idx, mix_hash(hashes, size)
