"""Serialization of numeric array slices to and from binary values for a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.kernels.texts import text_bytes

PACKED_SCHEMA = "struct<marks: binary, bytes: binary>"


def to_binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each slice between consecutive bounds as one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_slices(
    slices: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``to_binary_slices`` into values and bounds."""
    data, offsets = text_bytes(slices.cast(pa.large_binary()).combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack_slices(values: np.ndarray, bounds: np.ndarray) -> pa.StructArray:
    """Serialize slices like ``to_binary_slices``, omitting zero bytes.

    A one-byte bitmask per value records the positions of its nonzero bytes.
    """
    data = values.astype("<i8", copy=False).view(np.uint8)
    is_nonzero = data != 0
    bitmasks = np.packbits(is_nonzero)
    popcounts = (
        np.unpackbits(np.arange(256, dtype=np.uint8))
        .reshape(256, 8)
        .sum(axis=1, dtype=np.int8)
    )
    byte_bounds = np.append(0, np.cumsum(popcounts[bitmasks]))[bounds]
    nonzero_bytes = pa.array(data).filter(pa.array(is_nonzero)).to_numpy()
    return pa.StructArray.from_arrays(
        [
            to_binary_slices(bitmasks, bounds),
            to_binary_slices(nonzero_bytes, byte_bounds),
        ],
        ["marks", "bytes"],
    )


def unpack_slices(slices: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack_slices`` into values and bounds."""
    bitmasks, bounds = from_binary_slices(pc.struct_field(slices, "marks"), np.uint8)
    nonzero_bytes, _ = from_binary_slices(pc.struct_field(slices, "bytes"), np.uint8)
    values = np.zeros(len(bitmasks), "<i8")
    values.view(np.uint8)[np.unpackbits(bitmasks).view(bool)] = nonzero_bytes
    return values, bounds


def delta_encode(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Delta-encode the values within each slice. Slices must be non-empty."""
    deltas = np.diff(values, prepend=0)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return deltas


def delta_decode(deltas: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Invert ``delta_encode``. Any overflow in the cumulative sum cancels in the subtraction."""
    sums, starts = np.cumsum(deltas), bounds[:-1]
    sums -= np.repeat(sums[starts] - deltas[starts], np.diff(bounds))
    return sums
