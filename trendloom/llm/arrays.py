"""NumPy views of Arrow data. Segment i of a ragged array is `values[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment; empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers. Multiplying by one is a bijection modulo 2**64."""
    return mix64(np.arange(1, count + 1) + (seed << 32)) | np.uint64(1)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes (zero-copy) and offsets of an Arrow string array."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from offsets and UTF-8 bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of an Arrow string array."""
    code_points = np.frombuffer(
        to_utf8_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in an array of distinct values, or -1 if not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()
