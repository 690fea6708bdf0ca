"""NumPy helpers for ragged data: many short runs concatenated into one flat array."""

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_CACHE_CHUNK_SIZE = 2**14


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes."""
    return hash_rows(values)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of integer columns. Column order affects the hash."""
    hashes = np.full(len(columns[0]), _GOLDEN_GAMMA)
    # Process in chunks that stay in the CPU cache between mixing steps.
    for start in range(0, len(hashes), _CACHE_CHUNK_SIZE):
        chunk = hashes[start : start + _CACHE_CHUNK_SIZE]
        for column in columns:
            chunk += column[start : start + _CACHE_CHUNK_SIZE].astype(
                np.uint64, copy=False
            )
            chunk *= _MIX_MULTIPLIER_1
            chunk ^= chunk >> np.uint64(32)
            chunk *= _MIX_MULTIPLIER_2
        chunk ^= chunk >> np.uint64(29)
    return hashes


def fast_modulo(hashes: np.ndarray, divisor: int) -> np.ndarray:
    """Return unsigned values modulo ``divisor``, in the smallest dtype that holds the divisor.

    Uses floor division, which is faster than ``%`` in NumPy.
    """
    multiples = hashes // np.uint64(divisor) * np.uint64(divisor)
    return (hashes - multiples).astype(np.min_scalar_type(divisor))


def approx_argsort(prefixes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return indices that sort by unsigned ``prefixes``, then hashes truncated to fit a 64-bit key.

    Row indices are packed into the lowest bits, since NumPy's ``sort`` is four times as fast as
    ``argsort``. Equal rows are nearly always adjacent in the result.
    """
    prefix_bits = int(prefixes.max(initial=1)).bit_length()
    row_bits = len(hashes).bit_length()
    keys = prefixes.astype(np.uint64) << 64 - prefix_bits
    keys |= hashes >> prefix_bits
    keys &= 2**64 - 2**row_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= 2**row_bits - 1
    return keys.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the integer at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray((len(data),), dtype, padded, strides=(1,))
