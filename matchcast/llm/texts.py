"""Text batches stored as one contiguous byte buffer, for vectorised splitting, counting and hashing with NumPy."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def make_byte_mask(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


ASCII_WHITESPACE_MASK = make_byte_mask(b" \t\n\v\f\r")
TERM_DELIMITER_MASK = ~make_byte_mask(
    (string.digits + string.ascii_letters).encode() + bytes(range(0x80, 0x100))
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. The segments must cover the whole array; empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning their zero-based codes and the distinct values."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, column.offset * 8
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.bounds, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match ``byte_mask``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask.take(self.data)), self.bounds)
        )

    def characters_before(self) -> np.ndarray:
        """Return the number of characters in the batch that start before each byte offset, including the end."""
        return sizes_to_offsets(self.data & 0xC0 != 0x80)

    def cut(self, split_mask: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Split before each byte flagged in ``split_mask``. Return the fragments and each text's offsets into them."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return Texts(self.data, split_offsets), np.searchsorted(
            split_offsets, self.bounds
        )

    def words(self, delimiter_mask: np.ndarray = ASCII_WHITESPACE_MASK) -> "Words":
        """Split the texts into words, defined as maximal runs of non-delimiter bytes."""
        in_word = ~delimiter_mask.take(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        codes, distinct = factorize(
            Texts(self.data[in_word], sizes_to_offsets(ends - starts)).to_arrow()
        )
        offsets = np.searchsorted(starts, self.bounds)
        return Words(
            starts, ends, offsets, offsets_to_segment_ids(offsets), codes, distinct
        )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a text batch.

    Word ``i`` is ``distinct[codes[i]]``, belongs to text ``rows[i]``, and spans bytes ``starts[i]:ends[i]`` of the batch.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist()),
            np.uint64,
            len(self.distinct),
        )
        return digests[self.codes]
