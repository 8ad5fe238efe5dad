"""Text batches stored as a flat UTF-8 byte buffer, with words represented as spans of that buffer."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pentaframe.llm import arrays

# Lookup tables marking which bytes are part of a word. Non-ASCII bytes are never delimiters.
NOT_SPACE = bytes(not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256))
NOT_LINE_FEED = bytes(byte != 0x0A for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

SPACE = 0x20

# Bytes of text processed per slice, chosen so the working arrays roughly fit in the CPU cache.
SLICE_BYTES = 2**19
_SLICE_ROWS = 10_000


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def translated(self, table: bytes, dtype: type = np.uint8) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), dtype)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.translated(bytes(range(256)).lower()), self.offsets)

    def begins_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 code point."""
        return self.data & 0xC0 != 0x80

    def words(self, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Tokenize the texts into maximal runs of the bytes allowed by the ``word_bytes`` lookup table."""
        starts, stops = arrays.mask_to_spans(
            self.translated(word_bytes, bool), self.offsets
        )
        return Words(self, starts, stops, np.searchsorted(starts, self.offsets))

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the given byte ranges as a binary column."""
        return arrays.to_binary_array(
            self.data[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts as a binary column with the masked bytes removed."""
        keep_mask = ~drop_mask
        return arrays.to_binary_array(
            self.data[keep_mask],
            arrays.lengths_to_offsets(arrays.segment_sum(keep_mask, self.offsets)),
        )


@dataclass(frozen=True)
class Words:
    """The byte span of each word in a batch; ``offsets`` groups the words by text."""

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.starts))

    def spelled(self) -> pa.Array:
        """Return the words as a binary column."""
        bounds = np.append(
            np.column_stack([self.starts, self.stops]), len(self.texts.data)
        )
        words_and_delimiters = arrays.to_binary_array(self.texts.data, bounds)
        return words_and_delimiters.take(np.arange(0, len(words_and_delimiters), 2))

    def codes(self) -> np.ndarray:
        """Encode each word as an integer unique to its (text, word) pair. Codes increase from one text to the next."""
        word_ids = self.spelled().dictionary_encode().indices.to_numpy()
        return arrays.segment_ids(self.offsets) * len(word_ids) + word_ids

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        lengths = self.stops - self.starts
        chunk_counts = (lengths + 7) // 8
        chunk_offsets = 8 * arrays.concat_ranges(0, chunk_counts)
        remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(
            np.uint64
        )
        values = arrays.eight_byte_windows(self.texts.data)[
            np.repeat(self.starts, chunk_counts) + chunk_offsets
        ]
        # Shift out any bytes past the end of the word.
        values <<= np.uint64(64) - np.uint64(8) * np.minimum(
            remaining_bytes, np.uint64(8)
        )
        prefix_sums = np.cumsum(
            arrays.mix64(
                arrays.mix64(values) + remaining_bytes * arrays.GOLDEN_RATIO_64
            )
        )[np.cumsum(chunk_counts) - 1]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.starts)) + (size - 1) * arrays.segment_ids(
            self.offsets
        )
        padded = np.zeros(len(positions) + (size - 1) * len(self.offsets), np.uint64)
        padded[positions] = self.hashes()
        windows = padded[: len(padded) - size + 1].copy()
        for shift in range(1, size):
            windows *= arrays.GOLDEN_RATIO_64
            windows += padded[shift : shift + len(windows)]
        return arrays.mix64(windows[positions])

    def distinct(
        self, values: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort and deduplicate the values selected by ``mask`` within each text, returning values and offsets."""
        values = values[mask]
        offsets = arrays.lengths_to_offsets(arrays.segment_sum(mask, self.offsets))
        for start, stop in pairwise(offsets.tolist()):
            values[start:stop].sort()
        is_first = arrays.run_start_mask(values, arrays.segment_ids(offsets))
        return values[is_first], arrays.lengths_to_offsets(
            arrays.segment_sum(is_first, offsets)
        )

    def joined(self, selection: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the selected words with single spaces into binary values of ``counts`` words each."""
        starts = self.starts[selection]
        offsets = arrays.lengths_to_offsets(counts)
        needs_separator = np.ones(len(starts), bool)
        needs_separator[offsets[1:][counts > 0] - 1] = False
        lengths = self.stops[selection] - starts + needs_separator
        data = self.texts.data[arrays.concat_ranges(starts, lengths)]
        byte_offsets = arrays.lengths_to_offsets(lengths)
        data[byte_offsets[1:][needs_separator] - 1] = SPACE
        return arrays.to_binary_array(data, byte_offsets[offsets])


def iter_batch_slices(
    batch: pa.RecordBatch,
    size: int = SLICE_BYTES,
    rows: int = _SLICE_ROWS,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``rows`` rows and ``size`` bytes of ``column``; an oversized value gets its own slice."""
    offsets = Texts.of(batch[column]).offsets
    start = 0
    while start < batch.num_rows:
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + size, "right") - 1 - start
        )
        count = min(max(rows_within_limit, 1), rows)
        yield batch.slice(start, count)
        start += count


def with_binary_text(rows: DataFrame) -> DataFrame:
    """Cast ``text`` to binary so that it does not have to be valid UTF-8."""
    return rows.withColumn("text", F.col("text").cast("string").cast("binary"))


def map_texts(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    added_schema: str,
    batch_size: int = _SLICE_ROWS,
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_schema``, computed by ``batch_fn`` for each batch slice."""
    added_fields = StructType.fromDDL(added_schema)
    passthrough_schema = rows.drop("text", *added_fields.names).schema
    schema = StructType([*passthrough_schema, *added_fields])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch, rows=batch_size):
                yield pa.record_batch(
                    [
                        *batch_slice.select(passthrough_schema.names).columns,
                        *batch_fn(batch_slice),
                    ],
                    names=schema.names,
                )

    return with_binary_text(rows).mapInArrow(process_partition, schema)
