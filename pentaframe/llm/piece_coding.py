"""Encoding of a corpus into SentencePiece ids, and decoding back to text.

Each distinct word is segmented once, by :mod:`piece_lattice`. The most frequent words, up to a size
limit, are sent to every task and cover nearly all of the text. The remaining words, none of them a hot
key, are joined to their documents. A document is shuffled once, as its *outline*: the rank of each
frequent word and 0 for each rare one, which takes less than a third of the bytes of its text.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.llm import arrays
from pentaframe.llm.piece_lattice import segment_words
from pentaframe.llm.piece_model import PieceDecoder, PieceModel, WordSplitter
from pentaframe.llm.steps import limit_arrow_batch_size, row_key, materialize_as_parquet
from pentaframe.llm.texts import Texts, iter_batch_slices, with_binary_text
from pentaframe.operators.arrow_batches import replace_columns

# Per-task size limit for the frequent words and their ids.
FREQUENT_BYTES = 8 * 2**20

# Each word lookup builds a hash table, so process this much text at a time to amortize the cost.
_LOOKUP_BYTES = 4 * 2**20


def _word_counts(texts: DataFrame, splitter: WordSplitter) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch, _LOOKUP_BYTES):
                words, counts = (
                    splitter.split(chunk["text"])[0].value_counts().flatten()
                )
                yield pa.record_batch(
                    {"word": words.cast(pa.string()), "count": counts}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _frequent_words(lexicon: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent words by descending count, taking as many frequency buckets as fit in ``max_bytes``."""
    bucket = F.floor(4 * F.log2("count"))
    size = F.octet_length("word") + 4 * (F.size("ids") + 2)
    buckets = sorted(lexicon.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True)
    n_selected = np.searchsorted(
        np.cumsum([size for _, size in buckets]), max_bytes, "right"
    )
    selected = (
        lexicon.filter(bucket >= buckets[n_selected - 1][0])
        if n_selected
        else lexicon.limit(0)
    )
    table = selected.withColumn("word", F.col("word").cast("binary")).toArrow()
    return (
        table.sort_by([("count", "descending")]).drop_columns("count").combine_chunks()
    )


def _rare_words(
    texts: DataFrame, splitter: WordSplitter, frequent_words: pa.Array
) -> DataFrame:
    """Return each document's words that are not in ``frequent_words``, with their position as ``place``."""

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch, _LOOKUP_BYTES):
                words, offsets = splitter.split(chunk["text"])
                rare_indices = np.flatnonzero(
                    ~pc.is_in(words, frequent_words).to_numpy(zero_copy_only=False)
                )
                row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
                columns = (
                    chunk["row_key"].take(row_indices),
                    rare_indices - offsets[row_indices],
                    words.take(rare_indices).cast(pa.string()),
                )
                yield pa.record_batch(list(columns), names=["row_key", "place", "word"])

    return texts.mapInArrow(
        find_rare_words,
        texts.select("row_key").schema.add("place", "long").add("word", "string"),
    )


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integer sequences as varints with seven data bits per byte; the high bit marks a value's first byte."""
    sizes = np.maximum((np.frexp(values)[1] + 6) // 7, 1)
    byte_indices = arrays.concat_ranges(0, sizes).astype(np.int32)
    data = (
        np.repeat(values, sizes) >> 7 * byte_indices & 0x7F | (byte_indices == 0) << 7
    )
    return arrays.to_binary_array(
        data.astype(np.uint8), arrays.lengths_to_offsets(sizes)[offsets]
    )


def _decode_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = Texts.of(column)
    starts, sizes = arrays.run_starts_and_lengths(packed.data > 0x7F)
    values = arrays.segment_sum(
        (packed.data & 0x7F) << 7 * arrays.concat_ranges(0, sizes),
        arrays.lengths_to_offsets(sizes),
    )
    return values, np.searchsorted(starts, packed.offsets)


def _sha256_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text or b"").digest() for text in texts.to_pylist()],
        pa.binary(),
    )


def _encode_outlines(
    texts: DataFrame, splitter: WordSplitter, frequent_words: pa.Array
) -> DataFrame:
    """Replace each ``text`` with its ``outline`` (varint-encoded word ranks) and its SHA-256 ``digest``."""

    def build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch, _LOOKUP_BYTES):
                words, offsets = splitter.split(chunk["text"])
                ranks = _encode_varints(
                    pc.index_in(words, frequent_words).fill_null(-1).to_numpy() + 1,
                    offsets,
                )
                yield pa.record_batch(
                    {
                        "row_key": chunk["row_key"],
                        "outline": ranks,
                        "digest": _sha256_digests(chunk["text"]),
                    }
                )

    return texts.mapInArrow(
        build_outlines,
        texts.select("row_key").schema.add("outline", "binary").add("digest", "binary"),
    )


def _assemble_token_ids(
    batch: pa.RecordBatch, frequent_ids: pa.ChunkedArray
) -> pa.Array:
    """Expand each outline into token ids, looking up frequent words by rank and filling in rare words in order."""
    ranks, offsets = _decode_varints(batch["outline"])
    ranks[ranks == 0] = len(frequent_ids) + 1 + np.arange(np.count_nonzero(ranks == 0))
    rare_ids = arrays.to_list_array(
        batch["rare_ids"].flatten(),
        arrays.lengths_to_offsets(batch["rare_sizes"].flatten().to_numpy()),
    )
    word_ids = pa.concat_arrays(
        [ids.cast(rare_ids.type) for ids in (*frequent_ids.chunks, rare_ids)]
    ).take(ranks - 1)
    return arrays.to_list_array(
        word_ids.flatten(), arrays.list_offsets(word_ids)[offsets]
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, frequent_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and ``round_trip`` (whether the ids decode back to the text).

    The ids match SentencePiece's for words of any length. The one exception is U+2581, which is encoded as
    bytes rather than treated as a space, so that it decodes exactly. ``frequent_bytes`` does not affect the result.

    Texts are never truncated, and a null or empty text has no ids. Invalid UTF-8 bytes are replaced with
    U+FFFD before encoding. Duplicate rows and null ids are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    splitter = WordSplitter(model)
    decoder = PieceDecoder(model)
    texts = with_binary_text(
        docs.select(
            row_key(), F.make_valid_utf8(F.col("text").cast("string")).alias("text")
        )
    )
    lexicon = segment_words(
        materialize_as_parquet(_word_counts(texts, splitter)), model
    )
    frequent_words, frequent_ids = _frequent_words(lexicon, frequent_bytes).columns

    rare_words = _rare_words(texts, splitter, frequent_words).join(
        lexicon.select("word", "ids").hint("merge"), "word"
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"]
    sizes = F.transform(ordered_ids, lambda ids: F.size(ids))
    rare_ids_by_row = rare_words.groupBy("row_key").agg(
        F.flatten(ordered_ids).alias("rare_ids"), sizes.alias("rare_sizes")
    )
    joined = _encode_outlines(texts, splitter, frequent_words).join(
        materialize_as_parquet(rare_ids_by_row).hint("merge"), "row_key", "left"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch, column="outline"):
                ids = _assemble_token_ids(chunk, frequent_ids)
                round_trip = pc.equal(
                    _sha256_digests(decoder.decode(ids)), chunk["digest"]
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "token_ids": ids,
                        "round_trip": round_trip,
                    }
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, round_trip boolean"
    return joined.select("row_key.doc_id", *joined.columns[1:]).mapInArrow(
        encode, schema
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``token_ids``.

    A null or empty list decodes to an empty string. Control, null and unknown ids are skipped, and byte
    ids that do not form valid UTF-8 become U+FFFD.
    """
    decoder = PieceDecoder(model)
    tokens = encoded.select("doc_id", F.col("token_ids").cast("array<int>"))
    decoded = replace_columns(
        tokens,
        ["token_ids"],
        "text binary",
        lambda batch: [decoder.decode(batch["token_ids"])],
        500,
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
