"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva 2016).

Each letter is assigned a random bipolar vector. A trigram vector *binds* its letter vectors by rotating
each by its distance from the end and multiplying them elementwise. A text profile *bundles* (sums) its
trigram vectors, and a language prototype bundles the profiles of its training texts. A text is classified
by the prototype with the highest cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.llm import arrays
from pentaframe.llm.texts import SPACE, map_texts, iter_batch_slices, with_binary_text

UNDETERMINED = "und"
DIMENSIONS = 2048

# Limits the size of the prototype matrix, which every task holds in memory.
MAX_LANGUAGES = 1000

_GRAM = 3
_WORD_BITS = 64
_TEXTS_AT_ONCE = 256
_GRAMS_AT_ONCE = 256
_LETTERS_AT_ONCE = 2**20


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters as code points, with one space around each word, and the text offsets."""
    padded = [
        f" {(text or b'').decode(errors='replace').lower()} "
        for text in texts.to_pylist()
    ]
    offsets = arrays.lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(
        np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
    ).take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return np.where(is_letter, code_points, SPACE)[
        keep_mask
    ], arrays.lengths_to_offsets(arrays.segment_sum(keep_mask, offsets))


@dataclass(frozen=True)
class _Trigrams:
    """Distinct trigrams per text, sorted by trigram and encoded as integers in base ``len(alphabet)``."""

    alphabet: np.ndarray
    grams: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Trigrams":
        """Extract trigrams, weighted by log-scaled count so that one repeated word cannot dominate a text."""
        code_points, offsets = _extract_letters(texts)
        is_used = np.bincount(code_points) > 0
        letter_ids = (np.cumsum(is_used) - 1).take(code_points)
        base = is_used.sum()
        row_ids = arrays.segment_ids(offsets).astype(np.int32)
        partial_counts = []
        for start in range(0, len(code_points), _LETTERS_AT_ONCE):
            chunk_letters, chunk_rows = (
                values[start : start + _LETTERS_AT_ONCE + _GRAM - 1]
                for values in (letter_ids, row_ids)
            )
            keys = (
                (chunk_letters[:-2] * base + chunk_letters[1:-1]) * base
                + chunk_letters[2:]
            ) * len(texts) + chunk_rows[2:]
            partial_counts.append(
                np.unique(keys[chunk_rows[2:] == chunk_rows[:-2]], return_counts=True)
            )
        keys, counts = map(np.concatenate, zip(*partial_counts))
        if len(partial_counts) > 1:
            keys, inverse_indices = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse_indices, counts)
        return cls(
            np.flatnonzero(is_used), *np.divmod(keys, len(texts)), np.frexp(counts)[1]
        )

    def _bound(self, trigrams: np.ndarray, letter_bits: np.ndarray) -> np.ndarray:
        """Bind letter vectors into trigram vectors. A 1 bit encodes a negative sign, so multiplication is XOR."""
        bits = np.zeros((len(trigrams), letter_bits.shape[1]), np.uint64)
        for distance in range(_GRAM):
            trigrams, letter_ids = np.divmod(trigrams, len(self.alphabet))
            bits ^= np.roll(letter_bits[letter_ids], distance, axis=1)
        return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32)

    def bundle(self, group_ids: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
        """Return the weighted sum of trigram vectors for each group of texts."""
        letter_seeds = arrays.mix64(
            self.alphabet.astype(np.uint64) + np.uint64(seed << 32)
        )
        letter_bits = arrays.mix64(
            letter_seeds[:, None] + np.arange(dimensions // _WORD_BITS, dtype=np.uint64)
        )
        starts, sizes = arrays.run_starts_and_lengths(arrays.run_start_mask(self.grams))
        bundles = np.zeros((group_ids.max() + 1, dimensions), np.float32)
        for chunk_start in range(0, len(starts), _GRAMS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _GRAMS_AT_ONCE)
            entries = slice(
                starts[chunk_start], starts[chunk_start] + sizes[chunk].sum()
            )
            n_trigrams = len(sizes[chunk])
            flat_indices = group_ids[self.rows[entries]] * n_trigrams + np.repeat(
                np.arange(n_trigrams), sizes[chunk]
            )
            weights = np.bincount(
                flat_indices, self.weights[entries], len(bundles) * n_trigrams
            ).astype(np.float32)
            bundles += weights.reshape(-1, n_trigrams) @ self._bound(
                self.grams[starts[chunk]], letter_bits
            )
        return (
            np.bincount(group_ids[self.rows], self.weights, len(bundles))[:, None]
            - 2.0 * bundles
        )


def compute_profiles(
    texts: pa.Array, dimensions: int = DIMENSIONS, seed: int = 0
) -> np.ndarray:
    """Compute a profile for each binary text in a small batch. Texts with no letters get a zero vector."""
    return _Trigrams.of(texts).bundle(np.arange(len(texts)), dimensions, seed)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one prototype vector for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    @classmethod
    def fit(
        cls, docs: DataFrame, dimensions: int = DIMENSIONS, seed: int = 0
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row with a non-null ``lang``, without deduplicating rows.

        The sums are integers, so the model does not depend on row order or partitioning.
        """
        if dimensions % _WORD_BITS or dimensions < _GRAM * _WORD_BITS:
            raise ValueError(
                f"The dimensions must be a multiple of {_WORD_BITS}, from {_GRAM * _WORD_BITS} on"
            )

        def bundle_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = {}
                for batch_slice in iter_batch_slices(batch, rows=_TEXTS_AT_ONCE):
                    labels = batch_slice["lang"].dictionary_encode()
                    bundles = _Trigrams.of(batch_slice["text"]).bundle(
                        labels.indices.to_numpy(), dimensions, seed
                    )
                    for language, bundle in zip(labels.dictionary.to_pylist(), bundles):
                        sums[language] = sums.get(language, 0) + bundle.astype(np.int64)
                yield pa.record_batch(
                    {"lang": list(sums), "bundle": list(sums.values())}
                )

        labelled_df = docs.filter(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"), "text"
        )
        languages = sorted(
            row.lang
            for row in labelled_df.select("lang").distinct().head(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        bundles_df = with_binary_text(labelled_df).mapInArrow(
            bundle_partition, "lang string, bundle array<bigint>"
        )
        totals_df = (
            bundles_df.select("lang", F.posexplode("bundle"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("total"))
        )
        sorted_totals = totals_df.toArrow().sort_by(
            [("lang", "ascending"), ("pos", "ascending")]
        )
        return cls(
            tuple(languages),
            sorted_totals["total"].to_numpy().reshape(-1, dimensions),
            seed,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity clipped to [0, 1]) for every row.

        Long text is never truncated. Text that is null or has no letters gets ``und`` with score 0, as does
        all text if the model has no languages. Ties resolve to the first language in sort order.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        prototypes = _l2_normalize(self.prototypes)
        seed = self.seed

        def predict_batch(batch: pa.RecordBatch) -> list:
            profiles = _l2_normalize(
                compute_profiles(batch["text"], prototypes.shape[1], seed)
            )
            # The last column is "undetermined", selected only when there are no letters or no prototypes.
            similarities = np.column_stack(
                [
                    profiles @ prototypes.T,
                    np.where(profiles.any(axis=1), -np.inf, np.inf),
                ]
            )
            return [
                labels.take(similarities.argmax(axis=1)),
                similarities[:, :-1].max(axis=1, initial=0).clip(max=1),
            ]

        return map_texts(
            docs.select("doc_id", "text"),
            predict_batch,
            "lang_pred string, score double",
            _TEXTS_AT_ONCE,
        )
