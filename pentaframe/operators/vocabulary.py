"""Vocabulary building and encoding of question text as word id sequences."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.functions.text import pad_sequence, tokenize_words
from pentaframe.operators.arrow_batches import replace_columns
from pentaframe.operators.joins import fits_broadcast, lookup_join, salted_join
from pentaframe.operators.ordering import top_k
from pentaframe.workspace import checkpoint

# Exclusive upper bound on word ids; id 0 is reserved for padding.
VOCABULARY_SIZE = 50_000
SEQUENCE_LENGTH = 100


def is_labelled() -> Column:
    """Return whether a question has a valid toxicity label (0 or 1); never null."""
    return F.col("target").isNotNull() & F.col("target").isin(0, 1)


def filter_labelled_questions(questions: DataFrame) -> DataFrame:
    """Return the questions that have a valid toxicity label."""
    return questions.filter(is_labelled())


def question_words(questions: DataFrame) -> DataFrame:
    """Explode the text into ``position`` and ``word`` rows; a question with no words yields one row with both null."""
    words = F.posexplode_outer(tokenize_words(F.col("question_text"))).alias(
        "position", "word"
    )
    return questions.select("*", words).drop("question_text")


def build_vocabulary(questions: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Assign ids 1 to ``size - 1`` to the most frequent words, breaking ties by first occurrence."""
    # Pack (qid, position) into one number to keep hash aggregation; a struct would force sort-based aggregation.
    question_offset = F.col("qid").cast("decimal(19, 0)") * 2**31
    counts = (
        question_words(
            questions.select(question_offset.alias("start"), "question_text")
        )
        .filter(F.col("word").isNotNull())
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            F.min(F.col("start") + F.col("position")).alias("first_seen"),
        )
    )
    ranked = top_k(counts, [F.desc("occurrences"), "first_seen"], size - 1, "word_id")
    return checkpoint(ranked.select("word", "word_id", "occurrences"))


def _encode_with_broadcast(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the text with word ``ids`` using a broadcast vocabulary; out-of-vocabulary words map to null."""
    broadcast_vocab = questions.sparkSession.sparkContext.broadcast(
        vocabulary.toArrow()
    )

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        words, (vocab, ids) = batch["words"], (
            column.combine_chunks() for column in broadcast_vocab.value.columns
        )
        offsets = pc.subtract(words.offsets, words.offsets[0])
        return [
            pa.ListArray.from_arrays(
                offsets, ids.take(pc.index_in(words.flatten(), vocab))
            )
        ]

    tokenized = questions.withColumn(
        "words", tokenize_words(F.col("question_text"))
    ).drop("question_text")
    return replace_columns(tokenized, ["words"], "ids array<int>", encode_batch)


def _encode_with_join(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Like :func:`_encode_with_broadcast`, but use a salted join for vocabularies too large to broadcast."""
    indexed = checkpoint(questions.withColumn("_row", F.monotonically_increasing_id()))
    words = salted_join(question_words(indexed), vocabulary, "word", "left")
    position_id_pairs = F.collect_list(
        F.when(F.col("word").isNotNull(), F.struct("position", "word_id"))
    )
    ids = F.sort_array(position_id_pairs)["word_id"].alias("ids")
    return words.groupBy(*indexed.drop("question_text").columns).agg(ids).drop("_row")


def encode_sequences(
    questions: DataFrame, vocabulary: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Replace the text with ``word_count``, ``known_count`` and padded ``word_ids``, using a stored vocabulary."""
    vocabulary = vocabulary.select("word", "word_id")
    encoded = (
        _encode_with_broadcast if fits_broadcast(vocabulary) else _encode_with_join
    )(questions, vocabulary)
    known_ids = F.array_compact("ids")
    return encoded.select(
        *encoded.drop("ids").columns,
        F.array_size("ids").alias("word_count"),
        F.array_size(known_ids).alias("known_count"),
        pad_sequence(known_ids, length).alias("word_ids"),
    )


def compute_coverage_by_target(
    questions: DataFrame,
    vocabulary: DataFrame,
    embeddings: DataFrame,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Compute vocabulary and pretrained embedding coverage per target, with truncated and empty question counts."""
    pretrained_words = embeddings.select("word", F.lit(True).alias("pretrained"))
    word_lookup = vocabulary.select("word", "word_id").join(
        pretrained_words, "word", "left"
    )
    per_question = (
        lookup_join(question_words(questions), word_lookup, "word", "left")
        .groupBy("qid", "target")
        .agg(*(F.count(name).alias(name) for name in ("word", "word_id", "pretrained")))
    )
    return per_question.groupBy("target").agg(
        F.count("*").alias("question_count"),
        F.sum("word").alias("word_count"),
        F.sum("word_id").alias("known_count"),
        F.sum("pretrained").alias("pretrained_count"),
        F.count_if(F.col("word_id") > length).alias("cut_questions"),
        F.count_if(F.col("word_id") == 0).alias("empty_questions"),
    )
