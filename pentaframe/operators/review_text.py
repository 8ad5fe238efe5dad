"""Tokenization and word frequencies for review text."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum number of occurrences for a word to get an embedding.
MIN_WORD_COUNT = 10

# Like MLlib's Tokenizer, except that null text is allowed and empty text produces no tokens.
_TOKENIZE_SQL = r"""
    SELECT * EXCEPT (_trimmed), IF(_trimmed <> '', split(_trimmed, r'\s'), array()) AS tokens
    FROM (SELECT *, trim(TRAILING ' \t\n\u000b\u000c\r' FROM lower(text)) AS _trimmed FROM __THIS__)
"""


def build_text_pipeline() -> PipelineModel:
    """Build a pipeline that splits ``text`` into ``tokens`` and removes English stop words to produce ``words``.

    Text is lowercased and split on each whitespace character, so punctuation is preserved and
    consecutive spaces produce empty tokens.
    """
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="words", caseSensitive=True, locale="en"
    )
    return PipelineModel([SQLTransformer(statement=_TOKENIZE_SQL), remover])


def count_frequent_words(
    documents: DataFrame, min_count: int = MIN_WORD_COUNT
) -> DataFrame:
    """Return the total count and document frequency of each word occurring at least ``min_count`` times."""
    # Appending each review's distinct words to its word array gives both counts without a distinct aggregate.
    exploded = documents.select(
        F.array_size("words").alias("length"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "position", "word"
        ),
    )
    is_original = F.col("position") < F.col("length")
    counts = exploded.groupBy("word").agg(
        F.count_if(is_original).alias("occurrences"),
        F.count_if(~is_original).alias("review_count"),
    )
    return counts.filter(F.col("occurrences") >= min_count)
