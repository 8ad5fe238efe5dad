"""Text tokenization and padding of token ID sequences.

The two tokenizers are not interchangeable: punctuation is preserved for reviews and stripped for questions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a null question text.
MISSING_TEXT = "_na_"

# Space, tab, line feed and all ASCII punctuation except the apostrophe.
_WORD_SEPARATORS = r"[ \t\n[\p{Punct}&&[^']]]+"


def lower_text(text: Column, default: str = "") -> Column:
    """Lowercase the text (Unicode-aware), substituting ``default`` for null."""
    return F.lower(F.coalesce(text, F.lit(default)))


def tokenize_whitespace(text: Column) -> Column:
    """Split the text into non-empty lowercase tokens on ASCII whitespace, preserving punctuation."""
    return F.array_remove(F.split(lower_text(text), r"\s+"), "")


def tokenize_words(text: Column) -> Column:
    """Split the text into lowercase tokens on whitespace and on punctuation other than apostrophes."""
    return F.array_remove(F.split(lower_text(text, MISSING_TEXT), _WORD_SEPARATORS), "")


def pad_sequence(ids: Column, length: int) -> Column:
    """Left-pad with zeros or left-truncate the sequence to exactly ``length`` IDs."""
    return F.slice(F.concat(F.array_repeat(F.lit(0), length), ids), -length, length)
