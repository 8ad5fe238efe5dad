"""License notice detection by diagonal voting, as in FASTA sequence alignment (Pearson and Lipman 1988).

Each word n-gram in a document is joined to its occurrences in the templates. Each match votes for its
*diagonal*, the document position minus the template position. A verbatim notice puts all its votes on
one diagonal, while inserted or deleted words shift the remaining votes to a nearby one. Everything
runs as DataFrame operations, and only the matches are shuffled.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pentaframe.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from pentaframe.llm.steps import row_key

Templates = Sequence[tuple[str, str]]

MIN_SIMILARITY = 0.7

_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"

# Templates with fewer words than this are matched on bigrams and require an exact match.
_MIN_FUZZY_WORDS = 8
_SHORT_GRAM, _LONG_GRAM = 2, 4

# Maximum gap between diagonals in a band, i.e. how many words may be inserted or deleted at one position.
_MAX_SHIFT = 6


def _words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram ``position`` and ``size``, with the n-gram hash as ``gram``."""

    def ngram_columns(size: int) -> list[Column]:
        next_words = (
            F.get("words", F.col("position") + offset) for offset in range(1, size)
        )
        return [F.lit(size), F.xxhash64(F.lit(size), "word", *next_words)]

    exploded = texts.select("*", F.posexplode("words").alias("position", "word"))
    ngrams = F.stack(
        F.lit(2), *ngram_columns(_SHORT_GRAM), *ngram_columns(_LONG_GRAM)
    ).alias("size", "gram")
    return exploded.select(*texts.columns, "position", ngrams)


def _ngram_words() -> Column:
    return F.slice("words", F.col("position") + 1, F.col("size"))


def _template_ngrams(
    spark: SparkSession, names: Templates, notices: Templates
) -> DataFrame:
    template_structs = [
        F.struct(
            F.lit(template_id),
            F.lit(label),
            F.lit(template_id < len(names)),
            F.lit(text),
        )
        for template_id, (label, text) in enumerate([*names, *notices])
    ]
    templates = spark.tvf.inline(F.array(*template_structs)).toDF(
        "template", "label", "is_name", "wording"
    )
    ngrams = _explode_ngrams(templates.withColumn("words", _words(F.col("wording"))))
    length = F.size("words")
    size = F.when(length < _MIN_FUZZY_WORDS, _SHORT_GRAM).otherwise(_LONG_GRAM)
    return ngrams.filter(
        (F.col("size") == size) & (F.col("position") + size <= length)
    ).select(
        "gram",
        F.struct("template", "label", "is_name", length.alias("length"), "size").alias(
            "template"
        ),
        F.col("position").alias("template_position"),
        _ngram_words().alias("template_words"),
    )


def _requires_exact_match() -> Column:
    return F.col("template.is_name") | (F.col("template.length") < _MIN_FUZZY_WORDS)


def _group_diagonal_bands(matches: DataFrame) -> DataFrame:
    """Group votes by diagonal, then merge nearby diagonals into bands with votes in document order."""
    diagonal = (F.col("position") - F.col("template_position")).alias("diagonal")
    votes = F.collect_set(F.struct("position", "template_position")).alias("votes")
    diagonals = matches.groupBy("row_key", "template", diagonal).agg(votes)
    window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.when(
        _requires_exact_match(), 0
    ).otherwise(_MAX_SHIFT)
    banded = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", F.count_if("is_apart").over(window)
    )
    merged_votes = F.sort_array(F.flatten(F.collect_list("votes")))
    return banded.groupBy("row_key", "template", "band").agg(
        merged_votes.alias("votes")
    )


def _align_matches(votes: Column, size: Column) -> Column:
    """Count the words ``matched`` in the same order in document and template, and find the alignment's ``stop``."""

    def make_state(matched: Column, stop: Column, template_stop: Column) -> Column:
        return F.struct(
            matched.alias("matched"),
            stop.alias("stop"),
            template_stop.alias("template_stop"),
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        stop = vote["position"] + size
        template_stop = vote["template_position"] + size
        gain = F.least(size, stop - acc["stop"], template_stop - acc["template_stop"])
        return F.when(
            gain > 0, make_state(acc["matched"] + gain, stop, template_stop)
        ).otherwise(acc)

    return F.aggregate(
        votes, make_state(F.lit(0), F.lit(0), F.lit(0)), extend_alignment
    )


def _verified_spans(
    docs: DataFrame, names: Templates, notices: Templates, min_similarity: float
) -> DataFrame:
    ngrams = _explode_ngrams(
        docs.select(row_key(), _words(F.col("text")).alias("words"))
    )
    # Safe to broadcast: the templates are a caller-supplied list whose size does not grow with the data.
    joined = ngrams.join(
        F.broadcast(_template_ngrams(docs.sparkSession, names, notices)), "gram"
    )
    bands = _group_diagonal_bands(
        joined.filter(_ngram_words() == F.col("template_words"))
    )
    start = F.col("votes")[0]["position"]
    stop = F.col("aligned.stop")
    similarity = F.col("aligned.matched") / F.greatest("template.length", stop - start)
    aligned = bands.withColumn(
        "aligned", _align_matches(F.col("votes"), F.col("template.size"))
    )
    return aligned.filter(
        similarity >= F.when(_requires_exact_match(), 1.0).otherwise(min_similarity)
    ).select(
        "row_key",
        "template.label",
        "template.is_name",
        start.alias("start"),
        stop,
        similarity.alias("similarity"),
    )


def license_spans(
    docs: DataFrame,
    names: Templates = LICENSE_NAMES,
    notices: Templates = LICENSE_NOTICES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``label``, ``is_name``, ``start``, ``stop`` and ``similarity``.

    ``start`` and ``stop`` are word offsets. Words are runs of letters, digits and non-ASCII characters,
    with A-Z lowercased, and a template needs at least two. Similarity is the number of aligned words
    divided by the length of the template or the span, whichever is longer. Names and short notices must
    match exactly. Duplicate input rows are reported once.
    """
    spans = _verified_spans(docs, names, notices, min_similarity)
    return spans.select("row_key.doc_id", *spans.columns[1:])


def scan_licenses(
    docs: DataFrame,
    names: Templates = LICENSE_NAMES,
    notices: Templates = LICENSE_NOTICES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and its :func:`license_spans` as a sorted ``spans`` array.

    Rows are scanned independently and without truncation; duplicate rows and null ids are preserved.
    A null text has no words and no spans.
    """
    span = F.struct("start", "stop", "label", "is_name", "similarity")
    spans_by_row = _verified_spans(docs, names, notices, min_similarity).groupBy(
        "row_key"
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    word_counts = docs.select(row_key(), n_words.alias("n_words"))
    joined = word_counts.join(
        spans_by_row.agg(F.sort_array(F.collect_list(span)).alias("spans")).hint(
            "merge"
        ),
        "row_key",
        "left",
    )
    return joined.select(
        "row_key.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )
