"""Jobs that each run one operator over the full corpus and produce a per-document report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.llm.decontamination import find_contamination
from pentaframe.llm.jaccard_join import jaccard_components
from pentaframe.llm.language_id import LanguageModel
from pentaframe.llm.licenses import scan_licenses
from pentaframe.llm.piece_coding import encode_pieces
from pentaframe.llm.piece_model import load_piece_model
from pentaframe.llm.quality_ranking import QualityModel
from pentaframe.llm.repetition import apply_repetition_rules
from pentaframe.llm.secret_scan import LIVE, scan_secrets
from pentaframe.llm.substring_dedup import remove_repeated_passages
from pentaframe.llm.suffix_dedup import remove_repeated_bytes
from pentaframe.llm.tables import (
    is_held_out,
    read_benchmark,
    read_documents,
    read_training_labels,
)


def _count(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict the language of every document."""
    docs = read_documents(spark, input_dir)
    predictions = LanguageModel.fit(docs.filter(~is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-document statistics after removing 100-byte substrings seen earlier in the corpus."""
    return remove_repeated_bytes(read_documents(spark, input_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the matched items, and whether it is contaminated."""
    return find_contamination(
        read_documents(spark, input_dir), read_benchmark(spark, input_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's license name positions, detected licenses, and highest similarity score."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    name_spans = F.filter("spans", lambda span: span["is_name"])
    return scan_licenses(read_documents(spark, input_dir)).select(
        "doc_id",
        "n_words",
        _count(name_spans).alias("n_base"),
        F.array_min(name_spans["start"]).cast("bigint").alias("first_word"),
        F.array_max(name_spans["start"]).cast("bigint").alias("last_word"),
        format_labels(name_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def repetition_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = apply_repetition_rules(read_documents(spark, input_dir))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "n_covered", "longest_repeat"
    )


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the kinds and offsets of each document's secrets, and how many are classified as live.

    Offsets for base patterns cover the full match, so an assignment's span starts at the variable name.
    """

    def count_kind(kind: str) -> Column:
        return _count(F.filter("spans", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    def expand_base_span(span: Column) -> Column:
        return span.withField(
            "start",
            F.when(span["is_base"], span["match_start"]).otherwise(span["start"]),
        )

    def format_spans(spans: Column) -> Column:
        ordered = F.sort_array(F.transform(spans, expand_base_span))
        formatted = F.transform(
            ordered,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"]),
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_documents(spark, input_dir)).select(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        _count(F.filter("spans", lambda span: span["verdict"] == LIVE)).alias("n_live"),
    )


def repeated_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-document statistics after removing word 13-grams seen in earlier documents."""
    deduplicated = remove_repeated_passages(read_documents(spark, input_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_scores(
    spark: SparkSession, input_dir: str, *, reject_share: float | None = None
) -> DataFrame:
    """Fit a quality model on the training labels and score every document."""
    docs = read_documents(spark, input_dir)
    scored = QualityModel.fit_and_score(
        docs, read_training_labels(spark, input_dir), reject_share
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's connected component and degree in the near-duplicate graph."""
    return jaccard_components(read_documents(spark, input_dir))


def document_tokens(
    spark: SparkSession, input_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document with a SentencePiece model and check that the ids decode to the original text."""
    encoded = encode_pieces(
        read_documents(spark, input_dir), load_piece_model(model_path)
    )
    return encoded.select(
        "doc_id", _count("token_ids").alias("n_tokens"), "token_ids", "round_trip"
    )


JOBS = (
    document_languages,
    repeated_bytes,
    benchmark_overlap,
    document_licenses,
    repetition_verdicts,
    document_secrets,
    repeated_words,
    quality_scores,
    near_duplicate_groups,
    document_tokens,
)
