"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes the previous stage's output and the input directory, from which it may read labels or
the benchmark. Every stage except the last preserves its input columns, including extra columns of any
name. Texts are processed in full regardless of length, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.cli import main
from pentaframe.llm.decontamination import decontaminate
from pentaframe.llm.jaccard_join import drop_near_duplicates
from pentaframe.llm.piece_coding import encode_pieces
from pentaframe.llm.piece_model import load_piece_model
from pentaframe.llm.quality_ranking import QualityModel
from pentaframe.llm.secret_scan import redact_secrets
from pentaframe.llm.tables import read_benchmark, read_documents, read_training_labels
from pentaframe.sources.output import OutputFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those the quality classifier rejects. Identical texts get the same result."""
    return QualityModel.fit(docs, read_training_labels(spark, sf_dir)).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Rows with no ID or no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated rows and strip benchmark passages from the rest. Null texts and duplicate rows are kept."""
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, treating ``source`` as their owner. All rows are kept and null texts are unchanged."""
    return redact_secrets(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``. Null texts have no token IDs."""
    encoded = encode_pieces(docs, load_piece_model())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's output as Parquet under the stage name."""
    output = OutputFolder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.write_table(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
