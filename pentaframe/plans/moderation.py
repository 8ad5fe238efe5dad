"""Toxic question classification and moderation queue jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.arrays import join_as_string
from pentaframe.functions.scores import (
    DEFAULT_CUTOFF,
    MODERATION_CUTOFF,
    apply_threshold,
)
from pentaframe.models.early_stopping import (
    TrainingSchedule,
    fit_with_early_stopping,
    score_examples,
)
from pentaframe.models.examples import MAX_ITERATIONS
from pentaframe.models.network import DenseNetwork
from pentaframe.models.shards import SHARD_ROWS
from pentaframe.models.toxicity import HASH_BITS, ToxicityModel
from pentaframe.models.training_run import kept_network_path
from pentaframe.operators import metrics, roc
from pentaframe.operators.embeddings import (
    PRETRAINED_DIMS,
    embedding_matrix,
    pool_sequences,
)
from pentaframe.operators.history import PATIENCE
from pentaframe.operators.holdout import build_binary_split_report, with_test_metrics
from pentaframe.operators.ordering import with_row_index
from pentaframe.operators.sampling import TEST, TRAIN, in_split
from pentaframe.operators.vocabulary import (
    VOCABULARY_SIZE,
    build_vocabulary,
    encode_sequences,
    is_labelled,
    filter_labelled_questions,
)
from pentaframe.plans.questions import (
    QUESTION_SEED,
    read_questions,
    read_split_questions,
)
from pentaframe.plans.word_vectors import read_pretrained_vectors
from pentaframe.sources import folders
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import checkpoint

_HIDDEN_UNITS = (100, 100, 10)


def toxic_question_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    hash_bits: int = HASH_BITS,
    iterations: int = MAX_ITERATIONS,
    seed: int = QUESTION_SEED,
) -> DataFrame:
    """Train a toxicity classifier on the train split, score all labelled questions and evaluate the model.

    Writes ``scores`` and ``split_report``, plus ``class_report`` (at the default and moderation thresholds)
    and ``roc_curve`` for the test split. For millions of questions, increase ``hash_bits`` to about 20.
    """
    output = OutputFolder(spark, output_dir)
    questions = read_split_questions(spark, input_dir, seed)
    model = ToxicityModel.fit(questions.filter(in_split(TRAIN)), hash_bits, iterations)
    scores = (
        model.score(questions)
        .drop("question_text")
        .withColumn("predicted", apply_threshold(F.col("score")))
    )
    scores = output.write_table(scores, "scores")

    predictions = scores.withColumnRenamed("target", "label")
    test_predictions = predictions.filter(in_split(TEST))
    cutoff_predictions = metrics.with_cutoff_predictions(
        test_predictions, (DEFAULT_CUTOFF, MODERATION_CUTOFF)
    )
    output.write_table(
        metrics.build_classification_report(cutoff_predictions, ["cutoff"]),
        "class_report",
    )
    thresholds = checkpoint(roc.rank_thresholds(test_predictions, ["split"]))
    output.write_table(
        roc.roc_curve_from_thresholds(thresholds, ["split"]), "roc_curve"
    )
    report = output.write_table(
        build_binary_split_report(
            predictions, roc.roc_auc_from_thresholds(thresholds, ["split"])
        ),
        "split_report",
    )
    return with_test_metrics(scores, report, "auc", "f1")


def question_network_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 5,
    size: int = VOCABULARY_SIZE,
    dims: int = PRETRAINED_DIMS,
    shard_rows: int = SHARD_ROWS,
    seed: int = QUESTION_SEED,
) -> DataFrame:
    """Train a toxicity network on word embeddings and return its learning curve to diagnose overfitting.

    The features are each question's pooled word embeddings. Writes ``vocabulary``, ``embedding_matrix``,
    ``log.csv`` and ``weights``. Rerunning with the same input and output directories resumes after the last
    completed epoch.
    """
    output = OutputFolder(spark, output_dir)
    questions = read_split_questions(spark, input_dir, seed).filter(~in_split(TEST))
    vocabulary = build_vocabulary(questions.filter(in_split(TRAIN)), size)
    pretrained = checkpoint(read_pretrained_vectors(spark, input_dir, dims))
    matrix = checkpoint(embedding_matrix(vocabulary, pretrained, seed, dims))

    pooled = pool_sequences(
        encode_sequences(questions, vocabulary), "qid", matrix, dims
    )
    examples = checkpoint(
        pooled.select("qid", "split", F.col("target").alias("label"), "features")
    )
    initial_network = DenseNetwork.initial([dims, *_HIDDEN_UNITS, 1], seed)
    schedule = TrainingSchedule(epochs, PATIENCE, seed, shard_rows)
    learning_curve = fit_with_early_stopping(
        examples,
        "qid",
        initial_network,
        output,
        schedule,
        [questions, vocabulary, pretrained],
    )
    # Write these last so a rejected run does not overwrite the tables the saved weights were trained on.
    output.write_table(vocabulary, "vocabulary")
    output.write_table(matrix, "embedding_matrix")
    return learning_curve


def question_network_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    vocabulary: str | None = None,
    more_questions: str | None = None,
    seed: int = QUESTION_SEED,
) -> DataFrame:
    """Encode every question with a stored vocabulary and score it with a saved network. Writes ``scored_questions``.

    ``model_dir`` is an output directory of :func:`question_network_history` and is not modified. If omitted,
    a network is first trained and saved to ``model``. ``vocabulary`` is an optional path to the table written
    by ``question_training_tables`` for the same split. ``more_questions`` is an optional path to a Parquet
    table of additional questions with ``qid`` and ``question_text`` columns.
    """
    output = OutputFolder(spark, output_dir)
    if model_dir is None:
        model_dir = output.path("model")
        question_network_history(spark, input_dir, model_dir, seed=seed)
    network = DenseNetwork.load(spark, kept_network_path(model_dir, "best"))
    matrix = spark.read.parquet(folders.join(model_dir, "embedding_matrix"))
    vocabulary_df = spark.read.parquet(
        vocabulary or folders.join(model_dir, "vocabulary")
    )
    if not vocabulary_df.join(matrix, ["word", "word_id"], "left_anti").isEmpty():
        raise ValueError(
            f"The network in {model_dir} was trained with another vocabulary"
        )

    unlabelled = read_questions(spark, input_dir).filter(~is_labelled())
    if more_questions:
        additional_questions = spark.read.parquet(more_questions).select(
            "qid", "question_text"
        )
        unlabelled = unlabelled.unionByName(
            additional_questions, allowMissingColumns=True
        )
    questions = read_split_questions(spark, input_dir, seed).unionByName(
        unlabelled.withColumn("split", F.lit("new"))
    )
    # Add a surrogate key because the additional questions may reuse existing qids.
    encoded = checkpoint(
        encode_sequences(questions, vocabulary_df).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    scored = score_examples(
        pool_sequences(encoded, "row", matrix, network.sizes[0]), network
    )
    unknown_count = (F.col("word_count") - F.col("known_count")).alias("unknown_count")
    scored_questions = scored.select(
        "qid", "target", "split", "word_ids", unknown_count, "score"
    )
    return output.write_table(scored_questions, "scored_questions").withColumn(
        "word_ids", join_as_string(F.col("word_ids"), " ")
    )


def question_moderation_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    cutoff: float = MODERATION_CUTOFF,
    hash_bits: int = HASH_BITS,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Score every question with a saved model and queue unlabelled ones above ``cutoff`` by descending score.

    Writes ``queue``, including the question text. If ``model_dir`` is omitted, a model is first fitted on
    all labelled questions and saved to ``model``.
    """
    output = OutputFolder(spark, output_dir)
    questions = read_questions(spark, input_dir)
    if model_dir is None:
        model_dir = output.path("model")
        ToxicityModel.fit(
            filter_labelled_questions(questions), hash_bits, iterations
        ).save(output.subfolder("model"))

    needs_moderation = F.col("target").isNull() & (F.col("score") > cutoff)
    scores = ToxicityModel.load(model_dir).score(questions)
    scores = checkpoint(
        scores.withColumn(
            "question_text", F.when(needs_moderation, F.col("question_text"))
        )
    )
    queue = with_row_index(
        scores.filter(needs_moderation),
        [F.desc("score"), "qid"],
        "queue_place",
        start=1,
    )
    output.write_table(
        queue.select("queue_place", "qid", "score", "question_text"), "queue"
    )
    return queue.unionByName(
        scores.filter(~needs_moderation), allowMissingColumns=True
    ).drop("question_text")


JOBS = (
    toxic_question_model,
    question_network_history,
    question_network_scoring,
    question_moderation_queue,
)
