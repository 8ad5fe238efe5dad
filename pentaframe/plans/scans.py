"""Validate tissue scans and preprocess them into training data."""

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.matrices import from_matrix
from pentaframe.functions.pixels import mean_values, rescale
from pentaframe.operators import scans
from pentaframe.operators.sampling import (
    exact_split,
    assign_ordered_batches,
    shuffled_batches,
)
from pentaframe.sources.catalog import read_table
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import checkpoint, ensure_min_partitions

SCAN_SEED = 1017
BATCH_SIZE = 128


def read_valid_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the scan files that contain a valid image, partitioned for parallel processing."""
    return ensure_min_partitions(
        read_table(spark, input_dir, "scan_files").filter(scans.is_valid_image())
    )


def read_labelled_scans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``scan_id``, ``file_name`` and ``class_index`` for the labelled scans in the manifest."""
    return scans.filter_labelled_scans(read_table(spark, input_dir, "scan_labels"))


def scan_class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the scan count, percentage and class index of each class."""
    return scans.compute_class_balance(read_table(spark, input_dir, "scan_labels"))


def scan_manifest_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the manifest with the image files and report missing, unlisted and damaged files."""
    manifest, files = (
        read_table(spark, input_dir, name) for name in ("scan_labels", "scan_files")
    )
    return scans.audit_files(manifest, files)


def scan_ordered_batches(
    spark: SparkSession, input_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch the labelled scans that have a file in ID order, so predictions align with labels."""
    manifest = scans.with_file_name(
        read_table(spark, input_dir, "scan_labels").dropna(subset="label")
    )
    matched_scans = manifest.join(
        read_table(spark, input_dir, "scan_files"), "file_name", "left_semi"
    )
    return assign_ordered_batches(
        matched_scans.drop("file_name"), "scan_id", batch_size
    )


def _rescale_with_summary(images: np.ndarray) -> list:
    digests = [hashlib.sha256(image.tobytes()).hexdigest() for image in images]
    return [
        digests,
        *map(mean_values, np.moveaxis(images, -1, 0)),
        from_matrix(rescale(images)),
    ]


def scan_resize_rescale(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resize every valid scan to the standard shape and return its digest and channel means.

    Writes ``prepared_scans``, with each scan's ``values`` scaled to [0, 1] in row, column, channel order.
    """
    added_schema = "digest string, mean_red double, mean_green double, mean_blue double, values array<float>"
    prepared = scans.map_images(
        read_valid_images(spark, input_dir), _rescale_with_summary, added_schema
    )
    return (
        OutputFolder(spark, output_dir)
        .write_table(prepared, "prepared_scans")
        .drop("values")
    )


def _serialize_with_half_means(images: np.ndarray) -> list:
    return [
        *map(mean_values, np.split(images, 2, axis=2)),
        [image.tobytes() for image in images],
    ]


def scan_augment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    copies: int = 2,
    seed: int = SCAN_SEED,
) -> DataFrame:
    """Augment every valid scan with random shears, zooms and flips, and return each copy's parameters.

    Writes ``augmented_scans``, with each copy's ``image`` as bytes in the standard shape.
    """
    images_with_params = scans.with_random_augmentations(
        read_valid_images(spark, input_dir), copies, seed
    )
    added_schema = "mean_left double, mean_right double, image binary"
    augmented = scans.map_augmented_images(
        images_with_params, _serialize_with_half_means, added_schema
    )
    return (
        OutputFolder(spark, output_dir)
        .write_table(augmented, "augmented_scans")
        .drop("image")
    )


def _rescale_with_mean(images: np.ndarray) -> list:
    return [mean_values(images), from_matrix(rescale(images))]


def scan_training_set(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
    seed: int = SCAN_SEED,
) -> DataFrame:
    """Split the labelled scans, assign the valid ones to shuffled batches and return the assignments.

    Writes ``examples``, partitioned by split, and ``row_counts`` per split and class. Splits and
    batches are assigned using metadata only, before the pixel data is joined.
    """
    output = OutputFolder(spark, output_dir)
    files = read_valid_images(spark, input_dir)
    usable_flags = files.select("file_name", F.lit(True).alias("usable"))
    manifest = (
        read_labelled_scans(spark, input_dir)
        .join(usable_flags, "file_name", "left")
        .fillna(False, "usable")
    )
    manifest = exact_split(checkpoint(manifest), "scan_id", seed)
    counts = manifest.groupBy("split", "class_index").agg(
        F.count("*").alias("scans"), F.count_if("usable").alias("usable_scans")
    )
    output.write_table(counts, "row_counts")

    batches = shuffled_batches(
        manifest.filter("usable").drop("usable"), "scan_id", ["split"], batch_size, seed
    )
    added_schema = "mean_value double, values array<float>"
    examples = scans.map_images(
        scans.attach_images(batches, files), _rescale_with_mean, added_schema
    )
    saved_examples = output.write_table(
        examples.drop("file_name"), "examples", partition_by=["split"]
    )
    batch_assignments = saved_examples.select("scan_id", "mean_value", "batch_no")
    return manifest.select("scan_id", "class_index", "split", "usable").join(
        batch_assignments, "scan_id", "left"
    )


JOBS = (
    scan_class_balance,
    scan_manifest_audit,
    scan_ordered_batches,
    scan_resize_rescale,
    scan_augment,
    scan_training_set,
)
