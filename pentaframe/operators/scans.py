"""Manifest joins, image validation and image processing for tissue scans."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pentaframe.functions.matrices import parent_row_indices
from pentaframe.functions.numbers import rounded_percent
from pentaframe.functions.pixels import resize, warp
from pentaframe.functions.randomness import keyed_uniform
from pentaframe.operators.arrow_batches import replace_columns
from pentaframe.operators.joins import broadcast_if_small
from pentaframe.operators.ordering import with_row_index

FILE_SUFFIX = ".tif"
CLASS_LABELS = ("0", "1")

IMAGE_COLUMNS = ("pixels", "height", "width", "channels")
AUGMENTATION_COLUMNS = ("shear", "zoom_row", "zoom_column", "flipped")

# Maximum augmentation shear (in degrees) and zoom (as a fraction of the image size).
SHEAR_RANGE = 0.2
ZOOM_RANGE = 0.2

# Number of images a task processes at a time. Bounds memory use and improves CPU cache locality.
_IMAGE_BATCH_SIZE = 32

ImageFunction = Callable[[np.ndarray], Sequence]


def with_file_name(manifest: DataFrame) -> DataFrame:
    """Add each scan's ``file_name``."""
    return manifest.withColumn("file_name", F.concat("scan_id", F.lit(FILE_SUFFIX)))


def filter_labelled_scans(manifest: DataFrame) -> DataFrame:
    """Return ``scan_id``, ``file_name`` and ``class_index`` for scans labelled healthy (0) or tumor (1)."""
    labelled = with_file_name(manifest).filter(F.col("label").isin(*CLASS_LABELS))
    return labelled.select(
        "scan_id", "file_name", F.col("label").try_cast("int").alias("class_index")
    )


def is_valid_image() -> Column:
    """Return whether a file is a greyscale or colour image whose byte count matches its dimensions."""
    height = F.col("height")
    width = F.col("width")
    channels = F.col("channels")
    has_expected_size = F.octet_length("pixels") == F.try_multiply(
        height.cast("bigint") * width, channels
    )
    return F.coalesce(
        (height > 0) & (width > 0) & channels.isin(1, 3) & has_expected_size,
        F.lit(False),
    )


def attach_images(scans: DataFrame, files: DataFrame) -> DataFrame:
    """Join scans to their images on ``file_name``, dropping scans with no matching file."""
    return files.join(broadcast_if_small(scans), "file_name")


def compute_class_balance(manifest: DataFrame) -> DataFrame:
    """Compute the alphabetical class index, scan count and rounded percentage of scans per ``label``."""
    counts = manifest.groupBy("label").agg(F.count("*").alias("scans"))
    classes = with_row_index(counts, [F.asc_nulls_last("label")])
    total = classes.agg(F.sum("scans")).first()[0] or 1
    return classes.select(
        "label",
        F.when(F.col("label").isNotNull(), F.col("row_index").cast("int")).alias(
            "class_index"
        ),
        "scans",
        rounded_percent(F.col("scans"), F.lit(total)).alias("share_percent"),
    )


def audit_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile files with the manifest, assigning each a ``verdict``. Shuffles digests instead of pixel data."""
    file_metadata = files.select(
        "file_name",
        is_valid_image().alias("intact"),
        F.octet_length("pixels").cast("bigint").alias("byte_count"),
        F.sha2("pixels", 256).alias("digest"),
    )
    status = (
        F.when(F.col("intact").isNull(), "missing")
        .when(F.col("scan_id").isNull(), "unlisted")
        .when(~F.col("intact"), "damaged")
        .otherwise("ok")
    )
    joined = with_file_name(manifest).join(file_metadata, "file_name", "full")
    return joined.select(
        "file_name", status.alias("verdict"), "label", "byte_count", "digest"
    )


def with_random_augmentations(
    scans: DataFrame, num_copies: int, seed: int, keep_original: bool = False
) -> DataFrame:
    """Add a ``warps`` array with random :data:`AUGMENTATION_COLUMNS` for each ``copy_no`` from 1 to ``num_copies``.

    ``keep_original`` adds copy 0, which uses the identity transform.
    """

    def build_augmentation(copy_no: Column) -> Column:
        def sample_param(name: str, centre: float, delta: float) -> Column:
            value = keyed_uniform(
                f"{seed}:{name}",
                "file_name",
                copy_no,
                low=centre - delta,
                high=centre + delta,
            )
            return F.when(copy_no > 0, value).otherwise(centre)

        return F.struct(
            copy_no.alias("copy_no"),
            sample_param("shear", 0, SHEAR_RANGE).alias("shear"),
            sample_param("zoom_row", 1, ZOOM_RANGE).alias("zoom_row"),
            sample_param("zoom_column", 1, ZOOM_RANGE).alias("zoom_column"),
            (sample_param("flipped", 0, 1) > 0).alias("flipped"),
        )

    copy_numbers = F.lit(list(range(0 if keep_original else 1, num_copies + 1))).cast(
        "array<int>"
    )
    return scans.withColumn("warps", F.transform(copy_numbers, build_augmentation))


def _stack_resized_images(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack(
        [resize(**image) for image in batch.select(IMAGE_COLUMNS).to_pylist()]
    )


def map_images(scans: DataFrame, func: ImageFunction, result_ddl: str) -> DataFrame:
    """Replace the image columns with the result of applying ``func`` to the images, which must be valid.

    ``func`` receives a stack of images resized to the standard shape and returns one sequence of values
    per column of the ``result_ddl`` schema.
    """
    return replace_columns(
        scans,
        IMAGE_COLUMNS,
        result_ddl,
        lambda batch: func(_stack_resized_images(batch)),
        _IMAGE_BATCH_SIZE,
    )


def map_augmented_images(
    scans: DataFrame, func: ImageFunction, result_ddl: str
) -> DataFrame:
    """Like :func:`map_images`, but emit one row per augmentation in ``warps``, with its fields as columns.

    Augmented copies are generated in the Python worker, so each source image is transferred only once.
    """
    passthrough_schema = scans.drop(*IMAGE_COLUMNS, "warps").schema
    schema = StructType(
        [
            *passthrough_schema,
            *scans.schema["warps"].dataType.elementType,
            *StructType.fromDDL(result_ddl),
        ]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_warps = batch["warps"].flatten()
            parent_rows = parent_row_indices(batch["warps"])
            passthrough = batch.select(passthrough_schema.names)
            for start in range(0, len(parent_rows), _IMAGE_BATCH_SIZE):
                warps, rows = (
                    all_warps.slice(start, _IMAGE_BATCH_SIZE),
                    parent_rows[start : start + _IMAGE_BATCH_SIZE],
                )
                params = {
                    name: warps.field(name).to_numpy(zero_copy_only=False)
                    for name in AUGMENTATION_COLUMNS
                }
                augmented = warp(
                    _stack_resized_images(batch[rows[0] : rows[-1] + 1]),
                    rows - rows[0],
                    **params,
                )
                columns = [
                    *passthrough.take(rows).columns,
                    *warps.flatten(),
                    *func(augmented),
                ]
                yield pa.record_batch(columns, names=schema.names)

    return scans.mapInArrow(process_batches, schema)
