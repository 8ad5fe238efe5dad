"""Feature extraction from scan images for classification."""

from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from pentaframe.functions.matrices import from_matrix
from pentaframe.functions.pixels import IMAGE_SHAPE, IMAGE_SIDE, rescale
from pentaframe.operators.scans import (
    ImageFunction,
    map_images,
    map_augmented_images,
    with_random_augmentations,
)
from pentaframe.sources import folders
from pentaframe.workspace import check_network_size, checkpoint

_FEATURES_SCHEMA = "features array<float>"
_BRIGHTNESS_BINS = 8
_CENTRE = slice(IMAGE_SIDE // 3, 2 * IMAGE_SIDE // 3)


class FeatureExtractor(NamedTuple):
    """Extracts ``width`` features from each image in a batch."""

    compute: ImageFunction
    width: int

    def apply(self, scans: DataFrame) -> DataFrame:
        """Replace the image columns of valid scans with ``features``."""
        return map_images(scans, self.compute, _FEATURES_SCHEMA)

    def table(self, files: DataFrame, num_copies: int, seed: int) -> DataFrame:
        """Compute and checkpoint ``features`` for each valid file (``copy_no`` 0) and its augmented copies.

        Augmentations are keyed by file name, so this takes one pass over the pixels with no labels or join.
        """
        augmentations_df = with_random_augmentations(
            files, num_copies, seed, keep_original=True
        )
        features_df = map_augmented_images(
            augmentations_df, self.compute, _FEATURES_SCHEMA
        )
        return checkpoint(features_df.select("file_name", "copy_no", "features"))


def _count_flags(flags: np.ndarray) -> np.ndarray:
    """Count the true values in each row. The row length must be a multiple of 1,024.

    Flags are summed eight at a time as the bytes of a uint64, in blocks of 128 so that no byte overflows.
    """
    return (
        flags.view(np.uint64)
        .reshape(len(flags), -1, 128)
        .sum(axis=2)
        .view(np.uint8)
        .sum(axis=1, dtype=np.int32)
    )


def _brightness_histograms(images: np.ndarray) -> np.ndarray:
    """Compute a normalized brightness histogram for each image and channel."""
    planes = np.ascontiguousarray(np.moveaxis(images, -1, 1)).reshape(
        len(images) * images.shape[-1], -1
    )
    tail_counts = np.column_stack(
        [
            _count_flags(planes >= 256 // _BRIGHTNESS_BINS * bin_index)
            for bin_index in range(1, _BRIGHTNESS_BINS)
        ]
    )
    counts = -np.diff(tail_counts, prepend=planes.shape[1], append=0)
    return counts.reshape(len(images), -1) / planes.shape[1]


def _mean_abs_gradient(planes: np.ndarray, axis: int) -> np.ndarray:
    gradients = np.diff(planes, axis=axis)
    return np.abs(gradients, out=gradients).mean(axis=(1, 2))


def _compute_stain_features(images: np.ndarray) -> list:
    green = rescale(images[..., 1])
    gradients = [_mean_abs_gradient(green, axis) for axis in (1, 2)]
    histograms = [
        _brightness_histograms(images),
        _brightness_histograms(images[:, _CENTRE, _CENTRE]),
    ]
    # The square root brings the small dark-pixel fractions to a scale comparable with the larger fractions.
    features = np.sqrt(
        np.column_stack(
            [*histograms, green.mean(axis=(1, 2)), green.var(axis=(1, 2)), *gradients]
        )
    )
    return [from_matrix(features.astype(np.float32))]


def stain_features() -> FeatureExtractor:
    """Build an extractor for stain intensity (overall and central) and texture, as tumors have more and darker nuclei."""
    return FeatureExtractor(
        _compute_stain_features, 2 * IMAGE_SHAPE[-1] * _BRIGHTNESS_BINS + 4
    )


class _OnnxFeatureRunner:
    """Runs a broadcast ONNX model, lazily creating one inference session per task."""

    def __init__(self, network: Broadcast):
        self._network, self._session = network, None

    def _open(self):
        # Optional dependency, only required by jobs that use a pretrained model.
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(self._network.value, options)

    def __call__(self, images: np.ndarray) -> list:
        self._session = self._session or self._open()
        input_spec = self._session.get_inputs()[0]
        pixels = rescale(images)
        if input_spec.shape[1] == IMAGE_SHAPE[-1]:
            pixels = np.moveaxis(pixels, -1, 1)
        batches = (
            np.split(pixels, len(pixels)) if input_spec.shape[0] == 1 else [pixels]
        )
        outputs = [
            self._session.run(None, {input_spec.name: batch})[0] for batch in batches
        ]
        return [from_matrix(np.concatenate(outputs, dtype=np.float32))]


def pretrained_features(spark: SparkSession, network_path: str) -> FeatureExtractor:
    """Build an extractor that returns an ONNX model's flattened first output. Requires ``onnxruntime`` on executors.

    The model must accept standard-size images scaled to [0, 1], in channels-first or channels-last layout.
    """
    check_network_size(spark, folders.file_size(spark, network_path))
    network = spark.sparkContext.broadcast(folders.read_bytes(spark, network_path))
    (dummy_features,) = _OnnxFeatureRunner(network)(
        np.zeros((1, *IMAGE_SHAPE), np.uint8)
    )
    return FeatureExtractor(_OnnxFeatureRunner(network), len(dummy_features[0]))
