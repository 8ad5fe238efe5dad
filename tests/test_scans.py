"""Tests for image preprocessing against per-pixel reference implementations."""

import hashlib
import math
import struct
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from pentaframe.functions.pixels import warp
from pentaframe.plans import scans
from tests import brute_force
from tests.support import read_rows, collect_sorted_rows, write_tables

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])


def read_arrays_by_key(path, key_col: str) -> dict[str, np.ndarray]:
    table = pq.read_table(path)
    return {
        key.as_py(): values.values.to_numpy()
        for key, values in zip(table[key_col], table["values"])
    }


@parametrize_datasets
def test_resize_and_rescale_match_reference(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    images = brute_force.resize_images(read_rows(input_dir, "scan_files"))
    rows = collect_sorted_rows(
        scans.scan_resize_rescale(spark, input_dir, str(tmp_path))
    )
    stored_arrays = read_arrays_by_key(tmp_path / "prepared_scans", "file_name")
    assert [row[0] for row in rows] == sorted(images)
    for name, digest, *means in rows:
        assert digest == hashlib.sha256(images[name].tobytes()).hexdigest()
        assert means == pytest.approx((images[name] / 255).mean(axis=(0, 1)), rel=1e-9)
        assert np.allclose(stored_arrays[name], images[name].ravel() / 255)


def test_augmented_images_match_recorded_parameters(spark, odd_dir, tmp_path):
    images = brute_force.resize_images(read_rows(odd_dir, "scan_files"))
    scans.scan_augment(spark, odd_dir, str(tmp_path))
    augmented_rows = spark.read.parquet(f"{tmp_path}/augmented_scans").collect()
    assert sorted(row[:2] for row in augmented_rows) == [
        (name, copy_no) for name in sorted(images) for copy_no in (1, 2)
    ]
    for row in augmented_rows:
        expected = brute_force.augment_image(
            images[row.file_name], row.shear, row.zoom_row, row.zoom_column, row.flipped
        )
        assert row.image == expected.tobytes()
        assert row.mean_left == pytest.approx(expected[:, :48].mean() / 255)
        assert row.mean_right == pytest.approx(expected[:, 48:].mean() / 255)


def test_augmentations_are_uniform_independent_and_reproducible(spark, sample_dir):
    rows = collect_sorted_rows(scans.scan_augment(spark, sample_dir))
    assert rows == collect_sorted_rows(scans.scan_augment(spark, sample_dir))
    normalized_params = (np.array([row[2:6] for row in rows]) - [0, 1, 1, 0.5]) / [
        0.2,
        0.2,
        0.2,
        0.5,
    ]
    assert np.abs(normalized_params).max(axis=0) == pytest.approx(
        [0.975] * 4, abs=0.025001
    )
    assert np.abs(normalized_params.mean(axis=0)).max() < 0.15
    assert (
        np.abs(np.corrcoef(normalized_params.reshape(-1, 8).T) - np.eye(8)).max() < 0.3
    )


@parametrize_datasets
def test_training_set_splits_batches_and_outputs(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    batch_size = 4
    images = brute_force.resize_images(read_rows(input_dir, "scan_files"))
    labels = {
        r["scan_id"]: int(r["label"])
        for r in read_rows(input_dir, "scan_labels")
        if r["label"] in ("0", "1")
    }
    rows = scans.scan_training_set(
        spark, input_dir, str(tmp_path), batch_size=batch_size
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(labels.items())
    assert sum(row.split == "test" for row in rows) == math.ceil(len(rows) / 5)

    for row in rows:
        image = images.get(f"{row.scan_id}.tif")
        assert row.usable == (image is not None) == (row.batch_no is not None)
        assert row.mean_value == (
            pytest.approx(image.mean() / 255) if row.usable else None
        )
    for split in ("train", "test"):
        batch_numbers = sorted(
            row.batch_no for row in rows if row.usable and row.split == split
        )
        assert batch_numbers == [i // batch_size for i in range(len(batch_numbers))]

    stored_arrays = read_arrays_by_key(tmp_path / "examples", "scan_id")
    assert stored_arrays.keys() == {row.scan_id for row in rows if row.usable}
    assert all(
        np.allclose(values, images[f"{key}.tif"].ravel() / 255)
        for key, values in stored_arrays.items()
    )
    counts = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/row_counts"), "split", "class_index", "scans"
    )
    assert {row[:2]: row[2] for row in counts} == Counter(
        (row.split, row.class_index) for row in rows
    )


def encode_tiff(image: np.ndarray, byte_order: str, compression: int = 1) -> bytes:
    """Encode an image as a TIFF with one strip per row. The image must have at least two rows."""
    height, width, channels = image.shape
    strip_metadata = struct.pack(
        f"{byte_order}{2 * height}I",
        *range(8, 8 + image.size, image[0].size),
        *[image[0].size] * height,
    )
    short_tags = {256: width, 257: height, 258: 8, 259: compression, 277: channels}
    array_tag_offsets = {273: 8 + image.size, 279: 8 + image.size + 4 * height}
    entries = [
        struct.pack(f"{byte_order}HHIHxx", tag, 3, 1, value)
        for tag, value in short_tags.items()
    ]
    entries += [
        struct.pack(f"{byte_order}HHII", tag, 4, height, offset)
        for tag, offset in array_tag_offsets.items()
    ]
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        f"{byte_order}HI", 42, 8 + image.size + len(strip_metadata)
    )
    return (
        header
        + image.tobytes()
        + strip_metadata
        + struct.pack(f"{byte_order}H", len(entries))
        + b"".join(entries)
    )


def test_manifest_audit_classifies_raw_and_tiff_files(spark, tmp_path):
    image = np.arange(30, dtype=np.uint8).reshape(2, 5, 3)
    # Synthetic files; three are intentionally corrupt or unreadable.
    valid_files = {
        "007": bytes(27_648),
        "intel": encode_tiff(image, "<"),
        "motorola": encode_tiff(image, ">"),
    }
    invalid_files = {
        "cut_raw": bytes(100),
        "cut_tiff": encode_tiff(image, "<")[:70],
        "packed": encode_tiff(image, "<", 5),
    }
    input_dir = write_tables(
        tmp_path,
        scan_labels=[(name, "1") for name in (*valid_files, *invalid_files, "gone")],
    )
    (tmp_path / "scan_files").mkdir()
    for name, content in {**valid_files, **invalid_files, "stray": b"x"}.items():
        (tmp_path / "scan_files" / f"{name}.tif").write_bytes(content)

    audit = {
        row.file_name.removesuffix(".tif"): row
        for row in scans.scan_manifest_audit(spark, input_dir).collect()
    }
    expected = (
        dict.fromkeys(valid_files, "ok")
        | dict.fromkeys(invalid_files, "damaged")
        | {"gone": "missing", "stray": "unlisted"}
    )
    assert {name: row.verdict for name, row in audit.items()} == expected
    assert (
        audit["intel"].digest
        == audit["motorola"].digest
        == hashlib.sha256(image.tobytes()).hexdigest()
    )


@pytest.mark.parametrize("reach", [0, 0.2, 40])
def test_warp_uses_nearest_neighbor_interpolation(reach):
    rng = np.random.default_rng(0)
    images = rng.integers(0, 256, (3, 96, 96, 3), np.uint8)
    image_indices = np.array([0, 0, 1, 2, 2, 2])
    params = (
        rng.uniform(-reach, reach, 6),
        *rng.uniform(0.8, 1.2, (2, 6)),
        np.arange(6) % 2 == 0,
    )
    y, x = np.mgrid[:96, :96] - 47.5
    for warped, image_index, shear, zoom_row, zoom_column, flipped in zip(
        warp(images, image_indices, *params), image_indices, *params
    ):
        angle = math.radians(shear)
        source_coords = (
            zoom_row * y - math.sin(angle) * zoom_column * x,
            math.cos(angle) * zoom_column * x,
        )
        rows, columns = (
            np.rint(coord + 47.5).clip(0, 95).astype(int) for coord in source_coords
        )
        assert (
            warped[:, :: -1 if flipped else 1] == images[image_index, rows, columns]
        ).all()
