"""NumPy helpers for the images that one task holds, shaped (image, row, column, channel)."""

import numpy as np

# Every image is brought to this shape, and its bytes are divided by this to lie from 0 to 1.
IMAGE_SIDE = 96
IMAGE_SHAPE = (IMAGE_SIDE, IMAGE_SIDE, 3)
MAX_PIXEL_VALUE = 255

_IMAGE_CENTRE = (IMAGE_SIDE - 1) / 2


def _nearest_indices(source_size: int) -> np.ndarray:
    return (
        (2 * np.arange(IMAGE_SIDE, dtype=np.int64) + 1)
        * source_size
        // (2 * IMAGE_SIDE)
    )


def resize(pixels: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """One image in the standard shape, by nearest neighbour; a grey channel is repeated."""
    image = np.frombuffer(pixels, np.uint8).reshape(height, width, channels)
    if image.shape == IMAGE_SHAPE:
        return image
    return np.broadcast_to(
        image[np.ix_(_nearest_indices(height), _nearest_indices(width))], IMAGE_SHAPE
    )


def rescale(images: np.ndarray) -> np.ndarray:
    """Bytes as 32-bit floats from 0 to 1."""
    return images / np.float32(MAX_PIXEL_VALUE)


def mean_values(images: np.ndarray) -> np.ndarray:
    """The mean rescaled value of each image, or of each image's part, in double precision."""
    return (
        images.mean(axis=tuple(range(1, images.ndim)), dtype=np.float64)
        / MAX_PIXEL_VALUE
    )


def _offsets_to_pixel_indices(offsets: np.ndarray) -> np.ndarray:
    return np.rint(offsets + _IMAGE_CENTRE).clip(0, IMAGE_SIDE - 1).astype(np.intp)


def warp(
    images: np.ndarray,
    owners: np.ndarray,
    shear: np.ndarray,
    zoom_row: np.ndarray,
    zoom_column: np.ndarray,
    flipped: np.ndarray,
) -> np.ndarray:
    """Copies of ``images[owners]``, each sheared (in degrees) and zoomed about its centre, then perhaps mirrored.

    Every pixel takes the nearest source pixel, so the edge is repeated where the image runs out.
    """
    offsets = np.arange(IMAGE_SIDE) - _IMAGE_CENTRE
    angle = np.radians(shear)
    channels = range(images.shape[-1])
    down = zoom_row[:, None] * offsets
    across = np.where(flipped[:, None], -offsets, offsets)
    slant = (np.sin(angle) * zoom_column)[:, None] * across
    columns = _offsets_to_pixel_indices((np.cos(angle) * zoom_column)[:, None] * across)
    left_rows = _offsets_to_pixel_indices(down - slant[:, :1])
    right_rows = _offsets_to_pixel_indices(down - slant[:, -1:])

    # A pixel moves as one number, and a row whose two ends come from the same source row moves as a whole.
    packed = sum(
        images[..., channel].astype(np.uint32) << 8 * channel for channel in channels
    )
    copies = np.empty((len(owners), IMAGE_SIDE, IMAGE_SIDE), np.uint32)
    for copy, owner in enumerate(owners):
        copies[copy] = packed[owner, left_rows[copy]][:, columns[copy]]
    bent, rows = np.nonzero(left_rows != right_rows)
    source_rows = owners[bent, None] * IMAGE_SIDE + _offsets_to_pixel_indices(
        down[bent, rows, None] - slant[bent]
    )
    copies[bent, rows] = packed.take(source_rows * IMAGE_SIDE + columns[bent])

    planes = np.empty((len(owners), len(channels), IMAGE_SIDE, IMAGE_SIDE), np.uint8)
    for channel in channels:
        planes[:, channel] = copies
        copies >>= 8
    return np.moveaxis(planes, 1, -1)
