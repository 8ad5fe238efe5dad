"""Decoder for uncompressed TIFF, the tile format produced by slide scanners."""

import struct

# From the TIFF 6.0 specification: file signatures with their byte order, numeric field types and tag IDs.
_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
_NUMBER_FORMATS = {3: "H", 4: "I"}
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_COLOUR_SPACE = 262
_STRIP_STARTS = 273
_CHANNELS = 277
_STRIP_LENGTHS = 279
_PLANES = 284

# Tag values for uncompressed, interleaved 8-bit greyscale or RGB strips.
_SUPPORTED_TAG_VALUES = {
    _BITS: {8},
    _COMPRESSION: {1},
    _COLOUR_SPACE: {1, 2},
    _PLANES: {1},
}

_MAX_SIZE = 2**31 - 1


def is_tiff(content: bytes) -> bool:
    """Check whether the content starts with a TIFF signature."""
    return content[:4] in _BYTE_ORDERS


def _parse_numeric_tags(content: bytes) -> dict[int, tuple[int, ...]]:
    byte_order = _BYTE_ORDERS[content[:4]]
    (ifd_offset,) = struct.unpack_from(f"{byte_order}I", content, 4)
    (num_entries,) = struct.unpack_from(f"{byte_order}H", content, ifd_offset)
    tags = {}
    for entry_offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * num_entries, 12):
        tag, field_type, count, value_offset = struct.unpack_from(
            f"{byte_order}HHII", content, entry_offset
        )
        if field_type in _NUMBER_FORMATS:
            value_struct = struct.Struct(
                f"{byte_order}{count}{_NUMBER_FORMATS[field_type]}"
            )
            tags[tag] = value_struct.unpack_from(
                content, entry_offset + 8 if value_struct.size <= 4 else value_offset
            )
    return tags


def decode_tiff(content: bytes) -> tuple[int, int, int, bytes] | None:
    """Decode the first image as (height, width, channels, pixels); None if corrupt, compressed or unsupported."""
    try:
        tags = {_CHANNELS: (1,), **_parse_numeric_tags(content)}
        shape = tags[_HEIGHT][0], tags[_WIDTH][0], tags[_CHANNELS][0]
        strips = zip(tags[_STRIP_STARTS], tags[_STRIP_LENGTHS])
    except (struct.error, LookupError):
        return None
    if max(shape) > _MAX_SIZE or any(
        set(tags.get(tag, ())) - allowed
        for tag, allowed in _SUPPORTED_TAG_VALUES.items()
    ):
        return None
    return *shape, b"".join(content[start : start + length] for start, length in strips)
