"""A minimal ONNX model, serialized by hand because the project depends on onnxruntime but not onnx."""


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
    return encoded


def build_channel_means_model(
    input_shape: tuple, spatial_axes: tuple[int, int]
) -> bytes:
    """Build a model that outputs the mean of each colour channel. Use ``b"n"`` for a dynamic dimension."""
    shape = _encode_message(
        *(
            (1, _encode_message((1 if isinstance(dim, int) else 2, dim)))
            for dim in input_shape
        )
    )
    input_info = _encode_message(
        (1, b"x"), (2, _encode_message((1, _encode_message((1, 1), (2, shape)))))
    )
    output_info = _encode_message(
        (1, b"y"), (2, _encode_message((1, _encode_message((1, 1)))))
    )
    axes = _encode_message((1, b"axes"), *((8, axis) for axis in spatial_axes), (20, 7))
    node = _encode_message((1, b"x"), (2, b"y"), (4, b"ReduceMean"), (5, axes))
    graph = _encode_message(
        (1, node), (2, b"means"), (11, input_info), (12, output_info)
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
