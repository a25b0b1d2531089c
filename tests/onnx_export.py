"""Export the stand-in encoder as a minimal ONNX graph, written as raw protobuf bytes.

The graph is one Gather over the encoder table: ``last_hidden_state = table[input_ids]``.
Only the handful of protobuf fields such a graph needs are encoded here.
"""


import numpy as np


def _varint(n):
    out = bytearray()
    while True:
        byte = n & 0x7F
        n >>= 7
        if n:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _key(field, wire):
    return _varint((field << 3) | wire)


def _int(field, n):
    return _key(field, 0) + _varint(n)


def _bytes(field, data):
    if isinstance(data, str):
        data = data.encode()
    return _key(field, 2) + _varint(len(data)) + data


def _value_info(name, elem_type, dims):
    shape = b"".join(_bytes(1, _bytes(2, d) if isinstance(d, str) else _int(1, d)) for d in dims)
    tensor_type = _int(1, elem_type) + _bytes(2, shape)
    return _bytes(1, name) + _bytes(2, _bytes(1, tensor_type))


def gather_encoder(table: np.ndarray) -> bytes:
    """ModelProto bytes of ``last_hidden_state = Gather(table, input_ids)``."""
    table = np.ascontiguousarray(table, dtype=np.float32)
    tensor = b"".join(_int(1, d) for d in table.shape) + _int(2, 1) + _bytes(8, "table") + _bytes(9, table.tobytes())
    node = _bytes(1, "table") + _bytes(1, "input_ids") + _bytes(2, "last_hidden_state") + _bytes(4, "Gather")
    graph = (_bytes(1, node) + _bytes(2, "encoder") + _bytes(5, tensor)
             + _bytes(11, _value_info("input_ids", 7, ["batch", "tokens"]))
             + _bytes(11, _value_info("attention_mask", 7, ["batch", "tokens"]))
             + _bytes(12, _value_info("last_hidden_state", 1, ["batch", "tokens", table.shape[1]])))
    opset = _bytes(1, "") + _int(2, 13)
    return _int(1, 7) + _bytes(2, "test") + _bytes(7, graph) + _bytes(8, opset)


