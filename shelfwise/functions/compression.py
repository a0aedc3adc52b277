"""Compress numeric arrays into one binary value, for shuffles of many narrow records."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelfwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def compress_arrays(int_arrays: Sequence[np.ndarray], doubles: np.ndarray) -> bytes:
    """Losslessly compress several int32 arrays and one array of doubles.

    The integers are split into byte planes, so the zero high bytes of small values form long runs.
    """
    int_parts = [[len(int_arrays), *map(len, int_arrays)], *int_arrays]
    byte_planes = (
        np.concatenate(int_parts, dtype="<i4", casting="unsafe")
        .view(np.uint8)
        .reshape(-1, 4)
    )
    payload = byte_planes.T.tobytes() + doubles.tobytes()
    header = np.array([len(payload), byte_planes.size], "<u4")
    return header.tobytes() + pa.compress(payload, "zstd", asbytes=True)


def decompress_arrays(compressed: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    """Decompress the output of ``compress_arrays``. The doubles are returned as a flat array."""
    payload_size, doubles_offset = np.frombuffer(compressed, "<u4", 2).tolist()
    payload = pa.decompress(compressed[8:], payload_size, "zstd", asbytes=True)
    byte_planes = np.frombuffer(payload, np.uint8, doubles_offset).reshape(4, -1)
    words = np.stack(byte_planes, axis=1).view("<i4").ravel()
    lengths, int_values = np.split(words[1:], words[:1])
    return np.split(int_values, np.cumsum(lengths[:-1])), np.frombuffer(
        payload[doubles_offset:], "<f8"
    )
