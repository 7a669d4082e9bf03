"""Stream VByte (Lemire, Kurz and Rupp, 2018): one to four bytes per integer, with lengths stored separately.

Each control byte encodes the lengths of four integers, two bits each, starting at the lowest bits.
A lookup table marks which of their sixteen little-endian bytes are stored, so decoding takes one
lookup and one assignment.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[..., None]
).reshape(256, 16)


def control_size(count: int) -> int:
    return -(-count // 4)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes, zero-padding the input to a multiple of four."""
    padded = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4))
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        extra_bytes[offset::4] << shift for offset, shift in enumerate(_SHIFTS)
    )
    return control, padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return padded.view("<u4")[:count]
