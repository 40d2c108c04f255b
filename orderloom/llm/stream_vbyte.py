"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): stores each uint32 in one to four bytes.

Lengths are stored separately from the data, using two bits per value and four values per control
byte, lowest bits first. All control bytes come first, followed by the little-endian values.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup table from control byte to a mask of which of its four values' 16 bytes are stored.
_BYTE_MASKS = np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]


def encode(values: np.ndarray) -> bytes:
    """Encode values as control bytes followed by data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * _control_size(len(values)), np.uint8)
    for threshold in (2**8, 2**16, 2**24):
        length_codes[: len(values)] += values >= threshold
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return (
        control.tobytes()
        + values.view(np.uint8)[_stored_byte_mask(control, len(values))].tobytes()
    )


def decode(encoded: bytes | memoryview, count: int) -> np.ndarray:
    """Decode ``count`` values from bytes produced by ``encode``."""
    control, data = np.split(np.frombuffer(encoded, np.uint8), [_control_size(count)])
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[_stored_byte_mask(control, count)] = data
    return values


def _control_size(count: int) -> int:
    return (count + 3) // 4


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]
