"""Variable-length encoding of unsigned 32-bit integers, with separate control and data streams.

Based on Lemire, Kurz and Rupp, "Stream VByte" (2018). Each value takes one to four little-endian data bytes. A
control byte stores ``length - 1`` for four values in two bits each, least significant bits first. Every row
starts at a new control byte, so it can be decoded independently.
"""

import numpy as np

from riskframe.llm.ragged import Ragged, lengths_to_bounds

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Maps each control byte to a mask of which of its four integers' 16 bytes are stored in the data stream.
_DATA_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_lengths(n_values: np.ndarray) -> np.ndarray:
    return (n_values + 3) // 4


def encode(rows: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row into control bytes and data bytes."""
    values = rows.values.astype("<u4")
    length_codes = (
        (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    code_groups = np.insert(
        length_codes, np.repeat(rows.bounds[1:], -rows.lengths % 4), 0
    ).reshape(-1, 4)
    control = np.bitwise_or.reduce(
        [column << shift for column, shift in zip(code_groups.T, _SHIFTS, strict=True)]
    )
    data = values.view(np.uint8).take(_locate_data_bytes(control, rows.lengths))
    data_lengths = (
        Ragged(length_codes, rows.bounds).sums().astype(np.int64) + rows.lengths
    )
    return Ragged(control, lengths_to_bounds(control_lengths(rows.lengths))), Ragged(
        data, lengths_to_bounds(data_lengths)
    )


def decode(control: np.ndarray, data: np.ndarray, n_values: np.ndarray) -> Ragged:
    """Decode consecutive rows from control and data bytes, given the number of values in each row."""
    values = np.zeros(n_values.sum(), "<u4")
    values.view(np.uint8)[_locate_data_bytes(control, n_values)] = data
    return Ragged(values, lengths_to_bounds(n_values))


def _locate_data_bytes(control: np.ndarray, n_values: np.ndarray) -> np.ndarray:
    """Return each data byte's offset in the decoded buffer, using one table lookup per control byte."""
    value_masks = _DATA_BYTE_MASKS.take(control, axis=0).view(np.uint32).ravel()
    row_ends = 4 * np.cumsum(control_lengths(n_values))
    padding_indices = np.concatenate(
        [row_ends[-n_values % 4 >= offset] - offset for offset in (1, 2, 3)]
    )
    return np.flatnonzero(np.delete(value_masks, padding_indices).view(bool))
