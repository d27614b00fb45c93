"""Variable-byte encoding for frequency-ranked token ids, with a separate control stream.

As in Lemire et al., "Stream VByte" (2018), each id has a two-bit code that gives its width in data
bytes. Four codes are packed into each control byte, and control bytes are stored separately from
the data. Decoding is therefore branchless: lookup tables indexed by control byte return four widths
at a time.

    code  data bytes  ranks
    0     1           0 to 255
    1     1           256 to 511
    2     2           512 to 66,047
    3     4           66,048 and above
"""

from __future__ import annotations

import numpy as np

from crosspaths.llm.batches import lengths_to_offsets

IDS_PER_CONTROL_BYTE = 4

_WIDTH = np.array([1, 1, 2, 4], np.uint8)
_FIRST_RANK = np.array([0, 256, 512, 66_048], np.uint32)
_MASK = np.array([0xFF, 0xFF, 0xFFFF, 0xFFFFFFFF], np.uint32)

# Lookup tables by control byte: its four codes (low bits first), widths, base ranks and masks.
_CODES = (np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3
_WIDTHS = _WIDTH[_CODES]
_FIRST_RANKS = _FIRST_RANK[_CODES]
_MASKS = _MASK[_CODES]


class RankedVarByteCodec:
    """Codec for ``ranked_ids``, a complete vocabulary sorted by descending frequency."""

    def __init__(self, ranked_ids: np.ndarray) -> None:
        self._ranked_ids = ranked_ids.astype("<u4")
        ranks = np.argsort(ranked_ids)
        self._code_of = (np.searchsorted(_FIRST_RANK, ranks, "right") - 1).astype(
            np.uint8
        )
        self._payload_of = (ranks - _FIRST_RANK[self._code_of]).astype("<u4")
        self._used_bytes_of = (_MASK[self._code_of] & 0x01010101).astype("<u4")

    @property
    def filler(self) -> int:
        """The id used to pad the final control byte, chosen for its minimal encoded size."""
        return int(self._ranked_ids[0])

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``ids`` as control bytes and data bytes. The length must be a multiple of four."""
        codes = self._code_of.take(ids)
        control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
        byte_mask = self._used_bytes_of.take(ids).view(bool)
        return control, self._payload_of.take(ids).view(np.uint8)[byte_mask]

    def decode(self, control: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Decode the output of ``encode`` into ids, as little-endian unsigned 32-bit integers."""
        offsets = lengths_to_offsets(_WIDTHS.take(control, axis=0).ravel())
        if offsets[-1] != len(data):
            raise ValueError("control bytes and data bytes do not belong together")
        padded = np.append(data, np.zeros(3, np.uint8))
        words_by_offset = np.ndarray(len(data), "<u4", padded, strides=1).copy()
        payloads = (
            words_by_offset.take(offsets[:-1]) & _MASKS.take(control, axis=0).ravel()
        )
        return self._ranked_ids.take(
            payloads + _FIRST_RANKS.take(control, axis=0).ravel()
        )


def data_offsets(control: np.ndarray) -> np.ndarray:
    """Return the start offset of each control byte's data, followed by the final end offset."""
    return lengths_to_offsets(_WIDTHS.sum(axis=1, dtype=np.uint8).take(control))
