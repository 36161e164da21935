"""Pre-tokenise texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of `SPLIT_PATTERN`. A piece boundary depends only on the few characters
around it, so a whole batch is split with vectorised operations, without a string object per piece.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import to_byte_buffer, split_byte_buffer, lengths_to_offsets

# The split pattern of the GPT-2 family of vocabularies, and the contractions that it lists.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_TESTS = {
    _LETTER: "utf8_is_alpha",
    _NUMBER: "utf8_is_numeric",
    _SPACE: "utf8_is_space",
}
_SURROGATES = range(0xD800, 0xE000)
# Arrow treats these separator controls as whitespace, but Unicode's White_Space property does not.
_SEPARATOR_CONTROLS = range(0x1C, 0x20)


class PreTokeniser:
    """Pre-tokeniser that stores every code point's character class so all executors split identically."""

    def __init__(self) -> None:
        code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        characters = split_byte_buffer(
            data, lengths_to_offsets(_utf8_lengths(code_points))
        ).cast(pa.string())
        self._classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        for char_class, predicate in _CLASS_TESTS.items():
            self._classes[
                code_points[np.asarray(pc.call_function(predicate, [characters]))]
            ] = char_class
        self._classes[_SEPARATOR_CONTROLS] = _OTHER

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of all pieces and the offsets that delimit each text's pieces."""
        data, text_offsets = to_byte_buffer(texts)
        classes = self._classes_of(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run; a plain space joins the following piece.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_text_boundary[1:-1]
        )
        is_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation_byte
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(contraction)] = True

        piece_offsets = np.flatnonzero(is_boundary)
        return split_byte_buffer(data, piece_offsets), np.searchsorted(
            piece_offsets, text_offsets
        )

    def _classes_of(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes[code_points].repeat(
            _utf8_lengths(code_points)
        )
        return classes


def _utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    return np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, side="right")
