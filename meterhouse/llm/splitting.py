"""Pre-tokenize texts for byte-level BPE, using exactly the same word boundaries as tiktoken.

Letter and digit classes depend on a library's Unicode version. The ``regex`` package adopts new
versions sooner than tiktoken, so characters unknown to tiktoken are treated as unassigned.
"""

from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from meterhouse.llm.arrays import lengths_to_offsets, pack, unpack

# The standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A code point that no version of Unicode will assign.
_UNASSIGNED = "\U0010ffff"


class WordSplitter:
    """Splits texts into the matches of a regex. Create one instance and share it across tasks."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._too_new = _chars_unknown_to_tiktoken() + _UNASSIGNED

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into UTF-8 encoded words.

        With the default pattern, most words can be identified directly from their bytes. The regex
        then runs only on the remaining segments, once per distinct segment.
        """
        if self._pattern.pattern != SPLIT_PATTERN:
            return self._matches(texts)
        data, lengths = unpack(texts, "u1")
        text_offsets = lengths_to_offsets(lengths)
        is_boundary = _find_guaranteed_boundaries(data, text_offsets)
        boundaries = np.flatnonzero(is_boundary)
        fallback_indices = np.flatnonzero(~_is_plain_word(data, boundaries[:-1]))
        segments = pack(data, boundaries).take(fallback_indices).dictionary_encode()
        words = self._matches(segments.dictionary.cast(pa.string())).take(
            segments.indices
        )

        starts = lengths_to_offsets(pc.binary_length(words.flatten()).to_numpy())
        shifts = boundaries[fallback_indices] - starts[words.offsets.to_numpy()[:-1]]
        is_boundary[starts[:-1] + shifts[pc.list_parent_indices(words).to_numpy()]] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), pack(data, boundaries)
        )

    def _matches(self, texts: pa.Array) -> pa.ListArray:
        has_unknown_chars = pc.match_substring_regex(
            texts, f"[{self._too_new}]"
        ).to_pylist()
        words = (
            self._split_masked(text) if needs_masking else self._pattern.findall(text)
            for text, needs_masking in zip(texts.to_pylist(), has_unknown_chars)
        )
        return pa.array(words, pa.list_(pa.binary()), size=len(texts))

    def _split_masked(self, text: str) -> list[str]:
        masked = text.translate(_build_mask_table(self._too_new))
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    lowercased = data | 0x20
    return (lowercased >= ord("a")) & (lowercased <= ord("z"))


def _find_guaranteed_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte offsets where ``SPLIT_PATTERN`` splits regardless of context.

    These occur between texts, before a space followed by an ASCII letter, and after an ASCII
    letter followed by a non-letter ASCII character.
    """
    is_letter = _is_ascii_letter(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_letter[1:]
    # Ignore a trailing space: the letter after it belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return is_boundary


def _is_plain_word(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return whether each segment has only ASCII letters after an optional leading space."""
    is_allowed = _is_ascii_letter(data)
    is_allowed[starts] |= data[starts] == ord(" ")
    return np.logical_and.reduceat(is_allowed, starts)


@cache
def _build_mask_table(characters: str) -> dict[int, str]:
    return dict.fromkeys(map(ord, characters), _UNASSIGNED)


@cache
def _chars_unknown_to_tiktoken() -> str:
    """Return the characters classified as letters or digits by ``regex`` but not by tiktoken."""
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    alphanumerics = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    byte_ranks = {bytes([value]): value for value in range(256)}
    non_alphanumeric_encoding = tiktoken.Encoding(
        "others",
        pat_str=r"[^\p{L}\p{N}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return bytes(non_alphanumeric_encoding.encode_ordinary(alphanumerics)).decode()
