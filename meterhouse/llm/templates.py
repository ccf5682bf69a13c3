"""Convert a batch of texts into hashed tokens, and tokens into templates with typed slots."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from meterhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_ranges,
    mix,
    lengths_to_offsets,
    run_bounds,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen half
"""
# Units of length, mass, volume, time, currency, etc. Each also matches with a plural "s".
UNIT_WORDS = """
millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet
yard mile milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint
quart gallon second minute hour day week month year cent dollar euro yen rupee degree percent watt
volt joule calorie
"""
# Symbols treated as units only when they immediately follow a number.
UNIT_SYMBOLS = (
    "mm cm m km ft yd mi mg g kg oz lb lbs t ml l gal ms s sec min h hr hrs mph kph usd"
)
# Words commonly capitalised at the start of a sentence, excluded from name detection.
SENTENCE_OPENERS = """
after all an and are as at before but by calculate can compute did do does each every explain find
for from given he her his how if in is it its let of on she so solve suppose that the their then
there these they this to we what when where which who why with you
"""

_OTHER, _LETTER, _DIGIT, _IDEOGRAPH = range(4)
# Kana and Han are written without spaces, so each character is its own token.
_IDEOGRAPHS = slice(0x3040, 0xA000)


@dataclass(frozen=True)
class Tokens:
    """A batch's tokens as flat arrays of text index (``row``), ``kind`` and hashed ``value``."""

    row: np.ndarray
    kind: np.ndarray
    value: np.ndarray

    def __getitem__(self, part: slice) -> "Tokens":
        return Tokens(self.row[part], self.kind[part], self.value[part])

    @cached_property
    def canonical(self) -> np.ndarray:
        """Each token's comparison key: the value for a literal, or the kind for a slot."""
        return np.where(self.kind == LITERAL, self.value, self.kind)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each window of canonical tokens within a single text."""
        n_windows = max(len(self.row) - width + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for shift in range(width):
            hashes *= GOLDEN_RATIO_64
            hashes += self.canonical[shift : shift + n_windows]
        starts = np.flatnonzero(self.row[:n_windows] == self.row[width - 1 :])
        return starts, mix(hashes[starts])


class Canonicaliser:
    """Tokenises text into runs of letters and runs of digits, ignoring case and punctuation."""

    def __init__(self) -> None:
        self._folded = np.arange(0x110000, dtype="<u4")
        characters = self._folded.view("<U1").copy()
        self._classes = np.strings.isalpha(characters).astype(np.uint8)
        self._classes[_IDEOGRAPHS] *= _IDEOGRAPH
        self._classes[np.strings.isdigit(characters)] = _DIGIT
        self._is_capital = np.strings.isupper(characters)
        self._folded[self._is_capital] = [
            ord(c.lower()[0]) for c in characters[self._is_capital]
        ]

        unit_forms = UNIT_WORDS + " ".join(f"{unit}s" for unit in UNIT_WORDS.split())
        lexicon, *_ = self._scan(
            [NUMBER_WORDS, unit_forms, UNIT_SYMBOLS, SENTENCE_OPENERS]
        )
        order = np.argsort(lexicon.value)
        self._words = lexicon.value[order]
        self._lists = lexicon.row[order]

    def read(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Return the verbatim tokens and the template tokens for the texts.

        A name is a capitalised word that is not a common sentence opener. Slots of the same kind
        separated by a single character are merged, as in "1,250.75" or "Mary Ann".
        """
        verbatim, is_digits, is_title_case, is_adjacent = self._scan(texts)
        indices = np.minimum(
            np.searchsorted(self._words, verbatim.value), len(self._words) - 1
        )
        list_ids = np.where(
            self._words[indices] == verbatim.value, self._lists[indices], -1
        )
        is_number = is_digits | (list_ids == 0)
        is_unit = (list_ids == 1) | (
            (list_ids == 2) & is_adjacent & np.roll(is_number, 1)
        )
        kind = np.select(
            [is_number, is_unit, is_title_case & (list_ids != 3)], [NUMBER, UNIT, NAME]
        )
        kind = kind.astype(np.uint8)

        starts = np.flatnonzero(
            ~(is_adjacent & (kind != LITERAL) & (kind == np.roll(kind, 1)))
        )
        weights = (
            2 * concat_ranges(np.diff(starts, append=len(kind))).astype(np.uint64) + 1
        )
        values = np.add.reduceat(verbatim.value * weights, starts)
        return verbatim, Tokens(verbatim.row[starts], kind[starts], values)

    def _scan(
        self, texts: list[str]
    ) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
        """Return literal tokens and masks for digits, title case and adjacency to the prior token."""
        code_points = np.frombuffer(
            "  ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        classes = self._classes.take(code_points)
        bounds = run_bounds(classes)
        if (ideographs := np.flatnonzero(classes == _IDEOGRAPH)).size:
            bounds = np.union1d(bounds, ideographs)
        is_token = classes[bounds[:-1]] != _OTHER
        starts = bounds[:-1][is_token]
        stops = bounds[1:][is_token]

        # Polynomial hash of each run, normalised to be independent of its offset in the batch.
        powers = np.cumprod(np.full(len(code_points), GOLDEN_RATIO_64))
        sums = np.add.reduceat(self._folded.take(code_points) * powers, bounds[:-1])[
            is_token
        ]
        hashes = (
            sums
            * powers[-1 - starts]
            * np.uint64(pow(int(GOLDEN_RATIO_64), -len(code_points), 2**64))
        )

        token_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 2 for text in texts]) + 2
        )
        rows = np.repeat(np.arange(len(texts)), np.diff(token_offsets))
        is_title_case = (
            self._is_capital[code_points[starts]]
            & ~self._is_capital[code_points[starts + 1]]
        )
        return (
            Tokens(rows, np.full(len(rows), LITERAL, np.uint8), mix(hashes)),
            classes[starts] == _DIGIT,
            is_title_case & (stops - starts > 1),
            starts - np.append(0, stops)[:-1] <= 1,
        )
