"""Align a full benchmark item with a passage at the offsets suggested by shared token windows."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterhouse.llm.templates import LITERAL, NAME, UNIT, Tokens


@dataclass(frozen=True)
class MatchConfig:
    """Token thresholds for deciding whether a document contains a benchmark item.

    A leak must align ``min_tokens`` tokens, or ``min_share`` of a shorter item, starting from runs
    of at least ``width`` tokens. Runs are combined across up to ``max_drift`` inserted or deleted
    tokens. Shorter adjacent runs also count if they add a match for each edit needed to reach them.
    Runs with no informative window must cover ``min_share`` of the item and of its literal tokens.
    Items shorter than ``min_item_tokens`` are indistinguishable from ordinary text and never match.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_item_tokens: int = 5
    max_drift: int = 8

    def width(self, n_tokens: int) -> int:
        """Return the window width used to search for an item of this length.

        A single edit leaves half of the item intact, so half its length is enough unless that is
        too short to be distinctive.
        """
        half = n_tokens // 2
        return min(half if half >= self.min_item_tokens else n_tokens, self.window)


@dataclass(frozen=True)
class _Alignment:
    """A mapping from item positions to passage positions, and whether any window is informative."""

    spots: dict[int, int]
    is_telling: bool


class _Path(NamedTuple):
    """A partial alignment: its score, match count, last matched index pair and backpointer."""

    score: int
    n_equal: int
    asked: int
    found: int
    earlier: "_Path | None"

    def edited(self, n_edits: int = 1) -> "_Path":
        return _Path(self.score - n_edits, *self[1:])


_PATH_SCORE_KEY = attrgetter("score", "n_equal")


def select_seeds(item: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of an item's seed windows.

    Informative windows are always seeds. The others are added if a single edit could leave no
    informative window intact, except those that repeat one slot kind, which would match any list.
    """
    starts, hashes = item.windows(width)
    seed_mask = _informative_window_mask(item, width)
    if not seed_mask.any() or np.ptp(starts[seed_mask]) < width:
        seed_mask |= np.ptp(sliding_window_view(item.kind, width), axis=1) > 0
    return starts[seed_mask], hashes[seed_mask]


def find_leak_alignments(
    item: Tokens, passage: Tokens, offsets: Sequence[int], matching: MatchConfig
) -> list[tuple[int, int]]:
    """Return the matched-token and changed-slot counts for each leak at the given offsets.

    ``offsets`` must be in ascending order. Alignments that are too short on their own are merged
    with other short alignments at nearby offsets.
    """
    leaks, chains, last_short_offset = [], [], None
    for offset in offsets:
        runs = _find_matching_runs(
            item, passage, offset, matching.width(len(item.kind))
        )
        if leak := _verify_alignment(item, passage, runs, matching):
            leaks.append(leak)
        elif not _meets_min_length(item, runs, matching):
            if (
                last_short_offset is None
                or offset - last_short_offset > matching.max_drift
            ):
                chains.append([])
            chains[-1].append(runs)
            last_short_offset = offset
    leaks += [
        _verify_alignment(item, passage, _merge_alignments(chain), matching)
        for chain in chains
        if chain[1:]
    ]
    unique_leaks = {frozenset(leak.spots.items()): leak.spots for leak in leaks if leak}
    return [
        (
            len(pos_map),
            int(np.sum(item.value[[*pos_map]] != passage.value[[*pos_map.values()]])),
        )
        for pos_map in unique_leaks.values()
    ]


def _informative_window_mask(item: Tokens, width: int) -> np.ndarray:
    """Flag windows that are under two-thirds slots; the rest cannot identify an item alone."""
    return 3 * sliding_window_view(item.kind == LITERAL, width).sum(axis=1) > width


def _find_matching_runs(
    item: Tokens, passage: Tokens, offset: int, width: int
) -> _Alignment:
    """Find all runs of at least ``width`` matching tokens at one offset, at any slot density."""
    positions = np.arange(
        max(-offset, 0), min(len(item.kind), len(passage.kind) - offset)
    )
    token_matches = np.zeros(len(item.kind), bool)
    token_matches[positions] = (
        item.canonical[positions] == passage.canonical[positions + offset]
    )
    window_matches = sliding_window_view(token_matches, width).all(axis=1)
    covered_positions = np.flatnonzero(
        np.convolve(window_matches, np.ones(width))
    ).tolist()
    pos_map = {pos: pos + offset for pos in covered_positions}
    return _Alignment(
        pos_map, bool(np.any(window_matches & _informative_window_mask(item, width)))
    )


def _merge_alignments(chain: Sequence[_Alignment]) -> _Alignment:
    """Merge alignments into one, giving precedence to the longest where they overlap."""
    pos_map = {}
    for alignment in sorted(chain, key=lambda alignment: len(alignment.spots)):
        pos_map |= alignment.spots
    return _Alignment(pos_map, any(alignment.is_telling for alignment in chain))


def _verify_alignment(
    item: Tokens, passage: Tokens, runs: _Alignment, matching: MatchConfig
) -> _Alignment | None:
    """Try the extended runs, then the originals; return the first that is a leak, or ``None``."""
    if runs.spots:
        for candidate in (
            _extend_alignment(item, passage, runs, matching.max_drift),
            runs,
        ):
            if _meets_min_length(item, candidate, matching) and _is_consistent(
                item, passage, candidate
            ):
                return candidate
    return None


def _extend_alignment(
    item: Tokens, passage: Tokens, runs: _Alignment, max_drift: int
) -> _Alignment:
    """Extend each run in both directions over tokens that are not yet aligned."""
    pos_map = dict(runs.spots)
    for item_pos, passage_pos in runs.spots.items():
        for step in (-1, 1):
            if item_pos + step not in pos_map:
                item_span = _unaligned_positions(
                    item_pos, step, len(item.kind), pos_map
                )
                passage_span = _unaligned_positions(
                    passage_pos, step, len(passage.kind), pos_map.values()
                )
                passage_span = passage_span[: len(item_span) + max_drift]
                sequences = (
                    item.canonical[item_span].tolist(),
                    passage.canonical[passage_span].tolist(),
                )
                pos_map |= {
                    item_span[i]: passage_span[j]
                    for i, j in _best_path(*sequences, max_drift)
                }
    return _Alignment(pos_map, runs.is_telling)


def _unaligned_positions(
    origin: int, step: int, n_tokens: int, aligned: Iterable[int]
) -> range:
    """Return positions on one side of ``origin``, up to the next aligned one or text boundary."""
    boundaries = (end for end in (-1, n_tokens, *aligned) if (end - origin) * step > 0)
    return range(origin + step, min(boundaries, key=lambda end: end * step), step)


def _best_path(
    item_tokens: list[int], passage_tokens: list[int], max_drift: int
) -> Iterator[tuple[int, int]]:
    """Yield the matched index pairs of the best alignment anchored at the start of both sequences.

    A match scores +1 and a substitution, insertion or deletion scores -1, which excludes chance
    matches on common words. A path is pruned once its score falls below ``-max_drift``.
    """
    best = _Path(0, 0, -1, -1, None)
    curr_row = {-1: best}
    for i, token in enumerate(item_tokens):
        prev_row, curr_row = curr_row, {}
        if i == 0:
            prev_row = {
                j: best.edited(j + 1)
                for j in range(-1, min(max_drift, len(passage_tokens)))
            }
        for j in range(
            max(i - max_drift, -1), min(i + max_drift + 1, len(passage_tokens))
        ):
            diagonal = prev_row.get(j - 1)
            paths = [
                path.edited()
                for path in (diagonal, prev_row.get(j), curr_row.get(j - 1))
                if path
            ]
            if diagonal and token == passage_tokens[j]:
                paths.append(
                    _Path(diagonal.score + 1, diagonal.n_equal + 1, i, j, diagonal)
                )
            if paths and (path := max(paths, key=_PATH_SCORE_KEY)).score >= -max_drift:
                curr_row[j], best = path, max(best, path, key=_PATH_SCORE_KEY)
        if not curr_row:
            break
    while best.earlier:
        yield best.asked, best.found
        best = best.earlier


def _meets_min_length(
    item: Tokens, alignment: _Alignment, matching: MatchConfig
) -> bool:
    min_covered = matching.min_share * len(item.kind)
    if alignment.is_telling:
        return len(alignment.spots) >= min(matching.min_tokens, min_covered)
    is_literal = item.kind == LITERAL
    n_literals = is_literal[[*alignment.spots]].sum()
    return (
        len(alignment.spots) >= min_covered
        and n_literals >= matching.min_share * is_literal.sum()
    )


def _is_consistent(item: Tokens, passage: Tokens, alignment: _Alignment) -> bool:
    """Check that aligned names and units map one-to-one between the item and the passage."""
    slots = np.flatnonzero((item.kind == NAME) | (item.kind == UNIT)).tolist()
    pos_map = alignment.spots
    pairs = {
        (item.value[pos], passage.value[pos_map[pos]])
        for pos in slots
        if pos in pos_map
    }
    return all(len(set(values)) == len(pairs) for values in zip(*pairs))
