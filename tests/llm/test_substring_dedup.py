import hashlib
import re
from itertools import compress
from random import Random

import numpy as np
import pytest

from meterhouse.llm import queries, substring_dedup, suffixes
from tests.llm.corpus import row_multiset, documents, random_text, read_stored_rows


def reference_substring_dedup(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and retained bytes, tracking all seen windows in a set."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                keep_mask[start : start + width] = bytes(width)
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        results.append((spans, bytes(compress(data, keep_mask))))
    return results


def test_corpus_deduplication_matches_reference(spark, medium_dir):
    ids, texts = zip(
        *sorted(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    )
    expected = []
    for doc_id, text, (spans, retained_bytes) in zip(
        ids, texts, reference_substring_dedup(texts, 100)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append((doc_id, size, size - len(retained_bytes), len(spans), digest))
    assert row_multiset(queries.repeated_substrings(spark, medium_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize(("width", "crowded_runs"), [(100, 10_000), (100, 3), (8, 50)])
def test_handles_boundaries_overlaps_and_skewed_anchors(spark, width, crowded_runs):
    rng = Random(width)
    passage = "".join(rng.choices("abcdefgh", k=400))
    texts = [
        None,
        "",
        passage,
        passage[:99],
        passage[1:101],
        f"x{passage[7:106]}y",
        passage,
    ]
    texts += [
        "a" * 100,
        "b" * 101,
        "é" * 70_000,
        "abcdefg" * 16,
        passage[:50],
        passage[50:100],
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=900)) for _ in range(5)]
    for _ in range(60):
        start = rng.randrange(300)
        texts.append(
            random_text(rng, 9) + passage[start : start + rng.randint(90, 160)] + "ü"
        )
    docs = documents(spark, list(enumerate(texts))[::-1])
    shard_options = {"crowded_runs": crowded_runs, "runs_per_shard": 900}
    rows = (
        substring_dedup.deduplicate_substrings(docs, width, **shard_options)
        .orderBy("doc_id")
        .collect()
    )
    actual = [(list(map(tuple, row.removed)), row.kept) for row in rows]
    assert actual == reference_substring_dedup(texts, width)


def test_handles_null_negative_and_duplicate_ids(spark):
    text = random_text(Random(0), 40)
    rows = [(None, text), (-5, text), (-5, text), (7, text), (7, "short"), (7, None)]
    actual = substring_dedup.deduplicate_substrings(documents(spark, rows)).select(
        "doc_id", "kept"
    )
    expected = [
        (None, b""),
        *[(-5, text.encode())] * 2,
        (7, b""),
        (7, b"short"),
        (7, b""),
    ]
    assert row_multiset(actual) == row_multiset(expected)
    assert substring_dedup.deduplicate_substrings(documents(spark, [])).collect() == []
    assert (
        substring_dedup.deduplicate_substrings(documents(spark, [text])).first().removed
        == []
    )


@pytest.mark.parametrize("depth", [3, 8, 9, 37, 100])
def test_bucket_pointers_sort_suffixes_up_to_depth(depth):
    data = bytes(Random(depth).choices(b"\0a\xff", [1, 60, 1], k=3000))
    pointers = suffixes.compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ranks = {window: rank for rank, window in enumerate(sorted(set(windows)))}
    dense_ranks = np.unique(pointers[: len(windows)], return_inverse=True)[1]
    assert dense_ranks.tolist() == [ranks[window] for window in windows]
