import hashlib
import struct
from random import Random

import pytest
import tiktoken

from meterhouse.llm import bpe, queries
from meterhouse.llm.tables import get_rank_file
from meterhouse.sources.tables import literal_table
from tests.llm.corpus import (
    row_multiset,
    documents,
    get_executed_plan,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_rank_file())


def make_reference_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_digests_match_tiktoken(spark, small_dir, ranks):
    encode = make_reference_encoder(ranks)
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (hashlib.sha256(data).hexdigest() for data in (packed, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    actual = queries.bpe_round_trip(spark, small_dir)
    assert row_multiset(actual) == row_multiset(
        expected
    ) and "Exchange" not in get_executed_plan(actual)


def test_round_trips_edge_case_texts_and_long_words(spark, ranks):
    rng = Random(0)
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        None,
        "",
        " ",
        "it's  \n\n they'RE\x00\x1c \x85",
        "<|endoftext|>",
        " " + "a" * 50_001,
    ]
    texts += ["x" + "ha" * 9000, "=" * 7000, " " * 999 + "x"]
    texts += ["".join(rng.choices("etaoin", k=9000))]
    texts += ["".join(rng.choices("的一是不了人我在有他", k=3000))]
    texts += [
        "".join(f"a{char}1 {char}'s" for char in chars[:0x3100] + chars[0x3100::37])
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id"), (3, "same id")]
    actual = bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks).collect()
    encode = make_reference_encoder(ranks)
    expected = [
        (i, tuple(encode(text or "")), (text or "").encode()) for i, text in rows
    ]
    assert row_multiset(
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in actual
    ) == row_multiset(expected)


def test_pretokenization_matches_tiktoken_for_all_code_points(spark):
    # A character merges with the preceding "a" or "1" exactly when both are in the same pre-token.
    pairs = [bytes([first, second]) for first in b"a1" for second in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate([*map(int.to_bytes, range(256)), *pairs])
    }
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(f"\na{c}\n1{c}" for c in chars[start::64]) for start in range(64)]
    actual = (
        bpe.encode(documents(spark, texts), ranks, packed=True)
        .orderBy("doc_id")
        .collect()
    )
    expected = (
        struct.pack(f"<{len(ids)}I", *ids)
        for ids in map(make_reference_encoder(ranks), texts)
    )
    assert [row.token_ids == ids for row, ids in zip(actual, expected)] == [True] * len(
        texts
    )


def test_merges_leftmost_lowest_rank_pair_with_shuffled_ranks(spark):
    rng = Random(1)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*map(int.to_bytes, range(256)), *tokens])
    }
    texts = [
        "".join(rng.choices("aab", k=rng.choice([3, 6, 40, 700]))) for _ in range(120)
    ]
    actual = bpe.encode(documents(spark, texts), ranks).orderBy("doc_id").collect()
    assert [row.token_ids for row in actual] == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark, ranks):
    rows = [
        (0, None),
        (1, []),
        (2, [ranks[b"a"], 999_999]),
        (3, [None]),
        (4, [ranks[b"a"]]),
    ]
    encoded = literal_table(spark, rows, "id int, token_ids array<int>")
    decoded = bpe.decode(encoded.coalesce(1), ranks)
    assert [row.decoded for row in decoded.collect()] == [b"", b"", None, None, b"a"]
    assert bpe.encode(documents(spark, []), ranks).collect() == []
