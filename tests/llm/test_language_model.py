import math
import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterhouse.llm import bloom_lm, queries, unigrams
from meterhouse.llm.columns import row_key
from tests.llm.corpus import row_multiset, documents, read_stored_rows


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def expected_baseline_row(text: str | None, counts: Counter) -> tuple:
    tokens = reference_tokenize(text)
    total = counts.total()
    score = sum(
        math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for t in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score),
    )


def make_reference_scorer(training_texts: list[str], order: int):
    """Build a reference n-gram scorer that stores quantised counts in a dict, not a Bloom filter."""

    def extract_ngrams(text: str) -> list[tuple]:
        padded = ["start", *reference_tokenize(text)]
        return [
            tuple(padded[max(0, end - order) : end])
            for end in range(2, len(padded) + 1)
        ]

    raw_counts = Counter(
        ngram[start:]
        for t in training_texts
        for ngram in extract_ngrams(t)
        for start in range(len(ngram))
    )
    raw_counts["start",] = len(training_texts)
    counts = Counter(
        {
            ngram: 1.5 * 2 ** (n.bit_length() - 1) - 0.5
            for ngram, n in raw_counts.items()
        }
    )
    vocabulary = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )

    def estimate_probability(ngram: tuple) -> float:
        estimate = (counts[ngram[-1:]] + 0.1) / (
            vocabulary.total() + 0.1 * (len(vocabulary) + 1)
        )
        for n in range(2, order + 1):
            weight = 50 + counts[ngram[-n:-1]] ** 0.8
            estimate = (counts[ngram[-n:]] + weight * estimate) / (
                counts[ngram[-n:-1]] + weight
            )
        return estimate

    return lambda text: sum(
        math.log10(estimate_probability(ngram)) for ngram in extract_ngrams(text)
    )


def random_markov_text(rng: Random, n_words: int) -> str:
    """Generate text in which each word has only three possible successors."""
    steps = (rng.randrange(3) for _ in range(n_words))
    return " ".join(
        f"w{n}" for n in accumulate(steps, lambda state, step: (7 * state + step) % 200)
    )


def test_baseline_scores_match_reference(spark, small_dir):
    texts = dict(read_stored_rows(small_dir, "documents", "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    counts = Counter(
        t
        for i, text in texts.items()
        if not held_out[i]
        for t in reference_tokenize(text)
    )
    actual = queries.language_model_scores(spark, small_dir).orderBy("doc_id").collect()
    expected = [
        (i, held_out[i], *expected_baseline_row(text, counts))
        for i, text in sorted(texts.items())
    ]
    assert [row[:-1] for row in actual] == expected
    assert all(-math.inf < row.score < 0 for row in actual)


def test_unigram_scores_match_reference_for_rare_tokens_and_edge_cases(spark):
    rows = [
        (None, "A a\x0bÉ é"),
        (1, None),
        (2, ""),
        *[(3, "a b c")] * 2,
        (4, "a rare " * 70_000),
    ]
    counts = Counter(
        token for _, text in rows[:-1] for token in reference_tokenize(text)
    )
    vocabulary = unigrams.count_tokens(documents(spark, rows[:-1]))
    actual = unigrams.compute_unigram_scores(
        documents(spark, rows), vocabulary, max_common_tokens=5
    )
    expected = [(doc_id, *expected_baseline_row(text, counts)) for doc_id, text in rows]
    assert list(map(tuple, actual.orderBy("doc_id").collect())) == expected


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    counts = np.random.default_rng(0).zipf(1.6, 50_000)
    bloom_filter = bloom_lm.build_bloom_filter(
        np.arange(50_000), counts, bloom_lm.BITS_PER_ENTRY
    )
    extents = np.zeros(100_000, int), np.full(100_000, len(bloom_filter))
    levels = bloom_lm.read_levels(bloom_filter, *extents, np.arange(100_000))
    exact_levels = np.array(
        [int(count).bit_length() for count in counts] + [0] * 50_000
    )
    assert (levels >= exact_levels).all() and (levels > exact_levels).mean() < 0.015


def test_broadcast_and_sharded_scores_match_reference_trigram_model(spark):
    rng = Random(0)
    training_texts = [random_markov_text(rng, rng.randrange(200)) for _ in range(200)]
    held_out_text = random_markov_text(rng, 300)
    shuffled_text = " ".join(rng.sample(held_out_text.split(), 300))
    rows = [
        (0, held_out_text),
        (1, shuffled_text),
        (2, None),
        (3, "new words"),
        (3, "new words"),
        (None, ""),
    ]
    model = bloom_lm.train(
        documents(spark, training_texts), 3, 4000, shard_text_bytes=30_000
    )
    actual = bloom_lm.score(documents(spark, rows), model).collect()
    assert row_multiset(
        bloom_lm.score(documents(spark, rows), model, max_broadcast_bytes=0)
    ) == row_multiset(actual)
    reference_scorer = make_reference_scorer(training_texts, 3)
    assert dict(actual) == {
        doc_id: pytest.approx(reference_scorer(text)) for doc_id, text in rows
    }
    assert len(actual) == len(rows) and dict(actual)[0] > dict(actual)[1] / 3


def test_arrow_batch_size_is_bounded(spark, monkeypatch):
    original_bounded = unigrams.bounded
    max_input_bytes = 3 * unigrams.BATCH_BYTES

    def check_and_split_batches(batches, column, max_bytes):
        for batch in batches:
            if batch.nbytes > max_input_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_bounded([batch], column, max_bytes)

    for module in (unigrams, bloom_lm):
        monkeypatch.setattr(module, "bounded", check_and_split_batches)
    docs = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a', 10000) AS text"
    )
    original_conf = spark.conf.getAll
    assert (
        unigrams.compute_unigram_scores(docs, unigrams.count_tokens(docs)).count()
        == 2000
    )
    assert bloom_lm.score(docs, bloom_lm.train(docs)).count() == 2000
    assert spark.conf.getAll == original_conf


def test_sharded_scoring_bounds_row_group_size_and_matches_broadcast(
    spark, monkeypatch
):
    original_materialize = bloom_lm.materialize
    row_groups = []

    def materialize_and_record_row_groups(df, **kwargs):
        materialized_df = original_materialize(df, **kwargs)
        for footer in map(pq.read_metadata, materialized_df.inputFiles()):
            row_groups.extend(map(footer.row_group, range(footer.num_row_groups)))
        return materialized_df

    monkeypatch.setattr(bloom_lm, "materialize", materialize_and_record_row_groups)
    text_expr = "array_join(transform(sequence(1, 1000), n -> hash(id, n) % 500000), ' ') AS text"
    docs = spark.range(0, 2500, 1, 1).selectExpr("id AS doc_id", text_expr)
    docs = docs.withColumn("key", row_key("doc_id", "text"))
    # With this many shards, some are empty and return no lookup results.
    model = bloom_lm.train(
        docs.limit(1).selectExpr("left(text, 400) AS text"), shard_text_bytes=10
    )
    sharded_scores = bloom_lm.score(docs, model, "key", max_broadcast_bytes=0)
    assert dict(sharded_scores.collect()) == dict(
        bloom_lm.score(docs, model, "key").collect()
    )
    assert max(group.total_byte_size for group in row_groups) < 12 << 20


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["a b"])
    model = bloom_lm.train(empty_df)
    assert row_multiset(bloom_lm.score(docs, model)) == row_multiset([(0, 0.0)])
    assert bloom_lm.score(empty_df, model).collect() == []
    baseline_scores = unigrams.compute_unigram_scores(
        docs, unigrams.count_tokens(empty_df)
    )
    assert row_multiset(baseline_scores) == row_multiset([(0, 3, 0, 0, 0.0)])
