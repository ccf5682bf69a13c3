"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). A count is quantised
to its bit length, ``q``, and the n-gram is inserted once for each level from 1 to ``q``. A lookup
probes successive levels until the first miss, so it never underestimates the level and rarely
overestimates it. All n-grams in the corpus are stored, without pruning.

The filter is built in shards of bounded size, which are broadcast if their total size is small
enough. Otherwise the lookups are shuffled to the shards, with the same result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    monotonically_increasing_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from meterhouse.errors import SettingsError
from meterhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    BatchIterator,
    bounded,
    lookup_sorted,
    mix,
    lengths_to_offsets,
    pack,
    pack_by_shard,
    with_memory_release,
    run_bounds,
    run_start_mask,
    unpack,
)
from meterhouse.llm.columns import utf8
from meterhouse.llm.unigrams import (
    BATCH_BYTES,
    SMOOTHING,
    limit_batch_size,
    smoothing_denominator,
    tokenise,
)
from meterhouse.sources.scratch import (
    WIDE_ROW_WRITE_OPTIONS,
    RollingCheckpoint,
    materialize,
)

ORDER = 2
# This many bits per insertion gives a false positive rate of about 1%.
BITS_PER_ENTRY = 12
MAX_BROADCAST_BYTES = 256 << 20
# Bytes of training text per shard; each n-gram order has its own set of shards.
SHARD_TEXT_BYTES = 8 << 20

_BITS_PER_PROBE = 5
_MAX_LEVEL = 63
_START_TOKEN_HASH = np.uint64(1)
# Estimated count for each level: the midpoint of its range.
_COUNT_BY_LEVEL = np.append(0, 1.5 * 2.0 ** np.arange(_MAX_LEVEL) - 0.5)
# For a context seen c times, the lower-order estimate has weight _PRIOR + c ** _NOVELTY. The second
# term uses Heaps' law to approximate the distinct successor count used in Witten-Bell smoothing.
_PRIOR, _NOVELTY = 50, 0.8

LevelLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ModelMetadata:
    """Metadata needed for scoring: the n-gram order, shards per order and training totals."""

    order: int
    n_shards: int
    n_tokens: int = 0
    n_distinct: int = 0

    def ngram_keys(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each order, the key of the n-gram ending at each token.

        A key holds the shard id in its high 32 bits and a fingerprint in its low 32 bits.
        """
        hashes = np.zeros(len(tokens), np.uint64)
        for context_len in range(self.order):
            contexts = np.roll(hashes, 1)
            contexts[np.cumsum(lengths) - lengths] = (
                _START_TOKEN_HASH if context_len else 0
            )
            hashes = mix(contexts * GOLDEN_RATIO_64 + tokens.view(np.uint64))
            shards = (hashes >> 32) % self.n_shards + context_len * self.n_shards
            yield (shards << 32 | hashes & 0xFFFFFFFF).view(np.int64)

    def log_probabilities(
        self, tokens: np.ndarray, lengths: np.ndarray, lookup_levels: LevelLookup
    ) -> np.ndarray:
        """Return each text's log10 probability, interpolating from unigrams up to the full order.

        An n-gram's count is capped by those of its prefix and suffix, which removes most false
        positives. The start token has the same count as the end token that precedes it in a batch.
        """
        keys_by_order = self.ngram_keys(tokens, lengths)
        levels = lookup_levels(next(keys_by_order))
        denominator = smoothing_denominator(self.n_tokens, self.n_distinct)
        probability = np.minimum((_COUNT_BY_LEVEL[levels] + SMOOTHING) / denominator, 1)
        for keys in keys_by_order:
            context_levels = np.roll(levels, 1)
            levels = np.minimum(lookup_levels(keys), np.minimum(context_levels, levels))
            weight = (_PRIOR + _COUNT_BY_LEVEL**_NOVELTY)[context_levels]
            probability = (_COUNT_BY_LEVEL[levels] + weight * probability) / (
                _COUNT_BY_LEVEL[context_levels] + weight
            )
            levels[np.cumsum(lengths) - 1] = context_levels[0]
        return np.add.reduceat(np.log10(probability), np.cumsum(lengths) - lengths)


@dataclass(frozen=True)
class BloomModel:
    """A trained model: metadata, a materialized ``(shard, bits)`` table and its size in bytes."""

    shape: ModelMetadata
    shards: DataFrame
    n_bytes: int


def train(
    docs: DataFrame,
    order: int = ORDER,
    bits_per_entry: int = BITS_PER_ENTRY,
    text_col: str = "text",
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> BloomModel:
    """Count all n-grams up to ``order`` and store the counts in a sharded Bloom filter.

    Counts are pre-aggregated per batch to avoid shuffle skew from frequent n-grams. Null text is
    a single end token, duplicate rows are each counted, and empty input gives an empty model.
    """
    if order < 1 or bits_per_entry < 4:
        raise SettingsError(
            "the order must be at least 1, and an entry needs at least 4 bits"
        )
    texts = docs.select(utf8(text_col).alias("text"))
    n_text_bytes = texts.agg(zeroifnull(F.sum(length("text") + 1))).first()[0]
    metadata = ModelMetadata(order, n_text_bytes // shard_text_bytes + 1)

    def count_ngrams(batches: BatchIterator) -> BatchIterator:
        for batch in bounded(batches, "text", 2 * BATCH_BYTES):
            for keys in metadata.ngram_keys(*tokenise(batch["text"])):
                keys, counts = np.unique(keys, return_counts=True)
                fingerprints = keys.astype("u4")
                counts = counts.astype("u4")
                yield pack_by_shard(keys >> 32, prints=fingerprints, counts=counts)

    def build_shard(rows: pa.Table) -> pa.Table:
        fingerprints, counts = (
            unpack(rows[column], "u4")[0] for column in ("prints", "counts")
        )
        entries = np.sort(fingerprints.astype(np.uint64) << 32 | counts)
        starts = run_bounds(entries >> 32)[:-1]
        totals = np.add.reduceat(entries & 0xFFFFFFFF, starts)
        bits = build_bloom_filter(
            entries[starts] >> 32, totals, bits_per_entry
        ).tobytes()
        stats = {"n_distinct": [len(totals)], "n_seen": [int(totals.sum())]}
        return pa.table({"shard": rows["shard"][:1], "bits": [bits], **stats})

    filters_df = (
        texts.mapInArrow(
            with_memory_release(count_ngrams),
            "shard long, prints binary, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(
            build_shard, "shard long, bits binary, n_distinct long, n_seen long"
        )
    )
    with limit_batch_size(docs):
        shards = materialize(
            filters_df.withColumn("n_bytes", length("bits")),
            options=WIDE_ROW_WRITE_OPTIONS,
        )
    is_unigram_shard = col("shard") < metadata.n_shards
    unigram_stats = [
        when(is_unigram_shard, col(column)) for column in ("n_seen", "n_distinct")
    ]
    *totals, n_bytes = shards.agg(
        *(zeroifnull(F.sum(c)) for c in [*unigram_stats, "n_bytes"])
    ).first()
    trained_metadata = ModelMetadata(order, metadata.n_shards, *totals)
    return BloomModel(trained_metadata, shards.select("shard", "bits"), n_bytes)


def score(
    docs: DataFrame,
    model: BloomModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's id and ``score``, the log10 probability of its text and end token.

    Null text is scored as a single end token. Rows with null or duplicate ids are preserved, other
    columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(col(id_col).alias("id"), utf8(text_col).alias("text"))
    schema = StructType([texts.schema["id"]]).add("score", "double")
    with limit_batch_size(docs):
        if model.n_bytes <= max_broadcast_bytes:
            scores = _score_broadcast(texts, model, schema)
        else:
            scores = RollingCheckpoint(texts).advance(
                lambda df: _score_sharded(df, model, schema)
            )
    return scores.toDF(id_col, "score")


def build_bloom_filter(
    prints: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a log-frequency Bloom filter as an array of 64-bit words.

    Each fingerprint in ``prints`` is inserted at every level up to its quantised count.
    """
    levels = np.frexp(counts.astype(np.float64))[1]
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        prints = prints[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_probe(prints, level, np.uint64(len(words))))
    return words


def read_levels(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, prints: np.ndarray
) -> np.ndarray:
    """Count the consecutive levels that contain each fingerprint in its slice of ``words``."""
    levels = np.zeros(len(prints), np.uint8)
    active = np.flatnonzero(sizes)
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _probe(
            prints[active], level, sizes[active].astype(np.uint64)
        )
        active = active[words[starts[active] + word_indices] & masks == masks]
        if not active.size:
            break
        levels[active] = level
    return levels


def _probe(
    prints: np.ndarray, level: int, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one word index and bitmask per fingerprint, so a probe is a single memory access."""
    hashes = mix(prints.astype(np.uint64) | np.uint64(level << 32))
    masks = np.zeros(len(prints), np.uint64)
    for shift in range(0, 6 * _BITS_PER_PROBE, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks


def _score_broadcast(
    texts: DataFrame, model: BloomModel, schema: StructType
) -> DataFrame:
    metadata, offset = model.shape, 0
    words = np.empty(model.n_bytes // 8, np.uint64)
    extents = np.zeros((2, metadata.order * metadata.n_shards), np.int64)
    for shard, bits in model.shards.toLocalIterator():
        extents[:, shard] = offset, len(bits) // 8
        words[offset : offset + len(bits) // 8] = np.frombuffer(bits, np.uint64)
        offset += len(bits) // 8
    broadcast_filter = texts.sparkSession.sparkContext.broadcast((words, extents))

    def lookup_levels(keys: np.ndarray) -> np.ndarray:
        all_words, all_extents = broadcast_filter.value
        encoded = pa.array(keys).dictionary_encode()
        unique_keys = encoded.dictionary.to_numpy()
        levels = read_levels(
            all_words, *all_extents[:, unique_keys >> 32], unique_keys.astype("u4")
        )
        return levels[encoded.indices.to_numpy()]

    def score_batches(batches: BatchIterator) -> BatchIterator:
        for batch in bounded(batches, "text", BATCH_BYTES // 2):
            scores = metadata.log_probabilities(*tokenise(batch["text"]), lookup_levels)
            yield pa.record_batch({"id": batch["id"], "score": scores})

    scores = materialize(texts.mapInArrow(with_memory_release(score_batches), schema))
    broadcast_filter.destroy()
    return scores


def _score_sharded(
    texts: DataFrame, model: BloomModel, schema: StructType
) -> DataFrame:
    """Materialize tokenised texts in chunks, look up their n-grams by shard, and score each chunk.

    Each lookup sends a fingerprint and returns a one-byte level, matched to its n-gram by position.
    A task holds only one shard, or one chunk and its lookup results, in memory at a time.
    The ``parcel`` column is the chunk id.
    """
    metadata = model.shape

    def encode_chunks(batches: BatchIterator) -> BatchIterator:
        for batch in bounded(batches, "text", BATCH_BYTES // 2):
            tokens, lengths = tokenise(batch["text"])
            encoded = pa.array(tokens).dictionary_encode()
            vocab = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(vocab)))
            ids = pa.ListArray.from_arrays([0, batch.num_rows], batch["id"])
            arrays = {"distinct": vocab, "codes": codes, "lengths": lengths}
            yield pa.record_batch(
                {"ids": ids, **{k: [v.tobytes()] for k, v in arrays.items()}}
            )

    def decode_chunk(
        chunk: pa.RecordBatch | pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a chunk's tokens, per-text token counts and sorted distinct n-gram keys."""
        vocab, lengths = (
            unpack(chunk[name], "i8")[0] for name in ("distinct", "lengths")
        )
        tokens = vocab[unpack(chunk["codes"], np.min_scalar_type(len(vocab)).name)[0]]
        keys = np.sort(np.concatenate(list(metadata.ngram_keys(tokens, lengths))))
        return tokens, lengths, keys[run_start_mask(keys)]

    def build_lookup_requests(batches: BatchIterator) -> BatchIterator:
        for chunk in bounded(batches, "codes", 1):
            *_, keys = decode_chunk(chunk)
            requests = pack_by_shard(keys >> 32, prints=keys.astype("u4"))
            yield requests.append_column(
                "parcel", pa.repeat(chunk["parcel"][0], requests.num_rows)
            )

    def score_chunk(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        tokens, lengths, keys = decode_chunk(chunk)
        has_result = np.isin(keys >> 32, lookup_results["shard"].to_numpy())
        levels = np.zeros(len(keys), np.uint8)
        levels[has_result] = unpack(lookup_results.sort_by("shard")["levels"], "u1")[0]
        scores = metadata.log_probabilities(
            tokens, lengths, lambda k: lookup_sorted(keys, levels, k)
        )
        return pa.table(
            {"id": chunk["ids"].combine_chunks().flatten(), "score": scores}
        )

    ids_field = StructField("ids", ArrayType(schema["id"].dataType))
    payload_schema = StructType.fromDDL(
        "`distinct` binary, codes binary, lengths binary"
    )
    chunks = texts.mapInArrow(
        with_memory_release(encode_chunks), StructType([ids_field, *payload_schema])
    )
    chunks = chunks.withColumn("parcel", monotonically_increasing_id())
    chunks = materialize(chunks, options=WIDE_ROW_WRITE_OPTIONS)
    lookup_results = (
        chunks.drop("ids")
        .mapInArrow(
            with_memory_release(build_lookup_requests),
            "shard long, prints binary, parcel long",
        )
        .unionByName(model.shards, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", isnull("bits"))
        .mapInArrow(
            with_memory_release(_lookup_shard_levels),
            "parcel long, shard long, levels binary",
        )
    )
    cogrouped = chunks.groupBy("parcel").cogroup(lookup_results.groupBy("parcel"))
    # Materializing makes every field of the id nullable, and Arrow requires an exact type match.
    stored_id_field = StructField("id", chunks.schema["ids"].dataType.elementType)
    return cogrouped.applyInArrow(
        score_chunk, StructType([stored_id_field, schema["score"]])
    )


def _lookup_shard_levels(batches: BatchIterator) -> BatchIterator:
    """Look up the level of each requested fingerprint in its shard.

    Input must be sorted by shard, with each shard's ``bits`` row before its lookup requests.
    """
    loaded_shard, words = None, None
    for batch in bounded(batches, "prints", BATCH_BYTES // 4):
        for start, stop in pairwise(run_bounds(batch["shard"].to_numpy())):
            rows = batch.slice(start, stop - start)
            shard = rows["shard"][0].as_py()
            if rows["bits"][0].is_valid:
                loaded_shard = shard
                words = np.frombuffer(rows["bits"][0].as_py(), np.uint64)
                rows = rows.slice(1)
            if shard == loaded_shard:
                fingerprints, n_fingerprints = unpack(rows["prints"], "u4")
                extents = np.zeros(len(fingerprints), np.int64), np.full(
                    len(fingerprints), len(words)
                )
                levels = read_levels(words, *extents, fingerprints)
                results = rows.select(["parcel", "shard"])
                yield results.append_column(
                    "levels", pack(levels, lengths_to_offsets(n_fingerprints))
                )
