"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

A single suffix array would be many times larger than the corpus, so it is split into shards that
are sorted independently:

1. Assign each window of ``min_length`` bytes a content-defined anchor (a minimizer). Shuffle only
   the anchors and positions to find the anchors that occur more than once.
2. Shard the text segments around those anchors by anchor. In each shard, sort the suffixes with
   bucket-pointer refinement and mark all but the earliest window of each bucket as duplicates.
3. Join the duplicate spans back to their documents and remove those bytes.

Hashes are only used to route windows to shards. Equality is checked on the actual bytes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from meterhouse.errors import SettingsError
from meterhouse.llm.arrays import (
    BatchIterator,
    bounded,
    concat_ranges,
    mix,
    lengths_to_offsets,
    pack_by_shard,
    run_start_mask,
    unpack,
)
from meterhouse.llm.columns import utf8
from meterhouse.llm.suffixes import Q, find_anchored_runs, compute_bucket_pointers
from meterhouse.operators.joins import join_lookup
from meterhouse.session import overriding
from meterhouse.sources.scratch import materialize

MIN_LENGTH = 100
# An anchor with more runs than this would skew its shard, so its windows are sharded individually.
SKEW_THRESHOLD_RUNS = 1 << 16
RUNS_PER_SHARD = 1 << 13

_TEXT_BYTES_PER_SHARD = 16 << 20
_BATCH_BYTES = 8 << 20
_SKEW_MARKER = -1
_DOC_KEY = ["doc", "variant"]
_POSITION_KEY = [*_DOC_KEY, "start"]
# Packed run dtypes for the first shuffle. Half the anchor's bits pick the shard; half are stored.
_RUN_TYPES = {
    "anchor": "i4",
    "doc": "i8",
    "variant": "i4",
    "start": "i4",
    "n_windows": "i1",
}
# Without this, shuffle files stay on the executors until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_RUN_SCHEMA = "anchor int, doc long, variant int, start int, n_windows byte"
_SPAN_SCHEMA = "doc long, variant int, start long, stop long"


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    crowded_runs: int = SKEW_THRESHOLD_RUNS,
    runs_per_shard: int = RUNS_PER_SHARD,
) -> DataFrame:
    """Return each row's integer id, ``n_bytes``, ``removed`` duplicate spans and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``min_length``-byte substring that also
    occurs earlier, either under a smaller id or at a lower offset in the same text. Spans are
    maximal half-open ranges from ``start`` to ``stop``, and may split a multi-byte character.

    Null text is treated as empty. Null ids sort last, and texts that share an id are ordered by
    hash. Duplicate rows count as one text and each get the same result. Other columns are ignored,
    and empty input gives empty output.
    """
    if min_length < Q:
        raise SettingsError(f"repeats must be at least {Q} bytes long")
    texts = docs.select(
        col(id_col).cast("long").alias("id"),
        coalesce(col(id_col).cast("long"), lit(2**63 - 1)).alias("doc"),
        F.hash(utf8(text_col)).alias("variant"),
        utf8(text_col).alias("text"),
    )
    with overriding(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        candidates = materialize(_find_candidate_runs(texts, min_length))
    n_shards = candidates.count() // runs_per_shard + 1
    skew_flags = candidates.groupBy("anchor").agg(
        (count("*") > crowded_runs).alias("crowded")
    )
    anchor_shard = pmod(xxhash64("anchor"), lit(n_shards))
    runs = (
        join_lookup(
            candidates,
            materialize(skew_flags.filter("crowded")),
            "anchor",
            "left",
            spread_by="doc",
        )
        .withColumn(
            "shard",
            when(col("crowded"), _SKEW_MARKER).otherwise(anchor_shard).cast("int"),
        )
        .groupBy(*_DOC_KEY)
        .agg(collect_list(struct("shard", "start", "n_windows")).alias("runs"))
    )

    def assign_shards(batches: BatchIterator) -> BatchIterator:
        for batch in bounded(batches, "text", _BATCH_BYTES // 2):
            yield from _shard_segments(batch, min_length, n_shards).to_batches()

    def find_duplicates(segments: pa.Table) -> pa.Table:
        return _find_duplicate_spans(segments, min_length)

    spans = (
        texts.join(runs, _DOC_KEY, "left")
        .mapInArrow(assign_shards, f"{_SPAN_SCHEMA}, stretch binary, shard long")
        .groupBy("shard")
        .applyInArrow(find_duplicates, _SPAN_SCHEMA)
        .groupBy(*_DOC_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )
    schema = "id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return (
        texts.join(spans, _DOC_KEY, "left")
        .mapInArrow(_remove_spans_from_batches, schema)
        .withColumnRenamed("id", id_col)
    )


def _find_candidate_runs(texts: DataFrame, width: int) -> DataFrame:
    """Return the window runs that share an anchor with another run and so may be duplicates.

    Only an anchor's first run in each batch is sharded by anchor. The rest are already known to
    recur and are spread across shards, so an anchor routes at most one run per batch to its shard.
    """
    n_bytes = texts.agg(zeroifnull(F.sum(length("text")))).first()[0]
    n_shards = n_bytes // _TEXT_BYTES_PER_SHARD + 1

    def extract_runs(batches: BatchIterator) -> BatchIterator:
        for batch in bounded(batches, "text", _BATCH_BYTES):
            rows, starts, sizes, anchors = find_anchored_runs(
                *unpack(batch["text"], "u1"), width
            )
            anchors = mix(anchors)
            codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
            is_first = run_start_mask(np.maximum.accumulate(codes))
            shards = (
                np.where(is_first, anchors >> 32, mix(np.arange(len(codes)))) % n_shards
            )
            values = [
                anchors,
                *(batch[name].to_numpy()[rows] for name in _DOC_KEY),
                starts,
                sizes,
            ]
            columns = {
                name: v.astype(dtype)
                for (name, dtype), v in zip(_RUN_TYPES.items(), values)
            }
            yield pack_by_shard(shards, **columns, recurs=np.bincount(codes)[codes] > 1)

    def filter_recurring(rows: pa.Table) -> pa.Table:
        runs = pa.table(
            {name: unpack(rows[name], dtype)[0] for name, dtype in _RUN_TYPES.items()}
        )
        codes = runs["anchor"].combine_chunks().dictionary_encode().indices.to_numpy()
        return runs.filter(
            unpack(rows["recurs"], "?")[0] | (np.bincount(codes)[codes] > 1)
        )

    packed_schema = ", ".join(f"{name} binary" for name in [*_RUN_TYPES, "recurs"])
    # Sort so that a retried task builds the same batches and assigns each run to the same shard.
    packed_runs = texts.sortWithinPartitions(*_DOC_KEY).mapInArrow(
        extract_runs, f"shard long, {packed_schema}"
    )
    return packed_runs.groupBy("shard").applyInArrow(filter_recurring, _RUN_SCHEMA)


def _shard_segments(batch: pa.RecordBatch, width: int, n_shards: int) -> pa.Table:
    """Return each run's bytes and shard. Duplicates within the batch are emitted as spans only."""
    rows = pc.list_parent_indices(batch["runs"])
    runs = batch["runs"].flatten()
    starts = runs.field("start").to_numpy().astype(np.int64)
    stops = starts + runs.field("n_windows").to_numpy() + (width - 1)
    texts = batch["text"].to_pylist()
    slices = zip(rows.to_pylist(), starts.tolist(), stops.tolist())
    segments = pa.table(
        {
            **{name: batch[name].take(rows) for name in _DOC_KEY},
            "start": starts,
            "stop": stops,
            "stretch": pa.array(
                [texts[row][start:stop] for row, start, stop in slices], pa.binary()
            ),
            "shard": runs.field("shard").cast(pa.int64()),
        }
    )
    distinct, duplicates = _split_duplicates(segments)
    spans = _merge_spans(duplicates)
    spans = spans.append_column(
        "shard", [(mix(spans["doc"].to_numpy()) % n_shards).astype("i8")]
    )
    is_skewed = distinct["shard"].to_numpy() == _SKEW_MARKER
    windows = _shard_windows(distinct.filter(is_skewed), width, n_shards)
    return pa.concat_tables(
        [distinct.filter(~is_skewed), windows, spans], promote_options="default"
    )


def _shard_windows(segments: pa.Table, width: int, n_shards: int) -> pa.Table:
    """Explode segments into individual windows, sharded by a hash of each window's bytes."""
    texts = segments["stretch"].to_pylist()
    windows = [
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    ]
    shards = np.array(
        [xxhash.xxh3_64_intdigest(w) % n_shards for w in windows], np.int64
    )
    spans = _window_spans(segments, width)
    spans = spans.append_column("stretch", pa.array(windows, pa.binary()))
    return spans.append_column("shard", [shards])


def _window_spans(segments: pa.Table, width: int, selection=slice(None)) -> pa.Table:
    """Return the span of each window in the segments, optionally filtered by ``selection``."""
    n_windows = pc.binary_length(segments["stretch"]).to_numpy() - (width - 1)
    parents = segments.select(_POSITION_KEY).take(
        np.repeat(np.arange(len(n_windows)), n_windows)[selection]
    )
    starts = parents["start"].to_numpy() + concat_ranges(n_windows)[selection]
    return pa.table(
        [*parents.select(_DOC_KEY).columns, starts, starts + width],
        [*_POSITION_KEY, "stop"],
    )


def _split_duplicates(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split segments into first occurrences and strictly later duplicates, in corpus order."""
    segments = segments.sort_by([(name, "ascending") for name in _POSITION_KEY])
    codes = segments["stretch"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_first = run_start_mask(np.maximum.accumulate(codes))
    is_duplicate = ~is_first & _differs_from_previous(segments, _POSITION_KEY)
    return segments.filter(is_first), segments.select([*_POSITION_KEY, "stop"]).filter(
        is_duplicate
    )


def _find_duplicate_spans(segments: pa.Table, width: int) -> pa.Table:
    """Sort one shard's suffixes and return spans for all but the earliest window per bucket."""
    known_duplicates = segments.select([*_POSITION_KEY, "stop"]).filter(
        segments["stretch"].is_null()
    )
    distinct, duplicate_segments = _split_duplicates(segments.drop_null())
    data, lengths = unpack(distinct["stretch"], "u1")
    n_windows = lengths - (width - 1)
    positions = np.repeat(lengths_to_offsets(lengths)[:-1], n_windows) + concat_ranges(
        n_windows
    )
    buckets = compute_bucket_pointers(data, width)[positions]
    min_positions = np.full(len(data), len(data), np.int32)
    np.minimum.at(min_positions, buckets, positions.astype(np.int32))
    duplicate_windows = _window_spans(
        distinct, width, positions > min_positions[buckets]
    )
    return pa.concat_tables(
        [known_duplicates, duplicate_segments, _merge_spans(duplicate_windows)]
    )


def _differs_from_previous(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.any([run_start_mask(table[name].to_numpy()) for name in columns], axis=0)


def _merge_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans. Starts and stops must both ascend within a document."""
    starts = spans["start"].to_numpy()
    stops = spans["stop"].to_numpy()
    is_start = _differs_from_previous(spans, _DOC_KEY) | (starts > np.roll(stops, 1))
    return (
        spans.select(_POSITION_KEY)
        .filter(is_start)
        .append_column("stop", [stops[np.roll(is_start, -1)]])
    )


def _remove_spans_from_batches(batches: BatchIterator) -> BatchIterator:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    for batch in bounded(batches, "text", _BATCH_BYTES):
        removed, kept = zip(
            *map(_remove_spans, batch["text"].to_pylist(), batch["spans"].to_pylist())
        )
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        columns = {
            "removed": pa.array(removed, spans_type),
            "kept": pa.array(kept, pa.binary()),
        }
        yield pa.record_batch({"id": batch["id"], "n_bytes": n_bytes, **columns})


def _remove_spans(text: bytes, spans: list[dict] | None) -> tuple[list[dict], bytes]:
    """Merge the sorted spans and return them along with the text that remains after removal."""
    merged: list[dict] = []
    for span in spans or ():
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    bounds = [0, *(offset for span in merged for offset in span.values()), len(text)]
    return merged, b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )
