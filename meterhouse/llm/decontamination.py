"""Detect benchmark items in training documents, even when numbers, names and units differ.

Both sides are converted to templates and joined on token window hashes. A matching window is only a
seed: it gives the offset at which to align the full item with the document. The alignment is a leak
if it is long enough and its slots are consistent: names and units must map one-to-one, while numbers
may vary. Texts are also aligned verbatim, since changing case loses the capitalisation cues.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.llm.alignment import MatchConfig, find_leak_alignments, select_seeds
from meterhouse.llm.arrays import (
    BatchIterator,
    bounded,
    lengths_to_offsets,
    with_memory_release,
    run_bounds,
)
from meterhouse.llm.columns import unique_column_name, row_key, utf8
from meterhouse.llm.templates import Canonicaliser, Tokens
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.sizing import broadcast_if_small
from meterhouse.sources.scratch import materialize

_BATCH_BYTES = 256 << 10
# The Bloom filter drops non-matching windows before the join. It is capped at 32 MB; a benchmark
# that exceeds its capacity only raises the false positive rate.
_MAX_BLOOM_BITS = 1 << 28
_BLOOM_BITS_PER_WINDOW = 256
_SPAN_SCHEMA = pa.schema(
    {
        "templated": pa.bool_(),
        "kinds": pa.list_(pa.int8()),
        "fillers": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int64()),
        "hashes": pa.list_(pa.int64()),
    }
)
_LEAK_METRICS_SCHEMA = pa.schema({"n_matched": pa.int32(), "n_changed": pa.int32()})

_BloomFilter = Callable[[np.ndarray], np.ndarray]
# Token spans, each from a single text, with the start offsets and hashes of the windows to join on.
_SpanIterator = Iterator[tuple[Tokens, np.ndarray, np.ndarray]]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (item_id, text) in a document.

    Each row has the document id, ``item_id``, ``n_matched`` (matched tokens) and ``n_changed``
    (slots whose value differs). Null and empty texts on either side never match.
    """
    items = _extract_spans(
        benchmark, "item_id", "text", partial(_select_item_spans, matching=matching)
    )
    n_seeds_by_length = dict(
        items.groupBy(size("kinds")).agg(F.sum(size("hashes"))).collect()
    )
    select_passages = partial(
        _select_passage_spans,
        widths=sorted(set(map(matching.width, n_seeds_by_length))),
        sieve=_build_bloom_filter(
            items.select(explode("hashes").alias("hash")),
            sum(n_seeds_by_length.values()),
        ),
        reach=max(n_seeds_by_length, default=0) + matching.max_drift,
    )
    passages = _extract_spans(docs, id_col, text_col, select_passages)
    leaks = _verify_candidates(
        _find_candidates(passages, items, matching.max_drift), matching
    )
    return leaks.toDF(id_col, "item_id", "n_matched", "n_changed")


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, a ``contaminated`` flag, and the item and metrics of its longest leak.

    Rows with a null or duplicate id are each evaluated on their own text. Other columns are ignored.
    An empty benchmark flags no rows, and empty ``docs`` yields an empty report.
    """
    keyed_docs = docs.select(
        row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    longest_leaks = (
        find_leaks(keyed_docs, benchmark, matching, "key")
        .groupBy("key")
        .agg(F.max(struct("n_matched", "n_changed", "item_id")).alias("leak"))
    )
    return (
        keyed_docs.select("key")
        .join(longest_leaks, "key", "left")
        .select(
            col("key.id").alias(id_col),
            isnotnull("leak").alias("contaminated"),
            "leak.*",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, leaving the rest unchanged."""
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    contaminated_keys = materialize(
        find_leaks(keyed_docs, benchmark, matching, key_col, text_col).select(key_col)
    )
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), key_col, "left_anti"
    ).drop(key_col)


def _find_candidates(
    passages: DataFrame, items: DataFrame, max_drift: int
) -> DataFrame:
    """Return one row per group of nearby ``shifts``, with the item and the tokens it may span."""

    def explode_windows(spans: DataFrame, side: str) -> DataFrame:
        exploded = spans.select(
            "serial", "templated", inline(arrays_zip("starts", "hashes"))
        )
        join_key = struct("hashes", "templated")
        return exploded.select(join_key, "serial", "starts").toDF(
            "window", side, f"{side}_start"
        )

    shift, shifts = col("shift"), col("shifts")
    shift_spec = Window.partitionBy("passage", "item").orderBy("shift")
    seed_matches = join_lookup(
        explode_windows(passages, "passage"),
        explode_windows(items, "item"),
        "window",
        spread_by="passage",
    )
    shift_groups = (
        seed_matches.groupBy("passage", "item")
        .agg(collect_set(col("passage_start") - col("item_start")).alias("shifts"))
        .select("passage", "item", explode(shifts).alias("shift"))
        .withColumn("opens", shift - lag(shift).over(shift_spec) > max_drift)
        .withColumn("group", count_if("opens").over(shift_spec))
        .groupBy("passage", "item", "group")
        .agg(sort_array(collect_list(shift)).alias("shifts"))
    )
    item_lookup = items.select("serial", "id", "kinds", "fillers")
    item_lookup = item_lookup.toDF("item", "item_id", "item_kinds", "item_fillers")
    span_start = greatest(shifts[0] - max_drift, lit(0))
    span_length = array_max(shifts) + size("item_kinds") + max_drift - span_start
    slice_args = (span_start + 1).cast("int"), span_length.cast("int")
    return (
        join_lookup(shift_groups, item_lookup, "item", spread_by="passage")
        .join(passages.withColumnRenamed("serial", "passage"), "passage")
        .select(
            "id",
            *item_lookup.columns[1:],
            *(F.slice(name, *slice_args).alias(name) for name in ("kinds", "fillers")),
            transform(shifts, lambda shift: shift - span_start).alias("shifts"),
        )
    )


def _verify_candidates(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the alignments that are long enough and consistent across the full item."""

    def verify_partition(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            items = _tokens_per_row(batch["item_kinds"], batch["item_fillers"])
            passages = _tokens_per_row(batch["kinds"], batch["fillers"])
            leaks = [
                (row_idx, *metrics)
                for row_idx, candidate in enumerate(
                    zip(items, passages, batch["shifts"].to_pylist())
                )
                for metrics in find_leak_alignments(*candidate, matching)
            ]
            yield from _attach_keys(
                batch.select(["id", "item_id"]), leaks, _LEAK_METRICS_SCHEMA
            )

    schema = StructType(
        [
            *candidates.select("id", "item_id").schema,
            *from_arrow_schema(_LEAK_METRICS_SCHEMA),
        ]
    )
    return candidates.mapInArrow(with_memory_release(verify_partition), schema)


def _build_bloom_filter(item_hashes: DataFrame, n_windows: int) -> _BloomFilter:
    """Build a two-probe Bloom filter as a function from hashes to the indices of possible matches."""
    n_bits = min(_MAX_BLOOM_BITS, _BLOOM_BITS_PER_WINDOW << n_windows.bit_length())
    hash_halves = array(col("hash"), shiftrightunsigned("hash", 32))
    nonzero_words = (
        item_hashes.select(explode(hash_halves).alias("half"))
        .groupBy(shiftright(col("half").bitwiseAND(n_bits - 1), 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(half & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = item_hashes.sparkSession.sparkContext.broadcast(bitset)

    def is_set(bits: np.ndarray) -> np.ndarray:
        return broadcast_bitset.value[(bits & n_bits - 1) >> 6] >> (bits & 63) & 1 == 1

    def find_possible_matches(hashes: np.ndarray) -> np.ndarray:
        hit_idx = np.flatnonzero(is_set(hashes.view(np.int64)))
        return hit_idx[is_set(hashes[hit_idx].view(np.int64) >> 32)]

    return find_possible_matches


def _select_item_spans(tokens: Tokens, matching: MatchConfig) -> _SpanIterator:
    """Yield each benchmark item as one span with its seeds, skipping items that are too short."""
    for start, stop in pairwise(run_bounds(tokens.row).tolist()):
        if stop - start >= min(matching.min_item_tokens, matching.window):
            item = tokens[start:stop]
            yield item, *select_seeds(item, matching.width(stop - start))


def _select_passage_spans(
    tokens: Tokens, widths: Sequence[int], sieve: _BloomFilter, reach: int
) -> _SpanIterator:
    """Yield the spans within ``reach`` tokens of windows that pass the Bloom filter ``sieve``."""
    hits = []
    for width in widths:
        starts, hashes = tokens.windows(width)
        if (hit_idx := sieve(hashes)).size:
            hits.append((starts[hit_idx], hashes[hit_idx]))
    if not hits:
        return
    starts, hashes = map(np.concatenate, zip(*hits))
    order = np.argsort(starts)
    starts, hashes = starts[order], hashes[order]
    row_idx = tokens.row[starts]
    span_starts = np.maximum(starts - reach, np.searchsorted(tokens.row, row_idx))
    span_stops = np.minimum(
        starts + reach, np.searchsorted(tokens.row, row_idx, "right")
    )
    split_points = np.flatnonzero(span_starts[1:] >= span_stops[:-1]) + 1
    for low, high in pairwise([0, *split_points, len(starts)]):
        span_start = span_starts[low]
        yield tokens[span_start : span_stops[high - 1]], starts[
            low:high
        ] - span_start, hashes[low:high]


def _extract_spans(
    df: DataFrame,
    id_col: str,
    text_col: str,
    select_spans: Callable[[Tokens], _SpanIterator],
) -> DataFrame:
    """Extract and materialize verbatim and templated spans, each with a unique ``serial`` id."""

    def extract_partition(batches: BatchIterator) -> BatchIterator:
        canonicaliser = Canonicaliser()
        for batch in bounded(batches, "text", _BATCH_BYTES):
            texts = [
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            ]
            records = []
            for templated, tokens in zip((False, True), canonicaliser.read(texts)):
                for span, starts, hashes in select_spans(tokens):
                    token_arrays = span.kind.view(np.int8), span.value.view(np.int64)
                    records.append(
                        (
                            span.row[0],
                            templated,
                            *token_arrays,
                            starts,
                            hashes.view(np.int64),
                        )
                    )
            yield from _attach_keys(batch.select(["id"]), records, _SPAN_SCHEMA)

    texts = df.select(col(id_col).alias("id"), utf8(text_col).alias("text"))
    schema = StructType([texts.schema["id"], *from_arrow_schema(_SPAN_SCHEMA)])
    spans = texts.mapInArrow(with_memory_release(extract_partition), schema)
    return materialize(spans.withColumn("serial", monotonically_increasing_id()))


def _tokens_per_row(kinds: pa.ListArray, values: pa.ListArray) -> Iterator[Tokens]:
    lengths = kinds.value_lengths().to_numpy()
    tokens = Tokens(
        np.repeat(np.arange(len(lengths)), lengths),
        kinds.flatten().to_numpy().view(np.uint8),
        values.flatten().to_numpy().view(np.uint64),
    )
    return (tokens[start:stop] for start, stop in pairwise(lengths_to_offsets(lengths)))


def _attach_keys(
    keys: pa.RecordBatch, records: Sequence[tuple], schema: pa.Schema
) -> BatchIterator:
    """Convert ``(row_idx, *values)`` tuples to a batch, replacing each index with that row's keys."""
    if records:
        row_idx, *columns = zip(*records)
        values = [
            pa.array(column, field.type) for column, field in zip(columns, schema)
        ]
        yield pa.record_batch(
            keys.take([*row_idx]).columns + values, keys.schema.names + schema.names
        )
