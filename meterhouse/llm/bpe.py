"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

Texts are split into words. Each word that is not in the partition's cache is expanded to one row
per byte, and a recursive query merges its leftmost lowest-rank pair until no mergeable pair remains.
Decoding joins token ids to their bytes and concatenates them in order. Neither requires a shuffle.
"""

import base64
from collections.abc import Iterable, Sequence
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from meterhouse.errors import SettingsError
from meterhouse.llm.arrays import (
    BatchIterator,
    bounded,
    concat_ranges,
    lengths_to_offsets,
    pack,
    release_freed_memory,
    with_memory_release,
    unpack,
)
from meterhouse.llm.columns import text_or_empty
from meterhouse.llm.splitting import SPLIT_PATTERN, WordSplitter
from meterhouse.operators.sizing import estimated_bytes

# Maximum size of a rank file, since it is broadcast to every executor.
MAX_VOCABULARY_BYTES = 64 << 20

_BATCH_BYTES = 1536 << 10
_DECODED_ID_BYTES = 1 << 20
_PARTITION_BYTES = 128 << 20
_MERGE_BATCH_BYTES = 192 << 10
_MAX_CACHED_WORDS = 1_000_000
# BPE merging is quadratic in word length, so long words are encoded in segments.
_SEGMENT_BYTES = 64
_BOUNDARY_TOKENS = 4

# Each row holds a token covering bytes [start, stop) of a word, and the next token up to next_stop.
# A merge drops the pair's first row, extends its second, and updates the preceding row.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next_stop, next_token, settled) AS (
    SELECT word, start, start + 1, token, start + 2, next_token, false FROM word_bytes
    UNION ALL
    SELECT
        t.word,
        if(t.stop = best.stop, best.start, t.start),
        t.stop,
        if(t.stop = best.stop, best.rank, t.token),
        if(t.stop = best.start, best.stop, t.next_stop),
        if(t.stop = best.start, best.rank, t.next_token),
        best.word IS NULL
    FROM tokens AS t
    LEFT JOIN (
        SELECT word, (pair >> 40)::INTEGER AS rank, (pair >> 20 & 1048575)::INTEGER AS start,
            (pair & 1048575)::INTEGER AS stop
        FROM (
            SELECT word, min((rank::BIGINT << 40) + (start::BIGINT << 20) + next_stop) AS pair
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT settled
            GROUP BY word
        )
    ) AS best ON best.word = t.word
    WHERE NOT t.settled AND t.start IS DISTINCT FROM best.start
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

DECODE_TEXTS_SQL = """
SELECT item, unhex(string_agg(digits, '' ORDER BY place)) AS decoded, count(*) AS n_tokens
FROM given JOIN vocabulary USING (token)
GROUP BY item
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read BPE ranks from a local file with a base64 token and its rank on each line."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise SettingsError(f"{path} is too large to copy to every executor")
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise SettingsError(f"{path} does not rank every single byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    *,
    packed: bool = False,
    decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens`` and ``token_ids``. Special tokens are not recognised.

    Token ids are an array or, if ``packed``, little-endian unsigned 32-bit integers in one binary
    value. Null text yields no tokens, and texts and words are never truncated. Null or duplicate
    row ids are preserved, other columns are ignored, and empty input yields empty output.
    The pattern's letter and digit classes follow tiktoken's Unicode version.

    With ``decoded``, token ids are also decoded as in ``decode``, but in the same Python worker.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast((ranks, _build_merge_table(ranks)))
    splitter = WordSplitter(pattern)

    def encode_partition(batches: BatchIterator) -> BatchIterator:
        with _connect(broadcast_vocab.value[0]) as connection:
            encoder = WordEncoder(connection, *broadcast_vocab.value)
            for batch in bounded(batches, "text", _BATCH_BYTES):
                words = splitter.split(batch["text"])
                word_dict = words.flatten().dictionary_encode()
                word_tokens = encoder.encode(word_dict.dictionary).take(
                    word_dict.indices
                )
                offsets = word_tokens.offsets.take(words.offsets).to_numpy()
                ids = word_tokens.flatten().to_numpy().astype("<i4", copy=False)
                ids_array = (
                    pack(ids, offsets)
                    if packed
                    else pa.ListArray.from_arrays(offsets, ids)
                )
                n_tokens = np.diff(offsets).astype(np.int64)
                output = pa.record_batch(
                    [batch["id"], n_tokens, ids_array], names=schema.names[:3]
                )
                yield from (
                    _decode_batches(connection, [output], "token_ids")
                    if decoded
                    else [output]
                )
                # Arrow, NumPy and DuckDB cannot reuse each other's freed memory.
                release_freed_memory()

    text = make_valid_utf8(text_or_empty(text_col))
    texts = docs.select(col(id_col).alias("id"), text.alias("text"))
    new_fields = StructType.fromDDL(
        f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    if decoded:
        new_fields.add("decoded", "binary")
    # Larger partitions improve the word cache hit rate.
    n_partitions = max(sc.defaultParallelism, estimated_bytes(docs) // _PARTITION_BYTES)
    coalesced = texts.coalesce(min(n_partitions, 2**31 - 1))
    schema = StructType([texts.schema["id"], *new_fields])
    return coalesced.mapInArrow(
        with_memory_release(encode_partition), schema
    ).withColumnRenamed("id", id_col)


def decode(
    encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed or array token ids to bytes, adding or replacing the ``decoded`` column.

    Null or empty ids yield empty bytes. A row with an out-of-vocabulary id yields null.
    """
    encoded = encoded.drop("decoded")
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode_partition(batches: BatchIterator) -> BatchIterator:
        with _connect(broadcast_vocab.value) as connection:
            yield from _decode_batches(connection, batches, ids_col)

    schema = StructType([*encoded.schema, *StructType.fromDDL("decoded binary")])
    return encoded.mapInArrow(with_memory_release(decode_partition), schema)


class WordEncoder:
    """BPE word encoder backed by one DuckDB connection and a bounded word cache."""

    def __init__(self, connection, ranks: dict[bytes, int], merges: pa.Table):
        self._connection = connection
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._byte_ranks = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        connection.from_arrow(merges).create("merges")
        self._forget()

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word in an array of distinct words."""
        lookup_keys = pa.table({"place": np.arange(len(words)), "spelling": words})
        sql = "SELECT place, ids FROM known JOIN asked USING (spelling)"
        cache_hits = _run(self._connection, sql, asked=lookup_keys)
        hit_idx = cache_hits["place"].to_numpy()
        miss_idx = np.setdiff1d(np.arange(len(words)), hit_idx, assume_unique=True)
        is_long = pc.binary_length(words).to_numpy()[miss_idx] > 2 * _SEGMENT_BYTES
        short_words = words.take(miss_idx[~is_long])
        long_words = words.take(miss_idx[is_long])

        short_ids = self._contract(short_words)
        self._remember(short_words, short_ids)
        long_ids = pa.array(self._encode_long(long_words.to_pylist()), short_ids.type)
        all_ids = pa.concat_arrays(
            [*cache_hits["ids"].cast(long_ids.type).chunks, short_ids, long_ids]
        )
        return all_ids.take(
            np.argsort(np.concatenate([hit_idx, miss_idx[~is_long], miss_idx[is_long]]))
        )

    def _forget(self) -> None:
        """Reset the cache to the vocabulary, since a word that is itself a token needs no merging."""
        sql = "CREATE OR REPLACE TABLE known AS SELECT spelling, [token] AS ids FROM vocabulary"
        self._connection.execute(sql)
        self._n_remembered = 0

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        if self._n_remembered > _MAX_CACHED_WORDS:
            self._forget()
        self._connection.from_arrow(
            pa.table({"spelling": words, "ids": ids})
        ).insert_into("known")
        self._n_remembered += len(words)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for batch in bounded(
            [pa.record_batch({"word": words})], "word", _MERGE_BATCH_BYTES
        ):
            byte_values, lengths = unpack(batch["word"], "u1")
            tokens = self._byte_ranks[byte_values]
            next_tokens = np.roll(tokens, -1)
            next_tokens[np.cumsum(lengths) - 1] = -1
            columns = {
                "word": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
                "start": concat_ranges(lengths).astype(np.int32),
                "token": tokens,
                "next_token": next_tokens,
            }
            merged = _run(self._connection, BPE_MERGE_SQL, word_bytes=pa.table(columns))
            offsets = lengths_to_offsets(np.bincount(merged["word"].to_numpy())).astype(
                np.int32
            )
            chunks.append(
                pa.ListArray.from_arrays(offsets, merged["token"].combine_chunks())
            )
        return pa.concat_arrays(chunks)

    def _encode_long(self, words: list[bytes]) -> list[list[int]]:
        """Batch-encode all segments, then their likely boundary spans, and join the results."""
        cache: dict[bytes, list[int]] = {}
        segmented = [
            [w[i : i + _SEGMENT_BYTES] for i in range(0, len(w), _SEGMENT_BYTES)]
            for w in words
        ]
        self._learn(cache, chain(*segmented))
        adjacent_pairs = chain(*map(pairwise, segmented))
        boundaries = [
            cache[a][-_BOUNDARY_TOKENS:] + cache[b][:_BOUNDARY_TOKENS]
            for a, b in adjacent_pairs
        ]
        self._learn(cache, map(self._spell, boundaries))
        return [self._splice(cache, segments) for segments in segmented]

    def _splice(
        self, cache: dict[bytes, list[int]], segments: list[bytes]
    ) -> list[int]:
        """Combine encoded segments into the exact encoding of the whole word.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of
        its own bytes. Each boundary is therefore re-encoded over a growing span until the span's
        outermost tokens are unchanged.
        """
        ids = list(cache[segments[0]])
        for segment in segments[1:]:
            next_ids = cache[segment]
            radius = _BOUNDARY_TOKENS
            while True:
                boundary_ids = ids[-radius:] + next_ids[:radius]
                self._learn(cache, [boundary_bytes := self._spell(boundary_ids)])
                reencoded = cache[boundary_bytes]
                is_left_stable = radius >= len(ids) or reencoded[0] == boundary_ids[0]
                if is_left_stable and (
                    radius >= len(next_ids) or reencoded[-1] == boundary_ids[-1]
                ):
                    break
                radius *= 2
            ids[-radius:] = reencoded + next_ids[radius:]
        return ids

    def _learn(self, cache: dict[bytes, list[int]], pieces) -> None:
        if uncached := list({piece for piece in pieces if piece not in cache}):
            cache.update(
                zip(
                    uncached,
                    self._contract(pa.array(uncached, pa.binary())).to_pylist(),
                )
            )

    def _spell(self, ids: Sequence[int]) -> bytes:
        return b"".join(self._spellings[token] for token in ids)


def _build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build a table of every token pair that merges into a token, with the merged token's rank."""
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return pa.table(list(columns), names=["token", "next_token", "rank"])


def _connect(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    """Open an in-memory vocabulary database, single-threaded because a Spark task has one core."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    tokens = pa.table(
        {"spelling": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
    )
    connection.from_arrow(tokens).project("*, hex(spelling) AS digits").create(
        "vocabulary"
    )
    return connection


def _run(connection, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a query, first copying the Arrow tables into DuckDB so its planner knows their sizes."""
    for name, table in tables.items():
        connection.execute(f"DROP TABLE IF EXISTS {name}")
        connection.from_arrow(table).create(name)
    return pa.table(connection.sql(sql))


def _decode_batches(
    connection, batches: Iterable[pa.RecordBatch], ids_col: str
) -> BatchIterator:
    packed_batches = (
        batch.append_column("decoded", _pack_ids(batch[ids_col])) for batch in batches
    )
    for batch in bounded(packed_batches, "decoded", _DECODED_ID_BYTES):
        decoded = _decode_ids(connection, *unpack(batch["decoded"], "<i4"))
        yield batch.set_column(batch.num_columns - 1, "decoded", decoded)


def _pack_ids(ids: pa.Array) -> pa.Array:
    if not pa.types.is_list(ids.type):
        return ids
    offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    return pack(ids.flatten().fill_null(-1).to_numpy().astype("<i4"), offsets)


def _decode_ids(connection, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    row_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    tokens = pa.table(
        {"item": row_idx, "place": np.arange(len(ids), dtype=np.int32), "token": ids}
    )
    decoded = [None if length else b"" for length in lengths]
    for row in _run(connection, DECODE_TEXTS_SQL, given=tokens).to_pylist():
        if row["n_tokens"] == lengths[row["item"]]:
            decoded[row["item"]] = row["decoded"]
    return pa.array(decoded, pa.binary())
