"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Exact duplicates share a fingerprint and are searched once. Each distinct fingerprint is indexed in
one bucket per partition of its bits, then compared with the candidates in the buckets selected by
``pigeonhole``. The search is exact: no matching pair is missed, and bucket sizes are not capped.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    pmod,
    xxhash64,
)

from meterhouse.errors import SettingsError
from meterhouse.llm.arrays import BatchIterator, bounded, with_memory_release
from meterhouse.llm.columns import unique_column_name, positions, row_key, utf8
from meterhouse.llm.pigeonhole import (
    N_BITS,
    SearchPlan,
    compute_bucket_keys,
    plan_search,
)
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.sizing import broadcast_if_small
from meterhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Buckets with more fingerprints than this are split into tiles that are verified independently.
TILE_SIZE = 4096

_BATCH_BYTES = 4 << 20
_PROBES_PER_BATCH = 1 << 18


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in over half of the text's XXH64 shingle hashes, as a signed integer.

    ASCII letters are lowercased. Text shorter than a shingle is one shingle; blank text returns 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    digests = b"".join(
        [xxhash.xxh64_digest(b" ".join(shingle), SEED) for shingle in shingles]
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, N_BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and ``fingerprint`` of every row, without a shuffle."""

    def hash_batches(batches: BatchIterator) -> BatchIterator:
        for batch in bounded(batches, "text", _BATCH_BYTES):
            fingerprints = [
                compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"id": batch["id"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    texts = docs.select(col(id_col).alias("id"), utf8(text_col).alias("text"))
    schema = texts.select("id", lit(0).cast("long").alias("fingerprint")).schema
    return texts.mapInArrow(
        with_memory_release(hash_batches), schema
    ).withColumnRenamed("id", id_col)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the lowest id in its component).

    Null and blank texts have fingerprint 0 and are matched normally. Rows with null or duplicate
    ids are preserved; ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise SettingsError(
            "shingles need at least one word, and distances run from 0 to 15"
        )
    fingerprints = compute_fingerprints(docs, shingle_words, id_col, text_col).toDF(
        "id", "fingerprint"
    )
    fingerprints = materialize(fingerprints)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("n_docs")
        )
    )
    roots = connected_components(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    groups = with_roots.groupBy("root").agg(
        F.min("id").alias("lowest"), F.sum("n_docs").alias("n")
    )
    duplicate_groups = materialize(groups.filter("n > 1").drop("n"))
    labels = join_lookup(with_roots, duplicate_groups, "root", spread_by="fingerprint")
    labels = materialize(labels.select("fingerprint", "lowest"))
    labelled = join_lookup(fingerprints, labels, "fingerprint", "left", spread_by="id")
    component_id = coalesce("lowest", "id").alias("component_id")
    return labelled.select(col("id").alias(id_col), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the lowest id (nulls last) in each near-duplicate group, unchanged.

    Ties on id are broken by text, and identical rows are kept once. Null and blank texts form one
    group. Other columns pass through, and empty input gives an empty result.
    """
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    groups = find_near_duplicate_groups(
        keyed_docs, shingle_words, max_distance, key_col, text_col
    )
    is_canonical = (col(key_col) == col("component_id")).alias("leads")
    duplicates = materialize(
        groups.groupBy(key_col, is_canonical).count().filter("count > 1 OR NOT leads")
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates.select(key_col)), key_col, "left_anti"
    )
    if not (repeated_keys := duplicates.filter("leads").select(key_col)).isEmpty():
        canonical_copies = keyed_docs.join(
            broadcast_if_small(materialize(repeated_keys)), key_col, "left_semi"
        )
        deduplicated = deduplicated.union(canonical_copies.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def find_hamming_edges(
    distinct: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges connecting exactly the fingerprints transitively within ``max_distance``.

    Each batch of verified pairs is reduced to a spanning forest inside its task, so a dense group
    yields about one edge per member. A retried task may produce a different forest, so the edges
    are materialized before any shuffle.
    """
    distinct = distinct.select("fingerprint")
    plan = plan_search(distinct, max_distance)
    broadcast_plan = distinct.sparkSession.sparkContext.broadcast(vars(plan))

    def generate_probes(batches: BatchIterator) -> BatchIterator:
        local_plan = SearchPlan(**broadcast_plan.value)
        for batch in batches:
            pending, n_pending = [], 0
            for queries, buckets in local_plan.probes(batch["fingerprint"].to_numpy()):
                pending.append(
                    pa.record_batch({"fingerprint": queries, "bucket": buckets})
                )
                n_pending += len(queries)
                if n_pending >= _PROBES_PER_BATCH:
                    yield pa.concat_batches(pending)
                    pending, n_pending = [], 0
            if pending:
                yield pa.concat_batches(pending)

    def is_neighbour(candidate):
        query = col("fingerprint")
        return (candidate < query) & (
            bit_count(candidate.bitwiseXOR(query)) <= max_distance
        )

    probes = distinct.mapInArrow(
        with_memory_release(generate_probes), "fingerprint long, bucket long"
    )
    candidates = _join_candidates(probes, distinct, plan.partitions, tile_size)
    candidates = candidates.filter(exists("members", is_neighbour))
    neighbours = candidates.select(
        "fingerprint", F.filter("members", is_neighbour).alias("neighbours")
    )
    return materialize(
        neighbours.mapInArrow(_reduce_to_spanning_forests, "node long, root long")
    )


def _join_candidates(
    probes: DataFrame, distinct: DataFrame, partitions: list[list[int]], tile_size: int
) -> DataFrame:
    """Join each probe to its bucket's ``members``, with one tile per row and join key.

    Forces a sort-merge join. Spark estimates both sides to be as small as ``distinct``, although
    each fingerprint has dozens of probes, and would collect them on the driver for a broadcast.
    """

    def assign_buckets(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for partition_index, bits in enumerate(partitions):
                buckets = compute_bucket_keys(fingerprints, bits, partition_index)
                yield pa.record_batch({"fingerprint": fingerprints, "bucket": buckets})

    bucketed = distinct.mapInArrow(assign_buckets, "fingerprint long, bucket long")
    tile_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    skewed_buckets = materialize(tile_counts.filter("n_tiles > 1"))
    bucketed, probes = (
        join_lookup(
            df, skewed_buckets, "bucket", "left", spread_by="fingerprint"
        ).fillna({"n_tiles": 1})
        for df in (bucketed, probes)
    )
    tile_id = pmod(xxhash64("fingerprint"), "n_tiles").alias("tile")
    tiles = bucketed.groupBy("bucket", tile_id).agg(
        collect_list("fingerprint").alias("members")
    )
    all_tile_ids = explode(positions(col("n_tiles")))
    return probes.withColumn("tile", all_tile_ids).join(
        tiles.hint("merge"), ["bucket", "tile"]
    )


def _reduce_to_spanning_forests(batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        queries = batch["fingerprint"].take(pc.list_parent_indices(batch["neighbours"]))
        endpoints = np.concatenate(
            [queries.to_numpy(), batch["neighbours"].flatten().to_numpy()]
        )
        encoded = pa.array(endpoints).dictionary_encode()
        nodes = encoded.dictionary.to_numpy()
        left, right = encoded.indices.to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes))
        while len(left):
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
            is_unmerged = roots[left] != roots[right]
            left = roots[left[is_unmerged]]
            right = roots[right[is_unmerged]]
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )
