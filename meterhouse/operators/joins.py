"""Skew-aware joins between a large table and a lookup table of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    isnull,
    left,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from meterhouse.functions.cases import any_of
from meterhouse.operators.sizing import broadcast_if_small, fits_broadcast
from meterhouse.operators.skew import find_hot_key_hashes, get_salt_count
from meterhouse.sources.scratch import materialize

# Approximate limit on the number of key range predicates pushed down to one scan.
_MAX_RANGES = 64
# Maximum number of 64-bit words in a broadcast Bloom filter: enough for about ten million keys.
_SIEVE_WORDS = 1 << 20


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Column | str,
) -> DataFrame:
    """Perform an inner, left, semi or anti join to a lookup with about one row per key.

    A small lookup is broadcast. Otherwise a frequent-items sketch finds the hot keys that would
    overload a shuffle partition. Their rows are salted with a hash of ``spread_by``, a
    high-cardinality column, and only the lookup rows for those keys are replicated.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)

    n_salts = get_salt_count(rows)
    is_hot_key = xxhash64(key).isin(find_hot_key_hashes(rows, xxhash64(key)))
    salt = when(is_hot_key, pmod(F.hash(spread_by), lit(n_salts))).otherwise(0)
    salt_values = sequence(lit(0), when(is_hot_key, n_salts - 1).otherwise(0))
    # Equal keys only produce the same hash if they have the same data type.
    lookup = lookup.withColumn(key, col(key).try_cast(rows.schema[key].dataType))
    salted_lookup = lookup.withColumn("_salt", explode(salt_values))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [key, "_salt"], how)
        .drop("_salt")
    )


def semi_join_parent(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    *,
    spread_by: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Semi join to ``parent`` on a foreign key that is expected to match for most rows.

    For a large parent, only the distinct keys are shuffled. The few orphan keys are then removed
    with an anti join, normally a broadcast, so the rows themselves need no shuffle at any scale.
    Pass the rows' distinct ``keys``, if already computed, to avoid an extra scan.
    """
    if fits_broadcast(parent.select(key)):
        return rows.join(broadcast(parent.select(key)), key, "left_semi")
    orphan_keys = _find_orphan_keys(keys or rows, parent, key)
    return join_lookup(
        rows.dropna(subset=key), orphan_keys, key, "left_anti", spread_by=spread_by
    )


def flag_orphans(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str,
    *,
    spread_by: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Flag the rows that ``semi_join_parent`` would drop. ``parent`` must have unique keys."""
    is_small_parent = fits_broadcast(parent.select(key))
    lookup = (
        parent.select(key)
        if is_small_parent
        else _find_orphan_keys(keys or rows, parent, key)
    )
    joined = join_lookup(
        rows, lookup.withColumn(flag_col, lit(1)), key, "left", spread_by=spread_by
    )
    return joined.withColumn(
        flag_col, isnull(key) | (isnull(flag_col) == is_small_parent)
    )


def semi_join_batch(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi join a large table to the keys of a much smaller batch, using data skipping.

    The keys are covered by a few range predicates, so Parquet statistics can prune most files.
    """
    batch_keys = batch.select(key)
    if not fits_broadcast(target):
        predicates = [
            col(key).between(*bounds)
            for bounds in _key_ranges(batch_keys.dropna(), key)
        ]
        target = target.filter(any_of([lit(False), *predicates]))
    return target.join(broadcast_if_small(batch_keys), key, "left_semi")


def anti_join_batch(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti join a large table to a much smaller batch, shuffling few of the table's rows.

    If the batch is too large to broadcast, a bounded-size Bloom filter rules out most rows, and
    only candidate matches are shuffled for an exact comparison. The false positive rate rises as
    the filter fills.
    """
    batch_keys = batch.select(*key)
    if fits_broadcast(batch_keys):
        return target.join(broadcast(batch_keys), list(key), "left_anti").select(
            target.columns
        )

    key_hash = xxhash64(
        *(col(name).try_cast(target.schema[name].dataType) for name in key)
    )
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(32, 56, 6)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    word_index = pmod(key_hash, lit(_SIEVE_WORDS))
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = materialize(
        batch_keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = target.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    false_positives = probed.filter(might_match).join(
        batch_keys, list(key), "left_anti"
    )
    return (
        probed.filter(~might_match).unionByName(false_positives).select(target.columns)
    )


def _key_ranges(batch_keys: DataFrame, key: str) -> list[tuple]:
    """Return (min, max) keys per prefix, using the longest prefix that fits ``_MAX_RANGES``."""
    key_str = col(key).cast("string")
    prefixes = [
        *(
            left(key_str, length(key_str) - suffix_len)
            for suffix_len in (0, 2, 3, 4, 6, 8)
        ),
        lit(""),
    ]
    counts = batch_keys.agg(*map(approx_count_distinct, prefixes)).first()
    prefix = next(
        prefix for prefix, count in zip(prefixes, counts) if count <= _MAX_RANGES
    )
    return [
        row[1:]
        for row in batch_keys.groupBy(prefix).agg(F.min(key), F.max(key)).collect()
    ]


def _find_orphan_keys(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    return materialize(rows.select(key).distinct().join(parent, key, "left_anti"))
