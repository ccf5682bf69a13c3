"""Hashed word tokenisation, and the exact unigram model used as a baseline for other models."""

from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from meterhouse.llm.arrays import (
    BatchIterator,
    bounded,
    lookup_sorted,
    with_memory_release,
)
from meterhouse.session import overriding
from meterhouse.llm.columns import utf8
from meterhouse.sources.scratch import materialize

SMOOTHING = 0.1
BATCH_BYTES = 4 << 20
# Tokens with a relative frequency of at least 1 / MAX_COMMON_TOKENS are broadcast (64 MB at most).
MAX_COMMON_TOKENS = 1 << 22

# Words never contain whitespace, so none can collide with the end-of-text token.
_END_TOKEN = b"\n"


def limit_batch_size(docs: DataFrame) -> AbstractContextManager:
    """Return a context manager that limits Parquet reader and Arrow batches to a few megabytes.

    Several copies of each batch are held in memory, mostly off-heap where Spark cannot spill them.
    """
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES),
        "spark.sql.parquet.columnarReaderBatchSize": "256",
    }
    return overriding(docs.sparkSession, settings)


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the ASCII-lowercased words and end tokens, and the count per text."""
    hashed = [
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*text.lower().split(), _END_TOKEN]),
            np.uint64,
        )
        for text in texts.to_pylist()
    ]
    return np.concatenate(hashed).view(np.int64), np.array(
        [len(tokens) for tokens in hashed]
    )


def smoothing_denominator(n_tokens: int, n_distinct: int) -> float:
    """Return the add-0.1 smoothing denominator, allowing for one out-of-vocabulary token."""
    return n_tokens + SMOOTHING * (n_distinct + 1)


def count_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return a materialized table of each ``token`` and its count ``n``."""

    def count_batch_tokens(batches: BatchIterator) -> BatchIterator:
        for batch in bounded(batches, "text", 2 * BATCH_BYTES):
            tokens, counts = np.unique(tokenise(batch["text"])[0], return_counts=True)
            yield pa.record_batch({"token": tokens, "n": counts})

    texts = docs.select(utf8(text_col).alias("text"))
    partial_counts = texts.mapInArrow(
        with_memory_release(count_batch_tokens), "token long, n long"
    )
    with limit_batch_size(docs):
        return materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))


def compute_unigram_scores(
    docs: DataFrame,
    vocabulary: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``train_tokens`` and log10 ``base_score``.

    Common tokens are scored map-side from a broadcast and only the rest are joined to
    ``vocabulary``, so frequent words never become skewed join keys. A null text has only the end
    token. Rows with null or duplicate ids are preserved and other columns are ignored. With an
    empty vocabulary, every token is unknown.
    """
    n_distinct, n_train_tokens = vocabulary.agg(
        count("*"), zeroifnull(F.sum("n"))
    ).first()
    common_vocab = vocabulary.filter(
        col("n") >= n_train_tokens / max_common_tokens
    ).toArrow()
    common_vocab = [
        column.to_numpy() for column in common_vocab.sort_by("token").columns
    ]
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(common_vocab)

    def score_common_tokens(batches: BatchIterator) -> BatchIterator:
        for batch in bounded(batches, "text", BATCH_BYTES):
            tokens, lengths = tokenise(batch["text"])
            encoded = pa.array(tokens).dictionary_encode()
            counts = lookup_sorted(
                *broadcast_vocab.value, encoded.dictionary.to_numpy()
            )
            counts = counts[encoded.indices.to_numpy()]
            starts = np.cumsum(lengths) - lengths
            n_common = np.add.reduceat(counts > 0, starts, dtype=np.int64)
            rare_offsets = np.append(0, np.cumsum(lengths - n_common)).astype(np.int32)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_tokens": lengths,
                    "n_common": n_common,
                    "gain": np.add.reduceat(np.log10(1 + counts / SMOOTHING), starts),
                    "rare": pa.ListArray.from_arrays(rare_offsets, tokens[counts == 0]),
                }
            )

    texts = docs.select(col(id_col).alias("id"), utf8(text_col).alias("text"))
    score_fields = StructType.fromDDL(
        "n_tokens long, n_common long, gain double, rare array<long>"
    )
    scored = texts.mapInArrow(
        with_memory_release(score_common_tokens),
        StructType([texts.schema["id"], *score_fields]),
    )
    with limit_batch_size(docs):
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    broadcast_vocab.destroy()
    rare_scores = (
        scored.select("row", explode("rare").alias("token"))
        .join(vocabulary, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(1 + col("n") / SMOOTHING)).alias("more"),
        )
    )
    all_unknown_score = col("n_tokens") * np.log10(
        SMOOTHING / smoothing_denominator(n_train_tokens, n_distinct)
    )
    return scored.join(rare_scores, "row", "left").select(
        col("id").alias(id_col),
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (all_unknown_score + col("gain") + zeroifnull("more")).alias("base_score"),
    )
