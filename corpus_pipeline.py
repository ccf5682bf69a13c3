"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last return the retained rows with the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct

from meterhouse.llm import bpe, decontamination, pii, quality, simhash
from meterhouse.llm.columns import utf8
from meterhouse.llm.tables import get_rank_file, read_corpus_table, get_surrogate_secret
from meterhouse.sources.scratch import RollingCheckpoint


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return quality.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest ID in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. Nulls are preserved."""
    pseudonymised = pii.pseudonymise(docs, get_surrogate_secret(spark), count_col=None)
    return pseudonymised.withColumn("n_chars", length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token IDs and a round-trip check per document. Null texts have no tokens."""
    ranks = bpe.read_ranks(get_rank_file())
    source = struct("doc_id", sha2(utf8("text"), 256).alias("digest")).alias("source")
    texts = docs.select(source, "text")
    encoded = bpe.encode(texts, ranks, packed=True, decoded=True, id_col="source")
    round_trips = (sha2("decoded", 256) == col("source.digest")).alias("round_trips")
    return encoded.select("source.doc_id", "n_tokens", "token_ids", round_trips)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_surrogates", replace_personal_data),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    checkpoint = RollingCheckpoint(read_corpus_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        checkpoint.advance(lambda docs, stage=stage: stage(spark, docs, sf_dir))
    return checkpoint.rows
