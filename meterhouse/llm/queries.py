"""Queries that run the corpus operators on full tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from meterhouse.llm import (
    bloom_lm,
    bpe,
    chat,
    decontamination,
    extraction,
    pii,
    quality,
    simhash,
    substring_dedup,
    unigrams,
    warc,
)
from meterhouse.llm.columns import row_key
from meterhouse.llm.tables import get_rank_file, read_corpus_table, get_surrogate_secret
from meterhouse.sources.scratch import materialize, scratch_folder


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and decision from materialized rule results."""
    rule_results = materialize(
        quality.evaluate_rules(read_corpus_table(spark, data_dir, "documents"))
    )
    base_failed = quality.fails_any(quality.BASE_POLICY.fatal)
    decisions = quality.apply_policy(rule_results).withColumn(
        "base_failed", base_failed
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return decisions.select(
        *leading_cols,
        *(column for column in decisions.columns if column not in leading_cols)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(get_rank_file())
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(docs, ranks, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with different numbers and names."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(docs, benchmark)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and its number of PII replacements."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.pseudonymise(docs, get_surrogate_secret(spark))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads and summarise the records read back."""
    chunks = warc.to_chunks(
        warc.build_page_records(read_corpus_table(spark, data_dir, "pages"))
    )
    archives = warc.write_archives(chunks, scratch_folder(spark, "warc"), in_order=True)
    return warc.summarise_records(warc.read_chunks(archives)).select(
        col("source_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to_source").cast("long").alias("refers_to"),
        "intact",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    train_docs = docs.filter(~is_held_out)
    keyed_docs = docs.withColumn("key", row_key("doc_id", "text"))
    unigram_scores = unigrams.compute_unigram_scores(
        keyed_docs, unigrams.count_tokens(train_docs), "key"
    )
    bloom_scores = bloom_lm.score(
        keyed_docs, bloom_lm.train(train_docs), "key"
    ).dropDuplicates(["key"])
    return (
        unigram_scores.join(bloom_scores, "key")
        .withColumn("doc_id", col("key.id"))
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            *unigram_scores.columns[1:],
            "score"
        )
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return removal counts and a digest of what remains."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return substring_dedup.deduplicate_substrings(docs).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(pages, extraction.train_extractor(pages))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as windows that fit the token budget, with loss masks."""
    return chat.format_windows(read_corpus_table(spark, data_dir, "conversations"))
