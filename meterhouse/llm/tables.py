"""Inputs for the built-in corpus jobs: tables, tokenizer vocabulary and PII surrogate secret."""

import os

from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import SettingsError

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Spark redacts settings with "secret" in their names from its logs.
SURROGATE_SECRET_SETTING = "spark.meterhouse.pii.secret"
_INSECURE_DEFAULT_SECRET = "not secret: for trial runs only"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_rank_file(tokenizer_dir: str | None = None) -> str:
    """Return the multilingual BPE rank file path. The directory defaults to ``$TOKENIZER_DIR``."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return f"{folder}/{RANK_FILE}"


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's PII surrogate secret. The default is open to dictionary attacks."""
    return spark.conf.get(SURROGATE_SECRET_SETTING, _INSECURE_DEFAULT_SECRET)
