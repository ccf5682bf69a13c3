from random import Random

import corpus_pipeline
from meterhouse.llm import bpe
from meterhouse.llm.tables import SCHEMAS, get_rank_file
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import literal_table
from tests.llm.corpus import row_multiset, random_text, with_clashing_columns

FIRST, SECOND, THIRD, FOURTH, ITEM = (
    random_text(Random(seed), 900) for seed in range(5)
)
# Synthetic test data, including the email address.
TEXTS = [
    (1, FIRST),
    (1, FIRST),
    (2, f"{FIRST} more"),
    (3, "too short"),
    (4, None),
    (5, ""),
]
TEXTS += [(6, f"{SECOND} {ITEM}"), (7, f"{THIRD} jo@example.com"), (None, FOURTH)]


def as_documents(spark, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    return literal_table(spark, rows, SCHEMAS["documents"]).coalesce(2)


def write_documents(spark, tmp_path, texts) -> str:
    as_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = literal_table(spark, [(0, ITEM)], SCHEMAS["benchmark"])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, [])
    docs = with_clashing_columns(as_documents(spark, TEXTS))
    expected_ids_by_stage = [
        [1, 1, 2, 6, 7, None],
        [1, 6, 7, None],
        [1, 7, None],
        [1, 7, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes and row_multiset(
            docs.select("doc_id")
        ) == row_multiset(zip(expected_ids))

    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    decoded = {
        row.doc_id: row
        for row in bpe.decode(tokens, bpe.read_ranks(get_rank_file())).collect()
    }
    assert all(row.round_trips for row in decoded.values())
    assert (
        decoded[1].decoded.decode() == FIRST
        and decoded[None].decoded.decode() == FOURTH
    )
    assert (
        decoded[7].decoded.decode().startswith(THIRD)
        and b"example" not in decoded[7].decoded
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_documents(spark, tmp_path, []))
    assert result.collect() == [] and result.columns[:3] == [
        "doc_id",
        "n_tokens",
        "token_ids",
    ]
