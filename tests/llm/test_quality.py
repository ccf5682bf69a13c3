from random import Random

import pytest

from meterhouse import plain_sql
from meterhouse.errors import SettingsError
from meterhouse.llm import quality, queries
from meterhouse.sources.scratch import materialize
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    row_multiset,
    documents,
    get_executed_plan,
    random_text,
    read_stored_rows,
)

CLEAN_TEXT = random_text(Random(0), 60)
# Synthetic, deliberately corrupted texts: each fails only the rule named by its key.
FAILING_TEXT_BY_RULE = {
    "too_short": "only four words here",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbol_heavy": CLEAN_TEXT.replace(" ", "# "),
    "shouting": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "repeated_lines": "\nnext\n".join(CLEAN_TEXT.split()),
    "mostly_bullets": "".join(f"- {word}\n" for word in CLEAN_TEXT.split()),
    "cut_off_lines": f"{CLEAN_TEXT}...",
}


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        quality.evaluate_rules(
            documents(spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT])
        )
    )


def test_metrics_match_plain_sql_and_decisions_match_labels(spark, medium_dir):
    actual = queries.quality_rules(spark, medium_dir).toArrow()
    expected = run_sql(plain_sql.load_statement("quality_measurements"), medium_dir)
    assert_same_table(actual.select(expected.column_names), expected)

    labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    labelled_rows = [row for row in actual.to_pylist() if row["doc_id"] in labels]
    assert not any(row["kept"] and row["base_failed"] for row in labelled_rows)
    assert all(
        row["kept"] == labels[row["doc_id"]]
        for row in labelled_rows
        if not row["base_failed"]
    )


def test_each_rule_sets_its_own_bit(ledger):
    rows = quality.apply_policy(ledger).orderBy("doc_id").collect()
    assert [row.failed_rules for row in rows] == [[rule] for rule in quality.RULES] + [
        []
    ]
    assert [row.failure_bits for row in rows] == [1 << bit for bit in range(10)] + [0]


def test_policies_and_ablations_require_only_failure_bits_and_word_counts(ledger):
    failure_bits_df = ledger.select("failure_bits", "n_words")
    changes = quality.compare_policies(
        failure_bits_df, [quality.BASE_POLICY, quality.CURRENT_POLICY]
    )
    expected = [(False, False, 2), (True, False, 4), (True, True, 5)]
    assert row_multiset(changes.drop("n_words")) == row_multiset(expected)
    regained_by_rule = dict(
        quality.compute_rule_ablations(failure_bits_df)
        .select("rule", "n_docs_regained")
        .collect()
    )
    assert regained_by_rule == {
        rule: rule in quality.CURRENT_POLICY.fatal for rule in quality.RULES
    }
    with pytest.raises(SettingsError):
        quality.apply_policy(
            failure_bits_df, quality.QualityPolicy(3, ("no_such_rule",))
        )


def test_computes_expected_metrics_for_edge_cases(spark):
    rows = [(None, None), (1, ""), (1, " \t\x0b\n"), (2, "a b 😀\n \n \na b 😀")]
    rows += [
        (3, "x " * 9),
        (3, "x " * 9),
        (4, "x " * 8),
        (5, "<a> b c " * 40_000 + "end"),
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = [(None, 0, 0, 0, 0, 0), *[(1, 0, 0, 0, 0, 0)] * 2, (2, 4, 8, 0, 1, 0)]
    expected += [*[(3, 9, 9, 0, 0, 9)] * 2, (4, 8, 8, 0, 0, 0)]
    expected += [(5, 120_001, 200_003, 80_000, 0, 120_000)]
    assert row_multiset(
        quality.evaluate_rules(documents(spark, rows)).select(columns)
    ) == row_multiset(expected)


def test_filter_preserves_passing_rows_without_python_udfs_or_shuffle(spark):
    two_warnings_text = FAILING_TEXT_BY_RULE["mostly_bullets"].replace("\n", "...\n")
    docs = documents(
        spark,
        [
            (1, CLEAN_TEXT),
            (1, CLEAN_TEXT),
            (1, None),
            (None, CLEAN_TEXT),
            (2, two_warnings_text),
        ],
    )
    filtered_df = quality.filter_by_policy(docs)
    assert row_multiset(filtered_df) == row_multiset(
        docs.filter(docs.text == CLEAN_TEXT)
    )
    assert not any(
        node in get_executed_plan(filtered_df)
        for node in ("Exchange", "Python", "Arrow")
    )
    assert quality.filter_by_policy(documents(spark, [])).collect() == []
