"""Rule-based quality filtering: compute text metrics once and reuse them across policies.

``evaluate_rules`` records every metric and one failure bit per rule. Policy decisions, ablations
and comparisons use that bitmask, so they never rescan the texts. Uses only built-in Spark
expressions and shuffles only the counts per bitmask.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meterhouse.errors import SettingsError
from meterhouse.llm.columns import (
    WORD_PATTERN,
    unique_column_name,
    let,
    evaluate_once,
    positions,
    text_or_empty,
    total,
)

REPEAT_WINDOW = 8

# Failure conditions. A rule's index is its bit in persisted results, so add new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "stuttering": "100 * n_stutters > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}


def get_rule_bitmask(rules: Iterable[str]) -> int:
    """Return the ``failure_bits`` mask for the given rules."""
    if unknown := set(rules := tuple(rules)) - set(RULES):
        raise SettingsError(f"unknown quality rules: {sorted(unknown)}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


def fails_any(rules: Iterable[str]) -> Column:
    """Return whether an evaluated row failed any of the given rules."""
    return col("failure_bits").bitwiseAND(get_rule_bitmask(rules)) != 0


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects texts that fail any ``fatal`` rule or more than ``tolerated`` of the ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        n_warnings = bit_count(bits.bitwiseAND(get_rule_bitmask(self.warnings)))
        return (bits.bitwiseAND(get_rule_bitmask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "shouting", "stuttering", "few_letters"),
    warnings=("odd_word_length", "repeated_lines", "mostly_bullets", "cut_off_lines"),
    tolerated=1,
)


def evaluate_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id, text metrics and ``failure_bits``. Persist the result to reuse it.

    Null texts have no words and fail ``too_short``. There is one output row per input row, even
    for null or duplicate ids. Other columns are ignored, and empty input gives an empty result.
    """
    metrics = docs.select(
        struct(id_col).alias("key"),
        evaluate_once(_compute_text_metrics(text_col)).alias("found"),
    )
    return metrics.select("key.*", "found.*").withColumn(
        "failure_bits", _failure_bits()
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, the ``failed_rules`` names and ``policy_version`` to the rule results."""
    failed_rules = array_compact(
        array(*(when(fails_any([rule]), rule) for rule in RULES))
    )
    passes_policy = policy.keeps(col("failure_bits"))
    return rule_results.withColumns(
        {
            "kept": passes_policy,
            "failed_rules": failed_rules,
            "policy_version": lit(policy.version),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, unchanged and without a shuffle.

    Only the text is evaluated, and null texts are too short. Empty input gives an empty result.
    """
    row_col = unique_column_name(docs, "row")
    rule_results = evaluate_rules(
        docs.select(struct("*").alias(row_col), text_col), row_col, text_col
    )
    return apply_policy(rule_results, policy).filter("kept").select(f"{row_col}.*")


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failures, and the documents and words recovered by disabling it."""
    bits, mask = col("failure_bits"), col("mask")
    rules = [
        struct(lit(r).alias("rule"), lit(get_rule_bitmask([r])).alias("mask"))
        for r in RULES
    ]
    is_recovered = ~policy.keeps(bits) & policy.keeps(
        bits.bitwiseAND(bitwise_not(mask))
    )
    return (
        _count_by_failure_bits(rule_results)
        .select("*", inline(array(*rules)))
        .groupBy("rule")
        .agg(
            _sum_if(bits.bitwiseAND(mask) != 0, "n_docs").alias("n_failed"),
            _sum_if(is_recovered, "n_docs").alias("n_docs_regained"),
            _sum_if(is_recovered, "n_words").alias("n_words_regained"),
            bit_or(when(bits.bitwiseAND(mask) != 0, bits.bitwiseXOR(mask))).alias(
                "seen_with"
            ),
        )
    )


def compare_policies(
    rule_results: DataFrame, policies: Sequence[QualityPolicy]
) -> DataFrame:
    """Count documents and words per combination of policy decisions (``kept_v<version>``)."""
    decisions = [
        p.keeps(col("failure_bits")).alias(f"kept_v{p.version}") for p in policies
    ]
    sums = [F.sum(count_col).alias(count_col) for count_col in ("n_docs", "n_words")]
    return _count_by_failure_bits(rule_results).groupBy(*decisions).agg(*sums)


def _count_by_failure_bits(rule_results: DataFrame) -> DataFrame:
    counts = [F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")]
    return rule_results.groupBy("failure_bits").agg(*counts)


def _sum_if(condition: Column, count_col: str) -> Column:
    return F.sum(when(condition, col(count_col)).otherwise(0))


def _failure_bits() -> Column:
    bits = (
        expr(condition).cast("long") * get_rule_bitmask([rule])
        for rule, condition in RULES.items()
    )
    return sum(bits, lit(0))


def _compute_text_metrics(text_col: str) -> Column:
    text = text_or_empty(text_col)
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words,
        lambda word_array: let(
            lines,
            lambda line_array: _build_metrics_struct(text, word_array, line_array),
        ),
    )


def _build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def count_lines(predicate) -> Column:
        return size(F.filter(lines, predicate))

    consecutive_repeats = F.filter(
        words, lambda word, index: word == get(words, index + 1)
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stutters": size(consecutive_repeats),
        "n_lines": size(lines),
        "n_bullet_lines": count_lines(
            lambda line: ltrim(line).substr(1, 2).rlike("^[-*•] ")
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Most texts have none, which a hash uniqueness check confirms. Only the rest need an n-gram sort.
    """
    starts = positions(size(words) - REPEAT_WINDOW + 1)

    def get_ngram(values: Column, start: Column) -> Column:
        return F.slice(values, start + 1, REPEAT_WINDOW)

    def all_ngrams_unique(hashes: Column) -> Column:
        ngram_hashes = transform(
            starts, lambda start: xxhash64(get_ngram(hashes, start))
        )
        return size(array_distinct(ngram_hashes)) > size(words) - REPEAT_WINDOW

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = get(ngrams, index - 1)
            after = get(ngrams, index + 1)
            return (entry["words"] == before["words"]) | (
                entry["words"] == after["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def span_length(start: Column, index: Column) -> Column:
            return least(get(duplicate_starts, index + 1) - start, lit(REPEAT_WINDOW))

        return total(transform(duplicate_starts, span_length), lambda n_words: n_words)

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", get_ngram(words, start)).alias("words"), start.alias("start")
        )

    exact_count = let(
        let(sort_array(transform(starts, build_entry)), find_duplicate_starts),
        count_covered_words,
    )
    hashes = transform(words, lambda word: xxhash64(word))
    return when(let(hashes, all_ngrams_unique), 0).otherwise(exact_count)
