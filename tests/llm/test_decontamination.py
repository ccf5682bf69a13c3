import re
from random import Random

from meterhouse.llm import decontamination, queries
from meterhouse.sources.tables import literal_table
from tests.llm.corpus import (
    row_multiset,
    documents,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market, and {1} walks {3} {4} more than {0} does. "
    "How far do {0} and {1} walk in all?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format("Tom", "Anna", 3, 5, "miles")
SHORT_QUESTION = "Name the longest river of the world"
ENTITY_DENSE_QUESTION = (
    "Tom has 3 dollars, Anna has 5 dollars, Raj has 7 dollars. Who has the most?"
)


def benchmark(spark, *texts):
    df = literal_table(spark, enumerate(texts), "item_id long, text string")
    return with_clashing_columns(df.coalesce(1))


def ngrams(text: str, n: int) -> set[tuple]:
    words = re.findall(r"[^\W\d_]+|\d+", text.lower())
    return set(zip(*(words[offset:] for offset in range(n))))


def contamination_metrics(spark, texts, *items) -> list[tuple | None]:
    docs = documents(spark, [f"Some words before. {text} and after" for text in texts])
    report = decontamination.contamination_report(docs, benchmark(spark, *items))
    rows = report.orderBy("doc_id").collect()
    return [
        (row.n_matched, row.n_changed) if row.contaminated else None for row in rows
    ]


def test_flagged_documents_are_bounded_by_13gram_and_8gram_overlap(spark, medium_dir):
    items = [text for (text,) in read_stored_rows(medium_dir, "benchmark", "text")]
    docs = read_stored_rows(medium_dir, "documents", "doc_id", "text")

    def find_overlapping_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(*(ngrams(item, n) for item in items))
        return {doc_id for doc_id, text in docs if ngrams(text, n) & benchmark_ngrams}

    report = queries.benchmark_leaks(spark, medium_dir).collect()
    assert len(report) == len(docs) and find_overlapping_ids(13)
    assert (
        find_overlapping_ids(13)
        <= {row.doc_id for row in report if row.contaminated}
        <= find_overlapping_ids(8)
    )


def test_flags_parameter_substitutions_only_when_consistent(spark, no_broadcasts):
    cases = {
        BENCHMARK_QUESTION: 0,
        BENCHMARK_QUESTION.upper().replace(" ", "!! "): 0,
        QUESTION_TEMPLATE.format("Mary Ann", "Zoë", "1,250.5", "twenty five", "km"): 9,
        QUESTION_TEMPLATE.format("Anna", "Tom", 3, 3, "miles"): 6,
        f"{random_text(Random(0), 60_000)} {SHORT_QUESTION.lower()}": 0,
        QUESTION_TEMPLATE.format("Raj", "Raj", 4, 6, "miles"): None,
        QUESTION_TEMPLATE.format("Raj", "Li", 4, 6, "miles").replace(
            "than Raj", "than Omar"
        ): None,
        QUESTION_TEMPLATE.format("Raj", "Li", 4, 6, "miles").replace(
            "6 miles", "6 hours"
        ): None,
        BENCHMARK_QUESTION[:45]: None,
        "Name the longest road of the world": None,
    }
    docs = documents(spark, [f"Some words before. {text} and after" for text in cases])
    report = decontamination.contamination_report(
        docs, benchmark(spark, BENCHMARK_QUESTION, SHORT_QUESTION)
    )
    actual = [
        (row.contaminated, row.n_changed) for row in report.orderBy("doc_id").collect()
    ]
    assert actual == [
        (n_changed is not None, n_changed) for n_changed in cases.values()
    ]


def test_matching_tolerates_small_insertions_and_deletions(spark):
    first = "{} buys {} red apples at the old market today"
    second = "and then {} gives {} of them to a friend"
    item = f"{first.format('Tom', 9)} quite happily {second.format('Tom', 4)}"
    cases = {
        f"{first.format('Raj', 7)} {second.format('Raj', 2)}": 20,
        f"{first.format('Raj', 7)} just as it opens {second.format('Raj', 2)}": 20,
        f"{first.format('Raj', 7)} {second.format('Omar', 2)}": None,
        f"{first.format('Raj', 7)} {random_text(Random(0), 50)} {second.format('Raj', 2)}": None,
        f"{first.format('Raj', 7)} " * 5: None,
    }
    report = decontamination.contamination_report(
        documents(spark, cases), benchmark(spark, item)
    )
    assert [row.n_matched for row in report.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_entity_dense_spans_count_towards_contamination(spark):
    distances = "Tom ran 3 miles, Anna ran 5 miles, Raj ran 7 miles"
    numbers = ", ".join(map(str, range(20)))
    cases = {
        ENTITY_DENSE_QUESTION.replace("5", "6"): (16, 1),
        "Li has 1 euros, Omar has 2 euros, Eva has 4 euros. Who has the most?": (16, 9),
        "Li has 1 euros, Li has 2 euros, Eva has 4 euros. Who has the most?": None,
        "Li has 1 hours, Omar has 2 euros, Eva has 4 euros. Who has the most?": None,
        "Li ran 1 km, Omar ran 2 km, Eva ran 4 km": (12, 9),
        "Li ran 1 km, Omar ran 2 km, Li ran 4 km": None,
        "Li ran 1 km, Omar ran 2 km": None,
        numbers: (20, 0),
        "a list of " + ", ".join(map(str, range(50, 90))): None,
    }
    items = (
        ENTITY_DENSE_QUESTION,
        distances,
        numbers,
        f"what is the mean and what is the median of {numbers}",
    )
    assert contamination_metrics(spark, cases, *items) == list(cases.values())


def test_detects_short_item_with_one_edit_at_any_position(spark):
    items = [random_text(Random(n_words), n_words).split() for n_words in (10, 15, 20)]
    cases = {
        "Li has 1 euros, Omar has 2 euros, Eva has 4 euros. Which has the most?": (
            15,
            9,
        )
    }
    for words in items:
        for position in range(len(words)):
            for edit, n_unmatched in (
                (["other"], 1),
                ([], 1),
                (["other", words[position]], 0),
            ):
                text = " ".join(words[:position] + edit + words[position + 1 :])
                cases[text] = (len(words) - n_unmatched, 0)
    heavily_edited = [
        word if n < 8 or n % 5 > 2 else "other" for n, word in enumerate(items[-1])
    ]
    cases[" ".join(heavily_edited)] = None
    assert contamination_metrics(
        spark, cases, ENTITY_DENSE_QUESTION, *map(" ".join, items)
    ) == list(cases.values())


def test_rows_with_null_or_duplicate_ids_are_evaluated_independently(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "yes"),
        (3, "1 2 3 4 5 6 7 8 9"),
        (4, "fine"),
        (4, "fine"),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            (None, BENCHMARK_QUESTION),
            (4, BENCHMARK_QUESTION),
            (4, BENCHMARK_QUESTION),
        ],
    )
    items = benchmark(
        spark,
        BENCHMARK_QUESTION,
        BENCHMARK_QUESTION,
        None,
        "",
        "yes",
        "9, 8, 7, 6, 5, 4, 3, 2, 1",
    )
    clean_df = decontamination.drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and row_multiset(
        clean_df.select("doc_id", "text")
    ) == row_multiset(clean_rows)


def test_empty_tables(spark):
    build_report = decontamination.contamination_report
    assert (
        build_report(
            documents(spark, []), benchmark(spark, BENCHMARK_QUESTION)
        ).collect()
        == []
    )
    assert (
        not build_report(documents(spark, [BENCHMARK_QUESTION]), benchmark(spark))
        .first()
        .contaminated
    )
    assert (
        not build_report(documents(spark, [""]), benchmark(spark, BENCHMARK_QUESTION))
        .first()
        .contaminated
    )
