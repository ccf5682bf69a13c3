import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit, size

from meterhouse.llm import bpe, chat
from meterhouse.llm.__main__ import main
from meterhouse.llm.tables import get_rank_file
from meterhouse.sources.tables import literal_table
from tests.llm.corpus import (
    row_multiset,
    get_executed_plan,
    read_stored_rows,
    with_clashing_columns,
)
from tests.llm.test_bpe import make_reference_encoder

# All chat turns in this file are synthetic test data.
SPECIAL_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[/RESP]",
    "[\\SYS]",
    "[ROLE]",
    "[MSG]",
    "\\",
]
SPECIAL_FRAGMENTS += ["[", "<", "/s>", "INST]", "%s", "$1", "😀", "\n", " word"]


def turns(spark, rows):
    df = literal_table(spark, rows, "conv_id long, turn long, role string, text string")
    return with_clashing_columns(df.coalesce(3))


def expected_audit(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audit = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        audit.append((conv_id, len(messages), digests[0], len(loss_text), digests[1]))
    return audit


def test_formats_windows_with_expected_text_and_loss_spans(spark):
    roles = ["system", *["user", "assistant"] * 3]
    messages = zip(roles, ["S", "q1", "a1", "q2", "a2", "q3", "</s>"])
    turns_df = turns(
        spark, [(1, turn_no, *message) for turn_no, message in enumerate(messages)]
    )
    windows = chat.format_windows(
        turns_df, budget=17, history=6, count_tokens=lambda text: lit(1)
    )
    first, second = windows.orderBy("window_no").collect()
    assert first.text == (
        "<s>[SYS]S[/SYS][INST]q1[/INST][RESP]a1[/RESP][INST]q2[/INST][RESP]a2[/RESP]</s>"
    )
    assert second.text == (
        r"<s>[SYS]S[/SYS][INST]q2[/INST][RESP]a2[/RESP][INST]q3[/INST][RESP]<\/s>[/RESP]</s>"
    )
    loss_texts = [
        [w.text[start : start + length] for start, length in w.loss_spans]
        for w in (first, second)
    ]
    assert (
        loss_texts == [["a1", "a2"], [r"<\/s>"]]
        and first.n_tokens == second.n_tokens == 17
    )
    assert not any(node in get_executed_plan(windows) for node in ("Python", "Arrow"))


@pytest.mark.parametrize("block_turns", [chat.BLOCK_TURNS, 7])
def test_adversarial_turns_round_trip_within_token_budget(spark, block_turns):
    rng = Random(0)
    rows = [
        (1, 0, "system", "rules"),
        (2, 0, "user", "long " * 40_000),
        (2, 1, "assistant", None),
    ]
    for turn_no in range(1, 300):
        role = rng.choice(
            ["user", "assistant", "assistant", "system", "[MSG]tool", None]
        )
        text = "".join(rng.choices(SPECIAL_FRAGMENTS, k=rng.randrange(6)))
        turn = rng.choice([turn_no] * 9 + [5, None])
        rows.append((rng.choice([1, 1, 3, None]), turn, role, text))
    rows += rows[-9:]
    windows = chat.format_windows(turns(spark, rows), 120, 40, block_turns=block_turns)
    assert row_multiset(
        row[:5] for row in chat.audit_windows(windows).collect()
    ) == row_multiset(expected_audit(rows))

    actual = windows.orderBy("block", "window_no").collect()
    assert [row.conv_id for row in actual if row.n_tokens > 120 or row.over_budget] == [
        2
    ]
    conv_windows = [row for row in actual if row.conv_id == 1]
    assert all(row.text.startswith("<s>[SYS]rules[/SYS]") for row in conv_windows)
    histories = [
        row.text[len("<s>[SYS]rules[/SYS]") : row.fresh_start] for row in conv_windows
    ]
    assert all(
        previous.text.endswith(f"{history}</s>")
        for previous, history in zip(conv_windows, histories[1:])
    )
    assert sum(map(bool, histories)) > 0.8 * len(conv_windows) > 8


def test_token_estimate_is_upper_bound_for_cjk_and_indented_code(spark):
    encode = make_reference_encoder(bpe.read_ranks(get_rank_file()))
    texts = [
        "今天的天气很好我们去公园散步" * 5,
        "きょうはさんぽにいきます" * 6,
        "\t \t \t \t x\n" * 20,
    ]
    rows = [(i, n, "user", text) for i, text in enumerate(texts) for n in range(40)]
    rows.append((3, 0, "user", texts[0] * 30))
    windows = chat.format_windows(turns(spark, rows))
    for row in windows.withColumn("said", chat.parse_turns(col("text"))).collect():
        n_bpe_tokens = sum(len(encode(turn.text)) for turn in row.said)
        assert n_bpe_tokens <= row.n_tokens
        assert (
            row.over_budget == (n_bpe_tokens > chat.BUDGET_TOKENS) == (row.conv_id == 3)
        )


def test_gaps_in_turn_numbers_do_not_change_windows(spark):
    messages = [
        (("user", "assistant")[turn_no % 2], f"text {turn_no}") for turn_no in range(25)
    ]
    steps = {1: 1, 2: 1_000_003, None: 4}
    rows = [
        (i, n * step, *message)
        for i, step in steps.items()
        for n, message in enumerate(messages)
    ]
    windows = chat.format_windows(turns(spark, rows), 40, 8, block_turns=10)
    actual = windows.orderBy("block", "window_no").drop("conversation").collect()
    dense, *sparse = ([row[1:] for row in actual if row.conv_id == i] for i in steps)
    assert sparse == [dense, dense] and 3 < len(dense) < 10


def test_duplicate_turn_numbers_respect_block_size(spark):
    rows = [(1, 3, "assistant", "again")] * 95 + [
        (None, None, "user", f"{n}") for n in range(42)
    ]
    windows = chat.format_windows(turns(spark, rows), history=0, block_turns=10)
    sizes = windows.select("conv_id", size(chat.parse_turns(col("text"))))
    assert row_multiset(sizes) == {(1, 10): 9, (1, 5): 1, (None, 10): 4, (None, 2): 1}
    assert row_multiset(
        row[:5] for row in chat.audit_windows(windows).collect()
    ) == row_multiset(expected_audit(rows))


def test_cli_output_round_trips(spark, tmp_path, small_dir, monkeypatch):
    command = f"llm training_windows --data {small_dir} --output {tmp_path}/windows"
    monkeypatch.setattr("sys.argv", command.split())
    main()
    audit = chat.audit_windows(spark.read.parquet(f"{tmp_path}/windows")).collect()
    rows = read_stored_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert row_multiset(row[:5] for row in audit) == row_multiset(expected_audit(rows))


def test_audit_reuses_formatter_partitioning(spark, no_broadcasts):
    windows = chat.format_windows(
        turns(spark, [(conv_id, 0, "user", "hi") for conv_id in range(9)])
    )
    before, after = (
        get_executed_plan(df).count("Exchange")
        for df in (windows, chat.audit_windows(windows))
    )
    assert after == before + 1


def test_empty_input_returns_no_windows(spark):
    assert chat.audit_windows(chat.format_windows(turns(spark, []))).collect() == []
