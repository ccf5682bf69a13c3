"""Format conversations as training windows that fit a token budget.

Conversations are split at turn boundaries using cumulative token counts. Every window after the
first repeats the system turn and recent history. The loss mask covers only assistant text that is
new to a window, so each response is trained on once. Only built-in Spark expressions are used.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    first,
    format_string,
    inline,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from meterhouse.errors import SettingsError
from meterhouse.llm.columns import evaluate_once, text_or_empty
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ordered import add_row_numbers
from meterhouse.sources.scratch import materialize

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256
# Maximum turns collected per block, so no task has to hold an entire long conversation.
BLOCK_TURNS = 512

BEGIN, END = "<s>", "</s>"
# Markers for standard roles, e.g. [INST]text[/INST]. Other roles use [ROLE]role[MSG]text[/MSG].
MARKERS = {"system": "SYS", "user": "INST", "assistant": "RESP"}

_MARKER_TOKENS = 2
_CONTROL_TOKEN_SUFFIX = rf"/?(?:s>|(?:{'|'.join(MARKERS.values())}|ROLE|MSG)\])"
_TURN_PATTERN = (
    rf"(?s)(?:\[ROLE\](.*?))?\[({'|'.join(MARKERS.values())}|MSG)\](.*?)\[/\2\]"
)
_BLOCK_KEYS = ["conversation", "block"]


def escape(text: Column) -> Column:
    r"""Escape control tokens with a backslash: ``</s>`` becomes ``<\/s>``.

    Text that already looks escaped gets another backslash, so ``unescape`` is an exact inverse.
    """
    return regexp_replace(
        text, rf"([<\[])(?=\\*+{_CONTROL_TOKEN_SUFFIX})", "$1" + re.escape("\\")
    )


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL_TOKEN_SUFFIX})", "$1")


def estimate_tokens(text: Column) -> Column:
    """Conservatively estimate the token count for a byte-level tokenizer.

    Up to four ASCII letters or digits, with an optional leading space, count as one token. All
    other text, including whitespace, counts as one token per byte, the worst case. Random
    alphanumeric text can still exceed the estimate; ``F.octet_length`` is a strict upper bound.
    """
    n_pieces = regexp_count(text, lit(r"(?s) ?[A-Za-z0-9]{1,4}|."))
    return n_pieces + octet_length(text) - F.length(text)


def format_windows(
    turns: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as windows, sequenced by ``block`` and ``window_no``.

    ``text`` is the formatted window. ``loss_spans`` and ``fresh_start`` (the end of the repeated
    context) use zero-based code point offsets. A prompt stays with its response if both fit in one
    window. Turns are never split: an oversized turn gets its own window, flagged ``over_budget``.
    Each block of up to ``block_turns`` turns starts a new window, regardless of turn numbering.
    ``n_blocks`` is the conversation's block count; ``conversation`` wraps its id as a non-null key.

    Rows are ordered by turn (nulls last), then role and text; duplicates are kept. Null texts and
    roles become empty strings, rows with a null ``conv_id`` form one conversation, other columns
    are ignored, and empty input yields no windows.
    """
    if not 0 <= history < budget or block_turns < 1:
        raise SettingsError(
            "the history must be below the budget, and a block hold a turn"
        )
    df = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("place"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    df, long_convs = _assign_blocks(df, block_turns)
    capacity = budget - _MARKER_TOKENS
    is_continuation = col("earlier").isNotNull()
    blocks = (
        _collect_block_turns(df, count_tokens)
        .join(
            _build_block_context(df, long_convs, history, count_tokens),
            _BLOCK_KEYS,
            "left",
        )
        .fillna({"n_blocks": 1})
        .withColumn(
            "system", when(is_continuation, col("system")).otherwise(_system_turn())
        )
        .withColumn(
            "cuts",
            evaluate_once(_window_boundaries(capacity, history, is_continuation)),
        )
    )
    return _render_windows(
        _split_into_windows(blocks, capacity, history, is_continuation), budget
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with a ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        role_cases = [
            when(turn["marker"] == marker, role) for role, marker in MARKERS.items()
        ]
        role = coalesce(*role_cases, unescape(turn["role"]))
        return struct(role.alias("role"), unescape(turn["text"]).alias("text"))

    groups = enumerate(("role", "marker", "text"), start=1)
    captures = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group).alias(name)
        for group, name in groups
    )
    return transform(arrays_zip(*captures), parse_turn)


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests of the turns and loss targets in the windows.

    This audits the formatter from its output alone. Single-block conversations are hashed in place,
    so only the text of longer ones is shuffled again. Hashing needs the entire conversation, so
    unlike formatting, the audit requires each conversation to fit in a single task.
    """
    text = col("text")
    new_turns = parse_turns(substr(text, col("fresh_start") + 1))
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    targets = transform(
        "loss_spans", lambda s: unescape(substr(text, s.start + 1, s.length))
    )
    window_content = struct(
        "window_no",
        array_join(lines, "").alias("turns"),
        array_join(targets, "").alias("loss"),
    )
    blocks = (
        windows.withColumn("turns", evaluate_once(new_turns))
        .groupBy(*_BLOCK_KEYS, "n_blocks")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(window_content)).alias("parts"),
            F.sum(F.length(text)).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )
    return _digest_blocks(blocks)


def _digest_blocks(blocks: DataFrame) -> DataFrame:
    """Aggregate blocks by conversation, summing their counts and hashing their ``parts`` in order."""
    turns_text = array_join("parts.turns", "")
    loss_text = array_join("parts.loss", "")
    digests = struct(
        sha2(turns_text, 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
    )
    is_single_block = col("n_blocks") == 1
    content = struct("block", turns_text.alias("turns"), loss_text.alias("loss"))
    return (
        blocks.withColumns(
            {
                "digests": when(is_single_block, digests),
                "part": when(~is_single_block, content),
            }
        )
        .groupBy("conversation.conv_id")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("n_turns", "formatted_chars", "n_windows")
            ),
            first("digests").alias("digests"),
            sort_array(collect_list("part")).alias("parts"),
        )
        .withColumn("digests", evaluate_once(coalesce("digests", digests)))
        .select("conv_id", "n_turns", "digests.*", "formatted_chars", "n_windows")
    )


def _assign_blocks(df: DataFrame, block_turns: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``block`` column, and the keys of multi-block conversations.

    Consecutive turn numbers map directly to blocks. Only conversations with too many duplicate
    numbers or gaps for that go through a distributed sort and are split by row number.
    """

    def get_block_index(position: Column) -> Column:
        return call_function("div", position, lit(block_turns))

    df = df.withColumn("block", get_block_index(col("place")))
    min_blocks = ceil(F.sum("count") / block_turns)
    is_uneven = (F.max("count") > block_turns) | (count("*") > min_blocks)
    block_sizes = df.groupBy(*_BLOCK_KEYS).count().groupBy("conversation")
    conv_flags = block_sizes.agg(
        (min_blocks > 1).alias("is_long"), is_uneven.alias("is_uneven")
    )
    conv_flags = materialize(conv_flags.filter("is_long OR is_uneven"))
    long_convs, uneven_convs = (
        conv_flags.filter(flag).select("conversation")
        for flag in ("is_long", "is_uneven")
    )
    if uneven_convs.isEmpty():
        return df, long_convs

    assigned_turns = join_lookup(
        df, uneven_convs, "conversation", "left_anti", spread_by="text"
    )
    uneven_turns = join_lookup(
        df, uneven_convs, "conversation", "left_semi", spread_by="text"
    )
    # A unique tiebreaker lets the sort spread duplicate rows across partitions.
    uneven_turns = materialize(
        uneven_turns.withColumn("serial", monotonically_increasing_id())
    )
    ranked = add_row_numbers(
        uneven_turns, ["place", "role", "text", "serial"], "rank", ["conversation"]
    )
    ranked = ranked.withColumn("block", get_block_index(col("rank") - 1))
    return assigned_turns.union(ranked.select(assigned_turns.columns)), long_convs


def _collect_block_turns(
    df: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Collect each block's formatted ``turns`` in order, with their token and character offsets."""
    role, text = col("role"), escape(col("text"))
    role_cases = [
        when(role == r, format_string(f"[{m}]%s[/{m}]", text))
        for r, m in MARKERS.items()
    ]
    markup = coalesce(
        *role_cases, format_string("[ROLE]%s[MSG]%s[/MSG]", escape(role), text)
    )
    role_tokens = when(role.isin(*MARKERS), 0).otherwise(count_tokens(escape(role)) + 1)
    turn_tokens = (count_tokens(text) + role_tokens + _MARKER_TOKENS).cast("long")

    block_spec = Window.partitionBy(*_BLOCK_KEYS).orderBy("place", "role", "text")
    cumulative_spec = block_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_assistant = role == "assistant"
    answer_tokens = lead(when(is_assistant, col("tokens"))).over(block_spec)
    turn = struct(
        (F.sum("tokens").over(cumulative_spec) - col("tokens")).alias("start"),
        "tokens",
        zeroifnull(when(~is_assistant, answer_tokens)).alias("answer_tokens"),
        (F.sum(F.length("markup")).over(cumulative_spec) - F.length("markup")).alias(
            "offset"
        ),
        "role",
        "markup",
    )
    return (
        df.repartition(*_BLOCK_KEYS)
        .withColumns({"markup": markup, "tokens": turn_tokens})
        .select(*_BLOCK_KEYS, turn.alias("turn"))
        .groupBy(*_BLOCK_KEYS)
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.sum("turn.tokens").alias("end"),
        )
    )


def _system_turn() -> Column:
    first_turn = col("turns")[0]
    return when(first_turn.role == "system", first_turn)


def _build_block_context(
    df: DataFrame,
    long_convs: DataFrame,
    history: int,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Return the ``system`` turn, ``earlier`` turns and ``n_blocks`` per block of ``long_convs``."""
    blocks = _collect_block_turns(
        join_lookup(df, long_convs, "conversation", spread_by="block"), count_tokens
    )
    block_end = col("end")
    history_turns = F.filter("turns", lambda turn: turn.start >= block_end - history)
    rebased = transform(
        history_turns, lambda turn: turn.withField("start", turn.start - block_end)
    )
    conversation_spec = Window.partitionBy("conversation").orderBy("block")
    return blocks.select(
        *_BLOCK_KEYS,
        first(_system_turn()).over(conversation_spec).alias("system"),
        lag(rebased).over(conversation_spec).alias("earlier"),
        count("*").over(Window.partitionBy("conversation")).alias("n_blocks"),
    )


def _window_boundaries(capacity: int, history: int, is_continuation: Column) -> Column:
    """Greedily choose each window's starting token offset, then append the block's end offset."""
    continuation_capacity = capacity - history - zeroifnull("system.tokens")

    def update_boundaries(boundaries: Column, turn: Column) -> Column:
        window_start = element_at(boundaries, -1)
        available = when(~is_continuation & (window_start == 0), capacity).otherwise(
            continuation_capacity
        )
        pair_tokens = turn.tokens + turn.answer_tokens
        required = when(pair_tokens <= continuation_capacity, pair_tokens).otherwise(
            turn.tokens
        )
        overflows = (turn.start > window_start) & (
            turn.start + required > window_start + available
        )
        return when(overflows, array_append(boundaries, turn.start)).otherwise(
            boundaries
        )

    return array_append(
        aggregate("turns", lit([0]).cast("array<long>"), update_boundaries), col("end")
    )


def _split_into_windows(
    blocks: DataFrame, capacity: int, history: int, is_continuation: Column
) -> DataFrame:
    """Explode blocks into one row per window, with context (``repeated``) and new (``fresh``) turns."""
    boundaries = col("cuts")
    system = col("system")
    all_turns = when(is_continuation, concat("earlier", "turns")).otherwise(
        col("turns")
    )

    def build_window(start: Column, window_no: Column) -> Column:
        stop = boundaries[window_no + 1]
        history_budget = least(
            lit(history), capacity - zeroifnull(system.tokens) - (stop - start)
        )

        def is_history_turn(turn: Column) -> Column:
            is_recent = turn.start.between(start - history_budget, start - 1)
            return is_recent & ~turn.markup.eqNullSafe(system.markup)

        system_prefix = array_compact(
            array(when(is_continuation | (window_no > 0), system))
        )
        return struct(
            window_no.alias("window_no"),
            concat(system_prefix, F.filter(all_turns, is_history_turn)).alias(
                "repeated"
            ),
            F.filter("turns", lambda turn: turn.start.between(start, stop - 1)).alias(
                "fresh"
            ),
        )

    starts = F.slice(boundaries, 1, size(boundaries) - 1)
    return blocks.select(
        *_BLOCK_KEYS, "n_blocks", inline(transform(starts, build_window))
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    open_marker_len, close_marker_len = (
        len(f"[{slash}{MARKERS['assistant']}]") for slash in ("", "/")
    )

    def build_loss_span(turn: Column) -> Column:
        start = (
            col("fresh_start") + turn.offset - col("fresh")[0].offset + open_marker_len
        )
        length = F.length(turn.markup) - open_marker_len - close_marker_len
        return struct(start.cast("int").alias("start"), length.alias("length"))

    assistant_turns = F.filter("fresh", lambda turn: turn.role == "assistant")
    token_counts = concat("repeated.tokens", "fresh.tokens")
    n_tokens = aggregate(
        token_counts, lit(_MARKER_TOKENS).cast("long"), lambda acc, x: acc + x
    )
    fresh_start = len(BEGIN) + F.length(array_join("repeated.markup", ""))
    return windows.withColumn("fresh_start", fresh_start).select(
        "conversation.conv_id",
        "block",
        "window_no",
        concat_ws("", lit(BEGIN), "repeated.markup", "fresh.markup", lit(END)).alias(
            "text"
        ),
        transform(assistant_turns, build_loss_span).alias("loss_spans"),
        "fresh_start",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        "n_blocks",
        "conversation",
    )
