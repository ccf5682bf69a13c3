import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from meterhouse.llm.splitting import SPLIT_PATTERN, WordSplitter

FRAGMENTS = [*"  aZsdt'1.@[`{\n\t\x00\x1c\x85\xa0é的٣\u3000😀", "'re", "'ll", "'S"]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
)


@pytest.fixture(scope="module")
def splitter():
    return WordSplitter()


def reference_regex_split(pattern: str, batch: list[str]) -> list[list[bytes]]:
    return [[word.encode() for word in regex.findall(pattern, text)] for text in batch]


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(batch=texts)
@example(batch=[])
@example(batch=["", ""])
@example(batch=["a  ", "", "b", "c", " ", "d'", "s"])
def test_byte_level_split_matches_regex(splitter, batch):
    sliced = pa.array(["before", *batch, "after"]).slice(1, len(batch))
    assert splitter.split(sliced).to_pylist() == reference_regex_split(
        SPLIT_PATTERN, batch
    )


def test_splits_with_custom_pattern():
    batch = ["one, two three", "", "four"]
    assert WordSplitter(r"[^,]+").split(
        pa.array(batch)
    ).to_pylist() == reference_regex_split(r"[^,]+", batch)
