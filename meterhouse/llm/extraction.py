"""Extract the main text of web pages using boosted trees over DOM nodes.

The model predicts the log-odds that each node contains main text. Decoding then picks the
highest-scoring set of nodes that includes every selected node's parent, so even a well-written
paragraph is dropped if it is inside a rejected comment section. Extraction runs within each
partition, without a shuffle.
"""

from itertools import compress, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64
from pyspark.sql.types import StructType

from meterhouse.llm.arrays import BatchIterator, bounded
from meterhouse.llm.boosting import BoostedTrees, fit_trees
from meterhouse.llm.columns import utf8
from meterhouse.llm.dom import LABEL_ATTRIBUTE, DomForest, node_features
from meterhouse.llm.layouts import generate_labelled_layouts

# Limits on the count and size of training pages, which are augmented with synthetic layouts.
MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 128 << 10
N_SYNTHETIC_LAYOUTS = 1800

_BATCH_BYTES = 1 << 20


def train_extractor(
    pages: DataFrame,
    html_col: str = "html",
    max_pages: int = MAX_TRAINING_PAGES,
    n_layouts: int = N_SYNTHETIC_LAYOUTS,
) -> BoostedTrees:
    """Fit on a deterministic sample of up to ``max_pages`` labelled pages plus synthetic layouts.

    Labels are set manually through ``dom.LABEL_ATTRIBUTE`` or inferred from markup: if a page has
    a single ``<article>``, that is its main text, excluding any elements with boilerplate hints.
    """
    html = col(html_col)
    is_labelled = html.contains("<article") | html.contains(LABEL_ATTRIBUTE)
    eligible_df = pages.filter(
        is_labelled & (octet_length(html) <= MAX_TRAINING_PAGE_BYTES)
    )
    hashed_df = eligible_df.select(
        xxhash64(html).alias("draw"), utf8(html_col).alias("html")
    )
    lowest_hashes = (
        hashed_df.select("draw").distinct().orderBy("draw").limit(max_pages).collect()
    )
    sample_rows = (
        hashed_df.filter(col("draw").isin([row.draw for row in lowest_hashes]))
        .distinct()
        .collect()
    )
    sampled_pages = [row.html.decode(errors="replace") for row in sorted(sample_rows)]

    forest = DomForest(generate_labelled_layouts(n_layouts) + sampled_pages)
    features = node_features(forest)
    is_annotated = forest.below(forest.label)[forest.roots][forest.page] > 0
    is_annotated |= forest.page < n_layouts
    is_boilerplate = (features["within_clutter"] > 0) & ~forest.is_a("title")
    is_main = np.where(
        is_annotated, forest.label, (features["within_article"] > 0) & ~is_boilerplate
    )
    train_mask = (is_annotated | (features["page_articles"] == 1)) & (
        features["chars"] > 0
    )
    has_main_text = forest.below(is_main * forest.chars) > 0
    return fit_trees(
        _to_feature_matrix(features)[:, train_mask], has_main_text[train_mask]
    )


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Replace the HTML column with ``text``: each page's main blocks, joined by single spaces.

    Null or empty HTML, or a page without main text, yields an empty string. Unclosed tags are
    closed much as a browser would, and pages are parsed in full regardless of length or depth.
    Other columns pass through, including nulls, except an existing ``text`` column, which is
    overwritten. No rows are dropped, and an empty input returns an empty DataFrame.
    """
    input_df = pages.withColumn("text", utf8(html_col)).drop(*{html_col} - {"text"})

    def extract_partition(batches: BatchIterator) -> BatchIterator:
        for batch in bounded(batches, "text", _BATCH_BYTES):
            html_pages = [
                html.decode(errors="replace") for html in batch["text"].to_pylist()
            ]
            texts = pa.array(extract_main_text_batch(html_pages, model), pa.string())
            yield batch.drop_columns("text").append_column("text", texts)

    return input_df.mapInArrow(
        extract_partition,
        StructType([*input_df.drop("text").schema]).add("text", "string"),
    )


def extract_main_text_batch(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a batch."""
    forest = DomForest(pages)
    log_odds = model.log_odds(_to_feature_matrix(node_features(forest))) * (
        forest.below(forest.chars) > 0
    )
    selected = (decode_tree(forest.parent, log_odds) & (forest.chars > 0)).tolist()
    page_slices = starmap(slice, pairwise([*forest.roots, len(selected)]))
    return [
        " ".join(compress(forest.texts[nodes], selected[nodes]))
        for nodes in page_slices
    ]


def decode_tree(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log-odds while including each selected node's parent.

    Parents must precede their children, and a root is its own parent.
    """
    parent_of = parents.tolist()
    gain = log_odds.tolist()
    for node in reversed(range(len(gain))):
        if gain[node] > 0 and parent_of[node] != node:
            gain[parent_of[node]] += gain[node]
    selected = [subtree_gain > 0 for subtree_gain in gain]
    for node, parent in enumerate(parent_of):
        selected[node] &= selected[parent]
    return np.array(selected, bool)


def _to_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.array(list(features.values()), np.float32)
