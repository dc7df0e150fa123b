"""Extract main text by scoring every DOM node and selecting the highest-scoring rooted subtree."""

import math
from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from ludorec.llm import text
from ludorec.llm.boosting import BoostingParams, Forest, fit_forest
from ludorec.llm.html.dom import ANNOTATION_ATTRIBUTE, parse
from ludorec.llm.html.features import DomTrees, node_features
from ludorec.llm.html.layouts import SyntheticPage

N_SYNTHETIC_PAGES = 1_200
TRAINING_NODES = 40_000
NODES_PER_BLOCK = 8_000
BOOSTING_PARAMS = BoostingParams(
    n_trees=80, depth=5, learning_rate=0.3, min_weight=1.0, feature_share=0.6
)


def extract_main_text(pages: DataFrame, model: Forest) -> DataFrame:
    """Add a ``text`` column with the main text of the full ``html`` document, one block per line.

    Character references are decoded, and whitespace and line breaks within a block collapse to one
    space. Scripts, styles, controls and hidden elements are always excluded, as is a node with a
    score of exactly 0. Null HTML or a page without main text gives an empty string. Rows are
    processed independently, so duplicates and other columns are preserved, but an existing ``text``
    column is overwritten.
    """
    extract_udf = text.make_text_udf(
        pages.sparkSession, partial(_extract_main_texts, model=model), "STRING"
    )
    return pages.withColumn("text", extract_udf("html"))


def fit_extractor(annotated: DataFrame, max_pages: int = 1_000) -> Forest:
    """Train on at most ``max_pages`` rows whose ``html`` has ``data-main-text`` attributes."""
    pages = annotated.select("html").filter(col("html").contains(ANNOTATION_ATTRIBUTE))
    sample = [row.html for row in pages.orderBy(xxhash64("html")).take(max_pages)]
    if not sample:
        raise ValueError(f"no page has a {ANNOTATION_ATTRIBUTE} attribute")
    return _fit_node_classifier(sample)


@cache
def default_extractor() -> Forest:
    """Return a model trained on synthetic pages, for use when no annotated pages are available."""
    return _fit_node_classifier(
        [SyntheticPage(seed).html() for seed in range(N_SYNTHETIC_PAGES)]
    )


def decode(
    parents: Sequence[int], is_text: Sequence[bool], scores: Sequence[float]
) -> list[bool]:
    """Return a mask of the highest-scoring valid node set. Parents must precede their children.

    A node can be selected only with its parent, and an element only with at least one child. A
    bottom-up pass computes each subtree's maximum gain, and a top-down pass recovers the selection.
    """
    gains = list(scores)
    best_child = [None] * len(parents)
    best_gain = [0.0 if is_leaf else -math.inf for is_leaf in is_text]
    for node in reversed(range(len(parents))):
        gains[node] += min(best_gain[node], 0.0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0.0)
            if gains[node] >= best_gain[parent]:
                best_gain[parent], best_child[parent] = gains[node], node
    selected = [True] * len(parents)
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and (
            gains[node] > 0 or best_child[parent] == node
        )
    return selected


def _fit_node_classifier(pages: Sequence[str]) -> Forest:
    """Train a classifier that predicts whether a node's subtree contains any main text."""
    trees = DomTrees(list(map(parse, pages)))
    features, constraints = node_features(trees)
    nodes_with_text = np.flatnonzero(trees.within(trees.chars))
    sample = np.random.default_rng(0).permutation(nodes_with_text)[:TRAINING_NODES]
    labels = trees.within(trees.annotated_main) > 0
    return fit_forest(features[sample], labels[sample], constraints, BOOSTING_PARAMS)


def _extract_main_texts(pages: pa.Array, model: Forest) -> pa.Array:
    parsed = (parse(utf8.decode(errors="replace")) for utf8 in text.utf8_values(pages))
    texts = []
    for batch in text.batch_by_size(parsed, NODES_PER_BLOCK):
        trees = DomTrees(batch)
        scores = model.log_odds(node_features(trees)[0])
        is_text = trees.chars > 0
        selected = np.flatnonzero(
            is_text & decode(trees.parent.tolist(), is_text, scores.tolist())
        )
        for nodes in np.split(selected, np.searchsorted(selected, trees.roots[1:])):
            texts.append("\n".join(trees.texts[node] for node in nodes))
    return pa.array(texts, pa.string())
