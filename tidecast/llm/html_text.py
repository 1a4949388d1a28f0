"""Extract the main text of web pages by classifying DOM nodes with boosted trees.

The model predicts the log-odds that each node contains main text. Decoding selects the most likely set of nodes,
subject to every selected node's parent also being selected. A paragraph inside a dropped comment section is therefore
dropped too, while a low-scoring container is kept if its paragraphs score highly enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.dom_features import Forest, node_features
from tidecast.llm.texts import map_text_slices, iter_text_slices
from tidecast.models.boosting import BoostingProblem
from tidecast.models.ensemble import BoostedTrees, BoostingParams
from tidecast.models.features import FeatureSet
from tidecast.operators.splits import TRAIN
from tidecast.sources.storage import materialise_as_parquet

EXTRACTOR_PARAMS = BoostingParams(trees=30, depth=6, rate=0.35)


def fit_extractor(
    annotated: DataFrame, params: BoostingParams = EXTRACTOR_PARAMS
) -> BoostedTrees:
    """Fit the node classifier on all pages in the ``html`` column. Empty input raises an error.

    Elements with a ``data-main`` attribute are labelled as main text, except for descendants with ``data-main=0``.
    :func:`tidecast.llm.layouts.generate_annotated_layouts` produces such pages; hand-annotated ones can be added.
    """
    feature_names = list(node_features(Forest([""])))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, pages in iter_text_slices(batch["html"]):
                forest = Forest(pages.to_pylist())
                columns = {
                    **node_features(forest),
                    "holds_main": forest.below(forest.is_main) > 0,
                }
                yield pa.record_batch(
                    {name: values.astype(float) for name, values in columns.items()}
                )

    schema = ", ".join(f"{name} double" for name in [*feature_names, "holds_main"])
    nodes = materialise_as_parquet(
        annotated.select("html").mapInArrow(extract_features, schema)
    ).withColumn("split", F.lit(TRAIN))
    return BoostingProblem(
        nodes, FeatureSet(feature_names), "holds_main", n_classes=2
    ).fit(params)


def extract_main_text(html: Column | str, model: BoostedTrees) -> Column:
    """Return main text blocks joined by newlines in document order; empty if the input is null or has none.

    Accepts any markup, regardless of size or nesting depth; see :func:`tidecast.llm.dom.parse_page` for parsing rules.
    """

    def extract(pages: pa.Array) -> dict[str, list[str]]:
        forest = Forest(pages.to_pylist())
        log_odds = model.margins(
            [values.astype(float) for values in node_features(forest).values()]
        )[0]
        is_selected = select_best_subtrees(forest.parent, log_odds) & (forest.chars > 0)
        return {
            "text": [
                "\n".join(compress(forest.texts[start:end], is_selected[start:end]))
                for start, end in pairwise(forest.bounds)
            ]
        }

    return map_text_slices(extract, "text string", html)["text"]


def select_best_subtrees(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log-odds while including every selected node's parent.

    Parents must precede their children, and a root is its own parent. Subtrees with no positive gain are pruned.
    """
    parent_indices = parents.tolist()
    gains = log_odds.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parent_indices[node] != node:
            gains[parent_indices[node]] += gains[node]
    is_selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parent_indices):
        is_selected[node] &= is_selected[parent]
    return np.array(is_selected)
