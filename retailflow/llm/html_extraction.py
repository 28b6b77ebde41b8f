"""Extract the main text of web pages with a decision tree over shallow block features.

Based on Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010): a page
is a flat list of text blocks, each classified by the word count and link density of the block and
its two neighbours. These features alone cannot distinguish a short paragraph from an advert, so the
tree also uses the block's tag and the `html_hints` features, learning their reliability from the
training data.

Only the HTML parsing runs in Python. The tree is trained with Spark ML and evaluated as a SQL
expression in the same task that reads the page.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from retailflow.llm.frames import unpacked
from retailflow.llm.html_blocks import (
    BLOCKS_SCHEMA,
    HEADING_TAGS,
    PROSE_TAGS,
    text_blocks,
)
from retailflow.llm.sample_pages import generate_sample_pages
from retailflow.llm.texts import apply_text_udf
from retailflow.sources.scratch import materialize

TEXT_FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "doubted_words",
)
MARKUP_FEATURES = ("is_heading", "is_prose", "placement", "doubt")


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are plain bools, true if the block is main text."""

    feature: str
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def build_labelled_blocks(
    spark: SparkSession, pages: DataFrame | None = None
) -> DataFrame:
    """Return the features of each block, labelled `is_main` if it matches a line of `main_text`.

    `pages` needs `html` and `main_text` columns and defaults to `generate_sample_pages`. Rows with
    a null in either column are dropped.
    """
    if pages is None:
        columns = [pa.array(column) for column in zip(*generate_sample_pages())]
        pages = spark.createDataFrame(
            pa.table(columns, ["html", "main_text"])
        ).coalesce(1)

    def build_example(block: Column, index: Column) -> Column:
        features = (
            value.alias(name) for name, value in _extract_features(block, index).items()
        )
        return struct(
            *features, array_contains("lines", block["text"]).alias("is_main")
        )

    parsed = pages.dropna(subset=["html", "main_text"]).select(
        apply_text_udf(text_blocks, "html", BLOCKS_SCHEMA).alias("blocks"),
        F.split("main_text", "\n").alias("lines"),
    )
    return materialize(parsed.select(inline(transform("blocks", build_example))))


def train_block_tree(
    labelled_blocks: DataFrame,
    max_depth: int = 12,
    features: Sequence[str] = TEXT_FEATURES + MARKUP_FEATURES,
) -> SplitNode | bool:
    """Train a decision tree on `features` of a small table like `build_labelled_blocks` returns."""
    feature_vector = array_to_vector(
        array(*(col(name).cast("double") for name in features))
    )
    train_df = labelled_blocks.select(
        feature_vector.alias("features"), expr("double(is_main) AS label")
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=32,
        minInstancesPerNode=5,
        impurity="entropy",
        seed=0,
    )
    return _tree(classifier.fit(train_df.coalesce(1))._java_obj.rootNode(), features)


def with_main_text(pages: DataFrame, tree: SplitNode | bool) -> DataFrame:
    """Add or replace the `text` column with the main text of `html`, one line per block.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Null, empty and boilerplate-only pages yield an empty string. Pages are parsed independently and
    without truncation, so duplicate rows and other columns, including their nulls, pass through.
    Empty input yields empty output.
    """
    blocks = apply_text_udf(text_blocks, "html", BLOCKS_SCHEMA)
    parsed = pages.select(struct("*").alias("row"), blocks.alias("blocks"))
    main_blocks = F.filter(
        "blocks", lambda block, index: _predict(tree, _extract_features(block, index))
    )
    return unpacked(parsed, {"text": array_join(main_blocks["text"], "\n")})


def _extract_features(block: Column, index: Column) -> dict[str, Column]:
    features = {name: block[name] for name in ("placement", "doubt", "doubted_words")}
    features["is_heading"] = block["tag"].isin(*HEADING_TAGS).cast("int")
    features["is_prose"] = block["tag"].isin(*PROSE_TAGS).cast("int")
    for name in ("words", "link_density"):
        features[name] = block[name]
        features[f"previous_{name}"] = coalesce(get("blocks", index - 1)[name], lit(0))
        features[f"next_{name}"] = coalesce(get("blocks", index + 1)[name], lit(0))
    return features


def _tree(node, features: Sequence[str]) -> SplitNode | bool:
    if not node.numDescendants():
        return node.prediction() == 1
    split = node.split()
    children = _tree(node.leftChild(), features), _tree(node.rightChild(), features)
    return SplitNode(features[split.featureIndex()], split.threshold(), *children)


def _predict(tree: SplitNode | bool, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    left_branch = when(
        features[tree.feature] <= tree.threshold, _predict(tree.at_most, features)
    )
    return left_branch.otherwise(_predict(tree.above, features))
