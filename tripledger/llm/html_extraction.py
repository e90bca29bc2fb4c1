"""Extract the main text of web pages with a tree-structured model trained on labelled pages.

``dom`` parses each page into a tree of blocks, ``page_features`` computes node features, and ``tree_model`` predicts
the probability that each block is content. Extraction needs no shuffle, and the model has a few thousand parameters.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.columns import quote_identifiers
from tripledger.llm import tree_model
from tripledger.llm.dom import Forest
from tripledger.llm.page_features import extract_features
from tripledger.llm.tasks import batched_udf, to_valid_text


def train_content_model(labelled_df: DataFrame, *, max_pages: int = 2000) -> np.ndarray:
    """Train the model on rows of ``html`` and the expected main ``text``, with blocks separated by blank lines.

    Rows with nulls are dropped, and up to ``max_pages`` distinct rows are sampled by hash. Raises ``ValueError`` if
    no examples remain. ``generate_starter_pages`` provides an initial training set.
    """
    train_df = (
        labelled_df.select("html", "text")
        .dropna()
        .withColumns({name: to_valid_text(name) for name in ("html", "text")})
    )
    forest, is_content = Forest(), []
    for source, text in (
        train_df.distinct().orderBy(F.xxhash64("html", "text")).take(max_pages)
    ):
        forest.add_page(source)
        content_blocks = {" ".join(block.split()) for block in text.split("\n\n")}
        is_content += [
            block in content_blocks for block in forest.blocks[len(is_content) :]
        ]
    if not forest.roots:
        raise ValueError("there are no labelled pages to learn from")
    features = extract_features(forest)
    labels = np.zeros(len(forest.nodes))
    labels[features.shares > 0] = is_content
    return tree_model.fit(features, features.trees.sum_below(labels) > 0)


def main_text_column(
    spark: SparkSession, model: np.ndarray, html_column: str = "html"
) -> Column:
    """Return a column expression that extracts the main text from ``html_column``.

    Character references are decoded, whitespace is collapsed within each block, and blocks are joined by blank lines
    in document order. Null, empty and contentless pages yield an empty string. Malformed HTML never raises an error.
    """
    return batched_udf(spark, partial(_extract_batch, model=model), "string")(
        to_valid_text(html_column)
    )


def extract_main_text(
    pages_df: DataFrame, model: np.ndarray, *, html_column: str = "html"
) -> DataFrame:
    """Replace the HTML column with ``text`` and ``n_chars``, overwriting any existing columns with those names.

    See ``main_text_column``. Each page is parsed independently and in full, so duplicate rows and nulls in other
    columns are allowed.
    """
    other_cols = quote_identifiers(
        pages_df.drop(html_column, "text", "n_chars").columns
    )
    text_df = pages_df.select(
        *other_cols,
        main_text_column(pages_df.sparkSession, model, html_column).alias("text")
    )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


def _extract_batch(sources: pa.Array, model: np.ndarray) -> pa.Array:
    forest, offsets = Forest(), [0]
    for source in sources.to_pylist():
        forest.add_page(source)
        offsets.append(len(forest.blocks))
    features = extract_features(forest)
    is_content = (
        tree_model.infer(model, features).marginals[features.shares > 0] > 0.5
    ).tolist()
    blocks_by_page = (
        itertools.compress(forest.blocks[a:b], is_content[a:b])
        for a, b in itertools.pairwise(offsets)
    )
    return pa.array(
        ["\n\n".join(content_blocks) for content_blocks in blocks_by_page], pa.string()
    )
