"""Extract the main text of web pages by classifying their text blocks with a decision tree."""

import tomllib
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.llm.batches import limit_arrow_batch_size, create_local_df
from ledgerpost.llm.decision_tree import DecisionTree, fit_tree
from ledgerpost.llm.html_blocks import FEATURES, extract_block_features, split_blocks

# Prefix that marks each main-text block in the bundled training pages.
_MAIN_BLOCK_MARKER = "¶"


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled training set of common page layouts, with columns ``html`` and ``main_blocks``."""
    pages = tomllib.loads(
        files(__package__).joinpath("labelled_pages.toml").read_text("utf-8")
    ).values()
    main_blocks = [
        [
            block.text[1:]
            for block in split_blocks(page)
            if block.text[0] == _MAIN_BLOCK_MARKER
        ]
        for page in pages
    ]
    html = [page.replace(_MAIN_BLOCK_MARKER, "") for page in pages]
    return create_local_df(
        spark, "html string, main_blocks array<string>", html, main_blocks
    )


def train_block_tree(
    labelled_df: DataFrame,
    max_pages: int = 500,
    max_depth: int = 7,
    min_leaf_size: int = 6,
) -> DecisionTree:
    """Train a tree on up to ``max_pages`` rows to predict which blocks of ``html`` are in ``main_blocks``.

    The tree splits on markup features first. Each page is also added with those features partly and
    fully masked, so the tree can classify other pages by word count and link density alone.
    """
    features = [extract_block_features([])]
    labels = []
    for html, main_blocks in (
        labelled_df.select("html", "main_blocks")
        .orderBy(F.xxhash64("html"))
        .take(max_pages)
    ):
        blocks, main_texts = split_blocks(html), set(main_blocks or ())
        for use_main_markup, use_boilerplate_markup in (
            (True, True),
            (False, True),
            (False, False),
        ):
            features.append(
                extract_block_features(blocks, use_main_markup, use_boilerplate_markup)
            )
            labels += [block.text in main_texts for block in blocks]
    priority_features = [
        FEATURES.index(name) for name in ("is_furniture", "in_marked_main")
    ]
    return fit_tree(
        np.concatenate(features),
        np.array(labels, bool),
        max_depth,
        min_leaf_size,
        priority_features,
    )


def extract_main_text(pages: DataFrame, tree: DecisionTree) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` classified as main text, joined by spaces.

    Requires no shuffle. Null pages, empty pages and pages without main text yield an empty string. Pages are
    parsed in full regardless of length or nesting depth, and malformed markup is repaired as in a browser.
    Other columns, including their nulls, and duplicate rows are preserved, but an existing ``text`` column
    is overwritten. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (extract_page_text(html.as_py(), tree) for html in batch), pa.string()
            )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf("html"))


def extract_page_text(html: str | None, tree: DecisionTree) -> str:
    blocks = split_blocks(html)
    return " ".join(
        block.text
        for block, row in zip(blocks, extract_block_features(blocks).tolist())
        if tree.predict(row)
    )
