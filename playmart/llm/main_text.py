"""Extract the main text of web pages: a decision tree picks the text blocks that belong to the article."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.columns import text_slices
from playmart.llm.labelled_pages import LABELLED_PAGES
from playmart.llm.page_blocks import features, text_blocks

#: A tree is a verdict, or (feature, threshold, tree up to it, tree above it).
Tree = bool | tuple[int, float, "Tree", "Tree"]


def labelled_blocks(pages: list[str] = LABELLED_PAGES) -> list[tuple[float, tuple[float, ...]]]:
    """Label (1 for article text) and features of every block of labelled page layouts."""
    rows = []
    for page in pages:
        filled = re.sub(r"\{([+-])(\d+)\}", lambda m: " ".join(["main" if m[1] == "+" else "other"] * int(m[2])), page)
        blocks = text_blocks(filled)
        rows += [(float("main" in block.text), row) for block, row in zip(blocks, features(blocks))]
    return rows


def train_tree(spark: SparkSession, pages: list[str] = LABELLED_PAGES) -> Tree:
    """Fit a decision tree on labelled layouts and return its splits, to be sent to every task."""
    table = spark.createDataFrame([(label, Vectors.dense(row)) for label, row in labelled_blocks(pages)],
                                  ["label", "features"])
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(table.coalesce(1))
    steps = re.findall(r"(If|Else) \(feature (\d+) (?:<=|>) ([^)]+)\)|Predict: (\S+)", model.toDebugString)

    def read() -> Tree:
        kind, feature, threshold, verdict = steps.pop(0)
        if verdict:
            return float(verdict) > 0
        below = read()
        steps.pop(0)
        return int(feature), float(threshold), below, read()

    return read()


def main_text(page: str | None, tree: Tree) -> str:
    """The blocks of a page that the tree takes for article text, one per line."""
    blocks = text_blocks(page or "")
    kept = []
    for block, row in zip(blocks, features(blocks)):
        verdict = tree
        while not isinstance(verdict, bool):
            feature, threshold, below, above = verdict
            verdict = below if row[feature] <= threshold else above
        if verdict:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the article's ``text`` and its ``n_chars`` for every page.

    Blocks of text keep the page's order, one per line, with references
    decoded and runs of white space as one space. Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and readers' comments
    are left out. Null, empty and textless pages give an empty text; repeated
    rows give a row each; other columns are ignored.
    """
    tree = train_tree(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [main_text(page.as_py(), tree) for page in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")
                        ).mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
