"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those
it keeps; its result is written and read back before the next begins, so a
lost executor or a stopped run costs one stage at most. The last stage
returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.contamination import find_contamination
from playmart.llm.packing import pack_documents
from playmart.llm.repeated_text import remove_repeats, with_copies
from playmart.llm.shingle_join import similar_groups
from playmart.llm.toxicity import THRESHOLD, toxicity_scores
from playmart.session import scratch_path
from playmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic beside their nearest labelled examples."""
    scores = toxicity_scores(docs, read_table(spark, folder, "labels"))
    return docs.join(scores.where(F.col("score") >= THRESHOLD).select("doc_id"), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id of each group with similar five-word shingles."""
    groups = similar_groups(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier in the corpus; documents stay, with the rest."""
    numbered = with_copies(docs)
    changed = remove_repeats(numbered).where("n_removed > 0").select("doc_id", "doc_copy", "kept")
    text = F.coalesce("kept", "text")
    return (numbered.join(changed, ["doc_id", "doc_copy"], "left")
            .withColumns({"n_chars": F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.length("kept").cast("bigint")),
                          "text": text})
            .select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, lexical neighbours together."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
