"""The corpus jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (contamination, licences, main_text, manifest, neighbours, packing, repeated_text,
                          shingle_join, target_sampling, token_lengths, toxicity, url_filter, web_archive)
from playmart.session import scratch_path
from playmart.sources.tables import read_table

#: Hosts and paths whose pages are allowed or blocked outright.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences beside lexical neighbours, with a digest per piece."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents have each length in tokens, and what every context limit would keep."""
    return token_lengths.length_histogram(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity.toxicity_scores(read_table(spark, folder, "documents"),
                                      read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
                         "nearest", "similarities")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block, by rules on hosts and paths and by mined URL token combinations."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a document that reads like a licence notice, with the licence."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand inside documents, with how much of each item is there."""
    return contamination.find_contamination(read_table(spark, folder, "documents"),
                                            read_table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth one."""
    vectors = neighbours.usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list what they hold in the order of their URLs."""
    path = scratch_path(spark, "web-archive")
    web_archive.write_archives(read_table(spark, folder, "pages"), path)
    runs = scratch_path(spark, "web-archive-runs")
    web_archive.read_index(spark, path).write.parquet(runs)
    histories = web_archive.merge_index(spark.read.parquet(runs))
    return histories.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                            "url_key", "captured_at", "archive", "offset", "length")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 90% or more of their three-word shingles."""
    return shingle_join.similar_groups(read_table(spark, folder, "documents"), words=3, percent=90)


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that stand earlier in the corpus."""
    return repeated_text.remove_repeats(read_table(spark, folder, "documents")).drop("doc_copy", "kept")


def verify_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document's place in the corpus, and find tampered texts by their proofs.

    A text counts as tampered with where the checksum of its id is even: it
    has then lost its line breaks, as a careless rewrite would leave it.
    """
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = manifest.build_manifest(read_table(spark, folder, "documents"), found)
    folded = manifest.fold_proof(F.col("found_leaf"), F.col("proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def sample_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return target_sampling.draw_like_target(read_table(spark, folder, "documents"),
                                            read_table(spark, folder, "benchmark"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other surroundings."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))
