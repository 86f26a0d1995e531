"""Queries that run each corpus operator on its full input table with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario.llm import stages
from quejario.llm.decontamination import Decontaminator
from quejario.llm.embedding_dedup import CosineJoin
from quejario.llm.html_text import extract_main_text
from quejario.llm.jaccard_join import JaccardJoin
from quejario.llm.line_dedup import drop_repeated_lines
from quejario.llm.stages import read_table
from quejario.llm.token_files import read_token_files, write_token_files
from quejario.llm.tokens import Tokenizer
from quejario.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from quejario.storage.scratch import create_scratch_folder

URL_RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]
TOKEN_FILE_END_ID = 2


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a hash of the remaining text."""
    deduped = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return stages.pack_documents(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching URL rule and whether the page is allowed."""
    results = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return results.drop("url")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component of near-duplicates."""
    return CosineJoin().components(read_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and longest overlap."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    return decontaminator.flag(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = stages.train_toxicity_model(spark, data_dir).score(docs)
    return scored.select(
        "doc_id", stages.is_held_out().alias("held_out"), "score", "predicted"
    )


def token_file_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through token files and return their offsets, lengths and checksums."""
    docs = read_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark, "token-files")
    write_token_files(docs, folder, Tokenizer(spark), TOKEN_FILE_END_ID)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
