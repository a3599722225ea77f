"""Predefined corpus queries that run each operator on a full table with production settings.

Each query takes a SparkSession and the directory of the Parquet tables `documents`, `labels`,
`benchmark`, `pages` and `conversations`. Tokenizer files are loaded from `tokenizer_dir`, which
defaults to the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from tillwatch.llm import bpe
from tillwatch.llm.batches import encode_utf8
from tillwatch.llm.decontamination import ContaminationDetector
from tillwatch.llm.line_dedup import delete_repeated_runs
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.near_dedup import near_duplicate_groups
from tillwatch.llm.perspectives import rotate_perspectives
from tillwatch.llm.quality import QualityRules
from tillwatch.llm.sharding import assign_shard, write_shards
from tillwatch.llm.token_counts import count_tokens, read_piece_scores
from tillwatch.llm.toxicity import ToxicityModel
from tillwatch.llm.transducers import Vocabulary
from tillwatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillwatch.sources.folders import new_scratch_path
from tillwatch.sources.tables import table_path

N_SHARDS = 24
ID_BYTES = 8
HOLDOUT_MODULUS = 5
BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. Only the process that builds the query reads it."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 24 shards; return each one's location and its shard if grown to 25."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(
        docs, output_dir or new_scratch_path(spark, "shards"), N_SHARDS
    ).select(
        "doc_id",
        (length(encode_utf8()).cast("long") + ID_BYTES).alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard("doc_id", N_SHARDS + 1).alias("grown_shard"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each speaker's perspective, with loss spans for training."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens with a unigram model over a public 32,000-piece vocabulary."""
    scores = read_piece_scores(
        tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir), from_ranks=True
    )
    return count_tokens(_read_document_texts(spark, data_dir), scores)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words match benchmark 10-grams, and from which items."""
    detector = ContaminationDetector(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return detector.report().select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    return near_duplicate_groups(
        _read_document_texts(spark, data_dir), MinHash(shingle=3, percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of documents from training."""
    docs = _read_document_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    scored = ToxicityModel.fit(docs, labels.filter(~is_held_out)).score(docs)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return delete_repeated_runs(_read_document_texts(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file(tokenizer_path(BPE_FILE, tokenizer_dir))
    return bpe.encode(
        _read_document_texts(spark, data_dir), vocabulary, packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by `URL_RULES`. Unmatched pages are allowed."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules_array).toDF("host", "path", "verdict")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base and learned quality rules."""
    docs = _read_document_texts(spark, data_dir)
    verdicts = QualityRules.fit(docs, read_table(spark, data_dir, "labels")).judge(docs)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rule")
