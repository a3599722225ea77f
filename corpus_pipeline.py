"""Quality-filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, regardless of column names or null values. Texts
are never truncated. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2

from tillwatch.llm import bpe
from tillwatch.llm.decontamination import ContaminationDetector
from tillwatch.llm.line_dedup import dedup_lines
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.near_dedup import drop_near_duplicates
from tillwatch.llm.quality import QualityRules
from tillwatch.llm.queries import BPE_FILE, read_table, tokenizer_path
from tillwatch.llm.transducers import Vocabulary
from tillwatch.session import build_session
from tillwatch.sources.folders import remove, new_scratch_path, scratch_step


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from `labels`.

    Null and empty texts are dropped too. Filtering depends only on the text, so duplicate rows and
    null ids get no special handling.
    """
    return QualityRules.fit(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, drop documents left with no lines, and recompute `n_chars`.

    A sequence is kept in the document with the smallest id (nulls first). Duplicate rows receive
    the same edits. Null and empty texts are unchanged.
    """
    deduped_df = dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Duplicate rows are reduced to one. Rows with a null id or no words are not grouped and are kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a `benchmark` item, or a shorter item in full.

    Filtering depends only on the text. Documents with null or empty text are kept, and null or
    empty benchmark items match nothing.
    """
    return ContaminationDetector(
        docs, read_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing `text` with `n_tokens` and `token_ids`.

    `round_trips` is true if the ids decode to the original text. Every row is encoded; null and
    empty texts produce no tokens. These three columns and `text_sha256` overwrite any existing
    columns of the same name.
    """
    vocabulary = Vocabulary.from_file(tokenizer_path(BPE_FILE))
    hashed_df = docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256))
    encoded_df = bpe.encode(hashed_df, vocabulary, round_trip=True)
    round_trips = sha2("decoded", 256) == col("text_sha256")
    return encoded_df.withColumn("round_trips", round_trips).drop("decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory.

    A stage's intermediate tables and scratch input are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_path = None
    for name, stage in STAGES:
        previous_path = stage_path
        stage_path = new_scratch_path(spark, name)
        with scratch_step(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(stage_path)
        docs = spark.read.schema(result_df.schema).parquet(stage_path)
        if previous_path:
            remove(spark, previous_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline with the paths in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the encoded documents, as Parquet"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    run(build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
