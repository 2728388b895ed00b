"""Pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the document schema.
Each stage's output is materialized as Parquet and read back as the next stage's input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.exact_duplicates import drop_exact_duplicates
from martwright.llm.jobs import TOKENIZER, read_table
from martwright.llm.languages import LanguageProfiles
from martwright.llm.near_duplicates import NearDuplicateDetector
from martwright.llm.packing import pack
from martwright.llm.secret_scan import SecretTagger
from martwright.llm.token_cache import resolve_tokenizer_path
from martwright.session import build_session
from martwright.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Classification uses only the text, so a null or incorrect ``lang`` doesn't drop a document.
    """
    return LanguageProfiles.fit(docs).keep_recognised(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return NearDuplicateDetector().drop(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changed. No rows are dropped."""
    redacted = SecretTagger.for_corpus(docs).redact("text")
    redacted_df = docs.select(F.struct("*").alias("row"), redacted.alias("text"))
    new_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
    row = F.col("row").withField("n_chars", F.coalesce(new_length, "row.n_chars"))
    return redacted_df.select(row.withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ``ids`` and their checksum."""
    return pack(docs, resolve_tokenizer_path(TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory. Empty input yields no sequences."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training sequences.")
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder, which gets one folder per bucket")
    options = parser.parse_args()
    run(build_session(), options.source).write.partitionBy("bucket").parquet(
        options.output
    )
