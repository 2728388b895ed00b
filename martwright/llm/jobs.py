"""Jobs that run each operator over a full corpus table and summarise the results per row.

A corpus folder holds ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``. Results
contain digests instead of texts and token IDs, so they are small enough to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import packing
from martwright.llm.byte_pairs import BytePairCodec
from martwright.llm.exact_duplicates import collapse_white_space, find_exact_duplicates
from martwright.llm.languages import LanguageProfiles
from martwright.llm.license_scan import scan_licenses
from martwright.llm.near_duplicates import NearDuplicateDetector
from martwright.llm.ngram_model import NgramModel
from martwright.llm.secret_scan import PATTERNS, CRF_KIND, SecretTagger
from martwright.llm.token_cache import TOKEN_ID, resolve_tokenizer_path
from martwright.llm.top_k import quantise_embeddings, top_k
from martwright.llm.url_examples import build_seed_labels
from martwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlClassifier,
    classify_urls,
)

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"

URL_RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
]

# Every match of these phrases is reported, even when the signature rules override it.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 1,024 tokens and return their positions."""
    chunks = packing.decompose_documents(
        read_table(spark, source), resolve_tokenizer_path(TOKENIZER, tokenizers)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.bucket_by_length(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret counts, a digest of its pattern matches, and all spans."""
    docs = read_table(spark, source)
    tagged = docs.select(
        "doc_id", SecretTagger.for_corpus(docs).spans("text").alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return tagged.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.size(filter_spans(CRF_KIND)).cast("long").alias("n_tagged"),
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    codec = BytePairCodec.from_rank_file(
        spark, resolve_tokenizer_path(RANKS, tokenizers)
    )
    round_trips = read_table(spark, source).select(
        "doc_id", codec.round_trip("text").alias("found")
    )
    return round_trips.select(
        "doc_id",
        (F.length("found.ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 80% word bigram similarity."""
    return NearDuplicateDetector(words=2).components(read_table(spark, source))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES`` or a classifier trained on the seed labels."""
    classifier = UrlClassifier.fit(build_seed_labels(spark))
    return classify_urls(read_table(spark, source, "pages"), URL_RULES, classifier)


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license labels, with its highest detection confidence as ``score``."""
    scan = scan_licenses("text", LICENSE_PHRASES).alias("scan")
    scanned = read_table(spark, source).select("doc_id", scan)
    phrases = F.col("scan.phrases")
    licenses = F.col("scan.licenses")

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "scan.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases["label"]).alias("base_labels"),
        format_labels(F.concat(phrases["label"], licenses["label"])).alias("labels"),
        F.coalesce(F.array_max(licenses["confidence"]), F.lit(0.0)).alias("score"),
    )


def equal_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group after normalising whitespace."""
    text = collapse_white_space("text")
    groups = find_exact_duplicates(
        read_table(spark, source), text, note=F.sha2(text, 256)
    )
    return groups.withColumnRenamed("note", "text_sha256")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training for evaluation."""
    docs = read_table(spark, source)
    held_out = _is_held_out(5)
    prediction = LanguageProfiles.fit(docs.filter(~held_out)).predict("text")
    return docs.select("doc_id", held_out, prediction.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    docs = read_table(spark, source)
    held_out = _is_held_out(10)
    model = NgramModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top five vectors by inner product for each vector whose ID is a multiple of 50."""
    vectors = quantise_embeddings(read_table(spark, source, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def _is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents. Null IDs give null and are excluded from training too."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 0).alias("held_out")
