"""Queries that run each corpus operator with production settings on a data directory's tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.llm.decontamination import find_contamination
from timepoint.llm.embedding_dedup import find_embedding_duplicates
from timepoint.llm.html_extraction import extract_main_text, fit_weights
from timepoint.llm.jaccard_join import jaccard_join
from timepoint.llm.language_id import fit_dictionaries, identify_languages
from timepoint.llm.line_dedup import dedup_lines
from timepoint.llm.mixing import mix_sources
from timepoint.llm.substring_dedup import dedup_substrings
from timepoint.llm.tables import prepare_for_python_udf, read_corpus_table
from timepoint.llm.token_counts import count_tokens
from timepoint.llm.url_filter import judge_urls, create_rules_df

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed lines."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the URL rule that determined it."""
    urls = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(urls, create_rules_df(spark, URL_RULES)).drop("url")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(_read_texts(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = count_tokens(_read_texts(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all duplicated 400-byte substrings."""
    return dedup_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    train_docs = read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    predictions = identify_languages(
        _read_texts(spark, data_dir), fit_dictionaries(train_docs)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a classifier trained on pages with main-content markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        prepare_for_python_udf(pages, "page_id"), fit_weights(pages)
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    return prepare_for_python_udf(docs.select("doc_id", "text"))
