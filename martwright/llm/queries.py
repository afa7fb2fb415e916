"""Jobs that run the corpus operators on a directory of tables and report results for every input row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, sha2

from martwright.llm.bpe import encode_documents, encode_with_library
from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.html_text import extract_main_text
from martwright.llm.licenses import scan_licenses
from martwright.llm.mixing import mix_sources
from martwright.llm.near_dedup import find_near_duplicates
from martwright.llm.neighbours import find_neighbours
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from martwright.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from martwright.plans.job import job
from martwright.storage.scratch import new_scratch_path

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(
    spark: SparkSession, source_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the file or directory ``<table>.parquet``, selecting ``columns`` if given."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet").select(*columns or "*")


def get_default_tokenizer_path() -> str:
    """Return the tokenizer file path under the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the training split of the labels. The remaining third is held out for evaluation."""
    return read_table(spark, source_dir, "labels", "doc_id", "toxic").where(
        ~_is_held_out()
    )


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def _is_held_out() -> Column:
    return expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents", "doc_id", "text")


@job("doc_id LONG, n_tokens LONG, ids_sha256 STRING, decoded_sha256 STRING")
def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded text."""
    encoded = encode_documents(
        _read_texts(spark, source_dir),
        tokenizer_file or get_default_tokenizer_path(),
        decode=True,
    )
    return encoded.withColumns(
        {"ids_sha256": sha2("ids", 256), "decoded_sha256": sha2("decoded", 256)}
    )


@job("doc_id LONG, keep_id LONG, group_size LONG, kept BOOLEAN, text_sha256 STRING")
def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(_read_texts(spark, source_dir))


@job("doc_id LONG, start LONG, n_tokens LONG, ids_crc32 LONG")
def token_stream(
    spark: SparkSession,
    source_dir: str,
    path: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token files, then read back each one's offset, length and checksum."""
    path = path or new_scratch_path(spark, "tokens")
    encoded = encode_with_library(
        _read_texts(spark, source_dir), tokenizer_file or get_default_tokenizer_path()
    )
    write_token_files(encoded, path, END_OF_DOCUMENT_ID)
    return read_token_files(spark, path).withColumn("ids_crc32", crc32("ids"))


@job("doc_id LONG, licenses STRING, n_licenses INT, containment DOUBLE, first_word INT")
def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's detected licenses, highest containment score and first match position."""
    return scan_licenses(_read_texts(spark, source_dir)).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "size(licenses) AS n_licenses",
        "array_max(matches.containment) AS containment",
        "array_min(matches.first_word) AS first_word",
    )


@job("doc_id LONG, held_out BOOLEAN, score DOUBLE, predicted INT, matched_clauses LONG")
def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = _read_texts(spark, source_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, source_dir))
    )
    return scored.withColumns(
        {"held_out": _is_held_out(), "predicted": col("score") >= TOXICITY_THRESHOLD}
    )


@job("doc_id LONG, class_id LONG, class_size LONG, kept BOOLEAN")
def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    return find_near_duplicates(_read_texts(spark, source_dir))


@job("query_id LONG, rank INT, vec_id LONG, score DOUBLE", key="query_id, rank")
def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, source_dir, "embeddings", "vec_id", "embedding")
    return find_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


@job(
    "page_id LONG, url STRING, text STRING, n_chars LONG, repeated_blocks LONG, marked_blocks LONG"
)
def main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, source_dir, "pages")).withColumn(
        "n_chars", length("text")
    )


@job("doc_id LONG, size LONG, source_size LONG, target DOUBLE, taken LONG")
def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix sources by rotating weights, keeping the total word count, and report the words sampled per document."""
    docs = read_table(spark, source_dir, "documents", "doc_id", "text", "source")
    return mix_sources(docs, rotating_weights).usage()


@job(
    "page_id LONG, host STRING, path STRING, rule STRING, verdict STRING, template STRING, purity DOUBLE"
)
def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by a matching rule, falling back to path templates learned from the rule verdicts."""
    return classify_urls(read_table(spark, source_dir, "pages"), URL_RULES)
