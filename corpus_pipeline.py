"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from martwright.llm.bpe import encode_documents
from martwright.llm.exact_dedup import drop_exact_duplicates
from martwright.llm.mixing import mix_sources
from martwright.llm.near_dedup import drop_near_duplicates
from martwright.llm.queries import (
    get_default_tokenizer_path,
    read_table,
    rotating_weights,
    read_training_labels,
)
from martwright.llm.rows import sanitize_text
from martwright.llm.toxicity import drop_toxic, fit_toxicity
from martwright.storage.scratch import materialize, release, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a clause grammar model trained on the ``labels`` table."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target word count by repeating documents or sampling passages from them."""
    mixed = mix_sources(docs, rotating_weights).passages()
    return (
        mixed.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in mixed.columns
        else mixed
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag in ``round_trips`` whether they decode to the original."""
    docs = docs.withColumn("text_sha256", sha2(sanitize_text(), 256))
    encoded = encode_documents(docs, get_default_tokenizer_path(), decode=True)
    return encoded.withColumn(
        "round_trips", sha2("decoded", 256) == col("text_sha256")
    ).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as scope:
            result = scope.keep(materialize(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs
