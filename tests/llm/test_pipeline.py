"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, apply_random_edits, generate_text


def run_pipeline(spark, source_dir, docs_df, labels_df):
    docs_df.write.parquet(str(source_dir / "documents.parquet"))
    labels_df.write.parquet(str(source_dir / "labels.parquet"))
    return corpus_pipeline.run(spark, str(source_dir)).collect()


def test_pipeline_applies_all_stages(spark, table, odd_docs, tokenizer, tmp_path):
    original = generate_text(200, 1)
    # The insult is synthetic test data.
    injected = {
        20: f"You stupid idiot! {generate_text(30, 2)}",
        21: original,
        22: f"{original} ",
        23: apply_random_edits(original, 2, 3),
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in injected.items()]
    docs_df = odd_docs.unionByName(
        table(DOCUMENT_SCHEMA, rows), allowMissingColumns=True
    )
    result = run_pipeline(
        spark,
        tmp_path,
        docs_df,
        table("doc_id LONG, toxic INT", [(21, 0), (None, None)]),
    )

    assert all(row.round_trips for row in result)
    doc_counts = Counter(row.doc_id for row in result if row.source != "books")
    assert doc_counts == {22: 3, 5: 3, 6: 6, None: 3, -9: 3, 2**63 - 1: 3}
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist())
        for row in result
    }
    assert decoded_texts[22] == injected[22]
    assert 149_000 < len(decoded_texts[4].split()) < 150_000


def test_empty_input_returns_no_rows(spark, table, no_docs, tmp_path):
    assert (
        run_pipeline(spark, tmp_path, no_docs, table("doc_id LONG, toxic INT", []))
        == []
    )
