"""Tests for clause scoring on example sentences and toxicity model training on small labelled tables."""

import random

import pytest

from martwright.llm.lexicon import KNOWN_TERMS, Lexicon
from martwright.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from martwright.llm.transducers import score_clauses
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, apply_random_edits, words

# All abusive sentences in this module are synthetic test data.
SENTENCE_SCORE_CASES = {
    "You are an idiot.": [3.0],
    "What an idiot.": [1.0],
    "You stupid idiot!": [2.0 + 4.5],
    "You are not an idiot.": [0.3],
    "No, you idiot.": [3.0],
    "You are not smart but you are a fool": [2.0],
    "She said you are an idiot.": [0.6],
    'The witness said: "Go away. You idiot." What an idiot.': [0.6, 1.0],
    "I will kill you.": [4.0],
    "I would never hurt you.": [0.4],
    "Smoking may kill you.": [1.0],
    "We kill the process when it hangs, as you asked.": [],
    "Thank you. Idiot.": [1.0],
    "Take out the trash.": [0.4],
    "": [],
}


@pytest.mark.parametrize(("sentence", "weights"), SENTENCE_SCORE_CASES.items())
def test_clause_scores_account_for_target_negation_and_reported_speech(
    sentence, weights
):
    assert score_clauses(Lexicon(KNOWN_TERMS).symbols_of(sentence)) == pytest.approx(
        weights
    )


def test_untrained_model_drops_abuse_but_keeps_mentions_of_abuse(texts):
    abusive = [
        "You are an idiot.",
        "I will kill you.",
        LONG_TEXT + " You stupid idiot!" * 3,
    ]
    harmless = [
        "You are not an idiot.",
        "She said you are an idiot.",
        "Take out the trash.",
        LONG_TEXT,
    ]
    assert_same_rows(
        drop_toxic(texts(abusive + harmless)).select("text"),
        [(text,) for text in harmless],
    )


def test_learns_new_toxic_terms_without_overfitting_to_near_duplicates(table, texts):
    rng = random.Random(1)

    def make_text(doc_id: int) -> str:
        tokens = words(rng.randrange(40, 200), doc_id)
        for _ in range(3 if doc_id % 5 == 0 else 0):
            tokens.insert(
                rng.randrange(len(tokens)), "quazz" + rng.choice("abcdefghijklmnop") * 2
            )
        return " ".join(tokens)

    corpus = [make_text(doc_id) for doc_id in range(500)]
    docs_df = texts(
        corpus + [apply_random_edits(corpus[0], 1, seed) for seed in range(150)]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(250)] + [
        (n, 1) for n in range(500, 650)
    ]
    model = fit_toxicity(
        docs_df,
        table("doc_id LONG, toxic INT", [*labels, (None, 1), (300, None), (0, 0)]),
    )
    scores = score_toxicity(
        docs_df.where("doc_id BETWEEN 250 AND 499"), model
    ).collect()
    assert [row.score >= TOXICITY_THRESHOLD for row in scores] == [
        row.doc_id % 5 == 0 for row in scores
    ]
    assert all(
        term.startswith("quazz") for term in model.terms.keys() - KNOWN_TERMS.keys()
    )


def test_scores_and_preserves_edge_case_documents_without_shuffle(table, odd_docs):
    model = fit_toxicity(
        odd_docs,
        table("doc_id LONG, toxic INT", [(1, 0), (2, 1), (4, 0), (5, 0), (6, 0)]),
    )
    scores = [row.score for row in score_toxicity(odd_docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score < TOXICITY_THRESHOLD for score in scores
    )
    assert_same_rows(drop_toxic(odd_docs, model), odd_docs)
    assert "Exchange" not in get_physical_plan(drop_toxic(odd_docs, model))


def test_empty_input_returns_untrained_model_and_no_rows(table, no_docs):
    assert fit_toxicity(no_docs, table("doc_id LONG, toxic INT", [])) == ToxicityModel()
    assert drop_toxic(no_docs).collect() == []
