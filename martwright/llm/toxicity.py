"""Score documents for toxicity based on their abusive clauses.

A weighted finite-state grammar scores each clause by its insults and threats, their targets, and
whether they are negated or in reported speech. A logistic model maps the total weight and the weight
per word to a score. Optional labels extend the lexicon and calibrate the model.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    log,
    split,
    struct,
    xxhash64,
)

from martwright.llm.batches import Columns, map_batches, replace_column
from martwright.llm.lexicon import KNOWN_TERMS, Lexicon, terms_of, tokenize
from martwright.llm.rows import sanitize_text
from martwright.llm.transducers import Symbol, score_clauses
from martwright.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

TOXICITY_THRESHOLD = 0.7

# Added to each word count so that a single weak match does not flag a short text as toxic.
_SMOOTHING_WORDS = 50
# Minimum number of toxic texts needed to learn a term, and the cap on a term's count per text.
_MIN_TEXTS = _MOST_USES_PER_TEXT = 3
# Minimum fraction of a term's occurrences in toxic texts to classify it as a mild or a full insult.
_MILD_PURITY, _FULL_PURITY = 0.6, 0.7
# Drop a stem if a single longer term accounts for this fraction of its toxic occurrences.
_EXPLAINED_SHARE = 0.9
_NEWTON_STEPS = 200

_TRIGGER_SYMBOL_PATTERN = re.compile(
    b"[%b]" % bytes([Symbol.INSULT, Symbol.MILD_INSULT, Symbol.THREAT])
)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon ``terms`` and logistic ``coefficients`` for the intercept, total weight and weight density."""

    terms: Mapping[str, Symbol] = field(default_factory=lambda: KNOWN_TERMS)
    coefficients: tuple[float, ...] = (-4.0, 2.5, 2.5)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Replace ``text`` with a ``score`` from 0 to 1 and the number of ``matched_clauses`` in the full text.

    Texts with no match, including null and empty ones, get the lowest score. Returns one row per input
    row and preserves other columns unless their names collide with the new ones. Requires no shuffle.
    """
    schema = "score DOUBLE, matched_clauses LONG"
    return replace_column(
        docs.withColumn("text", sanitize_text()),
        "text",
        partial(_score_batch, model),
        schema,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    scored = score_toxicity(docs.select("text", struct("*").alias("document")), model)
    return scored.where(col("score") < threshold).select("document.*")


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Learn insult terms and calibrate the score from ``labels``, with columns ``doc_id`` and ``toxic`` (0 or 1).

    Samples at most ``max_labelled_rows`` documents by id hash and learns at most ``max_terms`` terms.
    Null labels are ignored, and an id with conflicting labels counts as toxic. Returns the untrained
    model unless both classes are present.
    """
    examples = materialize(_select_training_examples(docs, labels, max_labelled_rows))
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    learned_terms = _learn_insult_terms(examples, max_terms)
    fixed_terms = {
        term: symbol
        for term, symbol in KNOWN_TERMS.items()
        if symbol != Symbol.MILD_INSULT
    }
    model = ToxicityModel({**KNOWN_TERMS, **learned_terms, **fixed_terms})
    return replace(model, coefficients=_fit_coefficients(examples, model))


def _score_batch(model: ToxicityModel, texts: pa.Array) -> Columns:
    features, matched_clauses = _extract_features(model, texts)
    return {
        "score": _sigmoid(features @ model.coefficients),
        "matched_clauses": matched_clauses,
    }


def _extract_features(
    model: ToxicityModel, texts: pa.Array
) -> tuple[np.ndarray, list[int]]:
    """Return the three model features and the matched clause count for each text."""
    lexicon = Lexicon(model.terms)
    features = []
    matched_clauses = []
    for symbols in map(lexicon.symbols_of, texts.to_pylist()):
        weights = (
            score_clauses(symbols) if _TRIGGER_SYMBOL_PATTERN.search(symbols) else []
        )
        weight_per_100_words = (
            100 * sum(weights) / (symbols.count(Symbol.WORD) + _SMOOTHING_WORDS)
        )
        features.append(
            (1.0, math.log1p(sum(weights)), math.log1p(weight_per_100_words))
        )
        matched_clauses.append(len(weights))
    return np.array(features), matched_clauses


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled_rows: int
) -> DataFrame:
    """Sample labelled texts and deduplicate each class by minimum shingle hash, then by maximum.

    Near duplicates of a toxic text would otherwise make every rare word in it look like an insult.
    """
    labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled_rows)
    labelled = docs.select("doc_id", sanitize_text()).join(broadcast(sample), "doc_id")
    examples = (
        labelled.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("words", split("text", r"\s+"))
        .withColumn(
            "hashes",
            expr("transform(words, (word, i) -> xxhash64(slice(words, i + 1, 5)))"),
        )
        .selectExpr(
            "struct(text, toxic, array_min(hashes) AS lowest, array_max(hashes) AS highest) AS example"
        )
    )
    for dedup_key in ("example.lowest", "example.highest"):
        examples = examples.groupBy(dedup_key, "example.toxic").agg(
            F.max("example").alias("example")
        )
    return examples.select("example.text", "example.toxic")


def _learn_insult_terms(examples: DataFrame, max_terms: int) -> dict[str, Symbol]:
    """Find words and stems significantly overrepresented in toxic texts, correcting for multiple comparisons."""
    partial_counts = map_batches(
        examples,
        _count_terms,
        "term STRING, uses LONG, toxic_uses LONG, toxic_texts LONG",
    )
    sums = {name: F.sum(name) for name in ("uses", "toxic_uses", "toxic_texts")}
    counts = partial_counts.groupBy("term").agg(
        *(total.alias(name) for name, total in sums.items())
    )
    counts, totals = materialize_with_metrics(counts, terms=F.count("*"), **sums)
    if not totals["toxic_uses"] or totals["toxic_uses"] == totals["uses"]:
        return {}
    prior = totals["toxic_uses"] / totals["uses"]
    purity = col("toxic_uses") / col("uses")
    divergence = purity * log(purity / prior) + coalesce(
        (1 - purity) * log((1 - purity) / (1 - prior)), lit(0)
    )
    insults = (
        counts.where(
            (col("toxic_texts") >= _MIN_TEXTS) & (purity >= max(_MILD_PURITY, prior))
        )
        .select(
            "term",
            "toxic_uses",
            purity.alias("purity"),
            (col("uses") * divergence).alias("surprise"),
        )
        .where(col("surprise") > math.log(totals["terms"]))
    )
    top_terms = insults.orderBy(desc("surprise"), "term").limit(max_terms).collect()
    toxic_counts = {row.term: row.toxic_uses for row in top_terms}
    redundant_stems = {
        stem
        for term, count in toxic_counts.items()
        for stem in terms_of(term.removesuffix("*"))[1:]
        if count >= _EXPLAINED_SHARE * toxic_counts.get(stem, 0)
    }
    term_symbols = {
        row.term: Symbol.INSULT if row.purity >= _FULL_PURITY else Symbol.MILD_INSULT
        for row in top_terms
    }
    return {
        term: symbol
        for term, symbol in term_symbols.items()
        if term not in redundant_stems
    }


def _count_terms(examples: pa.RecordBatch) -> Iterator[Columns]:
    """Count each term once per distinct matching word in a text, up to the per-text cap."""
    term_counts = Counter()
    toxic_counts = Counter()
    toxic_text_counts = Counter()
    get_terms = cache(terms_of)
    for text, is_toxic in zip(
        examples["text"].to_pylist(), examples["toxic"].to_pylist()
    ):
        hits = Counter(chain.from_iterable(map(get_terms, set(tokenize(text)))))
        capped = [
            *hits,
            *(
                term
                for term, n in hits.items()
                if n > 1
                for _ in range(1, min(n, _MOST_USES_PER_TEXT))
            ),
        ]
        term_counts.update(capped)
        if is_toxic:
            toxic_counts.update(capped)
            toxic_text_counts.update(hits.keys())
    yield {
        "term": list(term_counts),
        "uses": list(term_counts.values()),
        "toxic_uses": [toxic_counts.get(term, 0) for term in term_counts],
        "toxic_texts": [toxic_text_counts.get(term, 0) for term in term_counts],
    }


def _fit_coefficients(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression on the bounded sample, L2-regularized towards the untrained coefficients."""

    def featurize(texts: pa.Array) -> Columns:
        return {"features": list(_extract_features(model, texts)[0])}

    rows = sorted(
        replace_column(examples, "text", featurize, "features ARRAY<DOUBLE>").collect()
    )
    features = np.array([row.features for row in rows])
    is_toxic = np.array([row.toxic for row in rows])
    initial_coefficients = coefficients = np.array(model.coefficients)
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (scores - is_toxic) + coefficients - initial_coefficients
        )
        step = np.linalg.solve(
            (features.T * scores * (1 - scores)) @ features + np.eye(len(gradient)),
            gradient,
        )
        coefficients = coefficients - step / max(1.0, 2 * np.abs(step).max())
    # Clip the feature coefficients at zero so that more abuse never lowers a score.
    return float(coefficients[0]), *np.maximum(coefficients[1:], 0).tolist()
