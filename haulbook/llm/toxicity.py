"""Toxicity scoring with a linear model over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss. N-gram counts are log-scaled, which
distinguishes a repeated insult from a single chance match. The model is fitted on a bounded sample and has a fixed
size. Scoring is a single pass over whole texts, without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm import training
from haulbook.llm.batches import iter_texts, prepare_workers
from haulbook.llm.training import Sample, SampleLimit

GRAM_LENGTHS = range(3, 9)
HASH_BITS = 22
DEFAULT_SAMPLE = SampleLimit(rows=2500, text_bytes=8 << 20)
# Chi-squared threshold for selecting an n-gram as a feature (a p-value of about 1e-6).
MIN_CHI_SQUARED = 24
# Longer texts get their maximum passage score. Scored whole, they would accumulate enough chance matches to seem toxic.
PASSAGE_CHARS = 1 << 13
_MULTIPLIER = np.uint32(0x9E3779B1)
_STRETCH_CHARS = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected n-grams, their weights (the logit contribution of one occurrence), and a bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample: SampleLimit = DEFAULT_SAMPLE,
    max_features: int = 50_000,
    penalty: float = 5.0,
) -> ToxicityModel:
    """Fit a model on texts that ``labels`` marks 1 (toxic) or 0 (clean), with each class capped by ``sample``.

    Null labels and empty texts are ignored. If either class has no examples, the model scores every text with the
    smoothed toxic class prior, which is below 0.5 unless all examples are toxic.
    """
    samples = training.sample_texts(docs, label, sample, labels)
    return fit_on_samples(
        samples.get(1, Sample()), samples.get(0, Sample()), max_features, penalty
    )


def fit_on_samples(
    toxic: Sample, clean: Sample, max_features: int, penalty: float
) -> ToxicityModel:
    if not (toxic.texts and clean.texts):
        return ToxicityModel(
            np.empty(0, int),
            np.empty(0),
            training.log_odds(toxic.population, clean.population + 1),
        )
    ngrams, log_ratios = _log_count_ratios(toxic.texts, clean.texts, max_features)
    known = _build_membership_filter(ngrams)
    doc_ngrams, log_counts = zip(
        *(_extract_ngram_features(text, known) for text in toxic.texts + clean.texts)
    )
    rows = np.repeat(np.arange(len(doc_ngrams)), [len(row) for row in doc_ngrams])
    columns = ngrams.searchsorted(np.concatenate(doc_ngrams))
    values = log_ratios[columns] * np.concatenate(log_counts)
    features = training.SparseMatrix(
        rows, columns, values, (len(doc_ngrams), len(ngrams))
    )
    class_counts = len(toxic.texts), len(clean.texts)
    weights, bias = training.fit_logistic(
        features, np.repeat([1, 0], class_counts), penalty
    )
    return ToxicityModel(
        ngrams,
        weights * log_ratios,
        bias + training.sampling_offset(toxic, clean, *class_counts),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "toxicity"
) -> DataFrame:
    """Add a column with the probability, from 0 to 1, that each text is toxic.

    Null and empty texts have no n-grams, so their score depends only on the bias. Long texts are not truncated and
    get their maximum passage score. Identical texts get identical scores. An existing ``output`` column is replaced.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(broadcast_model.value, texts))

    return docs.withColumn(output, toxicity_udf("text"))


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    known = _build_membership_filter(model.grams)

    def score_passage(passage: str) -> float:
        ngrams, log_counts = _extract_ngram_features(passage, known)
        return model.weights[model.grams.searchsorted(ngrams)] @ log_counts

    max_scores = [
        max(map(score_passage, _split_into_passages(text)))
        for text in iter_texts(texts)
    ]
    return training.sigmoid(np.array(max_scores) + model.bias)


def _split_into_passages(text: str) -> list[str]:
    """Split the whole text into evenly spaced passages, each overlapping the next by at least half."""
    last_start = max(len(text) - PASSAGE_CHARS, 0)
    num_steps = math.ceil(2 * last_start / PASSAGE_CHARS)
    starts = (last_start * step // max(num_steps, 1) for step in range(num_steps + 1))
    return [text[start : start + PASSAGE_CHARS] for start in starts]


def _log_count_ratios(
    toxic: tuple[str, ...], clean: tuple[str, ...], max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top n-grams by chi-squared and return them with their toxic-to-clean log-count ratios."""
    toxic_freq = _document_frequencies(toxic)
    clean_freq = _document_frequencies(clean)
    num_texts = len(toxic) + len(clean)
    pooled_rate = (toxic_freq + clean_freq + 0.5) / (num_texts + 1)
    rate_diff = toxic_freq / len(toxic) - clean_freq / len(clean)
    chi_squared = (
        rate_diff**2
        / (pooled_rate * (1 - pooled_rate))
        * (len(toxic) * len(clean) / num_texts)
    )
    ngrams = np.flatnonzero(chi_squared >= MIN_CHI_SQUARED)
    ngrams = np.sort(
        ngrams[np.argsort(-chi_squared[ngrams], kind="stable")[:max_features]]
    )
    ratios = (toxic_freq[ngrams] / len(toxic) + 1 / num_texts) / (
        clean_freq[ngrams] / len(clean) + 1 / num_texts
    )
    return ngrams, np.log(ratios, dtype=float)


def _document_frequencies(texts: tuple[str, ...]) -> np.ndarray:
    counts = np.zeros(1 << HASH_BITS, np.float32)
    for text in texts:
        # NumPy increments a repeated index only once, so each n-gram is counted once per text.
        counts[_hash_ngrams(_lowercase_and_pad(text))] += 1
    return counts


def _build_membership_filter(ngrams: np.ndarray) -> np.ndarray:
    known = np.zeros(1 << HASH_BITS, bool)
    known[ngrams] = True
    return known


def _extract_ngram_features(
    text: str, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's in-vocabulary n-grams and their log-scaled counts, hashing in chunks to bound memory use."""
    text, matches = _lowercase_and_pad(text), []
    for start in range(0, len(text), _STRETCH_CHARS):
        hashes = _hash_ngrams(
            text[start : start + _STRETCH_CHARS + max(GRAM_LENGTHS)], _STRETCH_CHARS
        )
        matches.append(hashes[known.take(hashes)])
    ngrams, counts = np.unique(np.concatenate(matches), return_counts=True)
    return ngrams, 1 + np.log(counts)


def _lowercase_and_pad(text: str) -> str:
    return f" {text.lower()} "


def _hash_ngrams(text: str, start_limit: int | None = None) -> np.ndarray:
    """Hash all n-grams, or only those that begin within the first ``start_limit`` characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    rolling_hash = code_points * _MULTIPLIER
    hashes = []
    for length in range(2, max(GRAM_LENGTHS) + 1):
        rolling_hash = (rolling_hash[:-1] ^ code_points[length - 1 :]) * _MULTIPLIER
        if length in GRAM_LENGTHS:
            hashes.append(rolling_hash[:start_limit])
    return np.concatenate(hashes) >> (32 - HASH_BITS)
