"""Compression-based quality scoring: compare a text's compressed size under good-text and bad-text dictionaries.

The two fixed-size zstandard dictionaries are trained on a bounded sample. Scoring is a single pass over the full
texts and needs no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm import training
from haulbook.llm.batches import iter_texts, prepare_workers
from haulbook.llm.training import Sample, SampleLimit

DEFAULT_SAMPLE = SampleLimit(rows=2000, text_bytes=8 << 20)
DICTIONARY_BYTES = 110 << 10
COMPRESSION_LEVEL = 3
# Compress in blocks of this size; otherwise a long text would mostly match against itself instead of the dictionary.
BLOCK_BYTES = 512
# Minimum number of blocks needed to train a dictionary. Smaller samples are used as a raw-content dictionary.
MIN_TRAINING_BLOCKS = 32
# Compensates for fixed frame overhead in the compression ratio of very short texts.
FRAME_BYTES = 16


@dataclass(frozen=True)
class QualityModel:
    """The two compression dictionaries and the logistic calibration of the two features derived from them."""

    good_dictionary: bytes = b""
    bad_dictionary: bytes = b""
    weights: tuple[float, float] = (0.0, 0.0)
    bias: float = 0.0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample: SampleLimit = DEFAULT_SAMPLE,
) -> QualityModel:
    """Fit a quality model on texts that ``labels`` marks 1 (good) or 0 (bad), using at most ``sample`` per class.

    Half of the sample trains the dictionaries and the other half calibrates the score. Null labels and empty texts
    are ignored. If either class has fewer than two examples, the model predicts the smoothed prior for every text.
    """
    samples = training.sample_texts(docs, label, sample, labels)
    good = samples.get(1, Sample())
    bad = samples.get(0, Sample())
    if min(len(good.texts), len(bad.texts)) < 2:
        return QualityModel(bias=training.log_odds(good.population, bad.population))

    model = QualityModel(
        _train_dictionary(good.texts[::2]), _train_dictionary(bad.texts[::2])
    )
    counts = len(good.texts[1::2]), len(bad.texts[1::2])
    features = _compute_features(model, good.texts[1::2] + bad.texts[1::2])
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-6
    standardized = training.SparseMatrix.of((features - mean) / std)
    weights, bias = training.fit_logistic(
        standardized, np.repeat([1, 0], counts), penalty=0.1
    )
    bias += training.sampling_offset(good, bad, *counts) - weights @ (mean / std)
    return replace(model, weights=tuple(weights / std), bias=bias)


def score_quality(
    docs: DataFrame, model: QualityModel, output: str = "quality_score"
) -> DataFrame:
    """Add the probability (0 to 1) that each text is good, computed over the full text.

    Null and empty texts are scored with all-zero features. Identical texts get identical scores. An existing
    column named ``output`` is overwritten.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality_udf(texts: pa.Array) -> pa.Array:
        fitted = broadcast_model.value
        return pa.array(
            training.sigmoid(
                _compute_features(fitted, iter_texts(texts)) @ fitted.weights
                + fitted.bias
            )
        )

    return docs.withColumn(output, quality_udf("text"))


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [
        data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)
    ]


def _train_dictionary(texts: tuple[str, ...]) -> bytes:
    blocks = [block for text in texts for block in _blocks(text)]
    if sum(map(len, blocks)) < MIN_TRAINING_BLOCKS * BLOCK_BYTES:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _compute_features(model: QualityModel, texts: Iterable[str]) -> np.ndarray:
    """Return the normalized compressed-size difference and the compression ratio of each text.

    The difference, ``(bad - good) / (bad + good)`` averaged over blocks, is the main signal. The ratio lets the
    calibration account for text so repetitive that it compresses well with either dictionary.
    """
    compress_good, compress_bad = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
            write_content_size=False,
        ).compress
        for dictionary in (model.good_dictionary, model.bad_dictionary)
    )

    def featurize(text: str) -> tuple[float, float]:
        raw_size = weighted_diff = compressed_size = 0
        for block in _blocks(text):
            good_size = len(compress_good(block))
            bad_size = len(compress_bad(block))
            raw_size += len(block)
            weighted_diff += (
                len(block) * (bad_size - good_size) / (bad_size + good_size)
            )
            compressed_size += good_size
        return weighted_diff / max(raw_size, 1), compressed_size / (
            raw_size + FRAME_BYTES
        )

    return np.array([featurize(text) for text in texts]).reshape(-1, 2)
