"""Toxicity scores: logistic regression on hashed word n-grams and skip-grams, trained by FTRL-proximal.

Each weight has its own learning rate, and the L1 penalty leaves most weights at zero, so
that the model is a short list of weights whatever the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rentlake.llm.words import Words, chunks, lowered, mix, split_words

BITS = 20
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1
EPOCHS = 6
#: Training rows at most.
MAX_ROWS = 40_000


def _features(words: Words) -> list[np.ndarray]:
    """Per text the distinct hashed words, word pairs and pairs with one word between."""
    h, text = words.hashes, words.text_of_word()
    parts, owners = [h], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        parts.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + mix(h[gap:]))[same])
        owners.append(text[gap:][same])
    keys = np.unique((np.concatenate(owners).astype(np.int64) << BITS) | (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64))
    first = np.searchsorted(keys, np.arange(len(words.first)).astype(np.int64) << BITS)
    return np.split(keys & ((1 << BITS) - 1), first[1:-1])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights and bias (at -1) after a few passes over the rows in their order; only their features are kept."""
    examples = []
    for batch in batches:
        for part in chunks(batch, "text"):
            features = (f.astype(np.int32) for f in _features(split_words(lowered(part.column("text")))))
            examples += zip(features, part.column("label").to_pylist())
        if len(examples) >= MAX_ROWS:
            del examples[MAX_ROWS:]
            break
    if not examples:
        return
    z, n, bias = np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) <= L1, 0, pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for at, label in examples:
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * w
            n[at] += error * error
            bias -= 0.02 * error
    w = weights(slice(None))
    at = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(w[at], bias))], ["feature", "weight"])


def training_labels(labels: DataFrame, key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """``MAX_ROWS`` of the 0/1 labels at most, chosen by a hash of ``key``; few enough to be sent to every task.

    So only the texts to learn from are ever moved.
    """
    rows = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, label)
    return _thinned(rows, F.xxhash64(key), rows.count()).orderBy(F.xxhash64(key), key).limit(MAX_ROWS)


def _thinned(rows: DataFrame, place: Column, count: int) -> DataFrame:
    """Rows whose hash is among the lowest, about ``MAX_ROWS`` and a little more of them."""
    share = 1.1 * MAX_ROWS / max(count, 1)
    return rows if share >= 1 else rows.where(place < int(share * 2**64) - 2**63)


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic") -> dict[int, float]:
    """The non-zero weights of one model, learned from rows with a 0/1 label and a text.

    Of more than ``MAX_ROWS`` rows, a choice by a hash of the text is used; ``training_labels``
    chooses before any text is read. Without any labelled row the model is empty and gives every text 0.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"), F.xxhash64(text).alias("order"))
    rows = _thinned(rows, F.col("order"), rows.count())
    # One task learns from the bounded choice: a weight averaged over several models would shrink with their number.
    weights = rows.repartition(1).sortWithinPartitions("order", "label").mapInArrow(_train, "feature long, weight double")
    return {r["feature"]: r["weight"] for r in weights.collect()}  # at most one row per hash value


def toxicity(model: dict[int, float]):
    """A column function from text to a score between 0 and 1; null and empty texts get the bias alone."""
    features = np.array(sorted(model), np.int64)
    values = np.array([model[f] for f in features.tolist()])

    @F.arrow_udf(DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << BITS)
        table[features[features >= 0]] = values[features >= 0]
        bias = model.get(-1, -30.0)
        for batch in texts:
            out = []
            for part in chunks(pa.RecordBatch.from_arrays([batch], ["text"]), "text"):
                out += [table[at].sum() + bias for at in _features(split_words(lowered(part.column("text"))))]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30))))

    return score
