"""Toxicity scores from character n-grams, scaled by naive Bayes log-count ratios.

Each n-gram's feature is its presence in a text times the log ratio of its frequency in
toxic and clean training texts.  A logistic regression is fitted on those features.
Only the n-grams that tell the classes apart keep a weight, so scoring a text is one
table lookup per character and n-gram length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import text_slices

#: Lengths of the n-grams, and the number of hash buckets they share.
SIZES = (4, 5)
BITS = 20
#: Bounds of the fit: labelled texts, n-grams that keep a weight.
TRAINING_TEXTS = 8000
FEATURES = 1024


class ToxicityModel(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: (bucket of each n-gram, end offset of each text's n-grams).

    Bucket 0 stands for n-grams that would cross into the next text.
    """
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    rolling = codes
    for size in range(2, max(SIZES) + 1):
        rolling = rolling[:-1] * np.uint32(0x01000193) + codes[size - 1:]
        if size in SIZES:
            h = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * size)
            h >>= np.uint32(32 - BITS)
            crossing = (ends[:, None] - np.arange(1, size)).ravel()
            h[crossing[(crossing >= 0) & (crossing < len(h))]] = 0
            yield h, ends


def _presence(texts: list[str], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every distinct n-gram whose bucket is marked in `known`."""
    keys = []
    for h, ends in _ngrams(texts):
        at = np.flatnonzero(known[h])
        keys.append((np.searchsorted(ends, at, side="right") << BITS) | h[at])
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> BITS, keys & ((1 << BITS) - 1)


def _fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    n, positives = len(texts), int(toxic.sum())
    if not 0 < positives < n:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 30.0 if n and positives else -30.0)
    known = np.ones(1 << BITS, bool)
    known[0] = False
    counts = np.zeros((2, 1 << BITS))
    for start in range(0, n, 256):
        owner, bucket = _presence(texts[start: start + 256], known)
        label = toxic[start: start + 256][owner]
        for side in (0, 1):
            counts[side] += np.bincount(bucket[label == side], minlength=1 << BITS)
    both = counts.sum(0)
    expected = both * positives / n
    tells_apart = (counts[1] - expected) ** 2 / np.maximum(expected * (1 - both / n), 1e-9)
    tells_apart[both < 3] = 0
    chosen = np.sort(np.argsort(-tells_apart, kind="stable")[:FEATURES])
    chosen = chosen[tells_apart[chosen] > 12]
    ratio = np.log((counts[1][chosen] + 1) / (positives + 2)) - np.log((counts[0][chosen] + 1) / (n - positives + 2))
    known[:] = False
    known[chosen] = True
    x = np.zeros((n, len(chosen) + 1), np.float32)
    x[:, -1] = 1
    for start in range(0, n, 256):
        owner, bucket = _presence(texts[start: start + 256], known)
        column = np.searchsorted(chosen, bucket)
        x[owner + start, column] = ratio[column]
    # Accelerated gradient descent on the penalised log loss, with the step its curvature allows.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    ridge = np.float32(1)
    step = np.float32(1 / (0.25 * np.linalg.norm(x @ v) ** 2 + ridge))
    truth = toxic.astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(300):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - truth)
        slope[:-1] += ridge * ahead[:-1]
        new = (ahead - step * slope).astype(np.float32)
        ahead, w = new + np.float32(k / (k + 3)) * (new - w), new
    return ToxicityModel(chosen, w[:-1] * ratio, float(w[-1]))


def train_toxicity(documents: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fits the classifier on at most `max_texts` labelled texts, chosen by a hash of doc_id.

    Rows without a label, an id or a text are left out.  Of conflicting labels for one id the
    toxic one counts.  With only one class present, every text gets that class.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    # At most max_texts small rows: safe to broadcast at any corpus size.
    sample = (documents.where("text IS NOT NULL").select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            data = pd.concat(rows).sort_values("doc_id")
            model = _fit(data["text"].tolist(), (data["toxic"] > 0).to_numpy(np.int64))
            yield pd.DataFrame({"feature": [-1, *model.features], "weight": [model.bias, *model.weights]})

    rows = sample.repartition(1).mapInPandas(fit, "feature long, weight double").toPandas()
    weights = rows[rows["feature"] >= 0]
    bias = rows.loc[rows["feature"] < 0, "weight"]
    return ToxicityModel(weights["feature"].to_numpy(np.int64), weights["weight"].to_numpy(), float(bias.iloc[0]) if len(bias) else -30.0)


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Adds the probability that each whole text is toxic; an existing column of that name is replaced.

    A null or empty text has no n-grams and gets the model's base score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[model.features] = model.weights
        known = table != 0
        for batch in batches:
            for part in text_slices(batch, text, 1 << 20):
                owner, bucket = _presence([t or "" for t in part.column(text).to_pylist()], known)
                logits = model.bias + np.bincount(owner, table[bucket], part.num_rows)
                score = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, into])

    kept = documents.drop(into)
    return kept.mapInArrow(run, kept.withColumn(into, F.lit(None).cast("double")).schema)
