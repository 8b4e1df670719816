"""Toxicity scores from subword embeddings that are averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, a text's vector is the mean over
its words, and a linear softmax turns that into the score.  N-gram vectors and softmax are trained
together, so a misspelling that was never seen still shares most vectors with the word it hides.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewire.llm.encoding import slabs
from scorewire.llm.sampling import labelled_texts

#: Labelled texts per class that a model is fitted on.
TEXTS_PER_CLASS = 1500
BUCKETS = 1 << 17
LENGTHS = (4, 5)
#: Brings means over many n-grams into the range where training moves quickly.
SCALE = 10
_EDGES = string.punctuation + "“”‘’«»¡¿…–—"


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the n-grams of all words, and where each word's begin.

    Case and signs around a word don't count.  ``<`` and ``>`` mark its ends; the whole word counts as
    one more n-gram, so every word has at least one.
    """
    marked = [f"<{word.strip(_EDGES).lower()}>" for word in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(codes))  # characters from here to the word's end
    owner = np.repeat(np.arange(len(words)), sizes)
    powers = np.full(int(sizes.max(initial=1)), 0x100000001B3, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    whole = np.add.reduceat(codes * powers[np.repeat(sizes, sizes) - left], ends - sizes) if len(words) else codes
    found, owners = [whole * np.uint64(31)], [np.arange(len(words))]
    rolled = np.zeros(len(codes), np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        rolled[: len(codes) - length + 1] = rolled[: len(codes) - length + 1] * np.uint64(0x100000001B3) + codes[length - 1 :]
        if length in LENGTHS:
            inside = left >= length
            found.append(rolled[inside] + np.uint64(length))
            owners.append(owner[inside])
    hashes, owners = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    buckets = (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS
    return buckets[order], np.searchsorted(owners[order], np.arange(len(words)))


@dataclass(frozen=True)
class ToxicityModel:
    """Per n-gram bucket what it adds to the log-odds, in the mean over a text, and the log-odds without words.

    With a linear softmax an n-gram's vector matters only by its product with the softmax weights.
    """

    weights: bytes
    bias: float

    def word_weights(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        buckets, starts = ngrams(words)
        sums = np.add.reduceat(np.frombuffer(self.weights, np.float32)[buckets].astype(float), starts)
        return sums / np.diff(np.append(starts, len(buckets)))


def _shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and their shares in its mean over words."""
    words, counts = np.unique(text.split(), return_counts=True)
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.float32)
    buckets, starts = ngrams(words.tolist())
    sizes = np.diff(np.append(starts, len(buckets)))
    shares = np.bincount(buckets, np.repeat(counts / sizes / counts.sum(), sizes), BUCKETS)
    found = np.flatnonzero(shares)
    return found, shares[found].astype(np.float32)


def fit_toxicity(texts: list[tuple[str, int]], dimensions: int = 2, steps: int = 50, rate: float = 0.2, decay: float = 1.5e-5, toxic_share: float = 0.25) -> ToxicityModel:
    """Train on (text, label) pairs; label 1 is toxic.

    Toxic texts weigh ``toxic_share`` in the loss, whatever their number.  An n-gram that fewer than
    four texts have learns nothing, and neither does an unseen one: both leave the score alone.  If a
    label is missing, every score is that of the other one, or 0.5 without any texts.
    """
    labels = np.array([int(label == 1) for _, label in texts])
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32).tobytes(), 0.0 if not len(labels) else 9.0 * (2 * int(labels[0]) - 1))
    found = [_shares(text) for text, _ in texts]
    buckets, shares = (np.concatenate(column) for column in zip(*found))
    docs = np.repeat(np.arange(len(texts)), [len(own) for own, _ in found])
    keep = np.bincount(buckets, minlength=BUCKETS)[buckets] >= 4
    used, items = np.unique(buckets[keep], return_inverse=True)
    docs, shares = docs[keep], shares[keep]
    del found, buckets, keep

    def sums(into: np.ndarray, rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        """Shares times ``values`` of ``rows``, added up by ``into``: over n-grams, or for the gradient over texts."""
        return np.stack([np.bincount(into, column[rows] * shares, size) for column in values.T], 1)

    vectors = np.zeros((len(used), dimensions))
    softmax, bias = np.random.default_rng(0).normal(0, 1, (dimensions, 2)), np.zeros((1, 2))
    values, moments = [vectors, softmax, bias], [(np.zeros_like(x), np.zeros_like(x)) for x in (vectors, softmax, bias)]
    wanted = np.eye(2)[labels]
    weight = (wanted * [1 - toxic_share, toxic_share] / wanted.sum(0)).sum(1, keepdims=True)
    for step in range(1, steps + 1):
        means = SCALE * sums(docs, items, vectors, len(texts))
        logits = means @ softmax + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - wanted) * weight
        back = SCALE * error @ softmax.T
        slopes = [sums(items, docs, back, len(used)) + decay * vectors, means.T @ error, error.sum(0, keepdims=True)]
        for value, slope, (first, second) in zip(values, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.02 * (slope**2 - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.98**step)) + 1e-5)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = SCALE * vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights.tobytes(), float(bias[0, 1] - bias[0, 0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit on up to ``per_class`` labelled documents of each class; ``labels`` has ``doc_id`` and ``toxic``."""
    return fit_toxicity(labelled_texts(docs, labels.where(F.col("toxic").isin(0, 1)), "toxic", per_class))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic is likelier) to every row, from all of its ``text``.

    Texts that are null or have no word get the score of no evidence.  All rows and columns are kept; a
    column already named ``score``, in any case, is replaced.  An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [np.zeros(0)]
            for slab in slabs(pa.array(texts, pa.string())):
                split = pc.utf8_split_whitespace(slab)
                words = split.flatten().dictionary_encode()
                # Each different word is weighed once.  White space at the ends of a text leaves empty words.
                weights = shared.value.word_weights(words.dictionary.to_pylist())
                weights[pc.equal(words.dictionary, "").to_numpy(zero_copy_only=False)] = np.nan
                every, bounds = weights[words.indices.to_numpy()], split.offsets.to_numpy() - split.offsets[0].as_py()
                sums, counts = (np.concatenate(([0], np.cumsum(x)))[bounds] for x in (np.nan_to_num(every), ~np.isnan(every)))
                means = np.diff(sums) / np.maximum(np.diff(counts), 1)
                found.append(1 / (1 + np.exp(-np.clip(means + shared.value.bias, -700, 700))))
            yield pd.Series(np.concatenate(found))

    return docs.withColumn("score", score(F.col("text")))
