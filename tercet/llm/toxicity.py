"""A bag-of-subwords toxicity classifier.

Each word's character n-grams are hashed to embeddings. A text is represented by their mean, which a
linear softmax layer maps to a probability. The embeddings and softmax layer are trained jointly.
Out-of-vocabulary words, such as misspelt insults, share most of their n-grams with known words.
"""

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tercet.llm.training import Adam, Weights, collect_labelled_sample, with_score

SHORTEST_GRAM, LONGEST_GRAM = 3, 8
BUCKET_BITS = 22
CHARS_PER_STEP = 1 << 16
EMBEDDING_DIM = 8
# Only buckets whose frequency depends on the label, according to a G-test, get non-zero embeddings.
MIN_EVIDENCE = 20.0
MIN_EMBEDDINGS, MAX_EMBEDDINGS = 256, 2048
STEPS, RATE = 120, 0.02
SPARSITY = 2e-3
# Fraction of n-grams dropped at each training step to simulate misspellings.
DROPOUT = 0.2

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_words(text: str) -> list[str]:
    """Split text into lowercase words and strip their surrounding punctuation."""
    return [word.strip(string.punctuation) or word for word in text.lower().split()]


def subword_buckets(
    words: Iterable[str], chunk_size: int = CHARS_PER_STEP
) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's n-grams, padding words with a space on both sides.

    Each array covers the n-grams starting in one chunk of ``chunk_size`` characters, so its size is
    bounded regardless of text length.
    """
    padded = f" {' '.join(words)} "
    for start in range(0, len(padded), chunk_size):
        chunk = padded[start : start + chunk_size + LONGEST_GRAM - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.uint64)
        in_word = code_points != ord(" ")
        hashes = (code_points[:-1] * _MULTIPLIER + code_points[1:]) * _MULTIPLIER
        is_valid = np.ones(len(hashes), bool)
        ngram_hashes = []
        is_valid[chunk_size:] = False
        for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * _MULTIPLIER
            is_valid = is_valid[:-1] & in_word[size - 2 : -1]
            ngram_hashes.append(hashes[is_valid])
        yield (np.concatenate(ngram_hashes) >> 64 - BUCKET_BITS).view(np.int64)


def _select_informative_buckets(texts: Sequence[str], labels: np.ndarray) -> np.ndarray:
    """Select the buckets to embed with a G-test, to avoid overfitting on rare n-grams.

    Occurrences within a text are not independent, so the G statistic is divided by the mean number
    of occurrences per text containing the bucket.
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    doc_freq = np.zeros(1 << BUCKET_BITS, np.int32)
    for text, label in zip(texts, labels):
        buckets = np.concatenate([*subword_buckets(set(extract_words(text)))])
        np.add.at(counts[label], buckets, np.int32(1))
        doc_freq[buckets] += 1
    candidates = np.flatnonzero(doc_freq > 1)
    observed = counts[:, candidates]
    expected = np.outer(counts.sum(axis=1) / max(counts.sum(), 1), observed.sum(axis=0))
    g_scores = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=0
    )
    g_scores *= doc_freq[candidates] / observed.sum(axis=0)
    n_selected = np.clip(
        (g_scores >= MIN_EVIDENCE).sum(), MIN_EMBEDDINGS, MAX_EMBEDDINGS
    )
    return candidates[np.argsort(-g_scores, kind="stable")[:n_selected]]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class ToxicityModel:
    """A toxicity classifier over hashed character n-grams.

    ``weights`` holds plain arrays: ``buckets``, their ``embeddings``, ``output`` and ``bias``.
    """

    def __init__(self, weights: Weights):
        self.weights = weights
        self._size = len(weights["buckets"])
        self._rows = np.full(1 << BUCKET_BITS, self._size, np.uint16)
        self._rows[weights["buckets"]] = np.arange(self._size)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_bytes: int = 32 << 20,
    ) -> "ToxicityModel":
        """Train on at most ``max_documents`` texts and ``max_bytes`` via `collect_labelled_sample`.

        If there are no labelled texts, the model scores every text 0.5.
        """
        return cls.train(
            *collect_labelled_sample(docs, labels, max_documents, max_bytes)
        )

    @classmethod
    def train(cls, texts: Sequence[str], labels: np.ndarray) -> "ToxicityModel":
        buckets = _select_informative_buckets(texts, labels)
        rng = np.random.default_rng(0)
        params = {
            "embeddings": np.zeros((len(buckets), EMBEDDING_DIM), np.float32),
            "output": rng.normal(0, 0.1, (EMBEDDING_DIM, 2)).astype(np.float32),
            "bias": np.log(np.bincount(labels, minlength=2) + 1, dtype=np.float32),
        }
        model = cls({"buckets": buckets, **params})
        if not len(buckets):
            return model
        features = np.empty((len(texts), len(buckets)), np.float32)
        for row, text in enumerate(texts):
            features[row] = model._bag(text)
        # Scale each feature by its mean non-zero value during training.
        scales = features.sum(axis=0) / np.count_nonzero(features, axis=0).astype(
            np.float32
        )
        features /= scales
        embeddings, output, bias = params.values()
        targets = np.eye(2, dtype=np.float32)[labels]
        optimiser = Adam(params, RATE)
        for _ in range(STEPS):
            keep_mask = rng.random((len(buckets), 1)) >= DROPOUT
            pooled = features @ (keep_mask * embeddings)
            # Round so that tiny errors don't become subnormal floats, which are slow.
            errors = (_softmax(pooled @ output + bias) - targets).round(9) / len(labels)
            directions = embeddings / (
                np.linalg.norm(embeddings, axis=1, keepdims=True) + 0.1
            )
            optimiser.step(
                {
                    "embeddings": keep_mask * (errors.T @ features).T @ output.T
                    + SPARSITY * directions,
                    "output": pooled.T @ errors + SPARSITY * output,
                    "bias": errors.sum(axis=0),
                }
            )
        embeddings /= scales[:, None]
        return model

    def _bag(self, text: str) -> np.ndarray:
        """Return the fraction of the text's n-grams that map to each embedding."""
        counts, total = np.zeros(self._size), 0
        for buckets in subword_buckets(extract_words(text)):
            rows = self._rows[buckets]
            counts += np.bincount(rows[rows < self._size], minlength=self._size)
            total += len(rows)
        return counts / max(total, 1)

    def __call__(self, text: str) -> float:
        pooled = self._bag(text) @ self.weights["embeddings"]
        return float(
            _softmax(pooled @ self.weights["output"] + self.weights["bias"])[1]
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that each full ``text`` is toxic.

        Preserves all rows. Scores depend only on the text, so identical texts get the same score.
        Null and empty texts map to the zero vector and are scored by the bias alone.
        """
        return with_score(docs, output_col, ToxicityModel, self.weights)
