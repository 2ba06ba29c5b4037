"""Document quality classifier using attention-based multiple-instance learning.

A document is a bag of passages, and labels apply at the bag level. Each passage is encoded from
its character and word statistics. Gated attention (Ilse, Tomczak and Welling, 2018) learns a
weight for each passage, and the weighted mean of the encodings is scored.
"""

import itertools
import unicodedata
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tercet.llm.batches import lengths_to_offsets, concatenated_ranges
from tercet.llm.training import Adam, Weights, collect_labelled_sample, with_score

PASSAGE_CHARS = 512
ENCODING_SIZE, ATTENTION_SIZE = 32, 16
STEPS, BAGS_PER_STEP = 600, 64
RATE, DECAY = 0.005, 1.0

(
    SPACE,
    LINE_BREAK,
    LOWER,
    UPPER,
    DIGIT,
    STOP,
    COMMA,
    EXCLAMATION,
    PUNCTUATION,
    SYMBOL,
) = range(10)
NUM_CHAR_CLASSES = SYMBOL + 1
MAX_WORD_LENGTH = 16
NUM_FEATURES = NUM_CHAR_CLASSES * NUM_CHAR_CLASSES + MAX_WORD_LENGTH + 3


def _classify_char(character: str) -> int:
    by_char = {
        "\n": LINE_BREAK,
        ".": STOP,
        ",": COMMA,
        "!": EXCLAMATION,
        "?": EXCLAMATION,
    }
    if character in by_char:
        return by_char[character]
    if character.isspace():
        return SPACE
    if character.isupper():
        return UPPER
    by_category = {"L": LOWER, "M": LOWER, "N": DIGIT, "P": PUNCTUATION}
    return by_category.get(unicodedata.category(character)[0], SYMBOL)


# Code points beyond this table are clipped to its last entry and classified as SYMBOL.
_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(1 << 16)], np.uint8
)


def passage_features(text: str) -> np.ndarray:
    """Split a text into equal-length passages and return one feature row per passage.

    Features are the square roots of these relative frequencies: each character class bigram, each
    word length, words repeated within the passage, and words that continue a repeat of earlier
    text. The last feature is the square root of the passage's length relative to `PASSAGE_CHARS`.
    An empty text yields one row.
    """
    n_passages = max(1, -(-len(text) // PASSAGE_CHARS))
    classes = _CHAR_CLASS_TABLE.take(
        np.frombuffer(f" {text}".encode("utf-32-le"), "<u4"), mode="clip"
    )
    char_passage = np.arange(len(text)) * n_passages // max(len(text), 1)
    is_whitespace = classes <= LINE_BREAK
    word_passage = char_passage[is_whitespace[:-1] & ~is_whitespace[1:]]

    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    first_seen = np.fromiter(
        map({}.setdefault, words, itertools.count()), np.int64, len(words)
    )
    word_keys = np.sort(word_passage * len(words) + first_seen)
    repeated = word_passage[1:][word_keys[1:] == word_keys[:-1]]
    continues_repeat = (np.diff(first_seen) == 1) & (
        first_seen < np.arange(len(words))
    )[1:]

    def histogram(
        passages: np.ndarray, values: np.ndarray | int = 0, n_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            passages * n_bins + values, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)

    bigram_counts = histogram(
        char_passage,
        classes[:-1] * NUM_CHAR_CLASSES + classes[1:],
        NUM_CHAR_CLASSES * NUM_CHAR_CLASSES,
    )
    length_counts = histogram(
        word_passage, np.minimum(lengths, MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH
    )
    word_stats = np.hstack(
        [
            length_counts,
            histogram(repeated),
            histogram(word_passage[1:][continues_repeat]),
        ]
    )
    n_chars = bigram_counts.sum(axis=1, keepdims=True)
    n_words = length_counts.sum(axis=1, keepdims=True)
    frequencies = [
        bigram_counts / np.maximum(n_chars, 1),
        word_stats / np.maximum(n_words, 1),
    ]
    return np.sqrt(np.hstack([*frequencies, n_chars / PASSAGE_CHARS]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class AttentionPass:
    """A forward pass over consecutive bags, with passage counts given by ``bag_sizes``."""

    def __init__(
        self, weights: Weights, features: np.ndarray, bag_sizes: Sequence[int]
    ):
        self._weights = weights
        self._bag = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        offsets = lengths_to_offsets(bag_sizes)[:-1]
        self._inputs = (features - weights["centre"]) / weights["scale"]
        self._encoded = np.tanh(
            self._inputs @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets)[self._bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, offsets)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, offsets)
        self.scores = _sigmoid(
            self._pooled @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean bag cross-entropy loss for each trainable parameter."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        errors = (self.scores - labels) / len(labels)
        passage_errors = errors[self._bag] * self.attention
        grad_logits = passage_errors * (
            (encoded - self._pooled[self._bag]) @ weights["output"]
        )
        grad_product = np.outer(grad_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(passage_errors, weights["output"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoder = grad_encoded * (1 - encoded**2)
        return {
            "encoder": self._inputs.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_logits @ (content * gate),
            "output": errors @ self._pooled,
            "output_bias": errors.sum(keepdims=True),
        }


class QualityModel:
    """Quality classifier whose ``weights`` are the plain NumPy arrays used by `AttentionPass`."""

    def __init__(self, weights: Weights):
        self.weights = weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 8_000,
        max_bytes: int = 24 << 20,
    ) -> "QualityModel":
        """Train on a sample limited to ``max_documents`` texts and ``max_bytes``.

        See `collect_labelled_sample`. If there are no labelled texts, the model always scores 0.5.
        """
        return cls.train(
            *collect_labelled_sample(docs, labels, max_documents, max_bytes)
        )

    @classmethod
    def train(cls, texts: Sequence[str], labels: np.ndarray) -> "QualityModel":
        rng = np.random.default_rng(0)

        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        weights = {
            "centre": np.zeros(NUM_FEATURES),
            "scale": np.ones(NUM_FEATURES),
            "encoder": init_layer(NUM_FEATURES, ENCODING_SIZE),
            "encoder_bias": np.zeros(ENCODING_SIZE),
            "content": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
            "gate": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
            "attention": np.zeros(ATTENTION_SIZE),
            "output": np.zeros(ENCODING_SIZE),
            "output_bias": np.zeros(1),
        }
        if not len(texts):
            return cls(weights)
        bags = [passage_features(text).astype(np.float32) for text in texts]
        bag_sizes = np.array([len(bag) for bag in bags])
        features = np.concatenate(bags)
        offsets = lengths_to_offsets(bag_sizes)
        weights["centre"][:] = features.mean(axis=0)
        weights["scale"][:] = features.std(axis=0) + 0.05
        optimiser = Adam(weights, RATE, DECAY)
        for _ in range(STEPS):
            batch_idx = rng.integers(len(bag_sizes), size=BAGS_PER_STEP)
            passages = features[
                concatenated_ranges(offsets[batch_idx], bag_sizes[batch_idx])
            ]
            optimiser.step(
                AttentionPass(weights, passages, bag_sizes[batch_idx]).gradients(
                    labels[batch_idx]
                )
            )
        return cls(weights)

    def attend(self, text: str) -> AttentionPass:
        """Run a forward pass to get a text's score and per-passage attention weights."""
        features = passage_features(text)
        return AttentionPass(self.weights, features, [len(features)])

    def __call__(self, text: str) -> float:
        return float(self.attend(text).scores[0])

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that the full ``text`` is high quality.

        Scores depend only on the text, so all rows are preserved and identical texts get the same
        score. A null or empty text is treated as one passage with all-zero features.
        """
        return with_score(docs, output_col, QualityModel, self.weights)
