"""Multinomial logistic regression for models too wide to collect the full gradient every pass.

Each token is treated as a sequence of length one, so the sequence tagger's trainer can be reused.
Every (feature, tag) pair has a weight. The L1 penalty keeps most weights at 0, and their gradients
stay on the executors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, size

from tercet.models.feature_blocks import (
    BLOCK_CELLS,
    NO_FEATURE,
    FeatureBlock,
    WeightLayout,
)
from tercet.models.tagger_training import Training, train
from tercet.operators.token_features import SLOTS_PER_WORD

FEATURE_KEYS = "transform(features, feature -> xxhash64(feature))"
MIN_SLOTS = sum(SLOTS_PER_WORD)


def collect_feature_keys(tokens: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct hashes of all strings in the ``features`` column."""
    keys = tokens.selectExpr(f"explode({FEATURE_KEYS}) AS key").filter(
        col("key") != NO_FEATURE
    )
    return np.sort(keys.distinct().toArrow()["key"].to_numpy())


@dataclass(frozen=True)
class WideRegression:
    """A fitted regression model that stores only its non-zero weights."""

    tags: list[str]
    layout: WeightLayout
    weights: np.ndarray

    @classmethod
    def fit(
        cls, tokens: DataFrame, keys: np.ndarray, tags: list[str], training: Training
    ) -> "WideRegression":
        """Fit on tokens with ``tag`` and ``features``, using ``keys`` from `collect_feature_keys`."""
        n_tags = len(tags)
        width = max(MIN_SLOTS, tokens.agg(F.max(size("features"))).first()[0])
        padding = f"array_repeat({NO_FEATURE}L, {width} - size(features))"
        pieces = tokens.selectExpr(
            "0L AS sentence",
            "0L AS piece",
            "true AS closes",
            "1 AS n_tokens",
            "string(NULL) AS tag_before",
            "array(struct(tag)) AS tokens",
            f"array(concat({FEATURE_KEYS}, {padding})) AS evidence",
        )
        layout = WeightLayout(
            np.repeat(keys, n_tags), np.tile(np.arange(n_tags), len(keys)), n_tags
        )
        weights, _ = train(pieces, tags, layout, training, sparse=True)
        nonzero = np.flatnonzero(weights[: len(layout.keys)])
        return cls(
            tags,
            WeightLayout(layout.keys[nonzero], layout.tags[nonzero], n_tags),
            weights[nonzero],
        )

    def tag(self, tokens: DataFrame) -> DataFrame:
        """Add each token's most probable tag as ``predicted``, and its ``probability``."""
        broadcast_model = tokens.sparkSession.sparkContext.broadcast(
            (vars(self.layout), self.weights)
        )
        rows_per_block = max(1, BLOCK_CELLS // len(self.tags))

        def predict_batch(keys: pa.Array) -> pa.Array:
            layout, weights = broadcast_model.value
            tag_indices = np.empty(len(keys), "i4")
            probabilities = np.empty(len(keys))
            for start in range(0, len(keys), rows_per_block):
                block = slice(start, start + rows_per_block)
                scores = FeatureBlock(
                    _pad_keys(keys[block]), WeightLayout(**layout)
                ).scores(weights)
                tag_indices[block] = scores.argmax(axis=1)
                probabilities[block] = 1 / np.exp(
                    scores - scores.max(axis=1)[:, None]
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [tag_indices, probabilities], ["number", "probability"]
            )

        prediction = arrow_udf(predict_batch, "number int, probability double")(
            expr(FEATURE_KEYS)
        )
        predicted_tag = lit(self.tags)[prediction["number"]].alias("predicted")
        return tokens.select(
            "*", predicted_tag, prediction["probability"].alias("probability")
        )


def _pad_keys(keys: pa.ListArray) -> np.ndarray:
    lengths = keys.value_lengths().to_numpy()
    padded = np.full((len(keys), max(MIN_SLOTS, lengths.max())), NO_FEATURE, "i8")
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = keys.flatten().to_numpy()
    return padded
