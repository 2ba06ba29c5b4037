"""Shared utilities for text classifiers: sampling, optimisation, persistence and scoring."""

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from tercet.llm.batches import WorkerSingleton, batch_udf, sanitised_text
from tercet.sources.readers import create_literal_df

Weights = dict[str, np.ndarray]


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[list[str], np.ndarray]:
    """Collect a deduplicated sample of full texts and their labels to the driver.

    Texts are sampled in hash order, up to ``max_documents`` and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, and labels with no
    matching document, are ignored. Conflicts are resolved by majority vote, with ties going to 1.
    """
    label = col("label")
    mean_labels = (
        labels.filter(label.isin(0, 1)).groupBy("doc_id").agg(avg(label).alias("label"))
    )
    texts = docs.select("doc_id", sanitised_text()).withColumn("draw", xxhash64("text"))
    sampled_hashes = (
        texts.select("doc_id", "draw", octet_length("text").alias("size"))
        .join(mean_labels, "doc_id")
        .groupBy("draw")
        .agg(
            (avg(label) >= 0.5).cast("int").alias("label"), F.max("size").alias("size")
        )
        .filter(col("size") <= max_bytes)
        .orderBy("draw")
        .limit(max_documents)
        .withColumn("size", F.sum("size").over(Window.orderBy("draw")))
        .filter(col("size") <= max_bytes)
    )
    sampled_texts = (
        texts.join(broadcast(sampled_hashes), "draw")
        .select("draw", "text", "label")
        .distinct()
    )
    sample = sorted(sampled_texts.collect())
    return [row.text for row in sample], np.array(
        [row.label for row in sample], np.int64
    )


class Adam:
    """Adam optimiser with decoupled weight decay (AdamW). Updates the weight arrays in place."""

    def __init__(
        self, weights: Weights, learning_rate: float, weight_decay: float = 0.0
    ):
        self._weights = weights
        self._rate = learning_rate
        self._decay = weight_decay
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            param = self._weights[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            param -= (
                step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
                + self._rate * self._decay * param
            )


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Save ``weights`` for `load_weights` to read. ``path`` must not already exist."""
    archive = io.BytesIO()
    np.savez(archive, **weights)
    create_literal_df(spark, [(archive.getvalue(),)], "npz binary").write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    return dict(np.load(io.BytesIO(spark.read.parquet(path).first().npz)))


def with_score(
    docs: DataFrame,
    output_col: str,
    scorer_factory: Callable[[Weights], Callable[[str], float]],
    weights: Weights,
) -> DataFrame:
    """Add a column that scores each full text with ``scorer_factory(weights)``, without a shuffle."""
    shared_scorer = WorkerSingleton(docs.sparkSession, scorer_factory, weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(shared_scorer.get(), texts.to_pylist()), pa.float64())

    return docs.withColumn(
        output_col,
        batch_udf(docs.sparkSession, score_batch, "double")(sanitised_text()),
    )
