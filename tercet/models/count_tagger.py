"""Hidden Markov model tagger estimated from smoothed counts over the corpus being tagged."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    lit,
    lower,
    transform,
)

from tercet.models.pieces import best_paths, gather_pieces
from tercet.operators.joins import skew_aware_left_join
from tercet.operators.tokens import count_tag_transitions, group_by_sentence
from tercet.sources.readers import create_empty_df
from tercet.sources.scratch import materialize

TAG_SEQUENCES_SCHEMA = (
    "sentence_id bigint, n_tokens int, best_score double, tags array<string>"
)


def predict_tag_sequences(tokens: DataFrame) -> DataFrame:
    """Return the most probable tag sequence and its log probability for each sentence.

    Initial probabilities are the tag frequencies over all tokens. Emission and transition
    probabilities use add-one smoothing. Word counts stay in a distributed table.
    """
    sentences = group_by_sentence(tokens)
    tags, transition_counts = _count_tag_transitions(
        count_tag_transitions(tokens, sentences)
    )
    if not tags:
        return create_empty_df(tokens.sparkSession, TAG_SEQUENCES_SCHEMA)
    words = tokens.withColumn("word", lower("word"))
    lexicon = materialize(
        words.groupBy("word", "tag")
        .agg(count("*").alias("n"))
        .withColumn("tag", array_position(lit(tags), col("tag")) - 1)
        .groupBy("word")
        .agg(expr("collect_list(struct(tag, n)) AS seen")),
        "lexicon",
    )
    tag_counts = transition_counts.sum(axis=0)
    smoothed_counts = transition_counts[:-1] + 1
    transition_scores = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    initial_scores = np.log(tag_counts / tag_counts.sum())
    unseen_scores = -np.log(tag_counts + lexicon.count())

    def score_batch(batch: pa.RecordBatch) -> np.ndarray:
        emission_counts = batch["evidence"].flatten()
        lengths = batch["n_tokens"].to_numpy()
        token_indices = np.repeat(
            np.arange(len(emission_counts)), emission_counts.value_lengths().to_numpy()
        )
        tag_indices, counts = (
            field.to_numpy() for field in emission_counts.flatten().flatten()
        )
        scores = np.tile(unseen_scores, (len(emission_counts), 1))
        scores[token_indices, tag_indices] += np.log1p(counts)
        scores[
            (np.cumsum(lengths) - lengths)[batch["piece"].to_numpy() == 0]
        ] += initial_scores
        return scores

    tokens_with_neighbours = sentences.with_neighbours(words, "around", ["token_id"])
    tokens_with_counts = skew_aware_left_join(
        tokens_with_neighbours, lexicon, ["word"], ["token_id"]
    )
    pieces = gather_pieces(
        tokens_with_counts, sentences.keys, ["token_id"], col("seen")
    ).drop("tokens")
    path = expr("flatten(sort_array(collect_list(struct(piece, path))).path)")
    return (
        best_paths(
            materialize(pieces, "pieces"),
            sentences.keys,
            score_batch,
            transition_scores,
        )
        .groupBy("sentence_id")
        .agg(
            F.sum("n_tokens").cast("int").alias("n_tokens"),
            F.sum("score").alias("best_score"),
            transform(path, lambda tag_index: lit(tags)[tag_index]).alias("tags"),
        )
    )


def _count_tag_transitions(transitions: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the sorted tags and the transition count matrix, whose last row counts sentence starts."""
    pairs = transitions.collect()
    tags = sorted({pair.to_tag for pair in pairs})
    tag_to_index = {tag: index for index, tag in enumerate([*tags, None])}
    transition_counts = np.zeros((len(tags) + 1, len(tags)))
    for from_tag, to_tag, n in pairs:
        transition_counts[tag_to_index[from_tag], tag_to_index[to_tag]] = n
    return tags, transition_counts
