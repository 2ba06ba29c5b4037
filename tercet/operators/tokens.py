"""Token corpus operators: sentence assembly, tag statistics and annotation quality checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lower,
    sort_array,
    struct,
    when,
)

from tercet.functions.entity_tags import (
    KNOWN_DRUGS,
    NON_YEAR_TOKENS,
    OUTSIDE_TAG,
    PUBLICATION_YEAR_TAG,
)
from tercet.functions.sampling import random_split_label
from tercet.operators.joins import fits_broadcast
from tercet.operators.labels import (
    with_metrics,
    with_tag_index,
    fill_missing_label_pairs,
)
from tercet.operators.ordered import OrderedGroups
from tercet.sources.scratch import materialize

TRAIN_FRACTION = 0.8


def select_tagged_words(corpus: DataFrame) -> DataFrame:
    """Drop tokens with a null word and fill null tags with the outside (non-entity) tag."""
    return corpus.filter("word IS NOT NULL").fillna({"tag": OUTSIDE_TAG})


def group_by_sentence(tokens: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(tokens, ["sentence_id"], ["token_id"])


def sentence_split_column(*keys: str) -> Column:
    """Return the train/test split label, assigned per sentence."""
    return random_split_label(keys, TRAIN_FRACTION).alias("part")


def split_sentences(tokens: DataFrame) -> DataFrame:
    sentence_lengths = tokens.groupBy("sentence_id").agg(
        expr("int(count(*)) AS n_tokens")
    )
    return sentence_lengths.select("*", sentence_split_column("sentence_id"))


def collect_sentence_tokens(tokens: DataFrame, *columns: str) -> DataFrame:
    """Collect the given columns into one ordered ``tokens`` array per sentence.

    Oversized sentences are collected and sorted per block, then the blocks are concatenated.
    """
    with_blocks_df, partition_cols = group_by_sentence(tokens).in_blocks(tokens)
    sorted_tokens = sort_array(collect_list(struct("token_id", *columns)))
    token_arrays = with_blocks_df.groupBy(*partition_cols).agg(
        sorted_tokens.alias("tokens")
    )
    if len(partition_cols) == 1:
        return token_arrays
    merged_tokens = expr("flatten(sort_array(collect_list(tokens))) AS tokens")
    return token_arrays.groupBy("sentence_id").agg(merged_tokens)


def build_sentence_lists(tokens: DataFrame) -> DataFrame:
    """Return one row per sentence with ordered arrays of words, POS tags and entity tags."""
    return collect_sentence_tokens(tokens, "word", "pos_tag", "tag").selectExpr(
        "sentence_id",
        "size(tokens) AS n_tokens",
        "tokens.word AS words",
        "tokens.pos_tag AS pos_tags",
        "tokens.tag AS tags",
    )


def compare_sentence_tags(predictions: DataFrame) -> DataFrame:
    """Return each sentence's one-based position, words, true and predicted tags and error count."""
    ids = predictions.selectExpr("0 AS corpus", "sentence_id").distinct()
    positions = OrderedGroups.of(ids, ["corpus"], ["sentence_id"]).with_position(
        ids, "position"
    )
    sentences = collect_sentence_tokens(predictions, "word", "tag", "predicted")
    return sentences.join(positions, "sentence_id").selectExpr(
        "sentence_id",
        "position + 1 AS place",
        "transform(tokens.word, word -> lower(word)) AS words",
        "tokens.tag AS tags",
        "tokens.predicted AS predicted",
        "size(filter(tokens, token -> token.tag != token.predicted)) AS n_wrong",
    )


def find_entity_runs(
    tokens: DataFrame, sentences: OrderedGroups, *columns: str
) -> DataFrame:
    """Group consecutive tokens with the same entity ``tag`` into a ``run`` starting at ``first``."""
    (order_col,) = sentences.order
    entity_tokens = sentences.with_previous(tokens, "previous", ["tag"]).filter(
        col("tag") != OUTSIDE_TAG
    )
    run_start = expr(f"CASE WHEN NOT tag <=> previous.tag THEN {order_col} END")
    return (
        sentences.with_running_max(entity_tokens, "first", run_start, include_own=True)
        .groupBy(*sentences.keys, "first", "tag")
        .agg(sort_array(collect_list(struct(order_col, *columns))).alias("run"))
    )


def extract_entity_spans(tokens: DataFrame) -> DataFrame:
    """Extract each span of consecutive tokens with the same entity tag as a phrase."""
    return find_entity_runs(tokens, group_by_sentence(tokens), "word").selectExpr(
        "first AS first_token_id",
        "array_max(run.token_id) AS last_token_id",
        "sentence_id",
        "tag",
        "size(run) AS n_tokens",
        "concat_ws(' ', run.word) AS phrase",
    )


def compute_entity_scores(tokens: DataFrame, sentences: OrderedGroups) -> DataFrame:
    """Compute entity-level precision, recall and F1 per tag, comparing ``predicted`` to ``tag``.

    An entity is a span of tokens with the same tag, and is correct only if both boundaries match.
    Each run where the two columns agree tracks whether both spans started on the same token, and
    counts as a match if they also end on the same token.
    """

    def build_boundary_sql(column: str, side: str) -> str:
        return (
            f"({column} != '{OUTSIDE_TAG}' AND NOT {column} <=> around.{side}.{column})"
        )

    is_true_start = build_boundary_sql("tag", "before")
    is_pred_start = build_boundary_sql("predicted", "before")
    is_shared_end = f"{build_boundary_sql('tag', 'after')} AND {build_boundary_sql('predicted', 'after')}"
    start_struct = f"named_struct('position', around.position, 'shared', {is_true_start} AND {is_pred_start})"
    entity_tokens = sentences.with_neighbours(
        tokens, "around", ["tag", "predicted"]
    ).filter(f"tag != '{OUTSIDE_TAG}' OR predicted != '{OUTSIDE_TAG}'")
    span_start = expr(
        f"CASE WHEN {is_true_start} OR {is_pred_start} THEN {start_struct} END"
    )
    totals = (
        sentences.with_running_max(entity_tokens, "start", span_start, include_own=True)
        .selectExpr(
            f"""stack(2, tag, {is_true_start}, false, tag = predicted AND start.shared AND {is_shared_end},
                         predicted, false, {is_pred_start}, false) AS (tag, real, guessed, hit)"""
        )
        .filter(col("tag") != OUTSIDE_TAG)
        .groupBy("tag")
        .agg(
            expr("count_if(real) AS support"),
            expr("count_if(guessed) AS n_predicted"),
            expr("count_if(hit) AS n_correct"),
        )
    )
    return with_metrics(totals)


def build_tag_inventory(tokens: DataFrame) -> DataFrame:
    """Index tags from 0 by frequency, with their token count, sentence count and token share."""
    counts = tokens.groupBy("tag").agg(
        count("*").alias("n_tokens"), count_distinct("sentence_id").alias("n_sentences")
    )
    counts = materialize(counts, "tag-counts")
    share = col("n_tokens") / counts.agg(F.sum("n_tokens")).scalar()
    return with_tag_index(counts, "n_tokens").withColumn("share", share)


def count_tag_transitions(tokens: DataFrame, sentences: OrderedGroups) -> DataFrame:
    """Count transitions from ``from_tag`` (null at the start of a sentence) to ``to_tag``."""
    return (
        sentences.with_previous(tokens, "previous", ["tag"])
        .groupBy(col("previous.tag").alias("from_tag"), col("tag").alias("to_tag"))
        .agg(count("*").alias("n"))
    )


def compute_transition_scores(transition_counts: DataFrame) -> DataFrame:
    """Compute add-one smoothed log probabilities for all tag pairs from `count_tag_transitions`."""
    log_prob = expr("ln((n + 1) / sum(n + 1) OVER (PARTITION BY from_tag))")
    return fill_missing_label_pairs(transition_counts, "from_tag", "to_tag").withColumn(
        "log_prob", log_prob
    )


def count_drug_tags(tokens: DataFrame) -> DataFrame:
    """Count the tags annotated on known drug names, ranked by descending frequency."""
    drug_tokens = tokens.filter(col("word").isin(*KNOWN_DRUGS))
    counts = materialize(
        drug_tokens.groupBy("tag").agg(count("*").alias("n")), "tag-counts"
    )
    return with_tag_index(counts, "n").selectExpr("tag", "n", "tag_index + 1 AS place")


def count_entity_words(tokens: DataFrame) -> DataFrame:
    """Count the occurrences of each lowercased word per entity tag."""
    entity_tokens = tokens.filter(col("tag") != OUTSIDE_TAG)
    return entity_tokens.groupBy("tag", lower("word").alias("word")).agg(
        count("*").alias("n")
    )


def rank_words(counts: DataFrame) -> DataFrame:
    """Add each word's rank within its tag as ``place`` to `count_entity_words`, handling skew."""
    with_sort_key_df = counts.withColumn("rarity", -col("n"))
    tag_groups = OrderedGroups.of(with_sort_key_df, ["tag"], ["rarity", "word"])
    ranked_df = tag_groups.with_position(with_sort_key_df, "position")
    return ranked_df.selectExpr(*counts.columns, "int(position + 1) AS place")


def find_suspect_years(tokens: DataFrame) -> DataFrame:
    """Find non-year digits and colons tagged as a publication year, with their adjacent words.

    If the affected sentence IDs are small enough to broadcast, only those sentences are shuffled.
    """
    is_suspect = (col("tag") == PUBLICATION_YEAR_TAG) & col("word").isin(
        *NON_YEAR_TOKENS
    )
    affected_ids = tokens.filter(is_suspect).select("sentence_id")
    sentences = group_by_sentence(tokens)
    if fits_broadcast(affected_ids):
        tokens = tokens.join(broadcast(affected_ids), "sentence_id", "left_semi")
    return (
        sentences.with_neighbours(tokens, "around", ["word"])
        .filter(is_suspect)
        .selectExpr(
            "token_id",
            "sentence_id",
            "word",
            "around.before.word AS word_before",
            "around.after.word AS word_after",
        )
    )


def find_gazetteer_candidates(tokens: DataFrame) -> DataFrame:
    """Find words that have the same entity tag in most, but not all, of their occurrences."""
    n_tagged = col("n_tagged")
    word_window = Window.partitionBy("word")
    is_outside = col("tag") == OUTSIDE_TAG
    return (
        tokens.groupBy("word", "tag")
        .agg(count("*").alias("n_tagged"))
        .select(
            "word",
            "tag",
            F.sum(n_tagged).over(word_window).alias("n_tokens"),
            n_tagged,
            F.sum(when(is_outside, n_tagged).otherwise(0))
            .over(word_window)
            .alias("n_untagged"),
        )
        .filter(~is_outside & expr("2 * n_tagged > n_tokens AND n_tagged < n_tokens"))
    )
