"""Most-frequent-tag baseline for evaluating trained taggers.

Sentences are split into five folds by id, and each word gets its most frequent tag in the other
four folds. All five models are derived from a single aggregation by word, fold and tag.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, lower, pmod

from tercet.functions.entity_tags import OUTSIDE_TAG
from tercet.operators.joins import broadcast_if_small, skew_aware_left_join
from tercet.operators.tokens import group_by_sentence
from tercet.sources.scratch import materialize

NUM_FOLDS = 5


def _with_word_and_fold(tokens: DataFrame) -> DataFrame:
    fold = pmod("sentence_id", NUM_FOLDS).cast("int")
    return tokens.withColumns({"word": lower("word"), "fold": fold})


def _build_lexicon(tokens: DataFrame) -> DataFrame:
    """Compute each word's ``counts`` by tag and fold, and its most frequent out-of-fold tags (``usual``)."""
    fold_counts_sql = ", ".join(f"count_if(fold = {fold})" for fold in range(NUM_FOLDS))
    top_tags_sql = f"""transform(sequence(0, {NUM_FOLDS - 1}), fold -> array_min(transform(
                    filter(counts, c -> c.n > c.per_fold[fold]),
                    c -> struct(c.per_fold[fold] - c.n AS rarity, c.tag AS tag))).tag)"""
    return (
        _with_word_and_fold(tokens)
        .groupBy("word", "tag")
        .agg(count("*").alias("n"), expr(f"array({fold_counts_sql}) AS per_fold"))
        .groupBy("word")
        .agg(expr("collect_list(struct(tag, n, per_fold)) AS counts"))
        .withColumn("usual", expr(top_tags_sql))
    )


def predict(tokens: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """Lower-case ``word`` and add ``fold``, ``predicted`` and an in-vocabulary flag, ``known``.

    Tags are learned from ``corpus``, which defaults to ``tokens``.
    """
    lexicon = _build_lexicon(tokens if corpus is None else corpus).select(
        "word", "usual"
    )
    joined = skew_aware_left_join(
        _with_word_and_fold(tokens),
        materialize(lexicon, "baseline"),
        ["word"],
        ["token_id"],
    )
    top_tag = get("usual", "fold")
    return joined.withColumns(
        {"predicted": coalesce(top_tag, lit(OUTSIDE_TAG)), "known": top_tag.isNotNull()}
    ).drop("usual")


def compute_confusion_counts(tokens: DataFrame) -> DataFrame:
    """Compute the baseline's confusion counts from the word counts, avoiding a token-level join."""
    return (
        _build_lexicon(tokens)
        .selectExpr("usual", "inline(counts)")
        .selectExpr("usual", "tag", "posexplode(per_fold) AS (fold, n)")
        .filter("n > 0")
        .groupBy(
            "tag", coalesce(get("usual", "fold"), lit(OUTSIDE_TAG)).alias("predicted")
        )
        .agg(F.sum("n").alias("n"))
    )


def inspect_sentence(tokens: DataFrame, fold: int = 0, offset: int = 12) -> DataFrame:
    """Return the words and predictions for the sentence at zero-based ``offset`` in ``fold``."""
    sentence_ids = (
        tokens.filter(pmod("sentence_id", NUM_FOLDS) == fold)
        .select("sentence_id")
        .distinct()
    )
    selected_ids = [
        row.sentence_id
        for row in sentence_ids.orderBy("sentence_id").offset(offset).take(1)
    ]
    sentence = tokens.filter(col("sentence_id").isin(selected_ids))
    indexed_tokens = group_by_sentence(sentence).with_position(sentence, "position")
    sentence_words = broadcast_if_small(
        _with_word_and_fold(sentence).select("word").distinct()
    )
    return predict(
        indexed_tokens,
        _with_word_and_fold(tokens).join(sentence_words, "word", "left_semi"),
    ).selectExpr("sentence_id", "int(position) AS token_no", "word", "predicted")
