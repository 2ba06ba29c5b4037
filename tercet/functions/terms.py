"""Tokenization, stop word removal and term counts for page text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tercet.functions.binding import let

# Everything but ASCII letters, digits and the underscore.
SEPARATORS = r"\W+"

# Page boilerplate and function words that carry no signal for classification.
STOP_WORDS = (
    "twitter",
    "linkedin",
    "search",
    "menu",
    "and",
    "navigation",
    "the",
    "by",
    "in",
    "a",
    "that",
    "are",
    "you",
    "i",
    "of",
    "to",
    "as",
)


def tokenize_text(text: Column) -> Column:
    """Lowercase the text and split it into tokens of ASCII letters, digits and underscores."""
    return array_remove(split(lower(text), SEPARATORS), "")


def remove_stop_words(tokens: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def bag_of_words(terms: Column) -> Column:
    """Count each distinct term without a shuffle, returning ``array<struct<term, n>>``."""

    def run_length_encode(sorted_terms: Column) -> Column:
        boundaries = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i),
        )
        return let(
            array_compact(boundaries),
            lambda run_ends: transform(
                run_ends,
                lambda end, i: struct(
                    get(sorted_terms, end).alias("term"),
                    (end - coalesce(get(run_ends, i - 1), lit(-1)))
                    .cast("bigint")
                    .alias("n"),
                ),
            ),
        )

    return let(sort_array(terms), run_length_encode)
