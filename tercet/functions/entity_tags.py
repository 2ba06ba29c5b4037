"""Token-level entity tags and tag cleanup rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

OUTSIDE_TAG = "O"
PRODUCT_TAG = "I-SuspectedProductName"
INDICATION_TAG = "I-ReportedIndication"
PUBLICATION_YEAR_TAG = "I-YearOfPublication"

# Mention types with too few examples to train on.
RARE_TYPES = (
    "AuthorNameInVancouver",
    "AgeGroupOfPatient",
    "ReporterFaxNumber",
    "ReporterAltPhone",
    "ReporterPostalCode",
    "ReporterState",
    "RaceOfPatient",
    "ReporterSalutation",
    "ReporterSuffix",
    "PageOfPublication",
    "ReporterPhoneNumber",
)
# Drug names that annotators often miss.
KNOWN_DRUGS = (
    "ibuprofen",
    "olanzapine",
    "clozapine",
    "fluoxetine",
    "atorvastatin",
    "quetiapine",
)
# Stop words that annotators incorrectly include in indication spans.
INDICATION_STOP_WORDS = (
    "a",
    "from",
    "be",
    "with",
    "(",
    ")",
    "management",
    "of",
    "other",
    "and",
    "the",
    "to",
    "in",
)
# Tokens that are sometimes mislabelled as a year.
NON_YEAR_TOKENS = ("1", "2", "5", "0", ":")


def entity_tag(mention_type: Column) -> Column:
    """Return ``I-<type>`` for a token inside a mention, otherwise ``O``."""
    return coalesce(concat(lit("I-"), mention_type), lit(OUTSIDE_TAG))


@dataclass(frozen=True)
class TagCleanupConfig:
    """Mention types to drop, drug names to always tag, and stop words to untag in indications."""

    rare_types: Sequence[str] = RARE_TYPES
    drugs: Sequence[str] = KNOWN_DRUGS
    fillers: Sequence[str] = INDICATION_STOP_WORDS


def clean_tag(
    word: Column, tag: Column, config: TagCleanupConfig = TagCleanupConfig()
) -> Column:
    """Always tag known drugs as products; reset rare types and indication stop words to ``O``."""
    is_drug = word.isin(list(config.drugs))
    is_rare = tag.isin([f"I-{name}" for name in config.rare_types])
    is_stop_word = (tag == INDICATION_TAG) & word.isin(list(config.fillers))
    return (
        when(is_drug, PRODUCT_TAG)
        .when(is_rare | is_stop_word, OUTSIDE_TAG)
        .otherwise(tag)
    )
