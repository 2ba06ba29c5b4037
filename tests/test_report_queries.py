"""Test report and token queries against reference SQL on sample, edge-case and empty tables."""

import json
import random

import pytest

from tercet.plans import tokens
from tests.support import collect_tuples, write_tables

# The reports below are synthetic test data and are deliberately corrupted.
WORDS = [
    "the",
    "the",
    "the",
    "The",
    "of",
    "ibuprofen",
    "Ibuprofen",
    "pain",
    "FDA",
    "McCoy",
    "1",
    ":",
    "2019",
    "m²",
    "²",
    "٣٤",
    "Größe",
    "Été",
    "試験",
    "𝛼",
    "",
    "a=b",
    "pain ",
    "O'Neil",
]
ENTITY_TYPES = [
    "SuspectedProductName",
    "ReportedIndication",
    "YearOfPublication",
    "ReporterState",
]
MALFORMED_REPORTS = [
    "",
    "[]",
    "null",
    "export failed",
    '{"sentences": [], "mentions": []} trailing',
    '{"sentences": [], "mentions": [',
    '{"sentences": {}, "mentions": []}',
    '{"sentences": [], "mentions": "none"}',
    '{"Sentences": [], "mentions": []}',
]


def maybe_null(rng, value):
    return None if rng.random() < 0.04 else value


def make_edge_case_report(rng, n_sentences):
    offset, sentences = 0, []
    for sentence_idx in range(n_sentences):
        sentence_tokens = []
        for token_idx in range(rng.randrange(9)):
            is_heading = sentence_idx > 0.9 * n_sentences - 2 and rng.random() < 0.05
            word = "reFerences" if is_heading else rng.choice(WORDS)
            fields = (
                offset,
                offset + len(word),
                f"s{sentence_idx}-t{token_idx}",
                word,
                rng.random() < 0.1,
            )
            sentence_tokens.append(
                maybe_null(rng, tuple(maybe_null(rng, f) for f in fields))
            )
            offset += len(word) + rng.choice([1] * 20 + [-30])
        sentences.append(
            maybe_null(rng, (f"s{sentence_idx}", maybe_null(rng, sentence_tokens)))
        )
    mentions = []
    for _ in range(2 * n_sentences):
        begin = rng.randrange(-5, abs(offset) + 5)
        end = begin + rng.choice([0, -4, 3, 9, 9, 25, 25, 25] * 40 + [10**18])
        fields = begin, end, rng.choice(ENTITY_TYPES)
        mentions.append(maybe_null(rng, tuple(maybe_null(rng, f) for f in fields)))
    return sentences, mentions


def serialize_report(sentences, mentions):
    def to_dicts(entries, *field_names):
        return entries and [
            entry and dict(zip(field_names, entry)) for entry in entries
        ]

    token_fields = "begin", "end", "id", "text", "whiteSpace"
    sentence_rows = sentences and [
        s and (s[0], to_dicts(s[1], *token_fields)) for s in sentences
    ]
    spans = to_dicts(mentions, "begin", "end", "type")
    return json.dumps(
        {
            "mentions": spans,
            "extra": {},
            "sentences": to_dicts(sentence_rows, "id", "tokens"),
        }
    )


def make_edge_case_corpus(rng):
    for token_id in rng.sample(range(-(10**15), 10**15), 1500):
        sentence_id = rng.choice([10, rng.randrange(-50, 150), rng.randrange(-50, 150)])
        word = rng.choice([rng.choice(WORDS), f"Word{rng.randrange(150)}"])
        tag = rng.choice(
            [
                "O",
                "O",
                f"I-{ENTITY_TYPES[0]}",
                f"I-{ENTITY_TYPES[0]}",
                f"I-{rng.choice(ENTITY_TYPES)}",
            ]
        )
        fields = word, rng.choice(["NN", "DT", "CD"]), tag
        yield token_id, sentence_id, *(maybe_null(rng, value) for value in fields)


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory):
    rng = random.Random(7)
    reports = [make_edge_case_report(rng, size) for size in [700, 0, *range(1, 25)]]
    reports += [reports[9]] * 5 + [(None, []), (reports[8][0], None)]
    file_names = [
        "case-12.v2.json",
        "a.b-12.json",
        "plain",
        *(f"r-{n}.json" for n in range(99)),
    ]
    file_contents = [
        serialize_report(*report) for report in reports
    ] + MALFORMED_REPORTS
    return write_tables(
        tmp_path_factory.mktemp("hostile"),
        case_reports=[(name, *report) for name, report in zip(file_names, reports)],
        report_files=list(zip(file_names, file_contents)),
        token_corpus=list(make_edge_case_corpus(rng)),
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("empty")
    return write_tables(table_dir, case_reports=[], report_files=[], token_corpus=[])


def test_classification_report_averages_are_zero_for_empty_corpus(spark, empty_dir):
    assert sorted(
        collect_tuples(tokens.tag_classification_report(spark, empty_dir))
    ) == [
        ("average", label, 0.0, 0.0, 0.0, 0) for label in ("macro", "micro", "weighted")
    ]
