"""Test page queries against SQL and Python references on sample, edge-case and empty tables."""

import math
import random
from collections import Counter

import pytest

from tercet.operators.pages import vocabulary
from tercet.plans import pages, pages_sql
from tests.plain_pages import ReferenceCrawl
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    name_of,
    collect_tuples,
    write_tables,
)

QUERY_SQL_CASES = [
    (pages.page_csv_roundtrip, pages_sql.PAGES_AFTER_CSV),
    (pages.page_join_audit, pages_sql.JOIN_AUDIT),
    (pages.page_tag_index, pages_sql.TAG_INDEX),
]

# Synthetic, deliberately malformed pages.
EDGE_CASE_PAGES = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    '",\n1,"',
    "\r",
    "a\r\nb\rc\n",
    "\n\n",
    "#hash",
    "\0nul",
    "﻿mark",
    "Webpage_id,Html",
    "null",
    "<!-- open",
    "K İx \x85 ",
    "long " * 300_000,
]


def make_edge_case_tables():
    rng = random.Random(5)
    words = [
        *(f"W{n}" for n in range(40)),
        "the",
        "MENU",
        "e-mail",
        "caf&eacute;",
        "un<i>do</i>",
    ]
    bodies = [
        f"<p>{' '.join(rng.choices(words, k=rng.randrange(12)))}</p>" for _ in range(60)
    ]
    page_rows = list(enumerate(EDGE_CASE_PAGES + bodies + [bodies[1]] * 30, start=-5))

    def random_page_id():
        return rng.choice([None, *[30] * 6, *rng.choices(range(-9, 120), k=12)])

    tags = ["news", "News", "news ", "staff-page", "é", None]
    return {
        "web_pages": page_rows,
        "page_tags": [
            (random_page_id(), None, f"u{n}", rng.choice(tags)) for n in range(250)
        ],
        "page_requests": [(random_page_id(), "site", None) for _ in range(250)],
    }


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    tables = make_edge_case_tables()
    if request.param == "empty":
        tables = dict.fromkeys(tables, [])
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def crawl(folder):
    return ReferenceCrawl(folder)


@pytest.mark.parametrize("query, statement", QUERY_SQL_CASES, ids=name_of)
def test_query_matches_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


def test_text_and_terms_match_reference(spark, folder, crawl):
    assert_same_rows(
        collect_tuples(pages.page_text_extract(spark, folder)), crawl.texts.items()
    )
    expected = [
        (page_id, len(crawl.tokens[page_id]), terms)
        for page_id, terms in crawl.terms.items()
    ]
    assert_same_rows(collect_tuples(pages.page_terms(spark, folder)), expected)


def test_training_set_matches_reference(spark, folder, crawl):
    expected = [
        (page_id, tag, n, crawl.texts[page_id])
        for (page_id, tag), n in crawl.examples.items()
    ]
    assert_same_rows(collect_tuples(pages.page_training_set(spark, folder)), expected)


def test_vocabulary_and_term_counts_match_reference(spark, folder, crawl):
    expected = [(term, *entry) for term, entry in crawl.vocabulary.items()]
    assert_same_rows(collect_tuples(pages.page_vocabulary(spark, folder)), expected)
    expected_counts = [
        (page_id, term, crawl.vocabulary[term][0], n)
        for page_id in crawl.texts
        for term, n in crawl.bag(page_id).items()
    ]
    assert_same_rows(
        collect_tuples(pages.page_term_counts(spark, folder)), expected_counts
    )


def test_scoring_set_matches_reference(spark, folder, crawl):
    counts = [
        (p, n, len(crawl.terms[p]), crawl.bag(p).total())
        for p, n in crawl.requests.items()
    ]
    expected = [(*row, row[3] / row[2] if row[2] else None) for row in counts]
    assert_same_rows(collect_tuples(pages.page_scoring_set(spark, folder)), expected)


def test_train_test_split_has_expected_ratio_and_no_page_overlap(spark, folder, crawl):
    rows = collect_tuples(pages.page_split(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(crawl.examples)
    assert len({(page_id, split) for page_id, _, split in rows}) == len(
        {row[0] for row in rows}
    )
    n_train = sum(split == "train" for *_, split in rows)
    assert abs(n_train - 0.7 * len(rows)) <= 2 * math.sqrt(len(rows))


def test_approx_distinct_term_counts_are_within_tolerance(spark, folder, crawl):
    rows = collect_tuples(pages.page_distinct_terms_approx(spark, folder))
    assert sorted(row[0] for row in rows) == sorted({tag for _, tag in crawl.examples})
    for tag, n_pages, n_terms, estimate in rows:
        term_lists = [
            crawl.terms[page_id]
            for page_id, page_tag in crawl.examples
            if page_tag == tag
        ]
        n_distinct = len(set().union(*term_lists))
        assert (n_pages, n_terms) == (len(term_lists), sum(map(len, term_lists)))
        assert abs(estimate - n_distinct) <= max(2, 0.05 * n_distinct)


def test_approx_frequent_terms_has_no_false_negatives(spark, folder, crawl):
    exact = Counter(term for terms in crawl.terms.values() for term in terms)
    estimates = dict(collect_tuples(pages.page_frequent_terms_approx(spark, folder)))
    total = exact.total()
    assert {term for term, n in exact.items() if n >= 0.002 * total} <= set(estimates)
    for term, estimate in estimates.items():
        assert exact[term] >= 0.001 * total >= abs(estimate - exact[term])


def test_vocabulary_breaks_ties_by_term_at_size_limit(spark):
    texts_df = create_df(
        spark, [("z z c b rare rare rare",), ("z b c",)], "text string"
    )
    assert collect_tuples(vocabulary(texts_df, size=2, min_pages=2)) == [
        ("z", 0, 3, 2),
        ("b", 1, 2, 2),
    ]
