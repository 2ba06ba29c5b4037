import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tercet.llm import exact_dedup, queries, queries_sql
from tercet.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, fetch_sql_rows
from tests.support import get_executed_plan, collect_tuples

LONG_TEXT = generate_text(200_000, 1)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *enumerate(
        ["a b", "a  b", "a\tb", "a \r\n b", " a b", "a b ", "A b", "a\xa0b"], start=20
    ),
    *enumerate(
        [
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT.replace(" ", "\n"),
            "x" + " " * 100_000 + "y",
        ],
        start=30,
    ),
    *[(40, "twice"), (40, "twice"), (40, "else"), (None, "twice"), (None, "alone")],
]
SKEWED_ROWS = [
    (2000 - n, generate_text(5, n) if n % 3 else "one common\ttext")
    for n in range(1500)
]


def expected_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (row[0] is None, row[0] or 0))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, text) in enumerate(members):
            yield (doc_id, members[0][0], len(members), rank == 0, digest), text


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_ROWS, EDGE_CASE_ROWS + SKEWED_ROWS + SKEWED_ROWS[-3:]],
    ids=len,
)
def test_dedup_keeps_smallest_id_per_text(spark, rows):
    docs_df = documents(spark, rows)
    expected = list(expected_rows(rows))
    assert Counter(collect_tuples(exact_duplicates(docs_df))) == Counter(
        row for row, _ in expected
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(collect_tuples(deduped_df.select("doc_id", "text"))) == Counter(
        (row[0], text) for row, text in expected if row[3]
    )


def test_hot_key_is_salted(spark):
    docs_df = documents(spark, SKEWED_ROWS)
    salted_df = exact_dedup._prepare_dedup_rows(docs_df).withColumn(
        "stripe", exact_dedup._hot_key_salt(docs_df)
    )
    counts_by_salt = dict(collect_tuples(salted_df.groupBy("stripe").count()))
    assert counts_by_salt.pop(None) == 1000 and max(counts_by_salt.values()) < 60


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(1).cast("bigint"))
    rows = [(n, "same beginning " * 20 + str(n % 3)) for n in range(12)]
    actual = collect_tuples(exact_duplicates(documents(spark, rows)))
    assert sorted(actual) == sorted(row for row, _ in expected_rows(rows))


def test_corpus_dedup_uses_one_range_shuffle_and_no_python_udfs(spark, data_dir):
    result_df = queries.exact_duplicate_documents(spark, data_dir)
    assert re.findall(r"Exchange (\w+)|Python|Arrow", get_executed_plan(result_df)) == [
        "rangepartitioning"
    ]
    assert sorted(collect_tuples(result_df)) == sorted(
        fetch_sql_rows(queries_sql.EXACT_DUPLICATES, data_dir)
    )
