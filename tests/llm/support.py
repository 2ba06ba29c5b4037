"""Synthetic corpora and brute-force reference implementations shared by the LLM tests."""

import random
from functools import cache

import duckdb
import numpy as np
from tokenizers import Tokenizer

from tercet.llm.queries import TABLE_SCHEMAS
from tercet.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.support import create_df

# Synthetic tokenization edge cases: whitespace, Unicode scripts, contractions and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "It's  what we'll see,\n\n\tI'M sure   ",
    "naïve café\xa0 au lait  　x \x85 y\x1c z",
    "日本語のテキスト、한국어 Ελληνικά ΟΔΟΣ İß 🙂🙂 é ́",
    "a<|endoftext|>b <|endoftext|> <|endoftext <|startoftext|>\n<|endoftext|><|endoftext|>",
    "\x00\x01 12345 3.14 ٣٤ ½",
    "a" * 1001 + " " + "=" * 333 + " " * 77 + "ab" * 500,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row content stripe head checksum kept keep_id score node parent group size draw label "
    "length piece offset token_ids secrets point copies position section chat"
).split()


def generate_text(num_words, seed):
    rng = random.Random(seed)
    word_chars = (
        rng.choices("aeioubdklmnrst", k=rng.randint(2, 7)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Build a multi-partition DataFrame of (id, text) rows, plus columns with clashing names."""
    df = create_df(spark, list(rows), "doc_id bigint, text string")
    return with_clashing_columns(df.repartition(3))


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, TOKEN_ID_DTYPE).tolist()


def fetch_sql_rows(query, data_dir):
    conn = duckdb.connect(config={"threads": 2})
    for name in TABLE_SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn.sql(query).fetchall()


def reference_connected_components(nodes, edges):
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
