import hashlib
import json
import string
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tercet.llm import queries
from tercet.llm.bpe import BytePairCodec, BytePairTokenizer
from tercet.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tercet.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    CachedWordEncoder,
    library_encoder,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    fetch_sql_rows,
    unpack_token_ids,
)
from tests.support import create_df, get_executed_plan, collect_tuples

FRAGMENTS = [*"  \n\n\t\xa0\N{LINE SEPARATOR}'s1!.-", "ll", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
)


@cache
def definition(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def encoders():
    return [
        (BYTE_TOKENIZER, BytePairCodec(definition(BYTE_TOKENIZER)).encode),
        (BYTE_TOKENIZER, library_encoder(definition(BYTE_TOKENIZER))),
        (WORD_TOKENIZER, library_encoder(definition(WORD_TOKENIZER))),
    ]


@settings(deadline=None, max_examples=200, database=None, derandomize=True)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(texts):
    for name, encode in encoders():
        assert isinstance(encode, CachedWordEncoder)
        packed = encode(pa.array(texts, pa.string())).to_pylist()
        assert [unpack_token_ids(ids) for ids in packed] == [
            reference_token_ids(name, text) for text in texts
        ]


def test_pretokenization_matches_library_across_unicode_versions():
    code_points = [*range(0x3400), *range(0xE000, 0x34000, 23)]
    texts = [
        f"a{character}'s 1{character}  {character}x"
        for character in map(chr, code_points)
    ]
    for name, encode in encoders():
        packed = encode(pa.array(texts)).to_pylist()
        assert [unpack_token_ids(ids) for ids in packed] == [
            reference_token_ids(name, text) for text in texts
        ]


@pytest.mark.parametrize(
    "alphabet", [string.ascii_lowercase, "aeo", "01", "-=_.*", "ÃÂ七的一"]
)
@pytest.mark.parametrize("longest_run", [1, 6, 700])
def test_long_word_merges_match_library(alphabet, longest_run):
    rng = np.random.default_rng(longest_run)
    num_runs = 30_000 // longest_run
    lengths = rng.integers(longest_run, size=num_runs) + 1
    runs = np.repeat(rng.choice(list(alphabet), num_runs), lengths)
    texts, (name, encode) = [
        "short words",
        "".join(runs),
        "".join(runs[::-3]),
    ], encoders()[0]
    packed = encode(pa.array(texts)).to_pylist()
    assert [unpack_token_ids(ids) for ids in packed] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_add_prefix_space_disables_word_cache():
    config = json.loads(definition(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert not isinstance(library_encoder(json.dumps(config)), CachedWordEncoder)


def test_evicted_words_are_reencoded():
    cache_misses = []

    def encode_lengths(words):
        cache_misses.extend(words)
        return [np.array([len(word)], TOKEN_ID_DTYPE).tobytes() for word in words]

    encode = CachedWordEncoder(encode_lengths, capacity=4)
    text = pa.array(["a bb ccc d ee fff"])
    for _ in range(2):
        assert unpack_token_ids(encode(text)[0].as_py()) == [1, 3, 4, 2, 3, 4]
    assert cache_misses[6:] == [b" d", b" ee", b" fff"]


def test_long_lines_without_spaces_are_not_cached():
    cache_misses, line = [], "七个字" * 100
    encode = CachedWordEncoder(
        lambda words: cache_misses.extend(words) or [bytes(4)] * len(words)
    )
    for _ in range(2):
        assert unpack_token_ids(encode(pa.array([f"{line} end"]))[0].as_py()) == [0, 0]
    assert cache_misses == [line.encode(), b" end", line.encode()]


def test_edge_case_rows_round_trip_without_extra_shuffle(spark):
    long_word = generate_text(4000, 2).replace(" ", "")
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a")]
    rows += [(50, generate_text(200_000, 1)), (51, long_word)]
    tokenizer = BytePairTokenizer(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    result_df = tokenizer.decode(tokenizer.encode(documents(spark, rows)), "decoded")
    assert get_executed_plan(result_df).count("Exchange") == 1
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert unpack_token_ids(row.token_ids) == reference_token_ids(
            BYTE_TOKENIZER, row.text
        )
        assert row.decoded == (row.text or "")
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_decoding_arbitrary_ids_matches_library(spark):
    id_lists = [
        *np.random.default_rng(0).integers(0, 300, (50, 12)).tolist(),
        [],
        [50256, 70000, 5],
    ]
    rows = [
        (i, np.array(ids, TOKEN_ID_DTYPE).tobytes()) for i, ids in enumerate(id_lists)
    ]
    tokenizer = BytePairTokenizer(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded_df = tokenizer.decode(
        create_df(spark, [*rows, (-1, None)], "at int, token_ids binary")
    )
    expected = library_tokenizer(BYTE_TOKENIZER).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert dict(collect_tuples(decoded_df.select("at", "text"))) == {
        -1: "",
        **dict(enumerate(expected)),
    }


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(spark, resolve_tokenizer_path(WORD_TOKENIZER))


def test_corpus_digests_match_reference(spark, tiny_dir):
    expected = []
    for doc_id, text in fetch_sql_rows("SELECT doc_id, text FROM documents", tiny_dir):
        ids = np.array(reference_token_ids(BYTE_TOKENIZER, text), "<u4")
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(
        collect_tuples(queries.byte_pair_round_trip(spark, tiny_dir))
    ) == sorted(expected)
