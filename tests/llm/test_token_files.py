import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tercet.llm import queries
from tercet.llm.batches import BATCH_BYTES_SETTING
from tercet.llm.queries import BYTE_TOKENIZER
from tercet.llm.simple8b import BLOCK_IDS, CodedIds
from tercet.llm.token_files import Shard, read_token_files, write_token_files
from tercet.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    fetch_sql_rows,
    unpack_token_ids,
)
from tests.support import settings, collect_tuples


@examples(deadline=None, max_examples=200, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8),
    st.randoms(),
)
def test_arbitrary_id_slices_round_trip(runs, rng):
    values = [rng.getrandbits(32) >> 32 - bits for bits, _ in runs]
    ids = np.repeat(np.array(values, TOKEN_ID_DTYPE), [count for _, count in runs])
    ids[::7] //= 3
    midpoint = len(ids) // 2
    encoded = CodedIds.concatenate(
        [CodedIds.encode(ids[:midpoint]), CodedIds.encode(ids[midpoint:])]
    )
    start, stop = sorted(rng.randint(0, len(ids)) for _ in range(2))
    assert encoded.decode(0, len(ids)).tolist() == ids.tolist()
    assert encoded.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_word_bit_layout():
    encoded = CodedIds.encode(np.array([1, 2, 3, 4, 4000], TOKEN_ID_DTYPE))
    assert encoded.words.tolist() == [
        11 << 60 | 4000 << 48 | 4 << 36 | 3 << 24 | 2 << 12 | 1
    ]
    assert CodedIds.encode(np.zeros(360, TOKEN_ID_DTYPE)).words.tolist() == [0, 1 << 60]


def test_outlier_id_is_escaped_without_increasing_bit_width():
    encoded = CodedIds.encode(np.array([5] * 10 + [50_000] + [5] * 9, TOKEN_ID_DTYPE))
    assert (len(encoded.words), encoded.escapes.tolist()) == (1, [50_000])


def test_blocks_decode_independently():
    ids = np.random.default_rng(0).zipf(1.2, 4 * BLOCK_IDS).astype(TOKEN_ID_DTYPE)
    encoded = CodedIds.encode(ids)
    encoded.words[: encoded.offsets[2, 1]] = encoded.words[encoded.offsets[3, 1] :] = 0
    third_block = slice(2 * BLOCK_IDS, 3 * BLOCK_IDS)
    assert (
        encoded.decode(third_block.start, third_block.stop).tolist()
        == ids[third_block].tolist()
    )


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 - n, generate_text(40, n)) for n in range(60)),
    ]
    rows += [
        (None, "no id"),
        (None, None),
        (4, "a"),
        (4, "b"),
        (-7, generate_text(400_000, 1)),
    ]
    with settings(spark, {BATCH_BYTES_SETTING: "500"}):
        tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
        write_token_files(
            documents(spark, rows), str(tmp_path), tokenizer_path, 70_000, shard_ids=400
        )
    files = list(tmp_path.glob("shards/part-*"))
    assert len(files) > 8
    assert sum(len(Shard.parse(file.read_bytes()).lengths) for file in files) == len(
        rows
    )

    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.token_ids)) for row in actual
    ) == Counter(
        (doc_id, *reference_token_ids(BYTE_TOKENIZER, text), 70_000)
        for doc_id, text in rows
    )


def test_empty_input_produces_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_corrupt_or_missing_shard_raises(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_text(100, 1))])
    write_token_files(docs_df, str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER))
    (file,) = (file for file in tmp_path.glob("shards/part-*") if file.stat().st_size)
    content = bytearray(file.read_bytes())
    content[200] ^= 1
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(PythonException, match="does not match the index"):
        read_token_files(spark, str(tmp_path)).collect()
    file.unlink()
    with pytest.raises(ValueError, match="missing"):
        read_token_files(spark, str(tmp_path))


def test_corpus_offsets_and_checksums_match_reference(spark, tiny_dir):
    expected, start = [], 0
    for doc_id, text in fetch_sql_rows(
        "SELECT doc_id, text FROM documents ORDER BY 1", tiny_dir
    ):
        ids = np.array([*reference_token_ids(BYTE_TOKENIZER, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(collect_tuples(queries.token_file_round_trip(spark, tiny_dir)))
        == expected
    )
