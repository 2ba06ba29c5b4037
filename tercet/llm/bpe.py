"""Vectorised byte-level byte-pair encoding (BPE) and decoding.

The symbols of all uncached words in a batch are stored in one flat array. Each round merges the
lowest-ranked pair of every word at once, looking up ranks by binary search over the sorted keys of
the merge rules. Words are removed from the array once they have no mergeable pairs.

A pair can only be pre-empted by a lower-ranked pair less than one token length away. A very long
word can therefore merge at many positions per round, and the round count barely grows with length.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from tercet.llm.batches import (
    WorkerSingleton,
    batch_udf,
    lengths_to_offsets,
    flatten,
    to_binary_array,
    sanitised_text,
)
from tercet.llm.tokenizing import TOKEN_ID_DTYPE, CachedWordEncoder, split_words

# Pre-tokenization pattern for byte-level BPE. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that byte-level vocabularies map to the same code point; the rest map to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

NO_MERGE = np.iinfo(np.int32).max


def _build_char_to_byte_map() -> dict[str, int]:
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    remapped = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | remapped


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    padded_tokens = [f"a{token['content']}a" for token in config["added_tokens"]]
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported)
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and len(split_words(pa.array(padded_tokens, pa.string()))[0])
        == len(padded_tokens)
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class MergeTable:
    """BPE merge rules, given as (left id, right id, merged id) rows in rank order.

    ``max_token_bytes`` is an upper bound on the byte length of any merged token.
    """

    def __init__(self, rules: np.ndarray, max_token_bytes: int):
        self._longest_token = max_token_bytes
        keys = rules[:, 0] << 32 | rules[:, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_MERGE).astype(np.int32)
        self._merged = rules[:, 2].astype(np.int32)

    def _ranks_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index in ``left``."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left].astype(np.int64) << 32 | symbols[right]
        idx = np.searchsorted(self._keys, keys)
        has_rule = (
            (self._keys[idx] == keys)
            & (word_ids[left] == word_ids[right])
            & (left < right)
        )
        return np.where(has_rule, self._ranks[idx], NO_MERGE)

    def _lowest_nearby(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the minimum rank in each position's block and adjacent blocks of the same word."""
        is_block_start = np.diff(word_ids, prepend=-1) != 0
        is_block_start[:: self._longest_token] = True
        starts = np.flatnonzero(is_block_start)
        block_min = np.minimum.reduceat(ranks, starts)
        local_min = block_min.copy()
        same_word_idx = np.flatnonzero(np.diff(word_ids[starts]) == 0)
        local_min[same_word_idx] = np.minimum(
            local_min[same_word_idx], block_min[same_word_idx + 1]
        )
        local_min[same_word_idx + 1] = np.minimum(
            local_min[same_word_idx + 1], block_min[same_word_idx]
        )
        return np.repeat(local_min, np.diff(starts, append=len(word_ids)))

    def _next_merges(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the start indices of this round's merges, at least one per mergeable word."""
        left = np.flatnonzero(
            (ranks == self._lowest_nearby(ranks, word_ids)) & (ranks != NO_MERGE)
        )
        # Pairs overlap in a run such as "aaaa". Every other pair merges, counting from the left,
        # so the whole run is deferred until its leftmost pair can merge.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(left, prepend=-2) > 1, left, 0)
        )
        return left[
            ((left - run_starts) % 2 == 0)
            & (ranks[run_starts - 1] != ranks[run_starts])
        ]

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain and return the resulting symbols and their word ids.

        ``word_ids`` maps each symbol to its word and is sorted ascending in both input and output.
        """
        final_symbols = [symbols[:0]]
        final_word_ids = [word_ids[:0]]
        symbols = symbols.copy()
        ranks = self._ranks_at(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            merge_idx = self._next_merges(ranks, word_ids)
            is_unfinished = np.zeros(word_ids[-1] + 1, bool)
            is_unfinished[word_ids[merge_idx]] = True
            keep_mask = is_unfinished[word_ids]
            final_symbols.append(symbols[~keep_mask])
            final_word_ids.append(word_ids[~keep_mask])

            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1

            symbols = symbols[keep_mask]
            word_ids = word_ids[keep_mask]
            ranks = ranks[keep_mask]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_at(symbols, word_ids, stale_idx)
        word_ids = np.concatenate(final_word_ids)
        order = np.argsort(word_ids, kind="stable")
        return np.concatenate(final_symbols)[order], word_ids[order]


class BytePairCodec:
    """Encodes and decodes Arrow arrays using the contents of a ``tokenizer.json`` file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocab = config["model"]["vocab"]
        byte_map = _build_char_to_byte_map()
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._table = MergeTable(
            np.array(rules, np.int64).reshape(-1, 3), max(map(len, vocab))
        )
        self._byte_ids = np.array(
            [vocab[c] for c in sorted(byte_map, key=byte_map.get)], np.int32
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        added_token_pattern = "|".join(map(re.escape, longest_first)) or "(?!)"
        self._around_added = re.compile(f"({added_token_pattern})")
        # Use the library's regex engine: engines disagree on which recent code points are letters.
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")

        id_to_bytes = {i: token.encode() for token, i in self._added.items()}
        id_to_bytes |= {
            i: bytes(map(byte_map.get, t))
            for t, i in vocab.items()
            if i not in id_to_bytes
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self.encode = CachedWordEncoder(self._encode_words)

    def _split(self, word: str) -> list[str]:
        pre_tokens = []
        for part in self._around_added.split(word):
            if part in self._added or (
                part.isascii() and part.removeprefix(" ").isalpha()
            ):
                pre_tokens.append(part)
            else:
                pre_tokens += (
                    pre_token for pre_token, _ in self._splitter.pre_tokenize_str(part)
                )
        return pre_tokens

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        word_parts = [self._split(word.decode()) for word in words]
        pre_tokens = [pre_token for parts in word_parts for pre_token in parts]
        added_ids = np.array(
            [self._added.get(pre_token, -1) for pre_token in pre_tokens], np.int32
        )
        data, offsets = flatten(pa.array(pre_tokens, pa.string()), np.uint8)
        symbols = self._byte_ids[data]
        pre_token_idx = np.repeat(
            np.arange(len(pre_tokens), dtype=np.int32), np.diff(offsets)
        )
        # Represent each added token as a single symbol at the position of its first byte.
        keep_mask = added_ids[pre_token_idx] < 0
        added_starts = offsets[:-1][added_ids >= 0]
        symbols[added_starts], keep_mask[added_starts] = added_ids[added_ids >= 0], True
        ids, pre_token_idx = self._table.merge(
            symbols[keep_mask], pre_token_idx[keep_mask]
        )
        word_offsets = np.searchsorted(
            pre_token_idx, lengths_to_offsets([len(parts) for parts in word_parts])
        )
        return (
            to_binary_array(ids.astype(TOKEN_ID_DTYPE), word_offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def decode(self, packed_ids: pa.Array) -> pa.StringArray:
        ids, row_offsets = flatten(packed_ids, TOKEN_ID_DTYPE)
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        data, token_offsets = flatten(tokens, np.uint8)
        texts = to_binary_array(data, token_offsets[row_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class BytePairTokenizer:
    """Encodes and decodes DataFrames, exactly matching ``tokenizers`` for the same tokenizer file.

    Neither operation shuffles. All rows are preserved regardless of their other columns, and an
    existing column with the output name is overwritten. Texts are never truncated.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        _validate_tokenizer(json.loads(tokenizer_json))
        codec = WorkerSingleton(spark, BytePairCodec, tokenizer_json)
        self._encode = batch_udf(
            spark, lambda texts: codec.get().encode(texts), "binary"
        )
        self._decode = batch_udf(
            spark, lambda packed_ids: codec.get().decode(packed_ids), "string"
        )

    def encode(self, df: DataFrame, output_col: str = "token_ids") -> DataFrame:
        """Add a column of packed token ids for ``text``. Null or empty text produces no tokens.

        Special token strings that appear in the text are encoded as those special tokens.
        """
        return df.withColumn(output_col, self._encode(sanitised_text()))

    def decode(self, df: DataFrame, output_col: str = "text") -> DataFrame:
        """Add a column of text decoded from ``token_ids``, including special tokens.

        Null decodes to an empty string, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
        """
        return df.withColumn(output_col, self._decode(col("token_ids")))
