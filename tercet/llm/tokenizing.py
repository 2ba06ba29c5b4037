"""Tokenize full texts, deduplicating and caching words to avoid encoding them repeatedly."""

import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tercet.llm.batches import WorkerSingleton, flatten, to_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1 << 19
# In scripts written without spaces, a word is a whole line, which is large and unlikely to recur.
MAX_CACHED_WORD_BYTES = 48
WORDS_PER_CALL = 128

# The code points with Unicode's White_Space property.
ASCII_SPACES = "\t\n\v\f\r "
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_IS_SPACE = np.isin(np.arange(256), list(ASCII_SPACES.encode()))
_MAY_END_SPACE = _IS_SPACE | np.isin(
    np.arange(256), [chr(c).encode()[-1] for c in UNICODE_SPACES]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-.'))

# Covers each kind of whitespace and punctuation boundary, to check tokenizer compatibility.
PROBE_TEXT = " One two.\nThree,  4 's \t five!\r\n\r\n(six) \n \N{COMBINING TILDE}é\xa0 七\tEIGHT-\n9 "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into words losslessly. Return the words and each text's offsets into them.

    Splits before a run of whitespace, between a letter and punctuation, and between a single
    newline and a letter.
    """
    data, text_offsets = flatten(texts, np.uint8)
    positions = np.flatnonzero(data <= ord("."))
    current = data[positions]
    previous = data[positions - 1]
    is_space_start = _IS_SPACE[current] & ~_MAY_END_SPACE[previous]
    line_starts = positions[is_space_start & (current == ord("\n"))] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        positions[is_space_start | _IS_PUNCTUATION[current] & _IS_LETTER[previous]]
    ] = True
    is_boundary[line_starts[_IS_LETTER[data.take(line_starts, mode="clip")]]] = True
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


class CachedWordEncoder:
    """Encode texts word by word, using a bounded cache of short words.

    Results are exact for tokenizers that never merge across `split_words` boundaries.
    ``encode_words`` maps UTF-8 words to their packed token ids.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        words, text_offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, distinct_words))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        uncached_words = [distinct_words[i] for i in miss_indices]
        for i, word, ids in zip(
            miss_indices, uncached_words, self._encode_words(uncached_words)
        ):
            packed[i] = ids
            if len(word) <= MAX_CACHED_WORD_BYTES:
                self._known[word] = ids
        if len(self._known) > self._capacity:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        ids, word_offsets = flatten(
            pa.array(packed, pa.binary()).take(dict_array.indices), TOKEN_ID_DTYPE
        )
        return to_binary_array(ids, word_offsets[text_offsets])


def library_encoder(definition: str) -> Callable[[pa.Array], pa.BinaryArray]:
    """Build an encoder from texts to packed token ids using the ``tokenizers`` library.

    The encoder does not add special tokens, truncate or pad. It falls back to encoding full texts
    if word-by-word encoding changes the token ids of `PROBE_TEXT`.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder()

    def tokenize(text: bytes) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def encode_word_batch(words: list[bytes]) -> list[bytes]:
        """Encode words in one call, delimited by a special token, unless a word contains it."""
        if added_tokens:
            delimiter = added_tokens[max(added_tokens)].content.encode()
            ids = tokenize(delimiter.join(words) + delimiter)
            ends = np.flatnonzero(ids == max(added_tokens))
            if len(ends) == len(words):
                offsets = np.append(0, ends - np.arange(len(ends)))
                return (
                    to_binary_array(np.delete(ids, ends), offsets)
                    .to_numpy(False)
                    .tolist()
                )
        return [tokenize(word).tobytes() for word in words]

    def encode_words(words: list[bytes]) -> Iterable[bytes]:
        for start in range(0, len(words), WORDS_PER_CALL):
            yield from encode_word_batch(words[start : start + WORDS_PER_CALL])

    def encode_full_texts(texts: pa.Array) -> pa.BinaryArray:
        packed = [
            tokenize(text).tobytes() for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(packed, pa.binary())

    word_encoder = CachedWordEncoder(encode_words)
    probes = [
        pa.array([PROBE_TEXT]),
        *(pa.array([f"a {token.content} b"]) for token in added_tokens.values()),
    ]
    is_compatible = all(
        word_encoder(probe).equals(encode_full_texts(probe)) for probe in probes
    )
    return word_encoder if is_compatible else encode_full_texts


def broadcast_library_encoder(spark: SparkSession, path: str) -> WorkerSingleton:
    """Distribute a `library_encoder` to workers. Only the submitting machine needs the file."""
    return WorkerSingleton(
        spark, library_encoder, Path(path).read_text(encoding="utf-8")
    )


def append_end_id(packed: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document. Return the flattened token ids and document offsets."""
    ids, offsets = flatten(packed, TOKEN_ID_DTYPE)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
