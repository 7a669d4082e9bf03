"""Tokenize documents with the Hugging Face ``tokenizers`` library."""

import json
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from pickpost.llm.arrays.ragged import (
    Ragged,
    split_distinct_chunks,
    slice_by_size,
    concat_parts,
    split_text_batches,
)
from pickpost.llm.arrays.words import between

# Maximum number of words in each worker's token id cache, at roughly 150 bytes per entry.
REMEMBERED_WORDS = 500_000

# Bytes of text a task splits into words at a time, and bytes passed per tokenizer call.
SLICE_BYTES, CALL_BYTES = 4 << 20, 2 << 10

# Characters that terminate a word, and the first character of special tokens.
WORD_ENDS, SPECIAL_START = "\n!\"#$%&'()*+,-./:;?", "<"

# Control character used as a word delimiter that is never merged, and its byte-level vocabulary token.
SEPARATOR, SEPARATOR_TOKEN = "\x01", "\u0101"


class Tokens(NamedTuple):
    """Tokenized documents: ``rows`` has ``doc_id`` and binary ``ids``, packed as ``id_type`` integers."""

    rows: DataFrame
    id_type: np.dtype


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> Tokens:
    """Tokenize each row and append ``end_id``, using 16-bit ids if they fit and 32-bit ids otherwise.

    The tokenizer file is read on the driver. No other special tokens are added, and null or
    empty text yields only ``end_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_word_cache = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    # Python workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
    word_cache = docs.sparkSession.sparkContext.broadcast({})

    def create_encoder() -> _TextEncoder | _WordEncoder:
        if use_word_cache:
            return _WordEncoder(tokenizer_json, id_type, word_cache.value)
        return _TextEncoder(tokenizer_json, id_type)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_text_batches(batches, SLICE_BYTES):
            encoder = encoder or create_encoder()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )

    df = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    ids_with_eos = F.concat("ids", F.lit(np.array(end_id, id_type).tobytes()))
    return Tokens(
        df.mapInArrow(encode_batches, "doc_id bigint, ids binary").withColumn(
            "ids", ids_with_eos
        ),
        id_type,
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether the tokenizer is a plain byte-level BPE, which encodes words independently of context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
    ):
        return False
    unsupported = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported += map(
        model.get,
        ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
    )
    for token in config["added_tokens"]:
        unsupported += [token[option] for option in ("lstrip", "rstrip", "single_word")]
        unsupported += [char in token["content"] for char in f" {SEPARATOR}{WORD_ENDS}"]
        unsupported.append(not token["content"].startswith(SPECIAL_START))
    separator_tokens = [token for token in model["vocab"] if SEPARATOR_TOKEN in token]
    return not any(unsupported) and separator_tokens == [SEPARATOR_TOKEN]


class _TextEncoder:
    def __init__(self, tokenizer_json: str, id_type: np.dtype):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return pa.array(
            [self.ids_of(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def ids_of(self, text: str) -> np.ndarray:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self._id_type)


class _WordEncoder:
    """Produces the same ids as ``_TextEncoder`` several times faster by caching each distinct word's ids.

    Alphabetic words need no further pre-tokenization, so they are batched into a single input string.
    """

    def __init__(
        self, tokenizer_json: str, id_type: np.dtype, word_cache: dict[bytes, bytes]
    ):
        self._splitting, self._whole = (
            _TextEncoder(tokenizer_json, id_type) for _ in range(2)
        )
        no_split_pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._whole.tokenizer.pre_tokenizer = no_split_pre_tokenizer
        self._id_type, self._known = id_type, word_cache

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        text_bytes = Ragged.of_texts(texts)
        distinct_words, word_indices = split_distinct_chunks(
            text_bytes, _find_word_starts(text_bytes)
        )
        words = distinct_words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(~ids.astype(bool))
        uncached_words = distinct_words.take(cache_misses).cast(pa.string())
        is_alpha = pc.match_substring_regex(uncached_words, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        for mask, encode in (
            (is_alpha, self._encode_plain),
            (~is_alpha, self._splitting.encode),
        ):
            if mask.any():
                ids[cache_misses[mask]] = encode(uncached_words.filter(mask)).to_numpy(
                    zero_copy_only=False
                )
        to_cache = cache_misses[: REMEMBERED_WORDS - len(self._known)]
        self._known.update(zip(words[to_cache], ids[to_cache]))
        return concat_parts(word_indices, pa.array(ids, pa.binary())).to_binary()

    def _encode_plain(self, words: pa.Array) -> pa.BinaryArray:
        word_array = words.to_numpy(zero_copy_only=False)
        batches = slice_by_size(Ragged.of_texts(words).lengths, CALL_BYTES)
        ids = np.concatenate(
            [
                self._whole.ids_of(SEPARATOR.join(word_array[batch]) + SEPARATOR)
                for batch in batches
            ]
        )
        is_separator = ids == self._whole.tokenizer.token_to_id(SEPARATOR_TOKEN)
        return Ragged.of_lengths(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        ).to_binary()


def _find_word_starts(texts: Ragged) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer regex always splits.

    Text is split between a Latin-1 letter and punctuation. Unless whitespace or a special token follows,
    it is also split before a space and on both sides of a newline. Other Unicode spaces have the lead
    bytes C2 and E1 to E3, and the two symbols in the Latin-1 letter range are C3 97 and C3 B7.
    """
    data = texts.values
    is_content = (data > ord(" ")) & (data != 0xC2) & ~between(data, "\xe1", "\xe3")
    is_content[texts.firsts] = is_content[data == ord(SPECIAL_START)] = False
    space, newline = ((data == byte) & np.roll(is_content, -1) for byte in b" \n")
    ends_letter = between(data | 32, "a", "z") | np.roll(data == 0xC3, 1) & (
        data | 32 != 0xB7
    )
    is_delimiter = np.logical_or.reduce([data == byte for byte in WORD_ENDS.encode()])
    return (
        space | newline | np.roll(newline, 1) | is_delimiter & np.roll(ends_letter, 1)
    )
