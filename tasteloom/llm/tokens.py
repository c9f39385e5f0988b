"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

import json
from base64 import b64decode
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from tasteloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    segment_sums,
    concat_ranges,
    slice_by_weight,
)
from tasteloom.llm.blocks import pack_binary
from tasteloom.llm.texts import (
    NOT_SPACE,
    SLICE_BYTES,
    Texts,
    byte_class,
    release_memory,
)

# Lead bytes of characters that cannot be whitespace. Whitespace from U+0085 to U+3000 starts with 0xC2 or 0xE1 to 0xE3.
_WORD_START_BYTES = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")

# A word can use the fast path if it is short and has no consecutive whitespace and none of these bytes. They mark
# control characters and everything beyond Latin, Greek and Cyrillic, where the libraries' Unicode tables may differ.
_SLOW_PATH_BYTES = byte_class(rb"[\x00-\x08\x0E-\x1F\xC2\xD4-\xFF]")
_MAX_FAST_PATH_BYTES = 100

# The byte-level split pattern without its lookahead for whitespace runs, which fast-path words never contain.
_FAST_PATH_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
)

_WORDS_PER_CALL = 128

# The tokenizer uses hundreds of bytes of memory per token, and in scripts without spaces one word can be a whole text.
_BYTES_PER_CALL = 8 << 10


class Vocabulary(NamedTuple):
    """A `tokenizers` definition, the byte length of each token, and the first byte of each added token.

    `ranks` optionally holds the same vocabulary for `tiktoken`, which encodes fast-path words several times faster.
    """

    definition: str
    token_lengths: np.ndarray
    added_starts: list[int]
    ranks: dict[bytes, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a `tokenizers` file and, if present, the `.tiktoken` file with the same name.

    Raises `ValueError` if one of the tokenizer's tokens could span a word boundary.
    """
    definition = Path(path).read_text(encoding="utf-8")
    ranks_file = Path(path).with_suffix(".tiktoken")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    splits_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    consumes_whitespace = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    )
    if config["normalizer"] or consumes_whitespace or not splits_words:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    # Vocabulary entries use one character per byte, whereas added tokens are stored as plain text.
    token_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    token_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    rank_entries = (
        map(bytes.split, ranks_file.read_bytes().splitlines())
        if ranks_file.exists()
        else ()
    )
    return Vocabulary(
        definition,
        np.bincount(list(token_lengths), list(token_lengths.values())).astype(np.int64),
        [token["content"].encode()[0] for token in added_tokens],
        {b64decode(token): int(rank) for token, rank in rank_entries},
    )


def encode(vocabulary: Vocabulary, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts without adding special tokens. Return the concatenated token ids and each text's bounds.

    The tokenizer always splits before a space that precedes a word, so pre-splitting there gives the same ids. The
    distinct words are concatenated and encoded in batches, and the ids are mapped back to words by token byte length.
    Splitting and mapping run one slice at a time because of their high memory overhead per word.
    """
    if not len(texts.data):
        return np.empty(0, "<u4"), np.zeros(len(texts.bounds), np.int64)
    word_chunks, n_words = zip(
        *(
            _split_words(texts, rows)
            for rows in slice_by_weight(texts.lengths, SLICE_BYTES)
        )
    )
    word_chunks = pa.chunked_array(word_chunks).dictionary_encode().chunks
    unique_words = Texts.of(word_chunks[-1].dictionary)
    index_chunks = [chunk.indices.to_numpy() for chunk in word_chunks]
    release_memory()
    word_token_ids = _encode_words(vocabulary, unique_words)
    release_memory()

    word_bounds = np.searchsorted(
        lengths_to_offsets(vocabulary.token_lengths[word_token_ids]),
        unique_words.bounds,
    )
    token_counts = np.diff(word_bounds)
    text_word_offsets = lengths_to_offsets(np.concatenate(n_words))
    token_ids = np.empty(
        sum(token_counts[indices].sum() for indices in index_chunks), "<u4"
    )
    bounds = np.zeros(len(text_word_offsets), np.int64)
    write_offset = 0
    for indices, chunk_start in zip(
        index_chunks, lengths_to_offsets([len(indices) for indices in index_chunks])
    ):
        offsets = lengths_to_offsets(token_counts[indices])
        token_ids[write_offset : write_offset + offsets[-1]] = word_token_ids[
            concat_ranges(word_bounds[indices], token_counts[indices])
        ]
        bounds += offsets[np.clip(text_word_offsets - chunk_start, 0, len(indices))]
        write_offset += offsets[-1]
    return token_ids, bounds


def _split_words(texts: Texts, rows: slice) -> tuple[pa.Array, np.ndarray]:
    """Split the texts selected by `rows` and return their words and per-text word counts."""
    bounds = texts.bounds[rows.start : rows.stop + 1]
    batch = Texts(texts.data[bounds[0] : bounds[-1]], bounds - bounds[0])
    split_points = np.append(_is_word_start(batch), True)
    split_points[batch.bounds] = True
    split_points = np.flatnonzero(split_points)
    return pack_binary(batch.data, split_points), np.diff(
        np.searchsorted(split_points, batch.bounds)
    )


def _encode_words(vocabulary: Vocabulary, words: Texts) -> np.ndarray:
    fast_path_mask = _is_fast_path_eligible(vocabulary, words) & bool(vocabulary.ranks)
    encoders = {
        use_fast_path: _get_encoder(vocabulary, use_fast_path)
        for use_fast_path in np.unique(fast_path_mask)
    }
    # A text's first word has no leading space, so it must start a new batch to avoid merging with the previous word.
    is_batch_start = ~_is_word_start(words)[words.bounds[:-1]] | is_run_start(
        fast_path_mask, words.bounds[:-1] // _BYTES_PER_CALL
    )
    is_batch_start[::_WORDS_PER_CALL] = True
    batches = zip(
        fast_path_mask[is_batch_start],
        Texts(words.data, words.bounds[np.append(is_batch_start, True)]),
    )
    return np.concatenate(
        [
            np.empty(0, "<u4"),
            *(
                encoders[use_fast_path](batch.decode())
                for use_fast_path, batch in batches
            ),
        ]
    )


def _get_encoder(
    vocabulary: Vocabulary, use_fast_path: bool
) -> Callable[[str], np.ndarray]:
    if use_fast_path:
        encoding = Encoding(
            "plain words",
            pat_str=_FAST_PATH_SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )
        return partial(encoding.encode_to_numpy, disallowed_special=())
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
    )


def _is_word_start(texts: Texts) -> np.ndarray:
    can_start_word = np.append(texts.matches(_WORD_START_BYTES), False)
    can_start_word[texts.bounds] = False
    return (texts.data == ord(" ")) & can_start_word[1:]


def _is_fast_path_eligible(vocabulary: Vocabulary, words: Texts) -> np.ndarray:
    is_whitespace = ~words.matches(NOT_SPACE)
    needs_slow_path = (
        words.matches(_SLOW_PATH_BYTES)
        | np.isin(words.data, vocabulary.added_starts)
        | (is_whitespace & np.roll(is_whitespace, -1))
    )
    return (segment_sums(needs_slow_path, words.bounds) == 0) & (
        words.lengths <= _MAX_FAST_PATH_BYTES
    )
