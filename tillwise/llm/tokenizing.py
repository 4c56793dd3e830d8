"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.corpus import text_buffers

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_WORDS_PER_CALL = 256
# A task clears its word cache when the words and their token ids exceed this many bytes.
_REMEMBERED_BYTES = 48 << 20
# Standard pipeline of a lowercasing tokenizer with an end-of-word suffix. The pattern matches
# contractions, runs of letters, single digits and runs of other non-whitespace characters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The pre-tokenizers above never split a word made up of only these letters.
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Load a tokenizer JSON file and return the `BatchTokenizer` arguments, which can be broadcast."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(tokenizer.to_str())
    return tokenizer, (
        _token_bytes(settings) if _is_plain_byte_level_bpe(settings) else None
    )


def create_batch_tokenizer(
    tokenizer: Tokenizer, token_bytes: np.ndarray | None
) -> BatchTokenizer | WordTokenizer:
    """Return the fastest batch encoder that produces the same ids as `tokenizer`."""
    return (
        WordTokenizer(tokenizer)
        if _is_word_end_tokenizer(tokenizer)
        else BatchTokenizer(tokenizer, token_bytes)
    )


class WordTokenizer:
    """Like `BatchTokenizer`, for tokenizers that drop whitespace and use an end-of-word suffix.

    Encoded words are cached across batches. Uncached words of only Latin letters go straight to the
    BPE merges, skipping the regex steps that dominate tokenization time.
    """

    def __init__(self, tokenizer: Tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = tokenizer
        self._merges = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, plus the final end offset."""
        words, text_offsets = _words(texts)
        is_latin = pc.match_substring_regex(words.dictionary, _LATIN_WORD)
        normalized = pc.if_else(
            is_latin, pc.utf8_lower(words.dictionary), words.dictionary
        ).dictionary_encode()
        ids = self._ids_of(normalized.dictionary).take(
            normalized.indices.take(words.indices)
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_latin = np.asarray(
            pc.match_substring_regex(words.take(misses), _LATIN_WORD), bool
        )
        for indices, encode in (
            (misses[is_latin], self._merged),
            (misses[~is_latin], self._encoded),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._words = pa.concat_arrays([self._words, words.take(indices)])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, encode(np.asarray(words.take(indices)))]
            )
        return self._word_ids.take(cache_indices)

    def _merged(self, words: np.ndarray) -> pa.LargeListArray:
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            text = " ".join(words[start : start + _WORDS_PER_CALL])
            ids += self._merges.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.uint32)
        return pa.LargeListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )

    def _encoded(self, words: np.ndarray) -> pa.LargeListArray:
        ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ]
        return pa.array(ids, self._word_ids.type)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))


class BatchTokenizer:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level BPE never merges across the boundaries from `_find_token_boundaries`, so each batch is
    split into words there, the distinct words are encoded, and their ids are gathered in text order.
    Other tokenizer types fall back to encoding each text whole.
    """

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray | None):
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, plus the final end offset."""
        data, offsets = text_buffers(texts)
        if self._token_bytes is None:
            ids = list(self._encode_parts(data, offsets))
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])
        is_boundary = _find_token_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in chunks, then split the ids by word using each token's byte length."""
        data, offsets = text_buffers(words)
        is_chunk_boundary = ~_find_token_boundaries(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *self._encode_parts(data, offsets[is_chunk_boundary]),
            ]
        )
        token_ends = np.cumsum(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            token_ends.searchsorted(offsets, "right"), ids
        )

    def _encode_parts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        for start, end in zip(offsets, offsets[1:]):
            chunk = data[start:end].tobytes().decode()
            (encoded,) = self._tokenizer.encode_batch_fast(
                [chunk], add_special_tokens=False
            )
            yield np.array(encoded.ids, np.uint32)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and the index of each text's first word, plus the end index.

    Texts are split on spaces and newlines, and before a comma or period that follows a lowercase letter.
    """
    data, offsets = text_buffers(texts)
    is_word_byte = (data != ord(" ")) & (data != ord("\n"))
    before, after = data[:-1], data[1:]
    is_lowercase = (before >= ord("a")) & (before <= ord("z"))
    # UTF-8 encodes the letters à to ö as C3 A0 to C3 B6.
    is_lowercase[1:] |= (
        (before[:-1] == 0xC3) & (before[1:] >= 0xA0) & (before[1:] <= 0xB6)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_lowercase & ((after == ord(",")) | (after == ord(".")))
    is_boundary[1:-1] |= is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
        pa.py_buffer(data[is_word_byte]),
    ]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return words.dictionary_encode(), starts.searchsorted(offsets)


def _is_word_end_tokenizer(tokenizer: Tokenizer) -> bool:
    """Return whether encoding each of a text's `_words` separately is known to match encoding it whole."""

    def get_steps(component: object, key: str) -> list[dict] | None:
        return (
            None if component is None else json.loads(component.__getstate__()).get(key)
        )

    return (
        get_steps(tokenizer.normalizer, "normalizers") == _WORD_NORMALIZERS
        and get_steps(tokenizer.pre_tokenizer, "pretokenizers") == _WORD_SPLITTERS
        and bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        and not tokenizer.model.dropout
        and all(
            re.fullmatch(r"<\|\w+\|>", token.content) and not token.single_word
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over the UTF-8 byte offsets, including the end offset.

    A boundary is guaranteed where a space or newline follows a visible one- or two-byte character, and
    where a comma or period follows a lowercase letter.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(",")) | (after == ord(".")))
    )
    return is_boundary


def _is_plain_byte_level_bpe(settings: dict) -> bool:
    """Return whether this is a lossless byte-level BPE whose tokens never span a guaranteed boundary."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model = settings["model"]

    def is_boundary_safe(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not (is_context_sensitive or _find_token_boundaries(content).any())

    return (
        not settings.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_boundary_safe, settings["added_tokens"]))
    )


def _token_bytes(settings: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in settings["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode())
        for token in settings["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
