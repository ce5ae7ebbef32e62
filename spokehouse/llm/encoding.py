"""Batch tokenization with a word-level cache, calling the ``tokenizers`` library only on cache misses."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spokehouse.llm.batches import lengths_to_offsets, unflatten_bytes, flatten_bytes
from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_CACHE_BYTES = 96 * 1024 * 1024
_CACHE_ENTRY_BYTES = 120
_WORDS_PER_CALL = 2_048
_WORDS_PER_TEXT = 64


class WordEncoder:
    """Caching encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    Texts are split where byte-level BPE guarantees a token boundary regardless of what follows: at a space
    after a non-whitespace character, and at a full stop or comma after an ASCII letter.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._cuts_between = _build_safe_split_table(special_chars.encode())
        self._widths = _min_token_byte_lengths(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the UTF-8 texts in ``data`` delimited by ``offsets``, returning flat token ids and their offsets."""
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._cuts_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[offsets] = True
        word_offsets = np.flatnonzero(is_split)
        dict_encoded = unflatten_bytes(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = flatten_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        ids = pa.array(
            list(map(self._known.get, _to_bytes_list(words))), pa.large_binary()
        )
        if not ids.null_count:
            return ids
        misses = words.filter(ids.is_null())
        batches = [
            misses[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        new_ids = pa.concat_arrays(
            [self._tokenise(batch).cast(ids.type) for batch in batches]
        )
        self._known.update(zip(_to_bytes_list(misses), _to_bytes_list(new_ids)))
        self._known_bytes += _CACHE_ENTRY_BYTES * len(misses) + sum(
            len(flatten_bytes(arr)[0]) for arr in (misses, new_ids)
        )
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _tokenise(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, concatenating words at safe split points to reduce per-text overhead.

        Word boundaries are recovered from token byte lengths. If that is unreliable because the words contain
        invalid UTF-8 or an out-of-vocabulary byte, fall back to encoding each word separately.
        """
        data, offsets = flatten_bytes(words)
        boundaries = offsets[1:-1]
        is_joined = self._cuts_between.take(
            data[boundaries - 1].astype(np.uint16) << 8 | data[boundaries]
        )
        is_joined[_WORDS_PER_TEXT - 1 :: _WORDS_PER_TEXT] = False
        texts = _decode_strings(
            unflatten_bytes(
                data, np.concatenate(([0], boundaries[~is_joined], [len(data)]))
            )
        )
        ids, _ = self._library_ids(texts)
        token_offsets = lengths_to_offsets(self._widths.take(ids))
        if token_offsets[-1] == len(data) and "".join(texts).encode() == data.tobytes():
            id_offsets = np.searchsorted(token_offsets, offsets)
        else:
            ids, id_offsets = self._library_ids(_decode_strings(words))
        return unflatten_bytes(ids.view(np.uint8), 4 * id_offsets)

    def _library_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1]), offsets


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _decode_strings(values: pa.Array) -> list[str]:
    return [value.decode(errors="replace") for value in _to_bytes_list(values)]


def _min_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths by token id. Variable-length tokens are undercounted so a total length check detects them."""
    byte_lengths = {
        id_: len(token.content.encode())
        for id_, token in tokenizer.get_added_tokens_decoder().items()
    }
    fallback_tokens = {
        tokenizer.model.unk_token,
        *(f"<0x{byte:02X}>" for byte in range(256)),
    }
    for token, id_ in tokenizer.get_vocab(with_added_tokens=False).items():
        byte_lengths[id_] = 0 if token in fallback_tokens else len(token)
    table = np.zeros(max(byte_lengths, default=0) + 1, np.int32)
    table[list(byte_lengths)] = list(byte_lengths.values())
    return table


def _build_safe_split_table(special_bytes: bytes) -> np.ndarray:
    """Build a lookup table, indexed by 16-bit byte pair, of whether it is safe to split between the two bytes."""
    is_safe = np.zeros((256, 256), bool)
    whitespace_last_bytes = [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
    is_safe[:, ord(" ")] = True
    is_safe[whitespace_last_bytes, ord(" ")] = False
    is_safe[
        np.ix_([byte for byte in range(128) if chr(byte).isalpha()], list(b".,"))
    ] = True
    is_safe[:, list(special_bytes)] = False
    return is_safe.ravel()
