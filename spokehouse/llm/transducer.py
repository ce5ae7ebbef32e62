"""A byte-level BPE tokenizer compiled into one deterministic transducer from bytes to token counts.

Each stage of such a tokenizer needs only bounded lookahead: special token matching, UTF-8 decoding,
pre-tokenization, and BPE itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A state
holds only the input still buffered by those stages, and a transition outputs the number of tokens it
finalizes. The full state machine is finite but very large, so transitions are compiled lazily.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

START_STATE = 0

# Sentinel byte that never occurs in UTF-8. It flushes all buffered input and resets to the start state.
END_OF_TEXT = 0xFF

# Contraction suffixes (after the apostrophe) that the byte-level pre-tokenizer splits into separate words.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes, each identified by a representative character.
_LETTER = "a"
_DIGIT = "1"
_OTHER = "!"
_BLANK = "\n"

_UNMERGEABLE_RANK = 1 << 30


class State(NamedTuple):
    """Pending input for each tokenizer stage, ordered from newest to oldest."""

    raw: bytes = b""  # a special token prefix or an incomplete UTF-8 sequence
    held: str = (
        ""  # whitespace or a contraction prefix that needs lookahead to be assigned to a word
    )
    kind: str = ""  # the character class that continues the current word
    tail: bytes = (
        b""  # the suffix of the current word whose tokens could still merge with later input
    )


class Transducer:
    """A state machine backed by transition tables, for vectorized processing of many byte streams."""

    def __init__(self, definition: str, max_states: int = 300_000):
        self._rules = _TokenizerRules(json.loads(definition))
        self._max_states = max_states
        self._clear()

    def forget_if_large(self) -> None:
        """Reset the tables if they exceed ``max_states``, invalidating all state ids except ``START_STATE``."""
        if len(self._states) > self._max_states:
            self._clear()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the number of tokens emitted for each stream."""
        cells = self._blocks.take(states * 16 + (symbols >> 4)) + (symbols & 15)
        targets = self._targets.take(cells)
        if targets.min(initial=0) >= 0:
            return targets, self._emitted.take(cells)
        uncompiled = targets < 0
        for state, symbol in set(
            zip(states[uncompiled].tolist(), symbols[uncompiled].tolist())
        ):
            self._compile(state, symbol)
        return self.step(states, symbols)

    def _clear(self) -> None:
        # A state and a byte's high nibble index a block of 16 cells. Block 0 is reserved for "not compiled".
        self._states, self._numbers, self._used_cells = (
            [State()],
            {State(): START_STATE},
            16,
        )
        self._blocks = np.zeros(1024, np.int32)
        self._targets = np.full(1024, -1, np.int32)
        self._emitted = np.zeros(1024, np.int16)

    def _compile(self, state_id: int, symbol: int) -> None:
        target, emitted = self._rules.transition(self._states[state_id], symbol)
        if target not in self._numbers:
            self._numbers[target] = len(self._states)
            self._states.append(target)
            self._blocks = _ensure_capacity(self._blocks, 16 * len(self._states), 0)
        block_index = state_id * 16 + (symbol >> 4)
        if not self._blocks[block_index]:
            self._blocks[block_index], self._used_cells = (
                self._used_cells,
                self._used_cells + 16,
            )
            self._targets = _ensure_capacity(self._targets, self._used_cells, -1)
            self._emitted = _ensure_capacity(self._emitted, self._used_cells, 0)
        cell = self._blocks[block_index] + (symbol & 15)
        self._targets[cell], self._emitted[cell] = self._numbers[target], emitted


class _TokenizerRules:
    """Incremental tokenizer stages, each consuming one unit of input at a time."""

    def __init__(self, definition: dict):
        byte_decoder = _unicode_to_bytes()
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        pairs = [
            tuple(bytes(map(byte_decoder.get, token)) for token in merge)
            for merge in merges
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._extendable = {
            (a + b)[:end] for a, b in pairs for end in range(1, len(a + b))
        }
        self._specials = sorted(
            (token["content"].encode() for token in definition["added_tokens"]), key=len
        )[::-1]
        self._special_prefixes = {
            special[:end]
            for special in self._specials
            for end in range(1, len(special))
        }
        self._splitter = ByteLevel(add_prefix_space=False)
        self._kind_of = lru_cache(65_536)(self._ask_kind)
        self._token_ends = lru_cache(131_072)(self._merge)

    def transition(self, state: State, symbol: int) -> tuple[State, int]:
        buffer, self._held, self._kind, self._tail = state
        self._emitted, at_end = 0, symbol == END_OF_TEXT
        buffer += b"" if at_end else bytes([symbol])
        while buffer and (at_end or buffer not in self._special_prefixes):
            if special := next(filter(buffer.startswith, self._specials), None):
                self._finish()
                self._emitted, buffer = self._emitted + 1, buffer[len(special) :]
                continue
            width = 1 + (buffer[0] >= 0xC0) + (buffer[0] >= 0xE0) + (buffer[0] >= 0xF0)
            if len(buffer) < width and not at_end:
                break
            # A chunk run speculatively from the start state may begin inside a multi-byte character.
            self._read(buffer[:width].decode(errors="replace")[0])
            buffer = buffer[width:]
        if at_end:
            self._finish()
        return State(buffer, self._held, self._kind, self._tail), self._emitted

    def _read(self, char: str) -> None:
        """Feed one character to the pre-tokenizer.

        A word is a contraction, a run of one character class with an optional leading space, or a run of whitespace.
        """
        pending, self._held, char_class = self._held, "", self._kind_of(char)
        if pending.startswith("'"):
            suffix = pending[1:] + char
            if suffix in _CONTRACTIONS:
                self._begin("", pending + char)
            elif any(contraction.startswith(suffix) for contraction in _CONTRACTIONS):
                self._held = pending + char
            else:
                self._drop_contraction(suffix)
        elif char_class == _BLANK:
            if not pending:
                self._begin(_BLANK, "")
            self._extend(pending)
            self._held = char
        elif pending == " ":
            self._begin(char_class, pending + char)
        elif pending:
            self._begin("", pending)
            self._read(char)
        elif char_class == self._kind:
            self._extend(char)
        elif char == "'":
            self._begin("", "")
            self._held = char
        else:
            self._begin(char_class, char)

    def _drop_contraction(self, suffix: str) -> None:
        self._begin(_OTHER, "'")
        for char in suffix:
            self._read(char)

    def _finish(self) -> None:
        pending, self._held = self._held, ""
        if pending.startswith("'"):
            self._drop_contraction(pending[1:])
        else:
            self._extend(pending)
        self._begin("", "")

    def _begin(self, char_class: str, chars: str) -> None:
        self._emitted += self._token_ends(self._tail).bit_count()
        self._kind, self._tail = char_class, b""
        self._extend(chars)

    def _extend(self, chars: str) -> None:
        """Append to the current word and emit the tokens that later input cannot change.

        For any continuation, a token boundary falls here or at the start of a suffix that could grow into a
        vocabulary entry, and the preceding bytes merge independently. Boundaries common to all cases are final.
        """
        tail = self._tail + chars.encode()
        final_mask = self._token_ends(tail)
        for offset in range(len(tail)):
            if final_mask and tail[offset:] in self._extendable:
                final_mask &= self._token_ends(tail[:offset])
        self._emitted += final_mask.bit_count()
        self._tail = tail[final_mask.bit_length() :]

    def _merge(self, word: bytes) -> int:
        """Apply BPE merges to a word and return a bitmask marking the last byte of each token."""
        tokens = [word[i : i + 1] for i in range(len(word))]
        while len(tokens) > 1:
            ranks = [
                self._ranks.get(pair, _UNMERGEABLE_RANK)
                for pair in zip(tokens, tokens[1:])
            ]
            if (min_rank := min(ranks)) == _UNMERGEABLE_RANK:
                break
            i = ranks.index(min_rank)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return sum(1 << (end - 1) for end in accumulate(map(len, tokens)))

    def _ask_kind(self, char: str) -> str:
        """Classify a character with the library's pre-tokenizer, to stay consistent with its Unicode version."""
        samples = (_LETTER, _DIGIT, _OTHER)
        return next(
            (
                sample
                for sample in samples
                if len(self._splitter.pre_tokenize_str(sample + char)) == 1
            ),
            _BLANK,
        )


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes encode as themselves, the rest from U+0100 up."""
    escaped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {chr(byte): byte for byte in range(256)} | {
        chr(256 + i): byte for i, byte in enumerate(escaped)
    }


def _ensure_capacity(table: np.ndarray, size: int, fill: int) -> np.ndarray:
    return (
        table
        if size <= len(table)
        else np.pad(table, (0, len(table) // 2), constant_values=fill)
    )
