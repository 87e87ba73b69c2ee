"""SentencePiece BPE encoding and decoding, using dynamic programming over the last token of each prefix.

Splitting an encoding at a token boundary gives two valid encodings. A token sequence is therefore a valid encoding if
and only if every adjacent pair is, and only one of the tokens ending a prefix is compatible with the preceding token.
A single Aho-Corasick pass fills the last-token table in linear time, without a priority queue of merges, and the ids
are recovered by backtracking (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

import codecs
import math
import re
from array import array
from collections.abc import Collection
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.execution import map_rows
from meterlake.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from meterlake.llm.texts import sanitized_text

MAX_PIECES = 1 << 20
CACHED_WORDS, CACHED_WORD_CHARS = 1 << 18, 32
PAIR_CACHE_SIZE = 1 << 19

# Sentinel in the last-token table for the empty prefix, or a prefix ending in an out-of-vocabulary character.
_NO_TOKEN = -1

_DECODE_ERROR_HANDLER = "meterlake-replace-each-byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, the token ``ids`` with EOS appended, and their count ``n_tokens``.

    Null text is treated as empty and yields only the EOS id. Duplicate rows are preserved, extra columns are ignored,
    and empty input yields no rows. Requires no shuffle.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, model_path)
    encoded = map_rows(
        docs,
        lambda text: (tokenizer_bc.value.encode(text),),
        [sanitized_text()],
        "ids array<int>",
        ["doc_id"],
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Nulls decode to nothing; out-of-range ids raise an error."""
    tokenizer_bc = _broadcast_tokenizer(encoded, model_path)
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return map_rows(
        encoded,
        lambda ids: (tokenizer_bc.value.decode(ids),),
        [ids],
        "text string",
        ["doc_id"],
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and ``decoded``. Matches the two separate steps."""
    tokenizer_bc = _broadcast_tokenizer(docs, model_path)

    def encode_and_decode(text: str) -> tuple[np.ndarray, str]:
        ids = tokenizer_bc.value.encode(text)
        return ids, tokenizer_bc.value.decode(ids)

    return map_rows(
        docs,
        encode_and_decode,
        [sanitized_text()],
        "ids array<int>, decoded string",
        ["doc_id"],
    )


def _broadcast_tokenizer(df: DataFrame, model_path: str) -> Broadcast["Tokenizer"]:
    model = PieceModel.read(model_path)
    if len(model.pieces) > MAX_PIECES:
        raise ValueError(
            f"{model_path} has more than {MAX_PIECES} pieces, too many to send to every executor"
        )
    return df.sparkSession.sparkContext.broadcast(Tokenizer(model))


class Tokenizer:
    """Encodes and decodes individual texts. Lookup tables are built lazily, once per Python worker."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` followed by the EOS id. On equal scores, the leftmost merge goes first."""
        normalized = (
            " " + text if text and self.model.leading_space else text
        ).replace(SPACE_MARK, " ")
        return np.frombuffer(
            self._encoder.packed_ids(normalized)
            + np.int32(self.model.end_id).tobytes(),
            np.int32,
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, dropping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            raise ValueError(f"ids must lie between 0 and {len(self._kinds) - 1}")
        is_control = self._kinds[ids] == CONTROL
        spans = pairwise([0, *np.flatnonzero(is_control).tolist(), len(ids)])
        surfaces = self._surfaces[ids].tolist()
        text = "".join(
            b"".join(surfaces[start:end]).decode(errors=_DECODE_ERROR_HANDLER)
            for start, end in spans
        )
        starts_with_piece = text and self._kinds[ids[is_control.argmin()]] == NORMAL
        return (
            text.removeprefix(" ")
            if starts_with_piece and self.model.leading_space
            else text
        )

    @cached_property
    def _encoder(self) -> "_PrefixEncoder":
        return _PrefixEncoder(self.model)

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.array(self.model.kinds, np.uint8)

    @cached_property
    def _surfaces(self) -> np.ndarray:
        special_surfaces = {UNKNOWN: self.model.unknown_surface, CONTROL: ""}
        surfaces = [
            (
                bytes([_parse_byte_piece(piece)])
                if kind == BYTE
                else special_surfaces.get(kind, piece).encode()
            )
            for piece, kind in zip(self.model.pieces, self.model.kinds)
        ]
        return np.array(surfaces, dtype=object)


class _MergeState(NamedTuple):
    """One step in a piece's BPE merge sequence: its first and last symbols, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class _PrefixEncoder:
    """BPE encoder using an Aho-Corasick automaton, a pair compatibility check, and bounded word and pair caches."""

    def __init__(self, model: PieceModel) -> None:
        vocab = {
            piece: token
            for token, piece in enumerate(model.pieces)
            if model.kinds[token] == NORMAL
        }
        self._scores = {piece: model.scores[token] for piece, token in vocab.items()}
        self._byte_ids = {
            _parse_byte_piece(p): token
            for token, p in enumerate(model.pieces)
            if model.kinds[token] == BYTE
        }
        self._lengths = [len(piece) for piece in model.pieces]
        self._stages = {token: self._merge(piece) for piece, token in vocab.items()}
        self._automaton = ahocorasick.Automaton()
        for piece, token in vocab.items():
            if self._stages[token][-1].first == piece:
                self._automaton.add_word(piece, (token, len(piece)))
        self._automaton.make_automaton()
        self._pairs: dict[int, bool] = {}
        self._words = _build_pretokenizer_pattern(vocab)
        self._encode_short = lru_cache(CACHED_WORDS)(self._encode)

    def packed_ids(self, text: str) -> bytes:
        """Return token ids as packed 32-bit integers. No piece spans words, so each word is encoded independently."""
        words = self._words.findall(text)
        encode_cached = self._encode_short
        return b"".join(
            [
                (
                    encode_cached(word)
                    if len(word) <= CACHED_WORD_CHARS
                    else self._encode(word)
                )
                for word in words
            ]
        )

    def _encode(self, word: str) -> bytes:
        last_tokens, ids, end = self._last_tokens(word), array("i"), len(word)
        while end:
            if (token := last_tokens[end]) == _NO_TOKEN:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                end -= self._lengths[token]
                ids.append(token)
        ids.reverse()
        return ids.tobytes()

    def _last_tokens(self, word: str) -> list[int]:
        """Return the last token of each prefix's encoding, indexed by prefix length."""
        last_tokens = [_NO_TOKEN] * (len(word) + 1)
        pair_cache = self._pairs
        if len(pair_cache) > PAIR_CACHE_SIZE:
            pair_cache.clear()
        for end, (token, length) in self._automaton.iter(word):
            if last_tokens[end + 1] == _NO_TOKEN:
                previous = last_tokens[end + 1 - length]
                if (
                    is_compatible := pair_cache.get(
                        pair_key := previous * MAX_PIECES + token
                    )
                ) is None:
                    is_compatible = pair_cache[pair_key] = (
                        previous == _NO_TOKEN or self._are_compatible(previous, token)
                    )
                if is_compatible:
                    last_tokens[end + 1] = token
        return last_tokens

    def _are_compatible(self, left: int, right: int) -> bool:
        """Return whether two concatenated tokens encode to the same pair, i.e. no merge crosses their boundary."""
        left_states = iter(self._stages[left])
        right_states = iter(self._stages[right])
        left_state = next(left_states)
        right_state = next(right_states)
        while True:
            boundary_score = self._scores.get(
                left_state.last + right_state.first, -math.inf
            )
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                return False
            if left_state.next_score == right_state.next_score == -math.inf:
                return True
            if left_state.next_score >= right_state.next_score:
                left_state = next(left_states)
            else:
                right_state = next(right_states)

    def _merge(self, piece: str) -> list[_MergeState]:
        symbols, states = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            states.append(
                _MergeState(
                    symbols[0],
                    symbols[-1],
                    best_score := max(scores, default=-math.inf),
                )
            )
            if best_score == -math.inf:
                return states
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _build_pretokenizer_pattern(pieces: Collection[str]) -> re.Pattern:
    """Return the finest split pattern that keeps every piece intact: around letter runs, before spaces, or no split.

    Shorter words recur more often, which improves the cache hit rate.
    """
    letters = "".join(sorted(filter(str.isalpha, {"a", *"".join(pieces)})))
    patterns = map(
        re.compile, (f" *[{letters}]+| *[^ {letters}]+| +", " *[^ ]+| +", "(?s).+")
    )
    return next(pattern for pattern in patterns if all(map(pattern.fullmatch, pieces)))


def _parse_byte_piece(piece: str) -> int:
    """Return the byte value of a piece such as ``<0x0A>``."""
    return int(piece.strip("<>"), 16)
