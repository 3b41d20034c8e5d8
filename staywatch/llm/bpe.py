"""BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes in isolation yields the same two tokens. Each prefix therefore has a unique last token:
the one that ends there and is compatible with the last token of the preceding prefix. Runtime is linear in the
text length, regardless of word length.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staywatch.llm.suffix_automaton import ROOT, SuffixAutomaton
from staywatch.llm.tasks import with_arrow_columns
from staywatch.llm.vocabulary import (
    BYTE_TO_CHAR,
    PreTokenCache,
    Vocabulary,
    broadcast_tables,
    token_to_bytes,
)
from staywatch.llm.words import utf8_bytes

ID_TYPE = np.dtype("<u4")
_NONE = -1
_MAX_RANK = 1 << 62
_PAIR_CACHE_SIZE = 400_000


class TokenMatcher:
    """A suffix automaton of the vocabulary that lists the tokens ending at each byte, longest first.

    A token is the longest string of its state, so the tokens that end a prefix lie along the suffix links. Only
    transitions that extend a token prefix are kept; the others cannot lead to a complete token.
    """

    def __init__(self, tokens: dict[int, bytes]) -> None:
        automaton = SuffixAutomaton()
        for token_bytes in tokens.values():
            automaton.add(token_bytes)
        state_ids, token_by_state = {ROOT: 0}, {}
        self.moves: dict[int, int] = {}
        for token, token_bytes in tokens.items():
            state = ROOT
            for byte in token_bytes:
                source = state_ids[state]
                state = automaton.moves[state][byte]
                self.moves[source << 8 | byte] = state_ids.setdefault(
                    state, len(state_ids)
                )
            token_by_state[state] = (token, len(token_bytes))
        self.fallback = [0] * len(state_ids)
        self.matches: list[tuple[tuple[int, int], ...]] = [()] * len(state_ids)
        for state in sorted(state_ids, key=automaton.depth.__getitem__)[1:]:
            suffix_state = automaton.link[state]
            while suffix_state not in state_ids:
                suffix_state = automaton.link[suffix_state]
            direct_matches = (token_by_state[state],) if state in token_by_state else ()
            self.fallback[state_ids[state]] = state_ids[suffix_state]
            self.matches[state_ids[state]] = (
                direct_matches + self.matches[state_ids[suffix_state]]
            )


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary. Memory use is bounded by the vocabulary size."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if vocabulary.word_end:
            raise ValueError(
                "a vocabulary that marks word ends drops white space and cannot be decoded"
            )
        self.vocabulary = vocabulary
        bytes_by_token = {
            token: token_to_bytes(string) for string, token in vocabulary.ids.items()
        }
        bytes_by_token |= {
            token: string.encode() for string, token in vocabulary.special_ids.items()
        }
        self._spellings = [
            bytes_by_token.get(token, b"") for token in range(max(bytes_by_token) + 1)
        ]
        self._size = len(self._spellings)
        self._merge_ranks = {
            left * self._size + right: rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        # Map each reachable token to the (rank, left, right) of the final merge that produces it.
        self._origins = {
            vocabulary.ids[char]: (_NONE, _NONE, _NONE) for char in BYTE_TO_CHAR
        }
        defined_tokens = set(self._origins)
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            if left not in defined_tokens or right not in defined_tokens:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            defined_tokens.add(token)
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[token] = (rank, left, right)
        self._matcher = TokenMatcher(
            {token: bytes_by_token[token] for token in self._origins}
        )
        self._compatible: dict[int, bool] = {}

    def _stay_apart(self, left: int, right: int, rank_limit: int = _MAX_RANK) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary between two adjacent tokens.

        The tokens' merges are undone in reverse order. A pair exposed at the boundary must not take priority over
        the merge that consumed one of its sides. Ties in rank go to the leftmost merge.
        """
        while self._merge_ranks.get(left * self._size + right, _MAX_RANK) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank != _NONE:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _last_tokens(self, data: bytes) -> list[int]:
        """Return the last token in the encoding of each prefix of ``data``, indexed by prefix length."""
        transitions = self._matcher.moves
        fallback = self._matcher.fallback
        matches = self._matcher.matches
        pair_cache = self._compatible
        vocab_size = self._size
        last_tokens, state = [_NONE], 0
        for byte in data:
            target = transitions.get(state << 8 | byte)
            while target is None:
                state = fallback[state]
                target = transitions.get(state << 8 | byte)
            state = target
            for token, length in matches[state]:
                previous = last_tokens[-length]
                if previous == _NONE:
                    break
                is_compatible = pair_cache.get(previous * vocab_size + token)
                if is_compatible is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_compatible = pair_cache[previous * vocab_size + token] = (
                        self._stay_apart(previous, token)
                    )
                if is_compatible:
                    break
            last_tokens.append(token)
        return last_tokens

    def _encode_piece(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        last_tokens = self._last_tokens(data)
        tokens = []
        end = len(data)
        while end:
            tokens.append(last_tokens[end])
            end -= len(self._spellings[last_tokens[end]])
        return struct.pack(f"<{len(tokens)}I", *reversed(tokens))

    @cached_property
    def _pieces(self) -> PreTokenCache[bytes]:
        return PreTokenCache(self._encode_piece)

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array(self._spellings, pa.large_binary())

    def encode(self, text: str) -> bytes:
        """Encode a text into token ids packed as ``ID_TYPE``."""
        packed_ids: list[bytes] = []
        for pre_tokens, special_id in self.vocabulary.pre_tokenize(text):
            packed_ids.extend(map(self._pieces.__getitem__, pre_tokens))
            if special_id is not None:
                packed_ids.append(struct.pack("<I", special_id))
        return b"".join(packed_ids)

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each row of packed ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, row_offsets = utf8_bytes(packed_ids)
        if (row_offsets % ID_TYPE.itemsize).any():
            raise ValueError("packed ids must take four bytes each")
        ids = data.view(ID_TYPE)
        decoded, token_offsets = utf8_bytes(
            self._spelling_array.take(pa.array(ids, mask=ids >= self._size))
        )
        offsets = token_offsets[row_offsets // ID_TYPE.itemsize].tolist()
        return [
            str(decoded[start:end].data, "utf-8", "replace")
            for start, end in zip(offsets, offsets[1:])
        ]


def encode_documents(
    docs: DataFrame, vocabulary_path: str, decode_again: bool = False
) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    The ids match the tokenizers library: special tokens in the text are recognised, but none are added.
    ``decode_again`` also adds ``decoded``, the round-tripped text, in the same pass. Null or empty text has no
    tokens. Rows are encoded independently and without truncation, so duplicate rows get the same ids. Empty input
    yields empty output, and existing columns with the same names are overwritten.
    """
    codec = broadcast_tables(docs.sparkSession, BytePairCodec, vocabulary_path)

    def encode_batch(texts: pa.Array) -> dict:
        encoded = [codec.value.encode(text or "") for text in texts.to_pylist()]
        packed_ids = pa.array(encoded, pa.binary())
        columns = {
            "token_ids": packed_ids,
            "n_tokens": [len(ids) // ID_TYPE.itemsize for ids in encoded],
        }
        return (
            columns | {"decoded": codec.value.decode(packed_ids)}
            if decode_again
            else columns
        )

    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded string" if decode_again else ""
    )
    return with_arrow_columns(docs, encode_batch, schema, col("text"))


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, including special tokens. Null ids decode to an empty string."""
    codec = broadcast_tables(encoded.sparkSession, BytePairCodec, vocabulary_path)
    return with_arrow_columns(
        encoded,
        lambda ids: {"decoded": codec.value.decode(ids)},
        "decoded string",
        col("token_ids"),
    )
