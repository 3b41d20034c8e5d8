"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

from __future__ import annotations

from functools import cached_property
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staywatch.llm.tasks import with_arrow_columns
from staywatch.llm.vocabulary import (
    BYTE_TO_CHAR,
    PreTokenCache,
    Vocabulary,
    broadcast_tables,
    token_to_bytes,
)

_REMOVED = -1


class TokenCounter:
    """Token counter for one byte-level BPE vocabulary. Its size is bounded by the vocabulary size.

    A string in the vocabulary does not always encode to one token, since other merges may apply first.
    ``whole_tokens`` holds the strings verified to do so by running the merges once at initialization.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._inner = [vocabulary.ids[char] for char in BYTE_TO_CHAR]
        self._final = [
            vocabulary.ids[char + vocabulary.word_end] for char in BYTE_TO_CHAR
        ]
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self.whole_tokens = frozenset(
            word for word in self._vocabulary_words() if self.merged_length(word) == 1
        )

    def _vocabulary_words(self) -> set[str]:
        """Return the vocabulary strings that could be a whole pre-token."""
        suffix = self.vocabulary.word_end
        token_bytes = (
            token_to_bytes(token.removesuffix(suffix))
            for token in self.vocabulary.ids
            if token.endswith(suffix)
        )
        decoded = {raw: raw.decode(errors="ignore") for raw in token_bytes}
        return {word for raw, word in decoded.items() if word and word.encode() == raw}

    def merged_length(self, pre_token: str) -> int:
        """Return a pre-token's token count after applying all merges, lowest rank first and leftmost on ties."""
        data = pre_token.encode()
        get_rank = self._ranks.get
        merges = self.vocabulary.merges
        tokens = [
            *map(self._inner.__getitem__, data[:-1]),
            self._final[data[-1]],
            _REMOVED,
        ]
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(tokens, tokens[1:])))
            if rank is not None
        ]
        heapify(heap)
        length = len(data)
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_pos[pos]
            if tokens[pos] != left or tokens[right_pos] != right:
                continue
            length -= 1
            tokens[pos], tokens[right_pos] = merged, _REMOVED
            successor = next_pos[pos] = next_pos[right_pos]
            prev_pos[successor] = pos
            if (rank := get_rank((merged, tokens[successor]))) is not None:
                heappush(heap, (rank, pos))
            if (rank := get_rank((tokens[prev_pos[pos]], merged))) is not None:
                heappush(heap, (rank, prev_pos[pos]))
        return length

    @cached_property
    def _lengths(self) -> PreTokenCache[int]:
        return PreTokenCache(self.merged_length, 1_000_000)

    def count(self, text: str) -> tuple[int, int]:
        """Return the total token count of a text and the number of tokens counted without merging."""
        n_whole = n_merged = 0
        whole_tokens = self.whole_tokens
        for pre_tokens, special_token in self.vocabulary.pre_tokenize(text):
            to_merge = [
                pre_token for pre_token in pre_tokens if pre_token not in whole_tokens
            ]
            n_whole += len(pre_tokens) - len(to_merge) + (special_token is not None)
            n_merged += sum(map(self._lengths.__getitem__, to_merge))
        return n_whole + n_merged, n_whole


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizers library, and ``n_whole_tokens``, the tokens counted without merging.

    A special token in the text counts as one token, and none are inserted. A null or empty text has zero tokens. Rows
    are counted independently and without truncation, so duplicate rows get the same count. Empty input produces empty
    output, and the new columns overwrite existing columns of the same name.
    """
    counter_bc = broadcast_tables(docs.sparkSession, TokenCounter, vocabulary_path)

    def count_batch(texts: pa.Array) -> dict:
        totals, whole_counts = zip(
            *(counter_bc.value.count(text or "") for text in texts.to_pylist())
        )
        return {"n_tokens": totals, "n_whole_tokens": whole_counts}

    return with_arrow_columns(
        docs, count_batch, "n_tokens bigint, n_whole_tokens bigint", col("text")
    )
