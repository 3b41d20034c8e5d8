"""Load byte-level BPE vocabularies in the tokenizers library's JSON format and pre-tokenize text."""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Generic, TypeVar

import regex
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Default split pattern of the byte-level pre-tokenizer, used when the file does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_CACHED_LENGTH = 64
_EMPTY_BPE_MODEL = {"type": "BPE", "vocab": {}, "merges": []}

Value = TypeVar("Value")


def _build_byte_to_char() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable and not a space, else one from U+0100 up."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


BYTE_TO_CHAR = _build_byte_to_char()
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(BYTE_TO_CHAR)}


def _version_dependent_chars() -> re.Pattern:
    """Build a regex for non-emoji characters newer than Unicode 3.2, whose classification varies by library version."""
    newer_chars = "".join(
        char
        for char in map(chr, range(0x10000))
        if unicodedata.ucd_3_2_0.category(char) == "Cn"
    )
    return re.compile(f"[{newer_chars}\U00010000-\U0001f2ff\U0001fb00-\U0010ffff]")


def token_to_bytes(token: str) -> bytes:
    """Decode a vocabulary token to its raw bytes."""
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class PreTokenCache(dict, Generic[Value]):
    """Cache of ``compute`` results for short pre-tokens, cleared when it reaches capacity."""

    def __init__(
        self, compute: Callable[[str], Value], capacity: int = 500_000
    ) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, pre_token: str) -> Value:
        value = self._compute(pre_token)
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[pre_token] = value
        return value


def _steps(section: dict | None, sequence_key: str) -> list[dict]:
    return [] if section is None else section.get(sequence_key, [section])


def _split_pattern(steps: list[dict]) -> str:
    step_types = [step["type"] for step in steps]
    if step_types[-1:] == ["ByteLevel"] and not steps[-1]["add_prefix_space"]:
        if step_types == ["ByteLevel"] and steps[0]["use_regex"]:
            return _BYTE_LEVEL_PATTERN
        keeps_matches = steps[0].get("invert") and steps[0].get("behavior") == "Removed"
        if (
            step_types == ["Split", "ByteLevel"]
            and keeps_matches
            and not steps[1]["use_regex"]
        ):
            return steps[0]["pattern"]["Regex"]
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _normalize(text: str, step: dict) -> str:
    if step["type"] == "Lowercase":
        # The tokenizers library lowercases per character, so it does not apply the final-sigma rule.
        return text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        return regex.sub(pattern, step["content"].replace("\\", "\\\\"), text)
    return unicodedata.normalize(step["type"], text)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ids, plus ``merges`` as (left id, right id, merged id) in rank order."""

    ids: dict[str, int]
    merges: list[tuple[int, int, int]]
    special_ids: dict[str, int]
    word_end: str
    normalizers: list[dict]
    pattern: regex.Pattern
    special_pattern: regex.Pattern
    unsettled: re.Pattern
    splitter: Tokenizer

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer file on the driver. Raise ValueError for settings that cannot be reproduced exactly."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        normalizers = _steps(config["normalizer"], "normalizers")
        unsupported = [
            *(
                key
                for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
                if model.get(key)
            ),
            *(
                key
                for key in ("single_word", "lstrip", "rstrip", "normalized")
                if any(t[key] for t in added_tokens)
            ),
            *(
                {step["type"] for step in normalizers}
                - {"Lowercase", "Replace", "NFC", "NFD", "NFKC", "NFKD"}
            ),
            *({model["type"]} - {"BPE"}),
        ]
        if unsupported:
            raise ValueError(
                f"{path} uses unsupported settings: {', '.join(unsupported)}"
            )
        ids = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(special_ids, key=len, reverse=True)
        return cls(
            ids=ids,
            merges=[
                (ids[left], ids[right], ids[left + right]) for left, right in pairs
            ],
            special_ids=special_ids,
            word_end=model.get("end_of_word_suffix") or "",
            normalizers=normalizers,
            pattern=regex.compile(
                _split_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
            ),
            special_pattern=regex.compile(
                f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
            ),
            unsettled=_version_dependent_chars(),
            splitter=Tokenizer.from_str(
                json.dumps(config | {"added_tokens": [], "model": _EMPTY_BPE_MODEL})
            ),
        )

    def pre_tokenize(self, text: str) -> Iterator[tuple[list[str], int | None]]:
        """Split on special tokens and yield each segment's pre-tokens with the next special token's id, or None."""
        parts = self.special_pattern.split(text)
        for segment, special_token in zip(parts[::2], [*parts[1::2], None]):
            yield self._pieces(segment), self.special_ids.get(special_token)

    def _pieces(self, text: str) -> list[str]:
        """Normalize and split text, using the slower tokenizers library only when the Unicode version matters."""
        if text.isascii() or not self.unsettled.search(text):
            for step in self.normalizers:
                text = _normalize(text, step)
            return self.pattern.findall(text)
        if self.normalizers:
            text = self.splitter.normalizer.normalize_str(text)
        return [
            token_to_bytes(token).decode()
            for token, _ in self.splitter.pre_tokenizer.pre_tokenize_str(text)
        ]


@lru_cache(maxsize=4)
def _cached_broadcast(
    context: SparkContext, build: Callable, path: str, digest: bytes
) -> Broadcast:
    return context.broadcast(build(Vocabulary.load(path)))


def broadcast_tables(
    spark: SparkSession, build: Callable[[Vocabulary], Value], path: str
) -> Broadcast[Value]:
    """Broadcast ``build(vocabulary)``. Building takes seconds, so the result is cached until the file changes."""
    return _cached_broadcast(
        spark.sparkContext,
        build,
        path,
        hashlib.sha256(Path(path).read_bytes()).digest(),
    )
