"""Byte-level BPE vocabularies as stored in a ``tokenizers`` JSON file.

Only plain byte-level files are read: no normaliser, no post-processor, and
added tokens that match literally. ``read_vocabulary`` rejects any other file
rather than encode it differently from the library.
"""

from __future__ import annotations

import functools
import json
import re
from dataclasses import dataclass

import regex

#: The split of byte-level BPE: contractions, words, numbers, other signs and spaces.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_ANY_WORDS = regex.compile(WORDS.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
# The standard library's classes agree with the ones above on these characters
# and are twice as fast.
_PLAIN_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_UNUSUAL = re.compile("[\x1c-\x1f\x85\xb2\xb3\xb9\xbc-\xbeɐ-‏ -\U0010ffff]")


def split_words(text: str) -> list[str]:
    """The pieces that are encoded on their own; joined, they are the text."""
    return (_ANY_WORDS if _UNUSUAL.search(text) else _PLAIN_WORDS).findall(text)


@dataclass(frozen=True)
class Vocabulary:
    """``ids`` by token bytes, ``merges`` as (left id, right id, merged id) in order of priority."""

    ids: dict[bytes, int]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    def texts(self) -> dict[int, bytes]:
        return {i: token for token, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}

    def split_special(self, text: str) -> list[str]:
        """Ordinary parts at even places, special tokens at odd places."""
        if not any(s in text for s in self.special):
            return [text]
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.split(f"({'|'.join(map(re.escape, longest_first))})", text)


def _byte_of_sign() -> dict[str, int]:
    """Files spell bytes as printable signs: the printable ones as themselves, the rest from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def parse_vocabulary(content: bytes) -> Vocabulary:
    spec = json.loads(content)
    model, added = spec["model"], spec["added_tokens"]
    split = spec["pre_tokenizer"] or {}
    plain = (
        model["type"] == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split["add_prefix_space"]
        and not spec["normalizer"]
        and not spec["post_processor"]
        and not model.get("ignore_merges")
        and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
    )
    if not plain:
        raise ValueError("not a plain byte-level BPE file")
    byte = _byte_of_sign()
    special = {t["content"]: t["id"] for t in added}
    ids = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    raw = lambda t: bytes(byte[c] for c in t)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in ((raw(a), raw(b)) for a, b in pairs)]
    return Vocabulary(ids, merges, special)


def vocabulary_file(path: str) -> bytes:
    """The file's content, to be sent to the executors (1 to 2 MB)."""
    with open(path, "rb") as f:
        content = f.read()
    parse_vocabulary(content)
    return content
