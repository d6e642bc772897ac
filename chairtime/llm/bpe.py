"""BPE encoding and decoding of whole texts by a trie of their distinct words.

A text's words are encoded apart from each other, and most words start like
others. The distinct words of a batch form a trie. Walking it depth first, each
node keeps one value: the last token of the encoding of the path so far. The
last token at a node is the longest vocabulary entry that ends there and that
BPE would leave next to the last token of the rest; the full encoding of a word
follows by stepping back from its end. A prefix that many words share is
therefore encoded once. Sorted words are the trie in depth-first order, so only
the current path is in memory.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chairtime.llm.batches import parts
from chairtime.llm.vocabulary import Vocabulary, parse_vocabulary, split_words, vocabulary_file

#: Encoded words kept between batches; beyond it the store starts anew.
KEPT_WORDS = 250_000
#: Neighbouring tokens whose fit is remembered.
KEPT_PAIRS = 200_000
#: Longer words are encoded but not kept.
KEPT_LENGTH = 40
NEVER = 1 << 60


class TrieEncoder:
    """Encodes distinct words; ``packed`` ids are little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids = vocabulary.ids
        self.length = {i: len(t) for t, i in vocabulary.ids.items()}
        self.rank = {(a, b): n for n, (a, b, _) in enumerate(vocabulary.merges)}
        self.parts = {t: (a, b, n) for n, (a, b, t) in enumerate(vocabulary.merges)}
        # The longest token by its last three bytes; what is not here ends in no longer token than two bytes.
        self.longest: dict[bytes, int] = {}
        for token in vocabulary.ids:
            if len(token) > 2:
                self.longest[token[-3:]] = max(len(token), self.longest.get(token[-3:], 3))
        self.apart: dict[int, bool] = {}
        self.special = {s: pack("<i", i) for s, i in vocabulary.special.items()}
        self.words: dict[str, bytes] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves these neighbours as they are.

        The merges that built the right edge of ``left`` and the left edge of
        ``right`` are replayed by priority; the two stay apart if no merge
        across the border comes first. Among equal merges the leftmost wins.
        """
        edge, start = [], []
        while left in self.parts:
            _, inner, n = self.parts[left]
            edge.append((n, left))
            left = inner
        while right in self.parts:
            inner, _, n = self.parts[right]
            start.append((n, right))
            right = inner
        while True:
            across = self.rank.get((left, right), NEVER)
            next_left = edge[-1][0] if edge else NEVER
            next_right = start[-1][0] if start else NEVER
            if across < next_left and across <= next_right:
                return False
            if not edge and not start:
                return True
            if next_left <= next_right:
                left = edge.pop()[1]
            else:
                right = start.pop()[1]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The packed ids of each word, in one depth-first pass over their trie."""
        ids, length, longest, apart = self.ids, self.length, self.longest, self.apart
        last: list[int] = []
        before, out = b"", {}
        for word, text in sorted((w.encode(), w) for w in words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(word) + 1):
                start = end - longest.get(word[end - 3 : end], 2) if end > 2 else 0
                if start < 0:
                    start = 0
                while True:
                    token = ids.get(word[start:end])
                    if token is not None:
                        if not start:
                            break
                        pair = last[start - 1] << 32 | token
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self.stay_apart(last[start - 1], token)
                        if fits:
                            break
                    start += 1
                last.append(token)
            tokens, at = [], len(word)
            while at:
                tokens.append(last[at - 1])
                at -= length[tokens[-1]]
            out[text] = pack(f"<{len(tokens)}i", *reversed(tokens))
            before = word
        if len(apart) > KEPT_PAIRS:
            apart.clear()
        return out

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The packed ids of each text."""
        if len(self.words) > KEPT_WORDS:
            self.words = {}
        known = self.words
        known.update(self.special)
        rows, fresh = [], set()
        for text in texts:
            words = []
            for n, part in enumerate(self.vocabulary.split_special(text or "")):
                words += [part] if n % 2 else split_words(part)
            found = list(map(known.get, words))
            gaps = [(n, words[n]) for n, packed in enumerate(found) if packed is None]
            fresh.update(word for _, word in gaps)
            rows.append((found, gaps))
        encoded = self.encode_words(fresh)
        for found, gaps in rows:
            for n, word in gaps:
                found[n] = encoded[word]
            yield b"".join(found)
        known.update((word, packed) for word, packed in encoded.items() if len(word) <= KEPT_LENGTH)


@functools.lru_cache(maxsize=1)
def _encoder(content: bytes) -> TrieEncoder:
    return TrieEncoder(parse_vocabulary(content))


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Token ids (``array<int>``) of whole texts, as ``tokenizers`` gives them without added special tokens.

    Strings of special tokens inside a text become their ids, as in that
    library. NULL and empty texts have no ids.
    """
    content = vocabulary_file(tokenizer_path)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(content)
        for batch in parts(batches):
            packed = list(encoder.encode(batch.to_pylist()))
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
        encoder.words = {}  # the next task of this worker may do something else

    return ids(text)


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """The text that token ids stand for, special tokens included.

    Bytes that form no character become U+FFFD and unknown ids nothing, as in
    ``tokenizers``. NULL gives the empty text.
    """
    content = vocabulary_file(tokenizer_path)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = parse_vocabulary(content).texts()
        tokens = [known.get(i, b"") for i in range(max(known) + 2)]
        for batch in parts(batches):
            values = batch.flatten().to_numpy(zero_copy_only=False)
            values = np.where((values < 0) | (values >= len(tokens)), len(tokens) - 1, values)
            ends = np.cumsum([0, *(n or 0 for n in batch.value_lengths().to_pylist())])
            yield pa.array(
                [
                    b"".join(map(tokens.__getitem__, values[a:b].tolist())).decode("utf-8", "replace")
                    for a, b in zip(ends[:-1], ends[1:])
                ],
                pa.string(),
            )

    return text(ids)
