"""Toxic texts by a lexicon that tolerates misspellings and reads the context.

The lexicon is learned: words and word beginnings that labelled toxic texts
hold far more often than others. It is kept as a trie. A word of a text is
turned into a Levenshtein automaton, which walks the trie and so finds every
entry within one edit at once. Letters that a digit or symbol parts are also
read as one word, unless one of the parts is an entry. The words around a match
have learned scores too; with quotation marks on both sides, they tell a
quotation from abuse, which counts for more. A small logistic model turns the sums into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.llm import logistic
from chairtime.llm.batches import parts
from chairtime.llm.quality import labelled_sample

#: Labelled texts of each kind that are learned from, chosen by a hash of their id.
TOXIC, CLEAN = 2_000, 4_000
#: Beginnings of words that can be entries, in letters.
STEMS = (4, 8)
#: Misspellings of shorter entries are often other words, so they have a weight of their own.
LONG = 5
#: Words before and after a match that tell quotation from abuse.
CONTEXT_WORDS = 6
#: The score of quotation marks on both sides of a match; a context below 0 is a quotation.
MARKS = -2.0
_WORD = re.compile(r"[^\W\d_]+")
#: Runs of letters with at most a single digit or symbol between them, as in "m0ron".
_TOKEN = re.compile(r"[^\W\d_]+(?:(?:[^\w\s]|[\d_])[^\W\d_]+)*")
_QUOTES = re.compile("[\"“”„«»]")
KEPT_TOKENS = 100_000
#: What a match can be; the first three count as abuse.
EXACT, NEAR, NEAR_SHORT, QUOTED = range(4)


@dataclass
class Node:
    children: dict[str, Node] = field(default_factory=dict)
    word: bool = False
    stem: bool = False


class Lexicon:
    """Entries are words, or beginnings of words if they end in ``*``; ``context`` scores the words around them."""

    def __init__(self, entries: list[str], context: dict[str, float] | None = None):
        self.root, self.context = Node(), context or {}
        self.ends: set[tuple[str, int]] = set()
        #: Up to this length, a word may be near an entry of which one edit spares neither end.
        self.unsure = 4 if any(len(e.rstrip("*")) < 4 for e in entries) else 0
        for entry in entries:
            node, letters = self.root, entry.rstrip("*")
            for letter in letters:
                node = node.children.setdefault(letter, Node())
            node.word |= entry == letters
            node.stem |= entry != letters
            if entry == letters:
                for size in (-1, 0, 1):
                    self.ends |= {(letters[:2] + "-", len(letters) + size), ("-" + letters[-2:], len(letters) + size)}
        self.known: dict[str, tuple[int, ...]] = {}

    def match(self, word: str) -> int | None:
        """``EXACT`` for an entry, ``NEAR`` or ``NEAR_SHORT`` for one within one edit, None for other words."""
        node: Node | None = self.root
        for letter in word:
            node = node.children.get(letter)
            if node is None:
                break
            if node.stem:
                return EXACT
        if node is not None and node.word:
            return EXACT
        # One edit leaves the first two letters or the last two of four or more as they are.
        near = len(word) <= self.unsure or (word[:2] + "-", len(word)) in self.ends or ("-" + word[-2:], len(word)) in self.ends
        return self.within_one_edit(word) if near else None

    def within_one_edit(self, word: str) -> int | None:
        """Walk the trie with the word's automaton; bit n of a state means that n letters of the word are read."""
        places: Counter[str] = Counter()
        for n, letter in enumerate(word):
            places[letter] |= 1 << n
        whole, found = 1 << len(word), None
        walk = [(self.root, 1, 3, 0)]
        while walk:
            node, exact, edited, depth = walk.pop()
            if node.word and (exact | edited) & whole:
                if depth >= LONG:
                    return NEAR
                found = NEAR_SHORT
            for letter, child in node.children.items():
                same = places[letter]
                next_exact = (exact & same) << 1
                next_edited = (edited & same) << 1 | exact << 1 | exact | next_exact << 1
                if next_exact | next_edited:
                    walk.append((child, next_exact, next_edited, depth + 1))
        return found

    def kinds(self, token: str) -> tuple[int, ...]:
        """The matches in a run of letters, digits and symbols."""
        if token.isalpha():
            kind = self.match(token)
            return () if kind is None else (kind,)
        spans = [m.span() for m in _WORD.finditer(token)]
        own = [self.match(token[a:b]) for a, b in spans]
        joined = [
            self.match(token[spans[n][0] : spans[n + 1][1]]) for n in range(len(own) - 1) if own[n] is None and own[n + 1] is None
        ]
        return tuple(k for k in own + joined if k is not None)

    def matches(self, text: str | None) -> Iterator[tuple[tuple[int, ...], bool, list[str]]]:
        """The kinds of every token that holds matches, whether quotation marks enclose it, and the words around it."""
        lower = (text or "").lower()
        tokens = _TOKEN.findall(lower)
        distinct = set(tokens)
        if len(self.known) > KEPT_TOKENS:
            self.known.clear()
        for token in distinct:
            if token not in self.known:
                self.known[token] = self.kinds(token)
        if any(map(self.known.__getitem__, distinct)):
            spans = [m.span() for m in _TOKEN.finditer(lower)]
            for n, token in enumerate(tokens):
                if kinds := self.known[token]:
                    first, last = max(0, n - CONTEXT_WORDS), min(len(tokens), n + 1 + CONTEXT_WORDS)
                    before, after = lower[spans[first][0] : spans[n][0]], lower[spans[n][1] : spans[last - 1][1] + 1]
                    marked = bool(_QUOTES.search(before) and _QUOTES.search(after))
                    yield kinds, marked, tokens[first:n] + tokens[n + 1 : last]

    def counts(self, text: str | None) -> list[float]:
        """Logarithms of 1 plus the number of matches of each kind."""
        found = [0, 0, 0, 0]
        for kinds, marked, around in self.matches(text):
            quoted = MARKS * marked + sum(self.context.get(w, 0.0) for w in set(around)) < 0
            for kind in kinds:
                found[QUOTED if quoted else kind] += 1
        return [math.log1p(n) for n in found]


def _telling(counts: DataFrame, share: float, terms: int) -> DataFrame:
    """``counts`` (``toxic``, ``all``) of terms whose part in toxic texts is no chance, with the likelihood ratio.

    ``share`` is what chance gives; the border lets one of ``terms`` pass by chance in ten lexicons.
    """
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), F.col("all") * share) + part(F.col("all") - F.col("toxic"), F.col("all") * (1 - share)))
    return counts.withColumn("ratio", F.round(ratio, 6)).where(F.col("ratio") >= 2 * math.log(10 * max(1, terms)))


def learn_entries(labelled: DataFrame, text_col: str) -> list[str]:
    """Words and beginnings (with ``*``) that set toxic texts apart in ``labelled`` (text, ``label``).

    A term counts once for each different word that follows it, so copies of one
    text, or a passage that many texts share, weigh no more than a single one.
    """
    words = F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), 0)
    pairs = labelled.select("label", words.alias("words")).select(
        "label", F.explode(F.arrays_zip("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))).alias("pair")
    )
    pairs = pairs.select("label", F.col("pair.words").alias("word"), F.xxhash64("pair.next").alias("next")).distinct()
    word = F.col("word")
    stems = (F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in range(STEMS[0], STEMS[1] + 1))
    terms = pairs.select("label", "next", F.explode(F.array_compact(F.array(word, *stems))).alias("term")).distinct()
    every = terms.groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).where("toxic > 0").persist()
    counts = every.where("toxic > 2")
    in_toxic, in_all = pairs.agg(F.sum("label"), F.count("*")).first()
    if not in_toxic or in_toxic == in_all:
        every.unpersist()
        return []
    share = in_toxic / in_all
    mostly_toxic = F.col("toxic") / share > 20 * (F.col("all") - F.col("toxic")) / (1 - share)
    sure = _telling(counts, share, counts.count()).where(mostly_toxic).select("term", "ratio").collect()
    entries: list[str] = []
    beginnings, begun = set(), set()
    for row in sorted(sure, key=lambda r: (-r.ratio, r.term.endswith("*"), -len(r.term), r.term)):
        letters = row.term.rstrip("*")
        starts = {letters[:n] for n in range(1, len(letters) + 1)}
        if beginnings.isdisjoint(starts) and not (row.term != letters and letters in begun):
            entries.append(row.term)
            begun |= starts
            if row.term != letters:
                beginnings.add(letters)
    # Misspellings are told by whole words, so those that a beginning covers stay beside it.
    if beginnings:
        starts = F.array(*(F.substring("term", 1, n) for n in range(STEMS[0], STEMS[1] + 1)))
        whole = every.where(~F.col("term").endswith("*") & mostly_toxic & F.arrays_overlap(starts, F.lit(sorted(beginnings))))
        entries += sorted({r.term for r in whole.select("term").collect()} - set(entries))
    every.unpersist()
    return entries


def learn_context(labelled: DataFrame, text_col: str, entries: list[str]) -> dict[str, float]:
    """Scores of words around entries: below 0 for those that come with quotations in clean texts, above 0 for abuse.

    Only words whose part in toxic texts is no chance have a score, the logarithm of their odds.
    """

    @F.arrow_udf("array<string>")
    def neighbours(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(entries)
        for batch in parts(batches):
            found = (lexicon.matches(t.as_py()) for t in batch)
            yield pa.array([sorted({w for kinds, _, near in text if EXACT in kinds for w in near}) for text in found], pa.list_(pa.string()))

    near = labelled.select("label", neighbours(text_col).alias("words")).where(F.size("words") > 0).persist()
    try:
        toxic, texts = near.agg(F.sum("label"), F.count("*")).first()
        if not toxic or toxic == texts:
            return {}
        words = near.select("label", F.explode("words").alias("word")).groupBy("word")
        counts = words.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).persist()
        sure = _telling(counts, toxic / texts, counts.count()).collect()
        counts.unpersist()
    finally:
        near.unpersist()
    odds = lambda r: math.log((r.toxic + 0.5) / (r["all"] - r.toxic + 0.5) * (texts - toxic) / toxic)
    return {r.word: odds(r) for r in sure}


@dataclass(frozen=True)
class Model:
    entries: list[str]
    context: dict[str, float]
    weights: tuple[float, ...]


def _counted(text: Column | str, entries: list[str], context: dict[str, float], weights: tuple[float, ...] | None) -> Column:
    @F.arrow_udf("double" if weights else "array<double>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(entries, context)
        for batch in parts(batches):
            counts = [lexicon.counts(t.as_py()) for t in batch]
            if weights is None:
                yield pa.array(counts, pa.list_(pa.float64()))
            else:
                sums = np.array(counts).reshape(len(counts), -1) @ np.array(weights[1:]) + weights[0]
                yield pa.array(1 / (1 + np.exp(-sums)), pa.float64())

    return count(text)


def fit(counts: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic weights, drawn towards what each kind of match means where labels say nothing.

    No match speaks for a text: a kind whose weight would be negative gets none.
    """
    x = np.hstack([np.ones((len(counts), 1)), counts])
    prior, ridge = np.array([-3.0, 6.0, 6.0, 0.0, 1.5]), np.array([0.05, 0.5, 0.5, 0.5, 0.5])
    used = np.ones(len(prior), bool)
    while True:
        weights = np.zeros(len(prior))
        weights[used] = logistic.fit(x[:, used], toxic, ridge[used], prior[used])
        against = weights < 0
        against[0] = False
        if not against.any():
            return tuple(weights.tolist())
        used &= ~against


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> Model:
    """Learn from ``labels`` (id, ``label`` 1 for toxic, 0) of at most ``TOXIC`` and ``CLEAN`` texts.

    NULL labels and ids are passed over; a repeated document counts as often as
    it comes. Without documents or toxic labels the lexicon is empty and every
    text is clean.
    """
    of = lambda label, most: labels.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(most)
    chosen = of(1, TOXIC).union(of(0, CLEAN))
    sample = labelled_sample(docs.select(id_col, text_col), chosen, id_col, TOXIC + CLEAN).select(text_col, "label").persist()
    entries = learn_entries(sample, text_col)
    context = learn_context(sample, text_col, entries) if entries else {}
    rows = sample.select(_counted(text_col, entries, context, None).alias("counts"), "label").collect()
    sample.unpersist()
    rows.sort()
    counts = np.array([r.counts for r in rows]).reshape(len(rows), 4)
    return Model(entries, context, fit(counts, np.array([float(r.label) for r in rows])))


def score(text: Column | str, model: Model) -> Column:
    """Toxicity from 0 to 1 of whole texts; NULL counts as empty."""
    return _counted(text, model.entries, model.context, model.weights)
