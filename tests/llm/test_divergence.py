"""Differences between sources against a count of every word in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np

from chairtime.llm import divergence, jobs


def _plain(rows, least_docs, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    ranked = lambda items: enumerate(sorted(items, key=lambda i: (-i[0], i[1].encode())), 1)
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= least_docs]
        sources = {s: c for (own, s), c in counts.items() if own == lang}
        whole = sum(sources.values(), Counter())

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(whole)
        for s in sources:
            pairs = [(sum(apart(p[s][w], p[o][w]) for w in kept), o) for o in sources if o != s]
            terms = [(apart(p[s][w], q[w]), w) for w in kept if sources[s][w] and p[s][w] > q[w]]
            found |= {(lang, s, "pair", item, value, n) for n, (value, item) in ranked(pairs)}
            found |= {(lang, s, "term", item, value, n) for n, (value, item) in ranked(terms) if n <= top}
    return found


def test_values_and_ranks_match_plain_python(spark, sf001, documents, no_documents):
    docs = jobs.read(spark, sf001, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    # Made up: words that tie, a source without words, and a language of its own.
    made = [(n, f"tie{n % 3} Ärger tie{'abc'[n % 3]} İ 字", "xx", f"s{n % 4}", 1) for n in range(80)] + [(1, "12 _ %", "xx", "blank", 1)]
    made += [(2, "one two", "yy", "x", 1), (3, None, "yy", None, 1)]
    docs = docs.union(spark.createDataFrame(made, docs.schema)).union(documents.select(docs.columns))
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    found = [tuple(r) for r in divergence.audit(docs, "lang", "source", "text").collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows, 10, 10)
    few = divergence.audit(docs, "lang", "source", "text", least_docs=2, top=3).collect()
    assert set(map(tuple, few)) == _plain(rows, 2, 3)
    assert divergence.audit(no_documents, "lang", "source", "text").collect() == []


def test_shares_of_huge_counts_are_exact():
    counts = np.array([0, 7, 10**13, 3 * 10**14])
    assert divergence._shares(counts, 4 * 10**14, 10**6).tolist() == [1 + 10**9 * (int(c) + 2) // (4 * 10**14 + 2 * 10**6) for c in counts]
