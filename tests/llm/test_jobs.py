"""The columns of each job over the stored tables against plain Python versions."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from chairtime.llm import jobs

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text or "" for r in jobs.read(spark, sf001, "documents").collect()}


def test_encoded_documents(spark, sf001, texts, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    found = {r.doc_id: tuple(r)[1:] for r in jobs.encoded_documents(spark, sf001).collect()}
    for doc, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert found.pop(doc) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert not found


def test_packed_documents(spark, sf001, texts, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    ids = {doc: np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4") for doc, t in texts.items()}
    placed, sequences = defaultdict(int), defaultdict(list)
    for p in jobs.packed_documents(spark, sf001).collect():
        piece = ids[p.doc_id][p.start : p.start + p.length]
        assert (zlib.crc32(piece.tobytes()), p.doc_tokens) == (p.ids_crc32, len(ids[p.doc_id]))
        placed[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert placed == {doc: len(i) for doc, i in ids.items()}
    for pieces in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 1024


def test_fingerprints_of_near_duplicates(spark, sf001, texts):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        runs = [words[n : n + 3] for n in range(len(words) - 2)] or [words] * bool(words)
        hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = jobs.near_duplicate_documents(spark, sf001).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {doc: f"{plain(t):016x}" for doc, t in texts.items()}


def test_sharded_documents(spark, sf001, texts):
    shards = defaultdict(list)
    for r in jobs.sharded_documents(spark, sf001).collect():
        raw = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "bytes", None)
        shards[r.shard].append((r.slot, r["size"]))
    assert sorted(shards) == list(range(24)) and sum(map(len, shards.values())) == len(texts)
    assert all(sorted(slot for slot, _ in s) == list(range(len(s))) for s in shards.values())


def test_formatted_conversations(spark, sf001):
    turns = jobs.read(spark, sf001, "conversations")
    expected = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: r.turn):
        expected[r.conv_id].append((r.role, r.text or ""))
    for r in jobs.formatted_conversations(turns).collect():
        said = expected.pop(r.conv_id)
        loss = "".join(text for role, text in said if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said), sha("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss)) and r.formatted_chars > sum(len(t) for _, t in said)
    assert not expected


def test_embeddings(spark, sf001):
    rows = jobs.read(spark, sf001, "embeddings").orderBy("vec_id").collect()
    ids = np.array([r.vec_id for r in rows])
    vectors = np.floor(256 * np.array([r.embedding for r in rows], float)).astype(np.int64)
    expected = set()
    for n in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[n]
        best = [m for m in np.lexsort((ids, -scores)) if m != n][:5]
        expected |= {(ids[n], rank, ids[m], scores[m]) for rank, m in enumerate(best, 1)}
    assert set(map(tuple, jobs.similar_embeddings(spark, sf001).collect())) == expected

    first = sorted(range(len(ids)), key=lambda n: sha(f"2:{ids[n]}"))[:40]
    centroids = vectors[first]
    for last in [False] * 5 + [True]:
        distance = ((vectors[:, None] - centroids) ** 2).sum(2)
        own = distance.argmin(1)
        if not last:
            centroids = np.array([vectors[own == c].sum(0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(40)])
    distance = distance.min(1)
    found = {r.vec_id: r for r in jobs.clustered_embeddings(spark, sf001).collect()}
    assert len(found) == len(ids)
    for n, doc in enumerate(ids):
        r = found[doc]
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia) == (own[n], distance[n], distance[own == own[n]].sum(), distance.sum())
        assert r.centroid_sha256 == sha(",".join(map(str, centroids[own[n]])))
