"""Encoding, decoding and packing against the ``tokenizers`` library."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from chairtime.llm import bpe, packing


def test_ids_and_texts_match_the_library(documents, no_documents, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    coded = documents.select("text", bpe.encode("text", tokenizer_path).alias("ids"))
    for row in coded.select("text", "ids", bpe.decode("ids", tokenizer_path).alias("again")).collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.again == library.decode(expected, skip_special_tokens=False)
    assert no_documents.select(bpe.encode("text", tokenizer_path)).collect() == []


def test_ids_that_end_inside_a_character(spark, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    ids = library.encode("😀", add_special_tokens=False).ids[:1]
    row = spark.createDataFrame([(ids,), (None,), ([999_999, -1],)], "ids array<int>").select(bpe.decode("ids", tokenizer_path)).collect()
    assert [r[0] for r in row] == [library.decode(ids), "", ""]


def test_every_id_is_packed_once_within_the_limits(documents, no_documents, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    limits = packing.Limits(tokens=64, segments=3, loss=50)
    placed = packing.pack(documents.coalesce(1), "doc_id", "text", tokenizer_path, prompt_col="source", limits=limits).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for p in placed:
        sequences[p.sequence_id].append(p)
        docs[p.doc_id].append(p)
    for row in documents.collect():
        prompt = library.encode(row.source or "", add_special_tokens=False).ids
        expected = prompt + library.encode(row.text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(docs[row.doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<i4").tolist() == expected
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
    prompts = {r.doc_id: len(library.encode(r.source or "", add_special_tokens=False).ids) for r in documents.collect()}
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert sum(p.length for p in pieces) <= 64 and len(pieces) <= 3
        assert sum(p.length - max(0, min(p.length, prompts[p.doc_id] - p.start)) for p in pieces) <= 50
    assert packing.pack(no_documents, "doc_id", "text", tokenizer_path).collect() == []
