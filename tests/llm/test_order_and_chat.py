"""Shards and chat windows against what their rules promise."""

from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chairtime.llm import bpe, chat, sharding


def test_shards_are_near_equal_and_gapless(spark, documents, no_documents):
    # Made up: a third of the rows are copies of one text.
    rows = spark.range(3_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'copy', repeat('x', int(id % 90))) as text")
    placed = sharding.shard(rows, "doc_id", "text", 6).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        sizes[r.shard] += len(r.text) + 8
        slots[r.shard].append(r.slot)
    equal = sum(sizes.values()) / 6
    assert len(placed) == 3_000 and all(abs(s - equal) <= 0.01 * equal + 98 for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = sharding.shard(documents, "doc_id", "text", 4).collect()
    assert len(odd) == documents.count() and {r.shard for r in odd} <= set(range(4))
    assert sharding.shard(no_documents, "doc_id", "text", 4).collect() == []


def test_chat_windows_keep_every_turn_once(spark):
    # Made up: chats with markers in their texts, NULLs, repeated turns and a turn beyond the budget.
    rows = [(1, 0, "system", "be brief <|end|>"), (1, 1, "user", "<|says|> a <\\| b <"), (1, 2, "assistant", "|> <\\\\| ok")]
    rows += [(1, n, ("user", "assistant")[n % 2], f"turn {n} " * 9) for n in range(3, 40)] + [(1, 40, "assistant", "long " * 500)]
    rows += [(2, None, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (3, 0, "system", "alone"), (None, 0, "assistant", "no id")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, window string")
    made = chat.windows(turns, budget=900, history_turns=2, history_budget=300)
    read = defaultdict(list)
    for r in chat.read_back(made).collect():
        read[r.conv_id].append((r.window, [tuple(t) for t in r.turns], r.loss_texts))
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1]))]
        windows = sorted(read[conv])
        assert [t for _, new, _ in windows for t in new] == own
        assert [t for *_, loss in windows for t in loss] == [t for role, t in own if role == "assistant"]
    first = made.where("conv_id = 1").select("window", "formatted", "repeated").orderBy("window").collect()
    assert len(first) > 5 and all("be brief" in r.formatted for r in first) and any(r.repeated > 1 for r in first)
    lengths = made.where("conv_id = 1").select(chat.most_tokens(made.formatted)).collect()
    assert sum(r[0] > 900 for r in lengths) == 1
    assert chat.windows(turns.where("false")).collect() == []


def test_chat_windows_hold_their_budget_in_real_tokens(spark, tokenizer_path):
    # Made up: long turns in scripts with and without blanks, rare signs and escaped markers.
    said = ["今天天气很好我们去公园散步吧" * 9, "the weather is fine " * 8, "𓀀𓂀🜁" * 20, "<|end|>" * 12, "Grüße an æøå " * 9]
    rows = [(1, n, ("user", "assistant")[n % 2], said[n % 5][: 20 + 7 * n]) for n in range(60)]
    turns = spark.createDataFrame([(1, -1, "system", "简短回答"), *rows], "conv_id long, turn long, role string, text string")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    exact = lambda text: F.size(bpe.encode(text, tokenizer_path))
    counts = {}
    for name, windows in (("bound", chat.windows(turns, 1500, 2, 400)), ("exact", chat.windows(turns, 1500, 2, 400, exact))):
        made = [r.formatted for r in windows.collect()]
        counts[name] = [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in made]
        assert max(counts[name]) <= 1500
    assert len(counts["exact"]) < len(counts["bound"])
