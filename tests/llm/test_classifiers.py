"""Quality, toxicity and secrets on texts made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chairtime.llm import logistic, quality, secrets, toxicity


def _texts(spark, poor, odd_word, n=400):
    """Made-up texts of common words; every fourth is spoilt by ``poor`` or holds ``odd_word``."""
    rng = random.Random(4)
    words = "the river runs past old houses where people sell bread and talk about weather or news".split()
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(60)]
        if i % 4 == 0:
            text = [poor(w) for w in text]
            if odd_word:
                for _ in range(3):
                    text.insert(rng.randrange(60), odd_word)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, spoilt int")


def test_quality_is_learned_from_pairs(spark, documents, no_documents):
    rows = _texts(spark, lambda w: f"{w}%%|", None)
    labels = rows.where("doc_id < 300").select("doc_id", (1 - F.col("spoilt")).alias("label"))
    ranking = quality.train(rows, labels, "doc_id", "text")
    wrong = rows.where("doc_id >= 300").where((quality.score("text", ranking) >= quality.BORDER) == (F.col("spoilt") == 1))
    assert wrong.count() == 0
    assert all(0 <= r[0] <= 1 for r in documents.select(quality.score("text", ranking)).collect())
    blank = quality.train(no_documents, labels, "doc_id", "text")
    assert rows.where(quality.score("text", blank) < quality.BORDER).count() == 0


def test_toxicity_catches_misspellings_and_spares_quotations(spark, documents, no_documents):
    rows = _texts(spark, lambda w: w, "blockhead")
    model = toxicity.train(rows, rows.where("doc_id < 300").selectExpr("doc_id", "spoilt as label"), "doc_id", "text")
    assert model.entries == ["blockhead"]
    assert rows.where((toxicity.score("text", model) >= 0.5) != (F.col("spoilt") == 1)).count() == 0
    cases = ["you are a blockhead and a real blockhead", "what a blockhed, such a blokhead", 'she wrote "blockhead" in the note', "a block of wood", None]
    scores = [r[0] for r in spark.createDataFrame([(c,) for c in cases], "text string").select(toxicity.score("text", model)).collect()]
    assert scores[0] > 0.5 and scores[1] > 0.5 and max(scores[2:]) < 0.5
    assert documents.where(toxicity.score("text", model) >= 0.5).count() == 0
    assert toxicity.train(no_documents, rows.selectExpr("doc_id", "spoilt as label"), "doc_id", "text").entries == []


def test_misspellings_of_inflected_words_are_caught(spark):
    rows = _texts(spark, lambda w: w, "blockhead")
    # Made up: every second text that holds the word has it in the plural.
    rows = rows.withColumn("text", F.when(F.col("doc_id") % 8 == 0, F.replace("text", F.lit("blockhead"), F.lit("blockheads"))).otherwise(F.col("text")))
    entries = toxicity.train(rows, rows.selectExpr("doc_id", "spoilt as label"), "doc_id", "text").entries
    assert any(e.endswith("*") for e in entries) and {"blockhead", "blockheads"} <= set(entries)
    lexicon = toxicity.Lexicon(entries)
    assert [lexicon.match(w) for w in ("blockheaded", "blckhead", "blokheads", "bread")] == [toxicity.EXACT, toxicity.NEAR, toxicity.NEAR, None]


def test_digits_and_symbols_inside_words():
    lexicon = toxicity.Lexicon(["blockhead", "loser"])
    found = lambda text: [round(math.expm1(n)) for n in lexicon.counts(text)]
    # Made-up spellings.
    assert found("a bl0ckhead, a l*ser and a lo_ser") == [0, 3, 0, 0]
    assert found("blockhead/loser, loser.Then 3loser4") == [4, 0, 0, 0]
    assert found("bl ckhead l0s3r the block. Head on, win-win") == [0, 0, 0, 0]
    assert found('she wrote "bl0ckhead" in the note') == [0, 0, 0, 1]
    assert found("in other words, you blockhead") == [1, 0, 0, 0]


def test_context_of_quotations_is_learned(spark):
    # Made-up texts: clean ones only report the word, toxic ones use it.
    rows = [(f"line {n}: the minutes note that he muttered blockhead before lunch", 0) for n in range(60)]
    rows += [(f"go away {n} you are nothing but a blockhead and everyone knows", 1) for n in range(60)]
    context = toxicity.learn_context(spark.createDataFrame(rows, "text string, label int"), "text", ["blockhead"])
    lexicon = toxicity.Lexicon(["blockhead"], context)
    kind = lambda text: [n > 0 for n in lexicon.counts(text)].index(True)
    assert kind("she muttered blockhead before tea") == toxicity.QUOTED
    assert kind("you are a blockhead") == kind("what a blockhead") == toxicity.EXACT


def test_automaton_agrees_with_edit_distance():
    entries = ["blockhead", "scum", "oaf", "loser"]
    lexicon = toxicity.Lexicon([*entries, "stem*"])

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(2)
    for _ in range(4_000):
        word = list(rng.choice(entries))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choice(["", "e", "x"])
        word = "".join(word)
        near = min((distance(word, e), len(e) < toxicity.LONG) for e in entries)
        expected = {(1, False): toxicity.NEAR, (1, True): toxicity.NEAR_SHORT}.get(near)
        assert lexicon.match(word) == (toxicity.EXACT if not near[0] else expected), word
    assert lexicon.match("stemming") == toxicity.EXACT and lexicon.match("ste") is None


def test_secrets_are_found_and_blanked(spark, documents, no_documents):
    # Made-up credentials and harmless numbers.
    rows = []
    for n in range(40):
        key = f"{n:02d}f3a9c7e1b{n * 7919 % 9973:04d}d5e6a7b8"
        rows += [(4 * n, f'then token = "{key}" was set', "src/a.py"), (4 * n + 1, f"card {4000000000000000 + n * 7919} paid", "doc/b.md")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").union(documents.select("doc_id", "text", "source"))
    found = secrets.scan(df, "text", "source")
    clean = {r.doc_id: r.text for r in secrets.redact(df, found, "text", "source").where("source like '%.py'").collect()}
    assert len(clean) == 40 and all(t == 'then token = "[secret]" was set' for t in clean.values())
    after = secrets.redact(df, found, "text", "source")
    assert after.where("source not like '%.py' or source is null").exceptAll(df).count() == 0 and after.count() == df.count()
    assert secrets.scan(no_documents, "text", "source").collect() == []


def test_assigned_values_of_any_form_are_judged(spark):
    # Made-up credentials and harmless values.
    rows = [(f'token = "{n:02d}f3a9c7e1b{n * 7919 % 9973:04d}d5e6a7b8" set', None) for n in range(40)]
    rows += [(f"card {4000000000000000 + n * 7919} paid, tokens: {n + 100} and password = read(n{n})", None) for n in range(40)]
    cases = {
        'password: "Tr0ub4dor" then Tr0ub4dor, not Tr0ub4dors': 'password: "[secret]" then [secret], not Tr0ub4dors',
        'secret = "correcthorsebatterystaple"': 'secret = "[secret]"',
        "pwd='a!b@c.d\\Ee$1' # old": "pwd='[secret]' # old",
        "password=p@ss!w0rd, user=ann": "password=[secret], user=ann",
        'author = "Ann Lee", password = "" or token == "("': 'author = "Ann Lee", password = "" or token == "("',
    }
    df = spark.createDataFrame(rows + [(c, None) for c in cases], "text string, source string")
    clean = [r.text for r in secrets.redact(df, secrets.scan(df, "text", "source"), "text", "source").collect()]
    assert set(cases.values()) <= set(clean)
    assert {t for t, _ in rows[40:]} <= set(clean)


def test_logistic_fit_ends_at_the_least_loss():
    rng = np.random.default_rng(1)
    # Made up so that whole Newton steps would swing: far prior, nearly separable.
    x = np.hstack([np.ones((3_000, 1)), np.log1p(rng.poisson(0.05, (3_000, 2)) * 50)])
    hit = (x[:, 1] > 0).astype(float)
    ridge, prior = np.array([0.05, 0.5, 0.5]), np.array([-3.0, 6.0, 6.0])
    weights = logistic.fit(x, hit, ridge, prior)
    slope = x.T @ (hit - 1 / (1 + np.exp(-x @ weights))) - ridge * (weights - prior)
    assert np.abs(slope).max() < 1e-2 and weights[0] < 0 < weights[1]
    with pytest.raises(ArithmeticError):
        logistic.STEPS, steps = 1, logistic.STEPS
        try:
            logistic.fit(x, hit, ridge, prior)
        finally:
            logistic.STEPS = steps
