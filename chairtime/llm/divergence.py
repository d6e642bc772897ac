"""How the sources of a language differ in their words.

Each source's words are compared with those of its language and with every
other source's, by a squared difference of smoothed shares relative to their
sum. All shares are whole billionths, so results are exact.

Few terms of a source matter in the end, but the value of a term depends on two
counts alone: the source's and the language's. Terms are therefore first
grouped to cells of equal counts. Values are computed and ranked per cell, with
the number of terms in all better cells as an offset, and only the terms of
cells that reach the top are looked up and ordered.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from chairtime.session import checkpoint_root

#: Runs of ASCII letters and of all signs beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]++"
WHOLE = 1_000_000_000
#: Shares held at once when sources are compared.
CELLS_AT_ONCE = 1 << 20


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang``, ``term``, its ``count`` and its count in each source (``sources``), for terms in ``least_docs`` documents of the language."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("lang", "source", F.regexp_extract_all(text, F.lit(TERM), F.lit(0)).alias("words"))
    # Every occurrence counts for the term, the first in a document also for the documents.
    once = lambda found, first: F.transform(found, lambda w: F.struct(w.alias("term"), F.lit(1 - first).alias("count"), F.lit(first).alias("docs")))
    each = words.select("lang", "source", F.explode(F.concat(once("words", 0), once(F.array_distinct("words"), 1))).alias("word"))
    in_source = each.groupBy("lang", "source", "word.term").agg(F.sum("word.count").alias("count"), F.sum("word.docs").alias("docs"))
    here = F.struct("source", "count")
    terms = in_source.groupBy("lang", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"), F.collect_list(here).alias("sources"))
    return terms.where(F.col("docs") >= least_docs).drop("docs")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of ``total`` in billionths, plus 1; exact for counts of any size."""
    exact = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", exact(count + 2) * WHOLE, exact(total + 2 * terms)) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``share`` for arrays, by long division, so that no product exceeds 64 bits."""
    whole = total + 2 * terms
    shares, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        shares = shares * 1000 + digits
    return shares + 1


def telling_terms(terms: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each source uses more than its language does (``lang``, ``source``, ``item``, ``value``, ``rank``)."""
    used = terms.select("lang", "term", F.col("count").alias("in_lang"), F.explode("sources").alias("s"))
    used = used.select("lang", "s.source", "term", "s.count", "in_lang")
    key = ["lang", "source"]
    cells = used.groupBy(*key, "count", "in_lang").agg(F.count("*").alias("terms")).join(totals, key)
    p, q = share(F.col("count"), F.col("total"), F.col("kept")), share(F.col("in_lang"), F.col("lang_total"), F.col("kept"))
    cells = cells.withColumns({"p": p, "q": q}).where("p > q").select(*key, "count", "in_lang", "terms", _apart(F.col("p"), F.col("q")).alias("value"))
    # Each value has a term at least, so no more than ``top`` values can matter.
    best_first = W.partitionBy(*key).orderBy(F.desc("value"))
    values = cells.groupBy(*key, "value").agg(F.sum("terms").alias("terms"))
    values = values.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= top)
    better = F.coalesce(F.sum("terms").over(best_first.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("better", better).where(F.col("better") < top).select(*key, "value", "better")
    chosen = cells.drop("terms").join(values, [*key, "value"])
    found = used.join(chosen, [*key, "count", "in_lang"])
    equal = F.row_number().over(W.partitionBy(*key, "value").orderBy("term"))
    found = found.withColumn("equal", equal).where(F.col("equal") <= top).withColumn("rank", (F.col("better") + F.col("equal")).cast("int"))
    return found.where(F.col("rank") <= top).select(*key, F.col("term").alias("item"), "value", "rank")


def source_pairs(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """Every source with each other one of its language, and how far their words are apart.

    The result has a row per pair, so the number of sources must be modest; their
    totals go to every task, which adds up the pairs over the terms it reads.
    """
    facts: dict[str, tuple[list[str], list[int], int]] = {}
    for r in totals.select("lang", "source", "total", "kept").orderBy("lang", "source").collect():
        names, sums, _ = facts.setdefault(r.lang, ([], [], r.kept))
        names.append(r.source)
        sums.append(r.total)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = {}
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                names, sums, kept = facts[lang]
                if lang not in apart:
                    apart[lang] = np.zeros((len(names), len(names)), np.int64)
                sources = batch.column("sources").filter(pc.equal(langs, lang))
                step = max(1, CELLS_AT_ONCE // len(names))
                for start in range(0, len(sources), step):
                    part = sources[start : start + step]
                    found = part.flatten()
                    counts = np.zeros((len(names), len(part)), np.int64)
                    at = pc.index_in(found.field("source"), value_set=pa.array(names)).to_numpy(), pc.list_parent_indices(part).to_numpy()
                    counts[at] = found.field("count").to_numpy()
                    shares = np.stack([_shares(row, total, kept) for row, total in zip(counts, sums)])
                    for n in range(len(names) - 1):
                        p, q = shares[n], shares[n + 1 :]
                        apart[lang][n, n + 1 :] += ((p - q) ** 2 // (p + q)).sum(1)
        for lang, sums in apart.items():
            one, other = np.triu_indices(len(sums), 1)
            names = pa.array(facts[lang][0])
            columns = [pa.array([lang] * len(one), pa.string()), names.take(pa.array(one)), names.take(pa.array(other)), pa.array(sums[one, other])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    halves = terms.select("lang", "sources").mapInArrow(add_up, "lang string, source string, item string, value long")
    halves = halves.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sums = halves.unionByName(halves.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    names = totals.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item").join(sums, ["lang", "source", "item"], "left")
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("value", F.coalesce("value", F.lit(0).cast("long"))).withColumn("rank", rank)


def audit(df: DataFrame, lang_col: str, source_col: str, text_col: str, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How each source's words differ from its language's and from every other source's.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1, highest value first, equal ones by their UTF-8 bytes). In part
    ``pair`` the items are all other sources of the language, in part ``term``
    the ``top`` terms that the source uses more than the language does. Only
    terms in at least ``least_docs`` documents of the language count. NULLs are
    read as empty texts, repeated rows count as often as they come, and an empty
    table has no rows.
    """
    checkpoint_root(df.sparkSession)
    named = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in named.items()))
    terms = term_counts(docs, least_docs).checkpoint()
    in_lang = terms.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count("*").alias("kept"))
    used = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.count").alias("total"))
    totals = docs.select("lang", "source").distinct().join(in_lang, "lang", "left").join(used, ["lang", "source"], "left")
    totals = totals.na.fill(0, ["lang_total", "kept", "total"]).checkpoint()
    parts = {"pair": source_pairs(terms, totals), "term": telling_terms(terms, totals, top)}
    pair, term = (found.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, found in parts.items())
    return pair.unionByName(term)
