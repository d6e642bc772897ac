"""Verdicts on URLs by rules and by a list of blocked addresses.

A listed address may be written in many ways, so both sides are compared in a
canonical form. A blocked Bloom filter of the list goes to every executor: one
hash picks a block of eight words, another sets one bit in each. URLs that miss
a bit are not on the list and need no join. The few that pass are looked up in
the list itself, which removes false positives, so verdicts are exact however
full the filter is.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.functions.joins import left_join_nullable_key

WORDS, WORD_BITS = 8, 64
#: Bits of the filter for each listed URL, of which one in 500 others then passes.
URL_BITS = 16
#: The filter's greatest size, 16 MB of words. Longer lists only let more URLs on to the exact join.
MOST_BLOCKS = 1 << 18
#: Parts of a query that tell where a reader came from, not what is read.
TRACKING = r"^(utm_\w*|gclid|fbclid|ref)(=|$)"


def _part(url: Column | str, group: int) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?", group)
    return F.coalesce(found, F.lit(""))


def host(url: Column | str) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty for NULL and other texts."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return _part(url, 2)


def canonical(url: Column | str) -> Column:
    """One spelling for all addresses of a page; NULL if there is no host.

    The scheme, ``www.``, standard ports, a final slash, the fragment and
    tracking parameters are left out; other parameters are sorted.
    """
    name = F.regexp_replace(host(url), r"^www\.|\.?(:(80|443)?)?$", "")
    asked = F.array_sort(F.filter(F.split(_part(url, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    asked = F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise("")
    return F.when(name != "", F.concat(name, F.regexp_replace(path(url), "/+$", ""), asked))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host and path) that fits, as ``rule`` and ``verdict``; else NULL.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    Of rules of one length the one with the longer host counts.
    """
    order = lambda r: (-len(r[1]), -r[1].index("/"), r)
    found = []
    for verdict, rule in sorted(rules, key=order):
        own = F.lit(rule[: rule.index("/")])
        fits = ((host == own) | host.endswith(F.concat(F.lit("."), own))) & path.startswith(rule[rule.index("/") :])
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _places(key: str, blocks: int) -> tuple[Column, list[Column]]:
    """The block of a key and its bit in each of the block's words."""
    bits = F.xxhash64(key, F.lit("bits"))
    mask = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(bits, 6 * n).bitwiseAND(WORD_BITS - 1).cast("int"))
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"), [mask(n) for n in range(WORDS)]


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """``block`` and its words ``w0`` to ``w7`` for every block in use."""
    block, masks = _places(key, blocks)
    return keys.groupBy(block.alias("block")).agg(*(F.bit_or(m).alias(f"w{n}") for n, m in enumerate(masks)))


def judge(df: DataFrame, url_col: str, listed: DataFrame, listed_col: str, rules: list[tuple[str, str]] = ()) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of each URL.

    The longest rule that fits decides; without one, URLs in ``listed`` are
    blocked and all others allowed. NULL URLs and texts that are none have an
    empty host and are allowed. Repeated rows stay; NULL, repeated and malformed
    entries of ``listed`` do no harm. Columns of these four names are replaced.
    """
    known = listed.select(canonical(listed_col).alias("_url")).where("_url is not null").distinct()
    blocks = min(MOST_BLOCKS, max(1, -(-known.count() * URL_BITS // (WORDS * WORD_BITS))))
    block, masks = _places("_url", blocks)
    rows = df.drop("host", "path", "rule", "verdict").withColumns({"host": host(url_col), "path": path(url_col), "_url": canonical(url_col)})
    rows = rows.withColumns({"_ruled": matching_rule(F.col("host"), F.col("path"), list(rules)), "_block": block})
    filters = F.broadcast(bloom_filter(known, "_url", blocks).withColumnRenamed("block", "_block"))
    passed = F.col("w0").isNotNull()
    for n, mask in enumerate(masks):
        passed &= F.col(f"w{n}").bitwiseAND(mask) != 0
    possible = F.when(F.col("_ruled").isNull() & passed, F.col("_url"))
    rows = rows.join(filters, "_block", "left").withColumn("_url", possible).drop("_block", *(f"w{n}" for n in range(WORDS)))
    # URLs are looked up once each, however many rows share them.
    hits = rows.where("_url is not null").select("_url").distinct().join(known, "_url", "left_semi")
    found = left_join_nullable_key(rows, hits.withColumn("_listed", F.lit(True)), "_url")
    verdict = F.coalesce("_ruled.verdict", F.when(F.col("_listed"), "block"), F.lit("allow"))
    kept = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    return found.select(*kept, "host", "path", F.col("_ruled.rule").alias("rule"), verdict.alias("verdict"))
