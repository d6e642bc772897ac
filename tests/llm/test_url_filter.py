"""URL verdicts against a plain Python version."""

import random

from pyspark.sql import functions as F

from chairtime.llm import url_filter

RULES = [("allow", "org/"), ("block", "shop.org/sale/"), ("block", "shop.org/sale/x"), ("allow", "com/about")]


def _split(url):
    rest, _, _ = (url or "").partition("://")[2].partition("#")
    rest, _, query = rest.partition("?")
    host, slash, path = rest.partition("/")
    return host.lower(), slash + path, query


def _canonical(url):
    host, path, query = _split(url)
    host = host.removeprefix("www.").removesuffix(":80").removesuffix(":443")
    asked = sorted(p for p in query.split("&") if p and not p.startswith(("utm_", "ref=")))
    return (host + path.rstrip("/") + ("?" + "&".join(asked) if asked else "")) if host else None


def _verdict(url, listed):
    host, path, _ = _split(url)
    for verdict, rule in sorted(RULES, key=lambda r: -len(r[1])):
        own, start = rule.split("/", 1)
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start):
            return host, path, rule, verdict
    return host, path, None, "block" if _canonical(url) in listed else "allow"


def test_verdicts_match_plain_python(spark):
    rng = random.Random(6)
    # Made-up addresses.
    made = lambda: (
        rng.choice(["http://", "https://", "HTTP://"])
        + rng.choice(["", "www.", "m."])
        + rng.choice(["shop.org", "Shop.ORG", "a.com", "b.net", "b.net:443", "ashop.org"])
        + rng.choice(["", "/", "/sale/x1", "/sale/", "/about/", "/p/%d" % rng.randrange(40), "/p/1/"])
        + rng.choice(["", "?", "?b=2&a=1", "?a=1&b=2&utm_source=x", "?ref=y#top", "#a?b"])
    )
    odd = [None, "", "no address", "mailto:x", "://", "ftp://b.net/p/1", "http://b.net/p/1\n?x", "x://y://b.net/p"]
    urls = [made() for _ in range(800)] + odd
    blocked = [made() for _ in range(60)] + [None, "", "nothing"]
    known = {_canonical(u) for u in blocked} - {None}
    rows = spark.createDataFrame([(n, u, "x", "y", 1) for n, u in enumerate(urls + urls[:5])], "id long, url string, rule string, host string, block int")
    listed = spark.createDataFrame([(u,) for u in blocked], "url string")
    judged = url_filter.judge(rows, "url", listed, "url", RULES)
    assert judged.columns == ["id", "url", "block", "host", "path", "rule", "verdict"]
    found = judged.orderBy("id").collect()
    assert len(found) == len(urls) + 5 and {r.verdict for r in found if not r.rule} == {"allow", "block"}
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == _verdict(r.url, known), r.url
    assert url_filter.judge(rows.where("false"), "url", listed, "url", RULES).collect() == []
    assert url_filter.judge(rows, "url", listed.where("false"), "url").where("verdict = 'block'").count() == 0


def test_filter_passes_all_members_and_few_others(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("a.com/"), "id").alias("_url"))
    blocks = 20_000 * url_filter.URL_BITS // 512
    words = url_filter.bloom_filter(keys.where("_url < 'a.com/5'"), "_url", blocks)
    block, masks = url_filter._places("_url", blocks)
    probed = keys.withColumn("block", block).join(words, "block", "left")
    passed = F.coalesce(F.forall(F.array(*(F.col(f"w{n}").bitwiseAND(m) != 0 for n, m in enumerate(masks))), lambda b: b), F.lit(False))
    rate = {r.member: r.rate for r in probed.groupBy((F.col("_url") < "a.com/5").alias("member")).agg(F.avg(passed.cast("int")).alias("rate")).collect()}
    assert rate[True] == 1 and rate[False] < 0.01
