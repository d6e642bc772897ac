"""Credentials in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a run of 12 or more signs as keys and passwords use them, with a
digit in it, or whatever is assigned to a name like "password". Most are harmless: card numbers, ids, hashes. A forest tells them
apart by the candidate's length, how often it changes between kinds of signs,
how much of it dictionary words cover, the path of its text and the words next
to it. It learns from labelled findings; where none have been reviewed,
``rule_labels`` decides those that follow a well-known form.

Everything runs as DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.session import checkpoint_root

#: Signs that keys, tokens and passwords are made of.
SIGNS = r"[A-Za-z0-9_+/=\-]"
CANDIDATE = rf"(?<!{SIGNS})(?=[A-Za-z_+/=\-]*+[0-9]|AKIA|ASIA){SIGNS}{{12,}}+"
#: Names that secrets are assigned to (not authors or tokenizers), up to the value.
NAMED = r"(?i)(passw(or)?d|pwd|secret|token(?!i[sz])|api_?key|access_?key|private_?key|auth(?!or(?!i[sz])))\w*+[\"']?+\s*+[:=]++\s*+[\"']?+"
ASSIGNED = NAMED + "$"
_QUOTED = r"(?<={0})(?!{0})[^\r\n]+?(?=(?<!(?<!\\)\\){0})"
#: A name with its value: all between two quotation marks, or else all up to white space but for separators at the end.
ASSIGNMENT = NAMED + "(" + _QUOTED.format('"') + "|" + _QUOTED.format("'") + r"|[^\s\"']\S*?(?=[,;\"']*+(?!\S)))"
#: Forms that providers give their keys.
KEY_FORMS = r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"
#: Forms of harmless values: numbers, dates, UUIDs.
PLAIN_FORMS = r"^([0-9+\-/=_]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"
#: Assigned values that are no secrets: up to three signs, no letter or digit, known constants, placeholders, calls and subscripts.
HARMLESS_VALUES = r"(?i)^(.{1,3}|[^\p{L}\p{N}]+|none|null|true|false|[<$%{].*|[a-z_][\w.]*[(\[].*)$"
#: Shorter secrets are blanked only where they stand alone, not inside other words.
ALONE = 12
CONTEXT = 40
#: Labelled findings that the forest learns from, chosen by a hash.
LABELLED = 20_000
#: Words are runs of letters; in this share of all texts they belong to the dictionary.
WORD = r"\p{L}{4,}+"
COMMON = 1e-4
TREES, DEPTH, BORDER = 30, 8, 0.5
HASHED = 64


def dictionary(texts: DataFrame, text_col: str) -> DataFrame:
    """The words of four or more letters, of any script, that occur in more than one text and in a share of ``COMMON``."""
    words = F.regexp_extract_all(F.lower(text_col), F.lit(WORD), 0)
    counts = texts.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").count()
    return counts.where(F.col("count") >= max(2, COMMON * texts.count())).select("word")


def candidates(df: DataFrame, text_col: str, path_col: str) -> DataFrame:
    """Every candidate of every text, once for each name it is assigned to: ``row_key``, ``path``, ``finding``, and the text ``before`` and ``after`` it.

    ``row_key`` is a hash of the text and its path; rows that agree in both share their findings.
    """
    path = F.coalesce(F.col(path_col).cast("string"), F.lit(""))
    found = df.select(row_key(text_col, path_col), path.alias("path"), F.col(text_col).alias("text"))
    runs, assignments = (F.array_distinct(F.regexp_extract_all("text", F.lit(p), F.lit(0))) for p in (CANDIDATE, ASSIGNMENT))
    places = F.concat(
        F.transform(runs, lambda run: F.struct(run.alias("whole"), run.alias("finding"))),
        F.transform(assignments, lambda a: F.struct(a.alias("whole"), F.regexp_replace(a, "^" + NAMED, "").alias("finding"))),
    )
    found = found.withColumn("place", F.explode(places)).select("*", "place.*")
    at = F.call_function("locate", F.col("whole"), F.col("text")) + F.length("whole") - F.length("finding")
    return found.select(
        "row_key",
        "path",
        "finding",
        F.substring("text", F.greatest(F.lit(1), at - CONTEXT), F.least(F.lit(CONTEXT), at - 1)).alias("before"),
        F.substring("text", at + F.length("finding"), F.lit(CONTEXT)).alias("after"),
    )


def row_key(text_col: str, path_col: str) -> Column:
    return F.xxhash64(text_col, F.col(path_col).cast("string")).alias("row_key")


def features(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with a ``features`` vector; ``words`` is the dictionary."""
    finding = F.col("finding")
    changes = F.regexp_count(finding, F.lit("[a-z](?![a-z])|[A-Z](?![A-Z])|[0-9](?![0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"))
    neighbour = lambda column, index: F.coalesce(F.element_at(F.regexp_extract_all(F.lower(column), F.lit(r"\p{L}{2,}"), 0), F.lit(index)), F.lit("-"))
    shaped = found.withColumns(
        {
            "size": F.length(finding).cast("double"),
            "changes": (changes - 1) / F.length(finding),
            "digits": F.regexp_count(finding, F.lit("[0-9]")) / F.length(finding),
            "folder": F.regexp_extract("path", r"^([^/]*)/", 1),
            "ending": F.regexp_extract("path", r"(\.[^./]+)$", 1),
            "assigned": F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double"),
            "quoted": F.col("before").rlike(r"[\"']$").cast("double"),
            "word_before": F.when(F.regexp_count("before", F.lit(r"\p{L}{2,}")) > 0, neighbour("before", -1)).otherwise("-"),
            "word_after": F.when(F.regexp_count("after", F.lit(r"\p{L}{2,}")) > 0, neighbour("after", 1)).otherwise("-"),
        }
    )
    parts = shaped.select("row_key", "finding", F.explode(F.array_distinct(F.regexp_extract_all(F.lower(finding), F.lit(WORD), 0))).alias("word"))
    covered = parts.join(words, "word").groupBy("row_key", "finding").agg(F.sum(F.length("word")).alias("covered"))
    shaped = shaped.join(covered, ["row_key", "finding"], "left")
    shaped = shaped.withColumn("covered", F.least(F.lit(1.0), F.coalesce("covered", F.lit(0)) / F.length(finding)))
    hasher = FeatureHasher(inputCols=["folder", "ending", "word_before", "word_after"], outputCol="hashed", numFeatures=HASHED)
    numbers = ["size", "changes", "digits", "covered", "assigned", "quoted"]
    return VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features").transform(hasher.transform(shaped)).drop(
        *numbers, "folder", "ending", "word_before", "word_after", "hashed"
    )


def rule_labels(found: DataFrame) -> DataFrame:
    """``found`` with a ``label``: 1 for assigned secrets and provider keys, 0 for numbers, UUIDs and harmless values, NULL for the rest.

    Without quotation marks, a value of letters alone or a short number is a
    word or an amount ("tokens: 512").
    """
    finding, named = F.col("finding"), F.col("before").rlike(ASSIGNED)
    plain = ~F.col("before").rlike(r"[\"']$") & finding.rlike(r"^([\p{L}_.]+|[0-9.]{1,11})$")
    harmless = named & (finding.rlike(HARMLESS_VALUES) | plain)
    secret = finding.rlike(KEY_FORMS) | (named & ~harmless)
    # "password=abc123" is one run of signs
    secret = secret | finding.rlike(r"(?i)^\w*(passw(or)?d|pwd|secret|token|key)=+\S{8,}")
    return found.withColumn("label", F.when(secret, 1.0).when(harmless | finding.rlike(PLAIN_FORMS), 0.0))


def train(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """The forest of at most ``LABELLED`` findings (``features``, ``label``); None unless both labels occur."""
    known = labelled.where("label is not null").select("features", "label", F.xxhash64("row_key", "finding").alias("order"))
    sample = known.orderBy("order").limit(LABELLED).select("features", "label").persist()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(sample)
    finally:
        sample.unpersist()


def scan(df: DataFrame, text_col: str, path_col: str, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of every text with the forest's verdict.

    Columns: ``row_key`` (see ``candidates``), ``finding``, ``score`` (0 to 1)
    and ``is_secret``. ``labelled`` holds reviewed findings: ``path``,
    ``finding``, ``before``, ``after`` and ``label``; without it, ``rule_labels``
    provides them. If they are all of one kind, their rule decides alone. NULL and empty
    texts have no candidates, a NULL path counts as empty, and rows that repeat
    are reported once.
    """
    checkpoint_root(df.sparkSession)
    words = dictionary(df, text_col)
    # Of several places of one candidate, the one after a telling name counts.
    place = F.struct(F.col("before").rlike(ASSIGNED).alias("named"), "path", "before", "after")
    found = candidates(df, text_col, path_col).groupBy("row_key", "finding").agg(F.max(place).alias("place"))
    found = features(found.select("row_key", "place.path", "finding", "place.before", "place.after"), words).checkpoint()
    known = rule_labels(found) if labelled is None else features(labelled.withColumn("row_key", F.xxhash64("path", "before")), words)
    forest = train(known)
    if forest is None:
        score = F.coalesce("label", F.lit(0.0))
        judged = rule_labels(found).withColumn("score", score)
    else:
        judged = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return judged.select("row_key", "finding", "score", (F.col("score") >= BORDER).alias("is_secret"))


def redact(df: DataFrame, found: DataFrame, text_col: str, path_col: str, mark: str = "[secret]") -> DataFrame:
    """``df`` with every secret of ``found`` replaced by ``mark``; rows and columns stay as they are."""
    secrets = found.where("is_secret").groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct(-F.length("finding"), "finding"))).alias("_secrets"))
    keyed = df.withColumn("_row_key", row_key(text_col, path_col))
    joined = keyed.join(secrets.withColumnRenamed("row_key", "_row_key"), "_row_key", "left")

    def blanked(text: Column, secret: Column) -> Column:
        literal = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal, F.lit(r"(?![\p{L}\p{N}])"))
        return F.when(F.length(secret) < ALONE, F.array_join(F.split(text, alone), mark)).otherwise(F.replace(text, secret, F.lit(mark)))

    clean = F.aggregate("_secrets", F.col(text_col), lambda text, s: blanked(text, s["finding"]))
    return joined.withColumn(text_col, F.coalesce(clean, F.col(text_col))).select(*df.columns)
