"""Conversations as training texts that fit a token budget.

Prefix sums over the tokens of the turns cut a conversation into windows of
whole turns. Every window starts with the system turn and repeats a few turns
before it as context. Only the assistant's words bear loss, and only where they
come first: repeated turns are masked.

A turn is written ``<|turn|>role<|says|>text<|end|>``. Inside roles and texts a
backslash goes between ``<`` and ``|`` (one more if some are there already), so
no text can hold a marker and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def opening(role: Column) -> Column:
    """What stands before the text of a turn."""
    return F.concat(F.lit(TURN), escape(role), F.lit(SAYS))


def most_tokens(written: Column) -> Column:
    """The most tokens that any byte-level tokenizer makes of a text: one a byte.

    It holds for every script. English takes about four bytes a token, so a
    window of English fills about a quarter of its budget in real tokens.
    """
    return F.octet_length(written).cast("long")


def windows(
    turns: DataFrame, budget: int = 8192, history_turns: int = 2, history_budget: int = 1024, count_tokens=most_tokens
) -> DataFrame:
    """Format turns (conv_id, turn, role, text) into one row per window.

    Columns: conv_id, ``window`` (from 1), ``formatted``, ``loss_spans`` (start
    and length in characters of ``formatted``) and ``repeated`` (how many turns
    at its start repeat earlier ones). A window holds at most ``budget`` tokens
    unless its system turn or a single turn is longer; such a turn stays whole in a
    window of its own. ``count_tokens`` counts a turn as written, markers
    included; a tokenizer's own count fills windows better. NULL roles and texts count as empty, NULL turn numbers
    come first, turns with one number are ordered by role and text, and repeated
    rows are turns of their own. Other columns are left out.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(W.unboundedPreceding, 0)
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("tokens", count_tokens(F.concat(opening(F.col("role")), escape(F.col("text")), F.lit(END)))).withColumn("n", F.row_number().over(order))
    system = (F.col("n") == 1) & (F.col("role") == "system")
    rows = rows.withColumns({"system": system, "head": F.first(F.when(system, F.struct("role", "text", "tokens"))).over(so_far)})
    # Turns of up to half the room are cut by the prefix sum; each longer one
    # stands alone. Either way a window stays within the room.
    room = F.greatest(F.lit(2), budget - history_budget - F.coalesce("head.tokens", F.lit(0)))
    rows = rows.withColumn("half", F.floor(room / 2)).withColumn("long", ~F.col("system") & (F.col("tokens") > F.col("half")))
    short = F.when(~F.col("system") & ~F.col("long"), F.col("tokens")).otherwise(0)
    rows = rows.withColumns(
        {
            "through": F.sum("tokens").over(so_far),
            "cell": F.struct(
                F.sum(F.col("long").cast("int")).over(so_far), "long", F.floor((F.sum(short).over(so_far) - 1) / F.col("half"))
            ),
        }
    )
    starts = ~F.col("system") & (F.lag("system").over(order) | F.lag("cell").over(order).isNull() | (F.col("cell") != F.lag("cell").over(order)))
    rows = rows.withColumn("starts", starts)
    rows = rows.withColumn("window", F.greatest(F.lit(1), F.sum(F.col("starts").cast("int")).over(so_far)))

    def repeated_in(distance: int) -> Column:
        later = F.lead(F.struct("starts", "window", (F.col("through") - F.col("tokens")).alias("before")), distance).over(order)
        fits = later["before"] - F.col("through") + F.col("tokens") <= history_budget
        return F.when(later["starts"] & fits & ~F.col("system"), later["window"])

    places = F.array_compact(F.array("window", *(repeated_in(d) for d in range(1, history_turns + 1))))
    rows = rows.withColumns({"own": F.col("window"), "places": places})
    rows = rows.select("conv_id", "n", "role", "text", "head", "own", F.explode("places").alias("window"))
    new = F.col("own") == F.col("window")
    piece = F.struct("n", opening(F.col("role")).alias("start"), escape(F.col("text")).alias("text"), new.alias("new"), (new & (F.col("role") == "assistant")).alias("loss"))
    grouped = rows.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(piece)).alias("pieces"), F.first("head").alias("head"))
    again = F.col("head").isNotNull() & (F.col("window") > 1)
    head = F.when(again, F.concat(opening(F.col("head.role")), escape(F.col("head.text")), F.lit(END))).otherwise("")
    empty = F.struct(F.char_length("before").alias("at"), F.expr("array()").cast("array<struct<start:int,length:int>>").alias("spans"))

    def mark(state: Column, p: Column) -> Column:
        begin, size = state["at"] + F.char_length(p["start"]), F.char_length(p["text"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        spans = F.when(p["loss"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + size + len(END)).alias("at"), spans.alias("spans"))

    return grouped.withColumn("before", head).select(
        "conv_id",
        "window",
        F.concat("before", F.array_join(F.transform("pieces", lambda p: F.concat(p["start"], p["text"], F.lit(END))), "")).alias("formatted"),
        F.aggregate("pieces", empty, mark)["spans"].alias("loss_spans"),
        (F.size(F.filter("pieces", lambda p: ~p["new"])) + again.cast("int")).alias("repeated"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per window: its new ``turns`` (role, text) and the texts under its loss mask, all unescaped."""
    parts = F.filter(F.split("formatted", r"<\|end\|>"), lambda p: p != "")
    turn = lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, F.lit(len(TURN) + 1), F.char_length(p)), SAYS, 1)).alias("role"),
        unescape(F.substring_index(p, SAYS, -1)).alias("text"),
    )
    new = F.slice(parts, F.col("repeated") + 1, F.greatest(F.size(parts) - F.col("repeated"), F.lit(0)))
    loss = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    return formatted.select("conv_id", "window", "formatted", F.transform(new, turn).alias("turns"), loss.alias("loss_texts"))
