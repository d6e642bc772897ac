"""New employees and catalogue rows: checks against what is stored, defaults, and the rows that go with them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.functions.ids import stable_id
from chairtime.operators.integrity import apply_defaults
from chairtime.operators.scheduling import assign_skills, expand_schedules
from chairtime.schema import RAW


def _unique(entries: DataFrame, stored: DataFrame, column: str, eligible: Column) -> DataFrame:
    """``entries`` with ``_clash``: why the value of ``column`` can't be taken, NULL if it can.

    Values belong to stored rows first, then to the earliest ``eligible`` entry
    by (submitted_at, entry_id). NULL never clashes.
    """
    taken = stored.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_stored", F.lit(True))
    own = F.struct("submitted_at", "entry_id")
    firsts = entries.where(eligible & F.col(column).isNotNull()).groupBy(column).agg(F.min(own).alias("_first"))
    known = entries.join(taken, column, "left").join(firsts, column, "left")
    clash = F.when(F.col("_stored"), F.lit(f"{column} is already stored")).when(
        own > F.col("_first"), F.lit(f"{column} was entered before")
    )
    return known.withColumn("_clash", clash).drop("_stored", "_first")


def _split(checked: DataFrame, reasons: Column, table: str, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Whole rows of ``table`` (with ``entry_id``) for entries without reasons, and the rejected entries."""
    checked = checked.withColumn("reasons", F.array_compact(reasons))
    accepted = apply_defaults(checked.where(F.size("reasons") == 0), table, now, "entry_id")
    return accepted.select("entry_id", *(f.name for f in RAW[table].fields)), checked.where(F.size("reasons") > 0).select("entry_id", "reasons")


def onboard_staff(entries: DataFrame, stored: DataFrame, services: DataFrame, now: dt.datetime) -> dict[str, DataFrame]:
    """Take on employees (entry_id, submitted_at and any columns of ``staff``).

    An email belongs to one employee. Returns the new rows of ``staff`` (with
    their entry_id), ``staff_schedules`` (the default shifts) and
    ``staff_services`` (every active service), and the ``rejects``.
    """
    checked = _unique(entries, stored, "email", F.lit(True))
    staff, rejects = _split(checked, F.array("_clash"), "staff", now)
    shifts, skills = expand_schedules(staff), assign_skills(staff, services)
    return {
        "staff": staff,
        "staff_schedules": shifts.withColumn("id", stable_id("shift", "staff_id", "day_of_week")),
        "staff_services": skills.withColumn("id", stable_id("skill", "staff_id", "service_id")),
        "rejects": rejects,
    }


def import_rows(
    entries: DataFrame, table: str, categories: DataFrame, now: dt.datetime, stored: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Whole rows of ``services`` or ``products`` from entries that name their category.

    Entries hold entry_id, submitted_at, category_name and any columns of the
    table; what they lack gets its default. An unknown category gives NULL, a
    name that several categories share rejects the entry. Products need a SKU
    that neither ``stored`` nor an entry accepted earlier has; blank ones are
    NULL. Returns (rows with their entry_id, rejects with every reason).
    """
    named = categories.groupBy(F.col("name").alias("category_name")).agg(F.count("*").alias("_named"), F.min("id").alias("category_id"))
    checked = entries.join(named, "category_name", "left")
    ambiguous = F.coalesce(F.col("_named") > 1, F.lit(False))
    reasons = [F.when(ambiguous, F.concat(F.lit("several categories are named "), "category_name"))]
    if stored is not None:
        checked = checked.withColumn("sku", F.when(F.trim("sku") != "", F.col("sku")))
        checked = _unique(checked, stored, "sku", ~ambiguous)
        reasons.append(F.col("_clash"))
    return _split(checked, F.array(*reasons), table, now)


def empty_stock(products: DataFrame, now: dt.datetime) -> DataFrame:
    """A stock row of 0 for each new product."""
    none = F.lit(0)
    rows = products.select(
        F.col("id").alias("product_id"), none.alias("current_stock"), none.alias("reserved_stock"), none.alias("available_stock")
    )
    return apply_defaults(rows, "inventory", now, "product_id").select(*(f.name for f in RAW["inventory"].fields))
