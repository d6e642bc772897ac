"""Catalogue listings, the service menu, catalogue loads and customer visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairtime.functions.ids import stable_id
from chairtime.functions.numeric import shortest_decimal_text
from chairtime.schema import WEEKDAYS

UNCATEGORIZED = "Uncategorized"
OWNER_PREFIX_LENGTH = 8


def _active(df: DataFrame) -> DataFrame:
    return df.filter(F.coalesce(F.col("is_active"), F.lit(False)))


def listing(df: DataFrame, order_by: list[str], active_only: bool = True) -> DataFrame:
    """A picker list: active rows (when the table has the flag) in display order, ties by id."""
    if active_only and "is_active" in df.columns:
        df = _active(df)
    return df.orderBy(*order_by, "id")


def category_pickers(service_categories: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Categories on offer in the service form (active ones) and the product form, numbered in display order."""
    columns = ("id", "name", "display_order")
    offered = _active(service_categories).select(F.lit("service").alias("picker"), *columns).unionByName(
        product_categories.select(F.lit("product").alias("picker"), *columns)
    )
    order = Window.partitionBy("picker").orderBy(F.col("display_order").asc_nulls_last(), "id")
    return offered.select("picker", F.row_number().over(order).alias("position"), F.col("id").alias("category_id"), "name")


CATEGORY_PICKERS_SQL = """
WITH offered AS (
    SELECT 'service' AS picker, id, name, display_order FROM service_categories WHERE is_active
    UNION ALL SELECT 'product', id, name, display_order FROM product_categories)
SELECT picker, CAST(row_number() OVER (PARTITION BY picker ORDER BY display_order NULLS LAST, id) AS INTEGER) AS position,
       id AS category_id, name
FROM offered
"""


def staff_listing(staff: DataFrame) -> DataFrame:
    """Active employees for pickers, by name."""
    return _active(staff).select("id", "name", "email", "phone", "role").orderBy("name", "id")


def service_catalog(services: DataFrame, categories: DataFrame) -> DataFrame:
    """Active services with their category (active or not) and the form label.

    The label is "category - name ($price)" with the price in its shortest
    decimal form and an empty category when there is none.
    """
    j = _active(services).join(
        categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")),
        "category_id",
        "left",
    )
    label = F.concat(
        F.coalesce(F.col("category_name"), F.lit("")),
        F.lit(" - "),
        F.col("name"),
        F.lit(" ($"),
        shortest_decimal_text(F.col("price")),
        F.lit(")"),
    )
    return j.select(
        "id",
        "name",
        F.col("price").cast("decimal(10,2)"),
        F.col("duration_minutes").cast("int"),
        F.col("display_order").cast("int"),
        "category_name",
        label.alias("label"),
    )


def services_by_category(services: DataFrame, categories: DataFrame) -> DataFrame:
    """The menu grouped by category name, services in display order.

    Categories sharing a name form one group; services without a known
    category go to 'Uncategorized'. The description is the first active
    category's with that name by (display_order, id).
    """
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    s = _active(services).join(cats, "category_id", "left").withColumn(
        "category_name", F.coalesce(F.col("category_name"), F.lit(UNCATEGORIZED))
    )
    groups = s.groupBy("category_name").agg(
        F.count(F.lit(1)).cast("long").alias("service_count"),
        F.array_sort(F.collect_list(F.struct("display_order", "id", "name"))).alias("_s"),
    )
    desc = (
        _active(categories)
        .groupBy(F.col("name").alias("category_name"))
        .agg(F.min_by("description", F.struct("display_order", "id")).alias("description"))
    )
    return groups.join(desc, "category_name", "left").select(
        "category_name",
        "description",
        "service_count",
        F.transform("_s", lambda x: x["name"]).alias("services"),
    )


def load_catalog(entries: DataFrame, categories: DataFrame, parent_col: str = "category_name") -> tuple[DataFrame, DataFrame]:
    """Resolve parents given by name to ids; reject names shared by several parents.

    An unknown or NULL name gives a NULL parent. Returns (rows, rejects).
    """
    by_name = categories.groupBy(F.col("name").alias(parent_col)).agg(
        F.count(F.lit(1)).alias("_n"), F.min("id").alias("_id")
    )
    j = entries.join(by_name, parent_col, "left")
    ambiguous = F.coalesce(F.col("_n"), F.lit(0)) > 1
    rows = j.filter(~ambiguous).select(
        "id", "name", F.when(F.col("_n") == 1, F.col("_id")).alias("category_id")
    )
    rejects = j.filter(ambiguous).select(
        F.col("id").alias("entry_id"), F.concat(F.lit("ambiguous category name: "), F.col(parent_col)).alias("reason")
    )
    return rows, rejects


def opening_hours(business_info: DataFrame) -> DataFrame:
    """One row per profile and weekday with the hours as written; profiles without hours have none."""
    days = F.array(*(F.struct(F.lit(d.title()).alias("day"), F.col(f"opening_hours.{d}").alias("hours")) for d in WEEKDAYS))
    return business_info.where("opening_hours is not null").select("id", "business_name", F.inline(days))


OPENING_HOURS_SQL = " UNION ALL ".join(
    f"SELECT id, business_name, '{d.title()}' AS day, opening_hours.{d} AS hours FROM business_info WHERE opening_hours IS NOT NULL"
    for d in WEEKDAYS
)


def customer_visits(customers: DataFrame, user_roles: DataFrame) -> DataFrame:
    """The visits each login may see: admins see all (with the owner's short id).

    Admin rows are the visits times the admins (a catalogue-sized list);
    everyone else sees only their own visits, found by an equi-join.
    """
    viewers = user_roles.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.coalesce(F.max(F.col("role") == "admin"), F.lit(False)).alias("is_admin")
    )
    cols = ["name", "email", "service", "service_price", "created_at"]
    admins = viewers.filter("is_admin").select(F.col("user_id").alias("viewer_id"))
    v = customers.select(F.col("id").alias("visit_id"), "user_id", *cols)
    admin_rows = v.crossJoin(admins).select(
        "viewer_id", "visit_id", *cols, F.substring("user_id", 1, OWNER_PREFIX_LENGTH).alias("owner_prefix")
    )
    own = viewers.filter(~F.col("is_admin")).select(F.col("user_id").alias("viewer_id"))
    own_rows = v.join(own, v["user_id"] == own["viewer_id"], "inner").select(
        "viewer_id", "visit_id", *cols, F.lit(None).cast("string").alias("owner_prefix")
    )
    return admin_rows.unionByName(own_rows)


def record_visits(entries: DataFrame, services: DataFrame, user: str, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Visits from the customer form, owned by the caller.

    The chosen active service's name and price are copied; text quantities or
    prices that do not parse become 0. Entries need name, phone, email and an
    active service. Returns (visits, rejects).
    """
    s = _active(services).select(
        F.col("id").alias("service_id"), F.col("name").alias("_svc_name"), F.col("price").alias("_svc_price")
    )
    j = entries.join(s, "service_id", "left")
    reasons = F.filter(
        F.array(
            *[F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit(f"{c} is required")) for c in ("name", "phone", "email")],
            F.when(F.col("_svc_name").isNull(), F.lit("service is not an active service")),
        ),
        lambda r: r.isNotNull(),
    )
    checked = j.withColumn("reasons", reasons)
    ok = checked.filter(F.size("reasons") == 0)
    visits = ok.select(
        stable_id("visit-form", "entry_id").alias("id"),
        F.lit(user).alias("user_id"),
        "name",
        "phone",
        "email",
        F.col("_svc_name").alias("service"),
        F.coalesce(F.col("product_used"), F.lit("")).alias("product_used"),
        F.coalesce(F.col("product_quantity_text").try_cast("decimal(18,4)"), F.lit(0)).cast("decimal(18,4)").alias("product_quantity"),
        F.col("_svc_price").cast("decimal(18,4)").alias("service_price"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    return visits, checked.filter(F.size("reasons") > 0).select("entry_id", "reasons")



# ---------------------------------------------------------------- reference SQL

STAFF_LISTING_SQL = "SELECT id, name, email, phone, role FROM staff WHERE is_active"

SERVICE_CATALOG_SQL = """
SELECT s.id, s.name, s.price, s.duration_minutes, s.display_order, c.name AS category_name,
       coalesce(c.name, '') || ' - ' || s.name || ' ($' || rtrim(rtrim(CAST(s.price AS VARCHAR), '0'), '.') || ')'
         AS label
FROM services s LEFT JOIN service_categories c ON c.id = s.category_id WHERE s.is_active
"""

SERVICES_BY_CATEGORY_SQL = """
WITH s AS (SELECT s.*, coalesce(c.name, 'Uncategorized') AS category_name
           FROM services s LEFT JOIN service_categories c ON c.id = s.category_id WHERE s.is_active),
d AS (SELECT name AS category_name, arg_min(description, (display_order, id)) AS description
      FROM service_categories WHERE is_active GROUP BY 1)
SELECT s.category_name, d.description, CAST(count(*) AS BIGINT) AS service_count,
       list(s.name ORDER BY s.display_order, s.id) AS services
FROM s LEFT JOIN d ON d.category_name = s.category_name GROUP BY s.category_name, d.description
"""

CUSTOMER_VISITS_SQL = """
WITH v AS (SELECT user_id AS viewer_id, bool_or(role = 'admin') AS is_admin FROM user_roles
           WHERE user_id IS NOT NULL GROUP BY 1)
SELECT v.viewer_id, c.id AS visit_id, c.name, c.email, c.service, c.service_price,
       c.created_at AT TIME ZONE 'UTC' AS created_at,
       CASE WHEN v.is_admin THEN substr(c.user_id, 1, 8) END AS owner_prefix
FROM v JOIN customers c ON v.is_admin OR c.user_id = v.viewer_id
"""
