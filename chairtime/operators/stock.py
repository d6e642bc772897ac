"""The stock ledger: signed movements folded into per-product balances.

The balance rule is the one a row trigger applies to each movement in
(created_at, id) order:

* a product with an opening (snapshot) row takes every movement;
* a product without one loses every movement before its first inbound
  movement (purchase or return); that movement creates the row (reserved 0,
  no dates) and every later movement applies;
* a purchase other than the creating one sets ``last_restock_date``, a sale
  sets ``last_sale_date``; stock may go negative.

Only the position of each product's first inbound movement depends on order,
so the fold is written as aggregations: the minimum (created_at, id) of
inbound rows per product, a join of that (one row per product) back to the
ledger, and sums and maxima of the applied rows. Aggregations combine
map-side, so a product holding a large share of the ledger never lands whole
in one task, and no per-product sort is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairtime.functions.numeric import TOTAL, nonzero
from chairtime.functions.sqltext import half_up, hundredths, utc_ts
from chairtime.schema import INBOUND_MOVEMENT_TYPES, MOVEMENT_TYPES

#: Parts that a product's ledger rows are dealt to when they meet the product's own row.
LEDGER_PARTS = 32

BALANCE_COLUMNS = [
    "product_id",
    "current_stock",
    "reserved_stock",
    "available_stock",
    "last_restock_date",
    "last_sale_date",
]


def _key() -> Column:
    return F.struct(F.col("created_at"), F.col("id"))


def ledger_rows(movements: DataFrame) -> DataFrame:
    """Movements that name a product, each id once."""
    return (
        movements.filter(F.col("product_id").isNotNull())
        .select("id", "product_id", "movement_type", "quantity", "created_at")
        .distinct()
    )


def snapshot_rows(inventory: DataFrame) -> DataFrame:
    return inventory.filter(F.col("product_id").isNotNull()).select(
        "product_id",
        "current_stock",
        "reserved_stock",
        "available_stock",
        "last_restock_date",
        "last_sale_date",
    )


def classify_movements(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Every ledger row with its fate under the fold.

    Adds ``has_snapshot``, ``first_inbound`` (the product's earliest inbound
    (created_at, id), or NULL), ``applied`` and ``creates_row``.
    """
    m = ledger_rows(movements)
    snap = snapshot_rows(inventory).select("product_id", F.lit(True).alias("has_snapshot"))
    first = (
        m.filter(F.col("movement_type").isin(*INBOUND_MOVEMENT_TYPES))
        .groupBy("product_id")
        .agg(F.min(_key()).alias("first_inbound"))
    )
    # A few products can hold much of the ledger. Their rows are dealt to
    # several parts, each of which meets its own copy of the product's row.
    parts = F.explode(F.sequence(F.lit(0), F.lit(LEDGER_PARTS - 1)))
    products = snap.join(first, "product_id", "full").withColumn("part", parts)
    c = m.withColumn("part", F.pmod(F.hash("id"), F.lit(LEDGER_PARTS))).join(products, ["product_id", "part"], "left")
    has = F.coalesce(F.col("has_snapshot"), F.lit(False))
    applied = has | (F.col("first_inbound").isNotNull() & (_key() >= F.col("first_inbound")))
    creates = ~has & (_key() == F.col("first_inbound"))
    return c.select(
        "id",
        "product_id",
        "movement_type",
        "quantity",
        "created_at",
        has.alias("has_snapshot"),
        "first_inbound",
        applied.alias("applied"),
        F.coalesce(creates, F.lit(False)).alias("creates_row"),
    )


def fold_applied(classified: DataFrame) -> DataFrame:
    """Per product: applied quantity and the dates the applied rows set."""
    a = classified.filter(F.col("applied"))
    return a.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("delta"),
        F.max(
            F.when((F.col("movement_type") == "purchase") & ~F.col("creates_row"), F.col("created_at"))
        ).alias("restock_at"),
        F.max(F.when(F.col("movement_type") == "sale", F.col("created_at"))).alias("sale_at"),
        F.max(F.col("creates_row")).alias("created"),
    )


def apply_movements(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Balances after folding the ledger into the opening snapshot.

    One row per product in the snapshot or created by an inbound movement;
    untouched snapshot rows keep their values.
    """
    folded = fold_applied(classify_movements(inventory, movements))
    snap = snapshot_rows(inventory).withColumn("in_snapshot", F.lit(True))
    j = snap.join(folded, "product_id", "full").filter(
        F.col("in_snapshot") | F.coalesce(F.col("created"), F.lit(False))
    )
    in_snap = F.coalesce(F.col("in_snapshot"), F.lit(False))
    touched = F.col("delta").isNotNull()
    current = (F.coalesce(F.col("current_stock").cast("long"), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0))).cast("int")
    reserved = F.when(in_snap, F.col("reserved_stock")).otherwise(F.lit(0)).cast("int")
    return j.select(
        "product_id",
        current.alias("current_stock"),
        reserved.alias("reserved_stock"),
        F.when(in_snap & ~touched, F.col("available_stock"))
        .otherwise(current - reserved)
        .cast("int")
        .alias("available_stock"),
        F.coalesce(F.col("restock_at"), F.col("last_restock_date")).alias("last_restock_date"),
        F.coalesce(F.col("sale_at"), F.col("last_sale_date")).alias("last_sale_date"),
    )


def lost_movements(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Movements the fold ignores: before a missing product row is created."""
    c = classify_movements(inventory, movements)
    return c.filter(~F.col("applied")).select(
        F.col("id").alias("movement_id"), "product_id", "movement_type", "quantity", "created_at"
    )


def stock_balance_history(inventory: DataFrame, movements: DataFrame, chunk: str = "day") -> DataFrame:
    """Running balance after every applied movement, per product.

    A distributed prefix sum: running sums within (product, chunk of time),
    plus an offset per chunk from the sums of earlier chunks. A product with a
    large share of the ledger is thus spread over many window partitions, and
    the per-chunk totals (products x chunks) are small.
    """
    c = classify_movements(inventory, movements).filter(F.col("applied"))
    opening = snapshot_rows(inventory).select("product_id", F.col("current_stock").cast("long").alias("opening"))
    # Rows without a time sort first; give them their own (earliest) chunk so
    # the chunk stays a plain equi-join key.
    c = c.withColumn(
        "chunk", F.coalesce(F.date_trunc(chunk, "created_at"), F.lit(dt.datetime(1, 1, 1)).cast("timestamp"))
    )
    local = F.sum(F.col("quantity").cast("long")).over(
        Window.partitionBy("product_id", "chunk")
        .orderBy(F.col("created_at").asc_nulls_first(), F.col("id").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_local = c.withColumn("local", local)
    totals = c.groupBy("product_id", "chunk").agg(F.sum(F.col("quantity").cast("long")).alias("chunk_total"))
    offsets = totals.select(
        "product_id",
        "chunk",
        F.coalesce(
            F.sum("chunk_total").over(
                Window.partitionBy("product_id")
                .orderBy(F.col("chunk").asc())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("offset"),
    )
    j = with_local.join(offsets, ["product_id", "chunk"], "left").join(opening, "product_id", "left")
    return j.select(
        F.col("id").alias("movement_id"),
        "product_id",
        "created_at",
        "quantity",
        (F.coalesce(F.col("opening"), F.lit(0)) + F.col("offset") + F.col("local")).cast("long").alias("balance_after"),
    )


def month_end_stock_value(inventory, movements, products, first_month_end, last_month_end) -> DataFrame:
    """Units and value at cost and retail at every month end in the range.

    A balance at month end M is the fold over movements created before the
    midnight after M. Stock and its value add up over products and months, so
    the ledger is summed per (product, month), priced, summed per month and then
    added up from month to month. What lies before the range counts as of its
    first month; months before any stock have no row.
    """
    first = first_month_end if isinstance(first_month_end, dt.date) else dt.date.fromisoformat(first_month_end)
    last = last_month_end if isinstance(last_month_end, dt.date) else dt.date.fromisoformat(last_month_end)
    n_months = (last.year - first.year) * 12 + (last.month - first.month)
    opens = F.last_day(F.lit(first))
    # A movement without a time is never "before" a month end.
    applied = classify_movements(inventory, movements.filter(F.col("created_at").isNotNull())).filter("applied")
    month = F.greatest(F.last_day(F.to_date("created_at")), opens).alias("month_end")
    moved = applied.groupBy("product_id", month).agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    opening = snapshot_rows(inventory).select("product_id", opens.alias("month_end"), F.col("current_stock").cast("long").alias("units"))
    prices = products.select(F.col("id").alias("product_id"), F.coalesce("cost_price", F.lit(0)).alias("cost_price"), "unit_price")
    changes = moved.unionByName(opening).join(prices, "product_id").groupBy("month_end").agg(
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("cost_price")).alias("cost_value"),
        F.sum(F.col("units") * F.col("unit_price")).alias("retail_value"),
    )
    ends = F.transform(F.sequence(F.lit(0), F.lit(n_months)), lambda i: F.last_day(F.add_months(F.lit(first.replace(day=1)), i)))
    months = inventory.sparkSession.range(1).select(F.explode(ends).alias("month_end"))
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    return months.join(changes, "month_end", "left").select(
        "month_end",
        total("units").cast("long").alias("units"),
        F.coalesce(total("cost_value"), F.lit(0)).cast(TOTAL).alias("cost_value"),
        F.coalesce(total("retail_value"), F.lit(0)).cast(TOTAL).alias("retail_value"),
    ).filter("units is not null")


def with_generated(df: DataFrame, table: str) -> DataFrame:
    """Recompute stored generated columns after a write."""
    if table == "inventory":
        return df.withColumn("available_stock", (F.col("current_stock") - F.col("reserved_stock")).cast("int"))
    if table == "supplier_order_items":
        return df.withColumn("total_cost", (F.col("quantity") * F.col("unit_cost")).cast("decimal(20,2)"))
    return df


# ---------------------------------------------------------------- reports on balances


def top_moving_products(movements, products, as_of, days: int = 30, limit: int = 5) -> DataFrame:
    """Product names with the most units sold since midnight of as_of - days.

    No upper bound on time; equal names (exact) merge; ties go to the name.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    since = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    s = (
        movements.filter((F.col("movement_type") == "sale") & (F.col("created_at") >= F.lit(since).cast("timestamp")))
        .select("id", "product_id", "quantity")
        .distinct()
        .groupBy("product_id")
        .agg(F.sum(F.abs(F.col("quantity").cast("long"))).alias("units"))
    )
    named = s.join(products.select(F.col("id").alias("product_id"), "name"), "product_id", "inner")
    by_name = named.groupBy("name").agg(F.sum("units").cast("long").alias("quantity_sold"))
    order = [F.col("quantity_sold").desc(), F.col("name").asc()]
    return by_name.orderBy(*order).limit(limit).select(
        "name", "quantity_sold", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def inventory_summary(products, balances, movements, as_of, days: int = 30, limit: int = 5) -> DataFrame:
    """Counts and stock value over active products that have a balance row."""
    j = products.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(
        F.col("id").alias("product_id"), "cost_price", "unit_price", "low_stock_threshold"
    ).join(balances.select("product_id", "current_stock"), "product_id", "inner")
    stock = F.col("current_stock")
    inv_value = F.sum(stock * F.coalesce(F.col("cost_price"), F.lit(0)))
    retail = F.sum(stock * F.col("unit_price"))
    summary = j.agg(
        F.count(F.lit(1)).cast("long").alias("total_products"),
        F.count(F.when((stock > 0) & (stock <= F.col("low_stock_threshold")), 1)).cast("long").alias("low_stock_count"),
        F.count(F.when(stock == 0, 1)).cast("long").alias("out_of_stock_count"),
        inv_value.cast(TOTAL).alias("total_inventory_value"),
        retail.cast(TOTAL).alias("total_retail_value"),
        (retail - inv_value).cast(TOTAL).alias("potential_profit"),
    )
    movers = top_moving_products(movements, products, as_of, days, limit).agg(
        F.array_sort(F.collect_list(F.struct("rank", "name", "quantity_sold"))).alias("m")
    )
    nested = F.when(
        F.size("m") > 0,
        F.transform("m", lambda x: F.struct(x["name"].alias("name"), x["quantity_sold"].alias("quantity_sold"))),
    )
    # Both sides are single-row aggregates.
    return summary.crossJoin(movers).select(
        "total_products",
        "low_stock_count",
        "out_of_stock_count",
        "total_inventory_value",
        "total_retail_value",
        "potential_profit",
        nested.alias("top_moving_products"),
    )


def low_stock_products(products, balances, categories) -> DataFrame:
    """Active products with a balance at or below a (non-NULL) threshold."""
    j = (
        products.filter(F.coalesce(F.col("is_active"), F.lit(False)))
        .select(
            F.col("id").alias("product_id"),
            F.col("name").alias("product_name"),
            "sku",
            "category_id",
            F.col("low_stock_threshold").alias("threshold"),
        )
        .join(balances.select("product_id", "current_stock"), "product_id", "inner")
        .filter(F.col("current_stock") <= F.col("threshold"))
        .join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")), "category_id", "left")
    )
    return j.select(
        "product_id", "product_name", "sku", F.col("current_stock").cast("int"), F.col("threshold").cast("int"), "category_name"
    ).orderBy(F.col("current_stock").asc(), F.col("product_id").asc())


def product_stock_status(products, categories, balances) -> DataFrame:
    """Every product with its balance (0 when missing) and a status label."""
    stock = F.coalesce(F.col("current_stock"), F.lit(0))
    j = (
        products.select(
            F.col("id").alias("product_id"),
            F.col("name").alias("product_name"),
            "category_id",
            "unit_price",
            "low_stock_threshold",
        )
        .join(balances.select("product_id", "current_stock"), "product_id", "left")
        .join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")), "category_id", "left")
    )
    status = (
        F.when(stock == 0, "Out of Stock")
        .when(stock <= F.coalesce(F.col("low_stock_threshold"), F.lit(0)), "Low Stock")
        .otherwise("In Stock")
    )
    return j.select(
        "product_id",
        "product_name",
        "category_name",
        F.col("unit_price").cast("decimal(10,2)"),
        stock.cast("int").alias("current_stock"),
        status.alias("status"),
    )


def stock_overview(products, categories, balances) -> DataFrame:
    """Headline numbers over all products, active or not."""
    stock = F.coalesce(F.col("current_stock"), F.lit(0))
    j = products.select(F.col("id").alias("product_id"), "unit_price", "low_stock_threshold").join(
        balances.select("product_id", "current_stock"), "product_id", "left"
    )
    head = j.agg(
        F.count(F.lit(1)).cast("long").alias("total_products"),
        F.count(F.when(stock <= F.coalesce(F.col("low_stock_threshold"), F.lit(0)), 1)).cast("long").alias("low_stock_items"),
        F.coalesce(F.sum(stock * F.col("unit_price")), F.lit(0)).cast(TOTAL).alias("total_value"),
    )
    n_categories = categories.agg(F.count(F.lit(1)).cast("long").alias("categories"))
    # Both sides are single-row aggregates.
    return head.crossJoin(n_categories)


def recent_movements(movements, products, limit: int = 10) -> DataFrame:
    """The newest ledger rows (ties to the larger id), with product name."""
    newest_first = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    # Copies share a rank, so every task sends on its newest few ids alone, and copies are removed from those.
    columns = movements.select("id", "product_id", "movement_type", "quantity", "created_at")
    newest = columns.withColumn("rank", F.dense_rank().over(newest_first)).filter(F.col("rank") <= limit).distinct()
    j = newest.join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id", "left")
    return j.select(
        F.col("rank").cast("int"),
        "id",
        "product_id",
        "product_name",
        "movement_type",
        "quantity",
        "created_at",
        (F.col("quantity") > 0).alias("is_inbound"),
        F.abs("quantity").cast("int").alias("abs_quantity"),
    )


# ---------------------------------------------------------------- writes


def record_movements(entries: DataFrame, user: str, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Typed stock entries to signed ledger rows.

    Purchases and returns keep the typed quantity; sales, adjustments and
    damage are negated (a typed negative becomes positive). Returns
    (accepted rows, rejected entries with reasons).
    """
    e = entries.distinct()
    reasons = F.filter(
        F.array(
            F.when(F.col("product_id").isNull(), F.lit("product_id is required")),
            F.when(
                F.col("movement_type").isNull() | ~F.col("movement_type").isin(*MOVEMENT_TYPES),
                F.lit("movement_type is not one of " + ", ".join(MOVEMENT_TYPES)),
            ),
        ),
        lambda r: r.isNotNull(),
    )
    checked = e.withColumn("reasons", reasons)
    ok = checked.filter(F.size("reasons") == 0)
    signed = F.when(F.col("movement_type").isin(*INBOUND_MOVEMENT_TYPES), F.col("quantity")).otherwise(-F.col("quantity"))
    accepted = ok.select(
        "entry_id",
        "product_id",
        "movement_type",
        signed.cast("int").alias("quantity"),
        F.lit(user).alias("created_by"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    rejected = checked.filter(F.size("reasons") > 0).select("entry_id", "reasons")
    return accepted, rejected


def open_inventory(products: DataFrame, quantity: int = 50) -> DataFrame:
    """An opening balance for every product, with no ledger entry."""
    return products.select(
        F.col("id").alias("product_id"),
        F.lit(quantity).cast("int").alias("current_stock"),
        F.lit(0).cast("int").alias("reserved_stock"),
        F.lit(quantity).cast("int").alias("available_stock"),
    )


def _blank(c: str) -> Column:
    return F.trim(F.col(c)) == ""


def register_products(entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add products in (created_at, id) order, each with an empty stock row.

    Blank category or SKU becomes NULL. An entry is rejected when its name is
    blank or its SKU equals that of an earlier accepted entry (NULL SKUs never
    clash). The earliest entry per SKU is found by aggregation, not by a sort
    of each SKU group. Returns (products, stock rows, rejected entries).
    """
    e = entries.withColumns(
        {
            "category_id": F.when(_blank("category_id"), None).otherwise(F.col("category_id")),
            "sku": F.when(_blank("sku"), None).otherwise(F.col("sku")),
        }
    )
    named = e.filter(F.col("name").isNotNull() & ~_blank("name"))
    first_per_sku = (
        named.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.min(F.struct(F.col("created_at"), F.col("id"))).alias("first"))
    )
    j = e.join(first_per_sku, "sku", "left")
    name_ok = F.col("name").isNotNull() & ~_blank("name")
    sku_ok = F.col("sku").isNull() | (F.struct(F.col("created_at"), F.col("id")) == F.col("first"))
    reasons = F.filter(
        F.array(
            F.when(~name_ok, F.lit("name is required")),
            F.when(name_ok & ~sku_ok, F.lit("sku already registered")),
        ),
        lambda r: r.isNotNull(),
    )
    checked = j.withColumn("reasons", reasons)
    accepted = checked.filter(F.size("reasons") == 0).drop("first", "reasons")
    stock_rows = accepted.select(
        F.col("id").alias("product_id"),
        F.lit(0).cast("int").alias("current_stock"),
        F.lit(0).cast("int").alias("reserved_stock"),
        F.lit(0).cast("int").alias("available_stock"),
    )
    rejected = checked.filter(F.size("reasons") > 0).select(F.col("id").alias("entry_id"), "reasons")
    return accepted, stock_rows, rejected


def append_movements_once(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """The ledger plus every batch row whose id it lacks, each id once."""
    fresh = batch.join(ledger.select("id").distinct(), "id", "left_anti").dropDuplicates(["id"])
    return ledger.dropDuplicates(["id"]).unionByName(fresh)


def validate_movements(batch: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a delivered batch into acceptable movements and rejects with reasons."""
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    j = batch.join(known, "product_id", "left")
    reasons = F.filter(
        F.array(
            F.when(
                F.col("movement_type").isNull() | ~F.col("movement_type").isin(*MOVEMENT_TYPES),
                F.lit("movement_type not allowed"),
            ),
            F.when(F.col("product_id").isNull(), F.lit("product_id is required")),
            F.when(F.col("product_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown product")),
        ),
        lambda r: r.isNotNull(),
    )
    checked = j.withColumn("reasons", reasons).drop("_known")
    ok = checked.filter(F.size("reasons") == 0).drop("reasons")
    bad = checked.filter(F.size("reasons") > 0)
    return ok, bad


# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) stating the fold row by row, as the trigger
# applies it: a running count of inbound movements per product in
# (created_at, id) order decides which movements apply.


def _fold_sql(movement_filter: str = "TRUE", part: str = "", accepted: str = "TRUE") -> str:
    """CTEs ``snap``, ``o`` (movements with running inbound count k) and ``ap`` (applied ones)."""
    by = f"{part}, " if part else ""
    src = f"months JOIN m0 ON {movement_filter}" if part else f"m0 WHERE {movement_filter}"
    cols = f"{part}, m0.*" if part else "m0.*"
    return f"""
m0 AS (SELECT DISTINCT id, product_id, movement_type, quantity, created_at FROM stock_movements
       WHERE product_id IS NOT NULL AND {accepted}),
snap AS (SELECT product_id, current_stock, reserved_stock, available_stock, last_restock_date, last_sale_date
         FROM inventory WHERE product_id IS NOT NULL),
mv AS (SELECT {cols} FROM {src}),
o AS (
  SELECT mv.*, (s.product_id IS NOT NULL) AS has_snap,
         sum(CASE WHEN movement_type IN ('purchase', 'return') THEN 1 ELSE 0 END)
           OVER (PARTITION BY {by}mv.product_id ORDER BY created_at NULLS FIRST, id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM mv LEFT JOIN snap s ON s.product_id = mv.product_id),
ap AS (
  SELECT *, (NOT has_snap AND k = 1 AND movement_type IN ('purchase', 'return')) AS creates
  FROM o WHERE has_snap OR k >= 1)"""


_BALANCES_SELECT = f"""
agg AS (
  SELECT product_id, sum(quantity) AS delta,
         max(CASE WHEN movement_type = 'purchase' AND NOT creates THEN created_at END) AS rs,
         max(CASE WHEN movement_type = 'sale' THEN created_at END) AS sl,
         bool_or(creates) AS created
  FROM ap GROUP BY 1),
bal AS (
  SELECT coalesce(s.product_id, a.product_id) AS product_id,
         CAST(coalesce(s.current_stock, 0) + coalesce(a.delta, 0) AS INTEGER) AS current_stock,
         CAST(CASE WHEN s.product_id IS NOT NULL THEN s.reserved_stock ELSE 0 END AS INTEGER) AS reserved_stock,
         CAST(CASE WHEN s.product_id IS NOT NULL AND a.delta IS NULL THEN s.available_stock
                   ELSE coalesce(s.current_stock, 0) + coalesce(a.delta, 0)
                        - CASE WHEN s.product_id IS NOT NULL THEN s.reserved_stock ELSE 0 END END AS INTEGER)
           AS available_stock,
         {utc_ts('coalesce(a.rs, s.last_restock_date)')} AS last_restock_date,
         {utc_ts('coalesce(a.sl, s.last_sale_date)')} AS last_sale_date
  FROM snap s FULL JOIN agg a ON a.product_id = s.product_id
  WHERE s.product_id IS NOT NULL OR a.created)"""

BALANCES_CTE = "WITH " + _fold_sql() + "," + _BALANCES_SELECT

# Balances over only the movements a checked delivery accepts.
ACCEPTED_BALANCES_SQL = (
    "WITH "
    + _fold_sql(
        accepted="movement_type IN ('purchase', 'sale', 'adjustment', 'return', 'damage') "
        "AND product_id IN (SELECT id FROM products)"
    )
    + ","
    + _BALANCES_SELECT
    + "\nSELECT * FROM bal"
)

APPLY_MOVEMENTS_SQL = BALANCES_CTE + "\nSELECT * FROM bal"

LOST_MOVEMENTS_SQL = (
    "WITH "
    + _fold_sql()
    + f"""
SELECT id AS movement_id, product_id, movement_type, quantity, {utc_ts('created_at')} AS created_at
FROM o WHERE NOT has_snap AND k = 0"""
)

STOCK_BALANCE_HISTORY_SQL = (
    "WITH "
    + _fold_sql()
    + f"""
SELECT ap.id AS movement_id, ap.product_id, {utc_ts('ap.created_at')} AS created_at, ap.quantity,
       CAST(coalesce(s.current_stock, 0) + sum(ap.quantity) OVER (
         PARTITION BY ap.product_id ORDER BY ap.created_at NULLS FIRST, ap.id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance_after
FROM ap LEFT JOIN snap s ON s.product_id = ap.product_id"""
)

MONTH_END_STOCK_VALUE_SQL = (
    "WITH months AS (SELECT CAST(last_day(DATE '2024-01-01' + to_months(CAST(i AS INTEGER))) AS DATE) AS month_end "
    "FROM range(18) t(i)),"
    + _fold_sql("(m0.created_at AT TIME ZONE 'UTC') < CAST(months.month_end + 1 AS TIMESTAMP)", "month_end")
    + """,
agg AS (
  SELECT month_end, product_id, sum(quantity) AS delta, bool_or(creates) AS created FROM ap GROUP BY 1, 2),
bal AS (
  SELECT months.month_end, s.product_id, s.current_stock + coalesce(a.delta, 0) AS stock
  FROM months CROSS JOIN snap s LEFT JOIN agg a ON a.month_end = months.month_end AND a.product_id = s.product_id
  UNION ALL
  SELECT a.month_end, a.product_id, a.delta FROM agg a
  WHERE a.created AND a.product_id NOT IN (SELECT product_id FROM snap))
SELECT b.month_end, CAST(sum(b.stock) AS BIGINT) AS units,
       CAST(coalesce(sum(b.stock * coalesce(p.cost_price, 0)), 0) AS DECIMAL(20,2)) AS cost_value,
       CAST(coalesce(sum(b.stock * p.unit_price), 0) AS DECIMAL(20,2)) AS retail_value
FROM bal b JOIN products p ON p.id = b.product_id GROUP BY 1"""
)

LOW_STOCK_PRODUCTS_SQL = (
    BALANCES_CTE
    + """
SELECT p.id AS product_id, p.name AS product_name, p.sku, b.current_stock,
       p.low_stock_threshold AS threshold, c.name AS category_name
FROM products p JOIN bal b ON b.product_id = p.id LEFT JOIN product_categories c ON c.id = p.category_id
WHERE p.is_active AND b.current_stock <= p.low_stock_threshold"""
)

PRODUCT_STOCK_STATUS_SQL = (
    BALANCES_CTE
    + """
SELECT p.id AS product_id, p.name AS product_name, c.name AS category_name, p.unit_price,
       CAST(coalesce(b.current_stock, 0) AS INTEGER) AS current_stock,
       CASE WHEN coalesce(b.current_stock, 0) = 0 THEN 'Out of Stock'
            WHEN coalesce(b.current_stock, 0) <= coalesce(p.low_stock_threshold, 0) THEN 'Low Stock'
            ELSE 'In Stock' END AS status
FROM products p LEFT JOIN bal b ON b.product_id = p.id LEFT JOIN product_categories c ON c.id = p.category_id"""
)

STOCK_OVERVIEW_SQL = (
    BALANCES_CTE
    + """
SELECT CAST(count(*) AS BIGINT) AS total_products,
       CAST(count(*) FILTER (WHERE coalesce(b.current_stock, 0) <= coalesce(p.low_stock_threshold, 0)) AS BIGINT)
         AS low_stock_items,
       CAST(coalesce(sum(coalesce(b.current_stock, 0) * p.unit_price), 0) AS DECIMAL(20,2)) AS total_value,
       (SELECT CAST(count(*) AS BIGINT) FROM product_categories) AS categories
FROM products p LEFT JOIN bal b ON b.product_id = p.id"""
)

TOP_MOVING_PRODUCTS_SQL = """
WITH m AS (SELECT DISTINCT id, product_id, quantity FROM stock_movements
           WHERE movement_type = 'sale' AND created_at >= TIMESTAMPTZ '2025-05-31 00:00:00+00')
SELECT p.name, CAST(sum(abs(m.quantity)) AS BIGINT) AS quantity_sold,
       CAST(row_number() OVER (ORDER BY sum(abs(m.quantity)) DESC, p.name) AS INTEGER) AS rank
FROM m JOIN products p ON p.id = m.product_id GROUP BY p.name ORDER BY quantity_sold DESC, p.name LIMIT 5
"""

INVENTORY_SUMMARY_SQL = (
    BALANCES_CTE
    + f""",
j AS (SELECT b.current_stock AS st, p.cost_price, p.unit_price, p.low_stock_threshold AS th
      FROM products p JOIN bal b ON b.product_id = p.id WHERE p.is_active),
t AS ({TOP_MOVING_PRODUCTS_SQL})
SELECT CAST(count(*) AS BIGINT) AS total_products,
       CAST(count(*) FILTER (WHERE st > 0 AND st <= th) AS BIGINT) AS low_stock_count,
       CAST(count(*) FILTER (WHERE st = 0) AS BIGINT) AS out_of_stock_count,
       CAST(sum(st * coalesce(cost_price, 0)) AS DECIMAL(20,2)) AS total_inventory_value,
       CAST(sum(st * unit_price) AS DECIMAL(20,2)) AS total_retail_value,
       CAST(sum(st * unit_price) - sum(st * coalesce(cost_price, 0)) AS DECIMAL(20,2)) AS potential_profit,
       (SELECT CASE WHEN count(*) > 0 THEN list({{'name': name, 'quantity_sold': quantity_sold}} ORDER BY rank) END
        FROM t) AS top_moving_products
FROM j"""
)

RECENT_MOVEMENTS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM stock_movements),
n AS (SELECT * FROM m ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY n.created_at DESC NULLS LAST, n.id DESC) AS INTEGER) AS rank,
       n.id, n.product_id, p.name AS product_name, n.movement_type, n.quantity, {utc_ts('n.created_at')} AS created_at,
       n.quantity > 0 AS is_inbound, CAST(abs(n.quantity) AS INTEGER) AS abs_quantity
FROM n LEFT JOIN products p ON p.id = n.product_id
"""

OPEN_INVENTORY_SQL = """
SELECT id AS product_id, 50 AS current_stock, 0 AS reserved_stock, 50 AS available_stock FROM products
"""


def reorder_suggestions(products, balances, movements, as_of, days: int = 30, cover_days: int = 14) -> DataFrame:
    """Units to order per active product to cover ``cover_days`` of sales.

    The sales rate is the units sold over the ``days`` days up to and
    including ``as_of`` (UTC dates), divided by ``days``. The suggestion is
    ceil(rate * cover_days) minus the current balance, never negative;
    days_of_cover is the balance over the rate (NULL without sales).
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    lo = dt.datetime.combine(as_of - dt.timedelta(days=days - 1), dt.time())
    hi = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    sold = (
        movements.filter(
            (F.col("movement_type") == "sale")
            & (F.col("created_at") >= F.lit(lo).cast("timestamp"))
            & (F.col("created_at") < F.lit(hi).cast("timestamp"))
        )
        .select("id", "product_id", "quantity")
        .distinct()
        .groupBy("product_id")
        .agg(F.sum(F.abs(F.col("quantity").cast("long"))).alias("sold"))
    )
    j = (
        products.filter(F.coalesce(F.col("is_active"), F.lit(False)))
        .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
        .join(balances.select("product_id", "current_stock"), "product_id", "inner")
        .join(sold, "product_id", "left")
    )
    units = F.coalesce(F.col("sold"), F.lit(0))
    need = F.ceil(units.cast("decimal(20,0)") * F.lit(cover_days) / F.lit(days)).cast("long")
    return j.select(
        "product_id",
        "product_name",
        F.col("current_stock").cast("int"),
        units.cast("long").alias("units_sold"),
        F.round(units.cast("decimal(20,0)") / F.lit(days), 4).cast("decimal(20,4)").alias("daily_rate"),
        F.when(units > 0, F.round(F.col("current_stock").cast("decimal(20,0)") * F.lit(days) / nonzero(units).cast("decimal(20,0)"), 2))
        .cast("decimal(20,2)")
        .alias("days_of_cover"),
        F.greatest(need - F.col("current_stock"), F.lit(0)).cast("long").alias("suggested_order"),
    )


REORDER_SUGGESTIONS_SQL = (
    BALANCES_CTE
    + f""",
s AS (SELECT product_id, sum(abs(quantity)) AS sold FROM (
        SELECT DISTINCT id, product_id, quantity FROM stock_movements
        WHERE movement_type = 'sale' AND created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
          AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') x GROUP BY 1)
SELECT p.id AS product_id, p.name AS product_name, b.current_stock, CAST(coalesce(s.sold, 0) AS BIGINT) AS units_sold,
       CAST(CAST(coalesce(s.sold, 0) AS DECIMAL(20,4)) / 30 AS DECIMAL(20,4)) AS daily_rate,
       CASE WHEN coalesce(s.sold, 0) > 0 THEN {hundredths(half_up('100 * 30 * b.current_stock', 's.sold'))} END AS days_of_cover,
       CAST(greatest(CAST(ceil(coalesce(s.sold, 0) * 14 / 30.0) AS BIGINT) - b.current_stock, 0) AS BIGINT)
         AS suggested_order
FROM products p JOIN bal b ON b.product_id = p.id LEFT JOIN s ON s.product_id = p.id WHERE p.is_active
"""
)
