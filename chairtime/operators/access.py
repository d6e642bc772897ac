"""Row-level visibility, write rules and role management.

These are data filters and checks over tables, applied before a report is
computed; they are not a security boundary (whoever can read the files can
read every row).

Visibility is expressed as (viewer_id, row) pairs for ordinary logins, found
by equi-joins on ownership, while admins see every row. Admin scopes are
therefore computed once over all rows, never replicated per admin.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.functions.changes import latest_change
from chairtime.functions.ids import stable_id
from chairtime.functions.joins import left_join_nullable_key

ADMIN = "admin"
DEFAULT_ROLE = "user"


def viewers(user_roles: DataFrame) -> DataFrame:
    """Each login with a role row, flagged admin when its role is exactly 'admin'."""
    return user_roles.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("viewer_id")).agg(
        F.coalesce(F.max(F.col("role") == ADMIN), F.lit(False)).alias("is_admin")
    )


def own_visits(customers: DataFrame, viewer_ids: DataFrame) -> DataFrame:
    """(viewer_id, visit row) for visits owned by each listed viewer."""
    v = viewer_ids.select("viewer_id")
    return customers.join(v, customers["user_id"] == v["viewer_id"], "inner")


def own_appointments(appointments: DataFrame, customers: DataFrame, viewer_ids: DataFrame) -> DataFrame:
    """(viewer_id, appointment row) for appointments a viewer created or whose visit it owns.

    One appointment is visible to at most two ordinary logins (its creator and
    its visit's owner), so the pairs grow at most twice the table.
    """
    v = viewer_ids.select("viewer_id")
    by_creator = appointments.join(v, appointments["created_by"] == v["viewer_id"], "inner")
    owners = customers.select(F.col("id").alias("_visit_id"), F.col("user_id").alias("_owner"))
    by_owner = (
        appointments.join(owners, appointments["customer_id"] == owners["_visit_id"], "inner")
        .join(v, F.col("_owner") == v["viewer_id"], "inner")
        .drop("_visit_id", "_owner")
    )
    return by_creator.unionByName(by_owner).distinct()


def visible_rows(user_roles, customers, appointments, requests, movements) -> DataFrame:
    """How many rows of each business table every login may read."""
    vw = viewers(user_roles)
    ordinary = vw.filter(~F.col("is_admin"))
    all_visits = customers.agg(F.count(F.lit(1)).alias("a_visits"))
    all_appts = appointments.agg(F.count_distinct("id").alias("a_appts"))
    requests_n = requests.agg(F.count_distinct("id").alias("requests"))
    movements_n = movements.agg(F.count_distinct("id").alias("movements"))
    own_v = own_visits(customers, ordinary).groupBy("viewer_id").agg(F.count(F.lit(1)).alias("o_visits"))
    named = appointments.select("id", "created_by", "customer_id")
    own_a = own_appointments(named, customers, ordinary).groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("o_appts")
    )
    own_roles = user_roles.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("viewer_id")).agg(
        F.count(F.lit(1)).alias("own_role_rows")
    )
    # The totals are single-row aggregates attached to every (catalogue-sized) viewer list.
    totals = all_visits.crossJoin(all_appts).crossJoin(requests_n).crossJoin(movements_n)
    j = (
        vw.crossJoin(F.broadcast(totals))
        .join(own_v, "viewer_id", "left")
        .join(own_a, "viewer_id", "left")
        .join(own_roles, "viewer_id", "left")
    )
    return j.select(
        "viewer_id",
        "is_admin",
        F.when(F.col("is_admin"), F.col("a_visits")).otherwise(F.coalesce(F.col("o_visits"), F.lit(0))).cast("long").alias("visible_visits"),
        F.when(F.col("is_admin"), F.col("a_appts")).otherwise(F.coalesce(F.col("o_appts"), F.lit(0))).cast("long").alias("visible_appointments"),
        F.col("requests").cast("long").alias("visible_requests"),
        F.col("movements").cast("long").alias("visible_movements"),
        F.coalesce(F.col("own_role_rows"), F.lit(0)).cast("long").alias("own_role_rows"),
    )


def authorize_writes(changes: DataFrame, customers: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Check appointment inserts: allowed for an admin, or a creator who owns the visit.

    ``changes`` carries (appointment_id, actor, created_by, customer_id). An
    anonymous (NULL) actor is never allowed.
    """
    admins = user_roles.filter((F.col("role") == ADMIN) & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("actor")
    ).distinct().withColumn("_admin", F.lit(True))
    owners = customers.select(F.col("id").alias("customer_id"), F.col("user_id").alias("_owner"))
    j = left_join_nullable_key(changes.join(admins, "actor", "left"), owners, "customer_id")
    allowed = F.col("actor").isNotNull() & (
        F.coalesce(F.col("_admin"), F.lit(False))
        | ((F.col("actor") == F.col("created_by")) & (F.col("_owner") == F.col("actor")))
    )
    return j.select("appointment_id", "actor", F.coalesce(allowed, F.lit(False)).alias("is_allowed"))


# Who may read each table: "owner_or_admin", "own_row", "reader" (creator,
# visit owner or admin), "signed_in", "anyone", "admin" or "nobody".
READ_RULES: dict[str, str] = {
    "customers": "owner_or_admin",
    "user_roles": "own_row",
    "appointments": "reader",
    "appointment_services": "nobody",
    "staff": "signed_in",
    "staff_services": "signed_in",
    "staff_schedules": "signed_in",
    "business_hours": "signed_in",
    "services": "signed_in",
    "service_categories": "signed_in",
    "service_addons": "signed_in",
    "online_booking_requests": "signed_in",
    "business_info": "anyone",
    "products": "signed_in",
    "product_categories": "signed_in",
    "inventory": "signed_in",
    "stock_movements": "signed_in",
    "supplier_orders": "admin",
    "supplier_order_items": "admin",
}


def rows_visible_to(df: DataFrame, table: str, user: str | None, user_roles: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows of ``table`` that one caller may read (``user`` None is anonymous).

    The caller's admin flag is a one-row aggregate over the role table, and
    visit ownership for appointments is a join to that caller's own visits,
    so the filter is applied by Spark before any report runs on the rows.
    """
    rule = READ_RULES[table]
    if user is None:
        return df if rule == "anyone" else df.limit(0)
    if rule in ("signed_in", "anyone"):
        return df
    if rule == "nobody":
        return df.limit(0)
    flag = user_roles.agg(
        F.coalesce(F.max((F.col("user_id") == F.lit(user)) & (F.col("role") == ADMIN)), F.lit(False)).alias("_admin")
    )
    # A one-row flag attached to every row.
    flagged = df.crossJoin(flag)
    admin = F.col("_admin")
    if rule == "admin":
        cond = admin
    elif rule == "own_row":
        cond = F.col("user_id") == F.lit(user)
    elif rule == "owner_or_admin":
        cond = admin | (F.col("user_id") == F.lit(user))
    else:
        mine = customers.filter(F.col("user_id") == F.lit(user)).select(F.col("id").alias("_mine")).distinct()
        flagged = flagged.join(mine, flagged["customer_id"] == mine["_mine"], "left")
        cond = admin | (F.col("created_by") == F.lit(user)) | F.col("_mine").isNotNull()
    return flagged.filter(F.coalesce(cond, F.lit(False))).select(*df.columns)


# Who may write each table, by action. "admin": an admin login; "signed_in":
# any login; "anyone": also anonymous callers; "nobody": no one; other rules
# are row rules handled in ``authorize_changes``.
WRITE_RULES: dict[str, dict[str, str]] = {
    "customers": {"insert": "owner", "update": "owner", "delete": "owner"},
    "user_roles": {"insert": "nobody", "update": "nobody", "delete": "nobody"},
    "appointments": {"insert": "creator_owner_or_admin", "update": "reader", "delete": "admin"},
    "appointment_services": {"insert": "nobody", "update": "nobody", "delete": "nobody"},
    "staff": {"insert": "admin", "update": "admin", "delete": "admin"},
    "staff_services": {"insert": "nobody", "update": "nobody", "delete": "nobody"},
    "staff_schedules": {"insert": "nobody", "update": "nobody", "delete": "nobody"},
    "business_hours": {"insert": "nobody", "update": "nobody", "delete": "nobody"},
    "services": {"insert": "admin", "update": "admin", "delete": "admin"},
    "service_categories": {"insert": "admin", "update": "admin", "delete": "admin"},
    "service_addons": {"insert": "admin", "update": "admin", "delete": "admin"},
    "online_booking_requests": {"insert": "anyone", "update": "signed_in", "delete": "nobody"},
    "business_info": {"insert": "admin", "update": "admin", "delete": "admin"},
    "products": {"insert": "admin", "update": "admin", "delete": "admin"},
    "product_categories": {"insert": "admin", "update": "admin", "delete": "admin"},
    "inventory": {"insert": "admin", "update": "admin", "delete": "admin"},
    "stock_movements": {"insert": "own_name", "update": "nobody", "delete": "nobody"},
    "supplier_orders": {"insert": "admin", "update": "admin", "delete": "admin"},
    "supplier_order_items": {"insert": "admin", "update": "admin", "delete": "admin"},
}


def authorize_changes(changes: DataFrame, table: str, customers: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Adds ``is_allowed`` to a batch of changes to ``table``.

    ``changes`` carries ``actor`` (NULL for an anonymous caller), ``action``
    ('insert', 'update' or 'delete') and the structs ``old`` and ``new`` (the
    row before and after; NULL where the action has none). An update must
    pass for both the old and the new row. Admin status and visit owners come
    from equi-joins, so a batch of any size is checked in one pass.
    """
    rules = WRITE_RULES[table]
    admins = user_roles.filter((F.col("role") == ADMIN) & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("actor")
    ).distinct().withColumn("_admin", F.lit(True))
    c = changes.join(admins, "actor", "left")
    needs_owner = table == "appointments"
    if needs_owner:
        owners = customers.select(F.col("id").alias("_visit"), F.col("user_id").alias("_owner"))
        for side in ("old", "new"):
            o = owners.withColumnRenamed("_visit", f"_{side}_visit").withColumnRenamed("_owner", f"_{side}_owner")
            c = left_join_nullable_key(c.withColumn(f"_{side}_visit", F.col(f"{side}.customer_id")), o, f"_{side}_visit")
    actor = F.col("actor")
    signed_in = actor.isNotNull()
    admin = signed_in & F.coalesce(F.col("_admin"), F.lit(False))

    def row_rule(rule: str, side: str):
        r = F.col(side)
        if rule == "owner":
            return signed_in & (r["user_id"] == actor)
        if rule == "own_name":
            return signed_in & (r["created_by"] == actor)
        if rule == "creator_owner_or_admin":
            return admin | (signed_in & (r["created_by"] == actor) & (F.col(f"_{side}_owner") == actor))
        if rule == "reader":
            return admin | (signed_in & ((r["created_by"] == actor) | (F.col(f"_{side}_owner") == actor)))
        return {"admin": admin, "signed_in": signed_in, "anyone": F.lit(True), "nobody": F.lit(False)}[rule]

    allowed = (
        F.when(F.col("action") == "insert", row_rule(rules["insert"], "new"))
        .when(F.col("action") == "update", row_rule(rules["update"], "old") & row_rule(rules["update"], "new"))
        .when(F.col("action") == "delete", row_rule(rules["delete"], "old"))
        .otherwise(F.lit(False))
    )
    return c.select(*changes.columns, F.coalesce(allowed, F.lit(False)).alias("is_allowed"))


def admin_users(user_roles: DataFrame) -> DataFrame:
    """Logins holding exactly the 'admin' role, with the role row's timestamp."""
    return user_roles.filter(F.col("user_id").isNotNull() & (F.col("role") == ADMIN)).select(
        "user_id", "role", "created_at"
    )


def user_directory(users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Every login with its role; of several role rows the one with the smallest id counts.

    Logins without a role row, or with an empty role, are ordinary users.
    """
    first = F.min(F.struct(F.col("id").isNull(), "id", "role"))["role"]
    roles = user_roles.groupBy(F.col("user_id").alias("id")).agg(first.alias("role"))
    role = F.coalesce(F.nullif("role", F.lit("")), F.lit(DEFAULT_ROLE))
    return users.join(roles, "id", "left").select("id", "email", "created_at", "last_sign_in_at", role.alias("role"))


def upsert_roles(user_roles: DataFrame, changes: DataFrame, caller: str, caller_is_admin: bool, now: dt.datetime):
    """Set or add roles by login id. Only an admin may, and never on its own account.

    ``changes`` carries (user_id, role) and may carry a ``sequence``; of several
    for one login the latest counts. Returns (new role table, rejects).
    """
    c = changes.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(latest_change(changes, "role")["value"].alias("role"))
    reason = (
        F.when(F.lit(not caller_is_admin), F.lit("only an admin may change roles"))
        .when(F.col("user_id") == F.lit(caller), F.lit("an admin may not change its own role"))
    )
    checked = c.withColumn("reason", reason)
    ok = checked.filter(F.col("reason").isNull()).select("user_id", F.col("role").alias("_new_role"))
    rejects = checked.filter(F.col("reason").isNotNull()).select("user_id", "role", "reason")
    current = user_roles.filter(F.col("user_id").isNotNull())
    j = current.join(ok, "user_id", "full")
    table = j.select(
        F.coalesce(F.col("id"), stable_id("user_roles", "user_id")).alias("id"),
        "user_id",
        F.coalesce(F.col("_new_role"), F.col("role")).alias("role"),
        F.coalesce(F.col("created_at"), F.lit(now).cast("timestamp")).alias("created_at"),
    )
    return table, rejects


def promote_admins(users: DataFrame, user_roles: DataFrame, emails: DataFrame, now: dt.datetime):
    """Grant the admin role to logins found by email; unknown emails are rejected.

    Returns (new role table, rejects).
    """
    e = emails.select("email").distinct()
    found = e.join(users.select("email", F.col("id").alias("user_id")), "email", "inner")
    rejects = e.join(users.select("email"), "email", "left_anti").withColumn("reason", F.lit("no login with this email"))
    changes = found.select("user_id", F.lit(ADMIN).alias("role"))
    table, _ = upsert_roles(user_roles, changes, caller="", caller_is_admin=True, now=now)
    return table, rejects


# ---------------------------------------------------------------- reference SQL

VISIBLE_ROWS_SQL = """
WITH v AS (SELECT user_id AS viewer_id, coalesce(bool_or(role = 'admin'), false) AS is_admin FROM user_roles
           WHERE user_id IS NOT NULL GROUP BY 1)
SELECT v.viewer_id, v.is_admin,
       (SELECT CAST(count(*) AS BIGINT) FROM customers c WHERE v.is_admin OR c.user_id = v.viewer_id) AS visible_visits,
       (SELECT CAST(count(DISTINCT a.id) AS BIGINT) FROM appointments a
        WHERE v.is_admin OR a.created_by = v.viewer_id
           OR EXISTS (SELECT 1 FROM customers c WHERE c.id = a.customer_id AND c.user_id = v.viewer_id))
         AS visible_appointments,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM online_booking_requests) AS visible_requests,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM stock_movements) AS visible_movements,
       (SELECT CAST(count(*) AS BIGINT) FROM user_roles r WHERE r.user_id = v.viewer_id) AS own_role_rows
FROM v
"""

ADMIN_USERS_SQL = """
SELECT user_id, role, created_at AT TIME ZONE 'UTC' AS created_at FROM user_roles
WHERE user_id IS NOT NULL AND role = 'admin'
"""


USER_DIRECTORY_SQL = """
WITH r AS (SELECT user_id, role, row_number() OVER (PARTITION BY user_id ORDER BY id NULLS LAST, role NULLS FIRST) AS n
           FROM user_roles)
SELECT u.id, u.email, u.created_at AT TIME ZONE 'UTC' AS created_at, u.last_sign_in_at AT TIME ZONE 'UTC' AS last_sign_in_at,
       CASE WHEN coalesce(r.role, '') = '' THEN 'user' ELSE r.role END AS role
FROM users u LEFT JOIN r ON r.user_id = u.id AND r.n = 1
"""
