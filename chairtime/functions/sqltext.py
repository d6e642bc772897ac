"""SQL fragments shared by the reference queries that state what operators return.

The reference queries are plain SQL over the stored tables (DuckDB dialect),
written in the naive form: correlated subqueries, row-by-row window folds.
They exist to check the Spark plans, which compute the same results with
aggregations and joins that scale.
"""

from __future__ import annotations


def tod(col: str) -> str:
    """Seconds since midnight of ``HH:MM[:SS]`` text; NULL for anything else."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') "
        f"THEN CAST(substr({col}, 1, 2) AS INTEGER) * 3600 + CAST(substr({col}, 4, 2) AS INTEGER) * 60 "
        f"+ (CASE WHEN length({col}) = 8 THEN CAST(substr({col}, 7, 2) AS INTEGER) ELSE 0 END) END)"
    )


def utc_date(col: str) -> str:
    return f"CAST(({col} AT TIME ZONE 'UTC') AS DATE)"


def utc_ts(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


def half_up(num: str, den: str) -> str:
    """round(num / den) half away from zero, in integers; den > 0."""
    return (
        f"((CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs(CAST({num} AS HUGEINT)) + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT))))"
    )


def hundredths(h: str) -> str:
    """An integer count of hundredths as DECIMAL(20,2)."""
    return f"CAST(CAST({h} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2))"


def pct(num: str, den: str) -> str:
    """num / den * 100 rounded half away from zero to 2 places; den > 0."""
    return hundredths(half_up(f"10000 * ({num})", den))


def stable_id(namespace: str, key: str) -> str:
    """The UUID-shaped id ``chairtime.functions.ids.stable_id`` derives from a key."""
    h = f"sha256('{namespace}' || chr(1) || coalesce(CAST({key} AS VARCHAR), ''))"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-8' || "
        f"substr({h}, 18, 3) || '-' || substr({h}, 21, 12))"
    )
