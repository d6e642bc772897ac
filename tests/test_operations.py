import datetime as dt
import random

import pytest

from chairtime.operators import access as A
from chairtime.operators import scheduling as C
from chairtime.plans import operations as O


def test_row_filter_per_caller_matches_visible_counts(spark, data_root):
    from pyspark.sql import functions as F

    from chairtime.sources.tables import Tables

    t = Tables(spark, f"{data_root}/odd")
    counts = {r["viewer_id"]: r for r in O.visible_rows(spark, f"{data_root}/odd").collect()}
    for viewer, want in counts.items():
        visits = A.rows_visible_to(t.customers, "customers", viewer, t.user_roles, t.customers)
        appts = A.rows_visible_to(t.appointments, "appointments", viewer, t.user_roles, t.customers)
        roles = A.rows_visible_to(t.user_roles, "user_roles", viewer, t.user_roles, t.customers)
        assert visits.count() == want["visible_visits"]
        assert appts.select("id").distinct().count() == want["visible_appointments"]
        assert roles.count() == want["own_role_rows"]
    assert A.rows_visible_to(t.services, "services", None, t.user_roles, t.customers).count() == 0
    assert A.rows_visible_to(t.customers, "customers", "nobody-at-all", t.user_roles, t.customers).count() == 0
    assert A.rows_visible_to(t.staff, "staff", "nobody-at-all", t.user_roles, t.customers).count() == t.staff.count()
    assert A.rows_visible_to(t.staff, "appointment_services", "x", t.user_roles, t.customers.filter(F.lit(False))).count() == 0


def test_double_bookings_match_every_pair_compared(spark):
    """Random days, made up, with empty, wrapped and equal intervals and missing times."""
    rng = random.Random(3)
    time = lambda: rng.choice([None] + 9 * [rng.randrange(8) * 900])
    rows = [(str(n), rng.choice("ab"), dt.date(2024, 1, 1 + n % 2), time(), time(), rng.choice(["scheduled", "no_show", "completed", None])) for n in range(400)]
    df = spark.createDataFrame(rows + rows[:30], "id string, staff_id string, appointment_date date, start_time int, end_time int, status string")

    def overlaps(s, e, ps, pe):
        known = lambda test, *times: None not in times and test()
        return (known(lambda: s <= ps < e, s, e, ps) or known(lambda: s < pe <= e, s, e, pe) or known(lambda: s >= ps and e <= pe, s, e, ps, pe))

    live = [r for r in rows if r[5] in ("scheduled", "completed")]
    expected = {}
    for i, staff, day, ps, pe, _ in live:
        n = sum(overlaps(o[3], o[4], ps, pe) for o in live if o[0] != i and o[1:3] == (staff, day))
        if n:
            expected[i] = n
    found = C.double_bookings(df).collect()
    assert {r.appointment_id: r.conflict_count for r in found} == expected and len(found) == len(expected)
