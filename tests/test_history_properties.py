"""Random histories: the Spark walks equal a plain-Python walk of the rules.

Rows are made up: a few members, dates from a short span (so same-day ties
are common), random flags, and some expiries that are not real dates.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenure import schemas
from tenure.operators import history as H

DAY0 = dt.date(2016, 12, 1)


def _text(day: int | None) -> str:
    return "20170231" if day is None else (DAY0 + dt.timedelta(days=day)).strftime("%Y%m%d")


row = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(0, 40),
    st.one_of(st.none(), st.integers(-5, 80)),
    st.integers(0, 1),
    st.integers(0, 1),
    st.integers(1, 3),
)


def _walk(rows):
    """The rules, step by step, over one member's rows."""
    key = lambda r: (r[1], r[2] if r[2] is not None else -10**9, r[4], r[3], r[5])
    rows = sorted(rows, key=key, reverse=True)
    out = {"renewal": [], "suspension": [], "early_renewal": [], "lapses": []}
    first = rows[0][1]
    ren = sus = early = first
    for (_, newer, *_), (_, t, e, auto, cancel, _) in zip(rows, rows[1:]):
        if e is not None and newer > e:
            out["lapses"].append(newer - e)
        if auto == 1 and cancel == 0:
            out["renewal"].append(ren - t)
            ren = t
            if e is not None and e - early > 0:
                out["early_renewal"].append(e - early)
                early = t
        if auto == 0 or cancel == 1:
            out["suspension"].append(sus - t)
            sus = t
    return out


def _summary(values):
    if not values:
        return (0.0, 0.0, 0.0, 0.0)
    mean = sum(values) / len(values)
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    return (float(values[0]), mean, math.sqrt(mean), std)


def _check(spark, rows):
    """All summaries and lists of values of some rows equal the plain walk."""
    data = [(m, pm, 30, 99, 99, a, _text(t), _text(e), c) for m, t, e, a, c, pm in rows]
    tx = spark.createDataFrame(data, schemas.TRANSACTIONS)
    members = {}
    for r in rows:
        members.setdefault(r[0], []).append(r)
    walked = {m: _walk(member_rows) for m, member_rows in members.items()}
    got = {r.msno: r for r in H.history_features(tx).collect()}
    lapses = {r.msno: r for r in H.suspension_length(tx).collect()}
    assert set(got) == set(lapses) == set(members)
    for m, series in walked.items():
        for name in ("renewal", "suspension", "early_renewal"):
            want = _summary(series[name])
            have = tuple(got[m][f"{name}_{s}"] for s in ("last", "mean", "spread", "std"))
            assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(have, want)), (m, name)
        assert lapses[m].lapses == len(series["lapses"])
        assert math.isclose(lapses[m].mean_lapse_days, _summary(series["lapses"])[1])
    for name, job in (("renewal", H.renewal_gaps), ("suspension", H.suspension_gaps), ("early_renewal", H.early_renewal_days)):
        want = sorted((m, i, days) for m, series in walked.items() for i, days in enumerate(series[name], 1))
        assert sorted(tuple(r) for r in job(tx).collect()) == want, name


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_walks_match_the_rules(spark, rows):
    _check(spark, rows)


def test_a_member_with_very_many_rows(spark):
    """100,000 rows of one member, most of them copies of each other."""
    many = [("a", i % 7 * 5, i % 3 * 15, int(i % 5 > 0), int(i % 11 == 0), 1) for i in range(60_000)]
    _check(spark, many + [("a", 3, 30, 1, 0, 2)] * 40_000 + [("b", 1, None, 1, 0, 1)])
