"""Customer journeys and repeat contacts against brute force."""

import datetime as dt
import random

from convolens.operators.graph import connected_components
from convolens.plans.journeys import customer_journeys, repeat_contact_rate
from tests.logrows import log_frame


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for n, v in links:
        by_value.setdefault(v, []).append(n)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    links = [(rnd.choice(nodes), f"v{rnd.randrange(90)}") for _ in range(100)]
    links += [(f"n{i:03d}", f"chain{i}") for i in range(0, 40)] + [(f"n{i + 1:03d}", f"chain{i}") for i in range(0, 40)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(links, "node string, value string"),
    )
    assert {r.node: r.label for r in got.collect()} == _union_find(nodes, links)


def test_journeys_link_any_contact_column(spark):
    # Made-up sessions sharing contact values across columns.
    rows = [
        {"entry_id": 1, "timestamp": "2024-01-15 10:00:00", "sessionid": "b", "email": "x@example.com"},
        {"entry_id": 2, "timestamp": "2024-01-16 10:00:00", "sessionid": "a", "correo": "x@example.com"},
        {"entry_id": 3, "timestamp": "2024-01-16 11:00:00", "sessionid": "a", "tel1": "555"},
        {"entry_id": 4, "timestamp": "2024-01-17 11:00:00", "sessionid": "c", "tels": "555"},
        {"entry_id": 5, "timestamp": "2024-01-17 11:00:00", "sessionid": "d", "telefono": ""},
        {"entry_id": 6, "timestamp": "2024-01-17 11:00:00", "sessionid": "e", "telefono": ""},
    ]
    got = {r.sessionid: (r.journey_id, r.journey_sessions) for r in customer_journeys(log_frame(spark, rows)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}


def test_repeat_contact_rate_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1, 80):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(0, 25))
        rows.append({"entry_id": i, "timestamp": f"{day} 10:00:00", "sessionid": f"s{i}", "tel1": f"p{rnd.randrange(8)}"})
    got = {r.run_date: (r.with_phone, r.repeats) for r in repeat_contact_rate(log_frame(spark, rows)).collect()}
    seen = [(dt.date.fromisoformat(r["timestamp"][:10]), r["tel1"]) for r in rows]
    want = {}
    for d, p in seen:
        rep = any(p2 == p and 0 < (d - d2).days <= 7 for d2, p2 in seen)
        w, r = want.get(d, (0, 0))
        want[d] = (w + 1, r + int(rep))
    assert got == want
