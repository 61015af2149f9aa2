"""Visits, their peak, and paths to an agent, on rows worked out by hand or by brute force."""

import itertools
import random

from convolens.plans.paths import paths_to_agent
from convolens.plans.visits import peak_concurrent_visits, session_visits
from tests.logrows import log_frame, ts


def _turn(entry_id, when, session="s", intent=None, **more):
    return {"entry_id": entry_id, "timestamp": f"2024-01-15 {when}", "sessionid": session, "intent_name": intent, **more}


def test_a_visit_ends_after_more_than_the_pause(spark):
    rows = [
        _turn(5, "23:50:00"),
        {"entry_id": 6, "timestamp": "2024-01-16 00:20:00", "sessionid": "s", "intent_name": "asesorEnLinea"},
        {"entry_id": 2, "timestamp": "2024-01-16 00:50:00.000001", "sessionid": "s", "intent_name": ""},
        {"entry_id": 3, "timestamp": "2024-01-16 00:50:00.000001", "sessionid": "s", "intent_name": "b"},
        _turn(7, "10:00:00", ""),
        _turn(8, "10:00:00", None),
    ]
    got = sorted((r.sessionid, r.visit_no, r.visit_start, r.visit_end, r.turns, r.first_intent, r.transferred) for r in session_visits(log_frame(spark, rows)).collect())
    later = ts("2024-01-16 00:50:00.000001")
    assert got == [
        ("", 1, ts("2024-01-15 10:00:00"), ts("2024-01-15 10:00:00"), 1, None, False),
        ("s", 1, ts("2024-01-15 23:50:00"), ts("2024-01-16 00:20:00"), 2, "asesorEnLinea", True),
        ("s", 2, later, later, 2, "b", False),
    ]


def test_peaks_count_visits_that_touch_and_list_quiet_hours(spark):
    rows = [
        _turn(1, "09:50:00", "a"), _turn(2, "10:10:00", "a"),
        _turn(3, "10:10:00", "b"), _turn(4, "10:10:00.000001", "c"),
        _turn(5, "12:59:59.999999", "d"),
    ]
    got = sorted((r.hour.hour, r.peak_visits, str(r.peak_at.time())) for r in peak_concurrent_visits(log_frame(spark, rows)).collect())
    assert got == [(9, 1, "09:50:00"), (10, 2, "10:10:00"), (11, 0, "11:00:00"), (12, 1, "12:59:59.999999")]
    assert peak_concurrent_visits(log_frame(spark, rows).limit(0)).count() == 0


def test_paths_equal_all_subsequences(spark):
    draw = random.Random(3)
    intents = ["a", "b", "c", "asesorEnLinea", "", None]
    rows, sessions = [], {}
    for n in range(150):
        session = f"s{draw.randrange(25)}"
        row = _turn(n, f"{draw.randrange(8, 14):02}:{draw.randrange(60):02}:00", session, draw.choices(intents, [6, 6, 3, 1, 1, 1])[0])
        rows.append(row)
        sessions.setdefault(session, []).append((row["timestamp"], n, row["intent_name"]))
        if n % 7 == 0:  # A repeated delivery, which counts once.
            rows.append({**row, "entry_id": n + 1000, "insert_id": f"i{n}"})
    want = {}
    for turns in sessions.values():
        steps = [intent for _, _, intent in sorted(turns, key=lambda t: t[:2]) if intent]
        handed_over = "asesorEnLinea" in steps
        steps = steps[: steps.index("asesorEnLinea")] if handed_over else steps
        for path in {p for size in (1, 2, 3) for p in itertools.combinations(steps, size)}:
            count = want.setdefault((*path, None, None)[:3], [0, 0])
            count[0] += 1
            count[1] += handed_over
    got = {(r.intent_1, r.intent_2, r.intent_3): [r.sessions, r.transferred] for r in paths_to_agent(log_frame(spark, rows)).collect()}
    assert got == want
