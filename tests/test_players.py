"""Player jobs against brute force over the small tables, or their promised accuracy."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from starkit.functions.text import NA_TOKENS
from starkit.plans import players, revenue
from starkit.plans.activity import session_latest_versions
from starkit.plans.lookups import plan_lookup
from starkit.sources.tables import load_raw, load_typed
from tests.conftest import data_dir


def test_peak_of_each_day(spark, small_root):
    spans = [(r.start_datetime, r.end_datetime) for r in session_latest_versions(spark, small_root).collect()
             if r.start_datetime and r.end_datetime and r.end_datetime > r.start_datetime]
    want = {}
    for day in {start.date() for start, _ in spans}:
        midnight = dt.datetime.combine(day, dt.time())
        near = [s for s in spans if s[0].date() <= day and s[1] > midnight]
        moments = {max(start, midnight) for start, _ in near}
        want[day] = max(((sum(a <= m < b for a, b in near), m) for m in moments), key=lambda x: (x[0], -x[1].timestamp()))
    found = players.peak_concurrent_sessions(spark, small_root).collect()
    assert {r.session_date: (r.peak_sessions, r.peak_at) for r in found} == want


def test_groups_of_linked_accounts(spark, small_root):
    registrations = load_raw(spark, small_root, "user_registration").collect()
    marks = defaultdict(set)
    for row in [*load_raw(spark, small_root, "game_user").collect(), *registrations]:
        address = (row.email or "").strip(" ")
        if row.user_id is not None and address not in NA_TOKENS:
            marks[address.lower()].add(row.user_id)
    for period in load_raw(spark, small_root, "user_plan").collect():
        for row in registrations:
            if None not in (period.payment_detail_id, period.user_registration_id, row.user_id) \
                    and row.user_registration_id == period.user_registration_id:
                marks[period.payment_detail_id].add(row.user_id)
    groups = []
    for group in marks.values():
        for other in [g for g in groups if g & group]:
            groups.remove(other)
            group = group | other
        groups.append(group)
    want = {(user, min(g), len(g)) for g in groups if len(g) > 1 for user in g}
    assert {tuple(r) for r in players.linked_accounts(spark, small_root).collect()} == want


def test_plan_at_the_start_of_each_session(spark, small_root):
    owners, periods = defaultdict(set), defaultdict(set)
    for row in load_typed(spark, small_root, "user_registration").collect():
        owners[row.user_registration_id].add(row.user_id)
    for p in load_typed(spark, small_root, "user_plan").collect():
        for user in owners.get(p.user_registration_id, ()) if p.user_registration_id is not None else ():
            periods[user].add((p.start_date, p.end_date, p.plan_id))
    found = players.session_active_plan(spark, small_root).collect()
    assert len(found) == session_latest_versions(spark, small_root).count()
    matched = 0
    for r in found:
        covering = [(start or dt.datetime.min, plan) for start, end, plan in periods.get(r.user_id, ())
                    if None not in (plan, r.user_id, r.start_datetime) and (start is None or start <= r.start_datetime)
                    and (end is None or end > r.start_datetime)]
        start, plan = max(covering, default=(None, None))
        assert (r.plan_id, r.plan_start_date) == (plan, None if start == dt.datetime.min else start)
        matched += bool(covering)
    assert matched


def test_forecast_ranks_players_and_gives_fair_chances(spark):
    root = os.path.join(data_dir(), "sf0.01")
    if not os.path.isdir(root):
        pytest.skip("needs a table with more players")
    cutoff, after = players.FORECAST_CUTOFF, players.FORECAST_CUTOFF + dt.timedelta(days=players.RETURN_DAYS)
    sessions = load_typed(spark, root, "user_play_session").select("user_id", "start_datetime").collect()
    returned = {r.user_id for r in sessions if r.start_datetime and cutoff <= r.start_datetime < after}
    found = players.player_return_forecast(spark, root).collect()

    def area(score):
        ranked = sorted((score(r), r.user_id in returned) for r in found)
        below = wins = 0
        for value in sorted({v for v, _ in ranked}):
            here = [back for v, back in ranked if v == value]
            wins += sum(here) * (below + (len(here) - sum(here)) / 2)
            below += len(here) - sum(here)
        return wins / (below * (len(ranked) - below))

    assert area(lambda r: r.return_probability) >= area(lambda r: r.past_sessions) - 0.02
    share = sum(r.user_id in returned for r in found) / len(found)
    assert abs(sum(r.return_probability for r in found) / len(found) - share) < 0.1


def test_forecast_scores_stored_histories(spark, small_root):
    found = players.player_return_forecast(spark, small_root)
    assert found.count() > 0
    assert not [file for file in found.inputFiles() if "user_play_session" in file]


def test_overlap_jobs_type_the_sessions_once(spark, small_root):
    for job in (players.peak_concurrent_sessions, players.shared_account_play):
        assert not [file for file in job(spark, small_root).inputFiles() if "user_play_session" in file]


def write_extract(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_sessions_at_the_same_time(spark, tmp_path):
    # Made-up sessions, some of them longer than a day, one of them longer than a century.
    pick, origin = random.Random(2), dt.datetime(2024, 1, 1)
    rows, number = [], 0
    for user in range(40):
        for _ in range(pick.randrange(1, 9)):
            start = origin + dt.timedelta(minutes=30 * pick.randrange(300))
            number += 1
            rows.append((number, user, str(start), str(start + dt.timedelta(minutes=30 * pick.choice([-1, 0, 1, 2, 90])))))
    rows += [(9001, 50, "2024-01-01 00:00:00", "2150-01-01 00:00:00"), (9002, 50, "2149-12-31 23:00:00", "2150-06-01 00:00:00"),
             (9003, None, "2024-01-01 00:00:00", "2024-01-02 00:00:00"), (9004, 51, "2024-01-01 00:00:00", "2024-01-02 00:00:00")]
    whole = [(*row, "WEB", "QUIT", "1", origin) for row in rows]
    write_extract(spark, tmp_path, "user_play_session", whole + whole[:20],
                  "play_session_id long, user_id long, start_datetime string, end_datetime string, channel_code string, "
                  "status_code string, total_score string, extracted_at timestamp_ntz")
    want = {}
    for user in {row[1] for row in rows} - {None}:
        spans = [(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for _, u, a, b in rows if u == user and a < b]
        overlapping = sum(any(a < d and c < b for j, (c, d) in enumerate(spans) if i != j) for i, (a, b) in enumerate(spans))
        moments = sorted({moment for span in spans for moment in span})
        seconds = sum((b - a).total_seconds() for a, b in zip(moments, moments[1:]) if sum(c <= a < d for c, d in spans) > 1)
        if overlapping:
            want[user] = (overlapping, seconds)
    found = players.shared_account_play(spark, str(tmp_path)).collect()
    assert {r.user_id: (r.overlapping_sessions, r.overlap_seconds) for r in found} == want
    days = {a[:10] for _, _, a, b in rows if a < b}
    assert players.peak_concurrent_sessions(spark, str(tmp_path)).count() == len(days)


def owned_periods(spark, root):
    owners = {(r.user_registration_id, r.user_id) for r in load_typed(spark, root, "user_registration").collect() if r.user_id is not None}
    return [(user, p) for p in set(load_typed(spark, root, "user_plan").collect()) for number, user in owners if number == p.user_registration_id]


def test_play_before_and_after_the_first_plan(spark, small_root):
    first = {}
    for user, p in owned_periods(spark, small_root):
        if p.start_date and p.plan_id is not None:
            first[user] = min(first.get(user, (p.start_date, p.plan_id)), (p.start_date, p.plan_id))
    sessions = [(r.user_id, r.start_datetime) for r in session_latest_versions(spark, small_root).collect() if r.start_datetime]
    want = defaultdict(lambda: [0] * 5)
    for user, (start, plan) in first.items():
        if dt.datetime(2023, 2, 1) <= start < dt.datetime(2024, 12, 1):
            hours = [(at - start).total_seconds() / 3600 for u, at in sessions if u == user]
            before, after = sum(-720 <= h < 0 for h in hours), sum(0 <= h < 720 for h in hours)
            for i, n in enumerate((1, before > 0, after > 0, before, after)):
                want[plan][i] += n
    found = players.play_around_plan_start(spark, small_root).collect()
    assert {r[0]: list(r[1:]) for r in found} == dict(want)


def test_plans_that_outlast_their_payment_method(spark, small_root):
    day, want = dt.datetime(2025, 1, 1), defaultdict(lambda: [0, set(), 0])
    expiries = defaultdict(list)
    for r in load_typed(spark, small_root, "user_payment_detail").collect():
        if r.payment_method_expiry and r.payment_detail_id is not None:
            expiries[r.payment_detail_id].append(r.payment_method_expiry)
    plans = {r.plan_id: r for r in plan_lookup(*(load_typed(spark, small_root, n) for n in ("plan_catalog", "plan_payment_frequency"))).collect()}
    for p in set(load_typed(spark, small_root, "user_plan").collect()):
        plan, known = plans.get(p.plan_id), expiries.get(p.payment_detail_id)
        if plan and not plan.is_one_time and known and (not p.start_date or p.start_date <= day) and (not p.end_date or p.end_date > max(day, max(known))):
            entry = want[max(known).date()]
            entry[0] += 1
            entry[1] |= {p.user_registration_id} - {None}
            entry[2] += (plan.cost_amount or 0) * int(12 if plan.periods_per_year is None else plan.periods_per_year)
    found = revenue.expiring_payment_methods(spark, small_root).collect()
    assert {r[0]: (r[1], r[2], round(r[3], 6)) for r in found} == {m: (n, len(u), round(float(a), 6)) for m, (n, u, a) in want.items()}
