"""Transfer plans and demand shifts against exhaustive versions, silences across restarts (all values are made up)."""

import datetime as dt
import os
import random
from fractions import Fraction
from functools import lru_cache
from itertools import combinations

from builders import VISIT_DDL, frames, inventory, visit
from test_streaming import stream_of, write_parts

from supplysentry.operators.demand import best_cuts, demand_change_points
from supplysentry.operators.transfers import plan_transfers, stock_transfer_plan
from supplysentry.streaming.silence import run_silence_stream

AS_OF = "2025-11-13T08:00:00"


def best_by_trying_all(surplus, needs, critical):
    """The most packages that can be moved one by one, and how many of them to critical needs."""
    places = sorted({*surplus, *needs})

    @lru_cache(None)
    def best(left, wanted):
        found = [(0, 0)]
        i = next((i for i, n in enumerate(left) if n), None)
        if i is None:
            return found[0]
        less = lambda values, k: values[:k] + (values[k] - 1,) + values[k + 1 :]
        found.append(best(less(left, i), wanted))
        for j, n in enumerate(wanted):
            if n and j != i:
                moved, urgent = best(less(left, i), less(wanted, j))
                found.append((moved + 1, urgent + (places[j] in critical)))
        return max(found)

    return best(tuple(surplus.get(p, 0) for p in places), tuple(needs.get(p, 0) for p in places))


def test_no_plan_moves_more_than_the_transfer_plan():
    rng = random.Random(1)
    for _ in range(300):
        places = "ABCD"[: rng.randint(2, 4)]
        surplus = {p: rng.randint(1, 4) for p in places if rng.random() < 0.7}
        needs = {p: rng.randint(1, 4) for p in places if rng.random() < 0.7}
        critical = {p for p in needs if rng.random() < 0.5}
        plan = plan_transfers(surplus, needs, critical)
        assert all(source != to and packages > 0 for (source, to), packages in plan.items())
        assert all(sum(n for (s, _), n in plan.items() if s == p) <= surplus.get(p, 0) for p in places)
        assert all(sum(n for (_, t), n in plan.items() if t == p) <= needs.get(p, 0) for p in places)
        assert (sum(plan.values()), sum(n for (_, t), n in plan.items() if t in critical)) == best_by_trying_all(surplus, needs, critical)


def test_one_plan_per_trial_and_material(spark):
    _, i, v = frames(spark, inventories=[
        inventory("L1", "2025-11-21", 100.0, warehouse="A"), inventory("L2", "2027-11-21", 30.0, warehouse="B"), inventory("L2", "2027-11-21", 5.0, warehouse="C"),
        inventory("L3", "2025-11-21", 100.0, warehouse="C", material="Other"), inventory("L4", "2025-11-21", 90.0, warehouse="D", trial=None),
    ])
    (row,) = stock_transfer_plan(v, i, AS_OF).collect()
    assert (row.trial_alias, row.material, row.need) == ("CT-1", "Capsule", 125.0) and abs(row.surplus - 90.0) < 1e-9
    assert abs(row.moved - 90.0) < 1e-9 and row.moved_critical == 75.0
    assert {(t.from_location, t.to_location) for t in row.transfers} == {("A", "B"), ("A", "C")}


def test_cuts_are_the_best_of_all():
    rng = random.Random(2)
    for _ in range(60):
        values = [rng.choice([0, 1, 1, 2, 8, 9]) for _ in range(rng.randint(1, 9))]
        spread = lambda part: sum((Fraction(v) - Fraction(sum(part), len(part))) ** 2 for v in part)
        ways = []
        for count in range(len(values)):
            for cuts in combinations(range(1, len(values)), count):
                ends = [0, *cuts, len(values)]
                cost = sum(spread(values[a:b]) for a, b in zip(ends, ends[1:])) + count * spread(values) / 5
                ways.append((cost, count, [-c for c in reversed(cuts)]))
        assert best_cuts(values) == [-c for c in reversed(min(ways)[2])]


def test_a_planted_shift_is_found(spark):
    first = dt.date(2025, 11, 13) - dt.timedelta(days=364)
    rows = [visit(" ct-1" if w % 2 else "CT-1", "P1", (first + dt.timedelta(days=7 * w + d)).isoformat()) for w in range(52) for d in range(6 if w >= 40 else 2)]
    rows += [visit("CT-2", "P1", (first + dt.timedelta(days=7 * w)).isoformat()) for w in range(52)] + [visit(None, "P1", first.isoformat()), visit("CT-3", "P1", "2020-01-01")]
    (found,) = demand_change_points(spark.createDataFrame(rows, VISIT_DDL), AS_OF).collect()
    assert tuple(found) == ("CT-1", first + dt.timedelta(days=280), 2.0, 6.0)


def test_late_visits_correct_silences_across_a_restart(spark, workdir):
    site = lambda number, day: visit("CT-1", "P1", day)[:2] + (number,) + visit("CT-1", "P1", day)[3:]
    rows = [site("S1", "2025-01-01"), site("S1", "2025-06-01"), site("S1", "2025-11-10"), site("S2", "2025-10-01"), site("S3", "2025-11-01"), site("S3", "2025-12-01")]
    late = [site("S1", "2025-03-01"), site("S1", "2025-06-01"), site("S2", "2025-10-20"), site("S1", None)]
    landing, root = os.path.join(workdir, "landing"), os.path.join(workdir, "job")
    result = lambda table: sorted((r.site_number, str(r.last_visit), str(r.next_visit), r.days_silent) for r in table.current().collect())
    write_parts(spark, landing, rows, VISIT_DDL, 3)
    before = result(run_silence_stream(spark, stream_of(spark, landing, VISIT_DDL), root, AS_OF))
    assert before == [("S1", "2025-01-01", "2025-06-01", 151), ("S1", "2025-06-01", "2025-11-10", 162), ("S2", "2025-10-01", "None", 43)]
    write_parts(spark, os.path.join(landing, "more"), late, VISIT_DDL, 2)
    after = result(run_silence_stream(spark, stream_of(spark, landing, VISIT_DDL), root, AS_OF))
    assert after == [("S1", "2025-01-01", "2025-03-01", 59), ("S1", "2025-03-01", "2025-06-01", 92), ("S1", "2025-06-01", "2025-11-10", 162)]
