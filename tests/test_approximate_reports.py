"""Reports built on sketches, against exact results and the error they allow."""

import os
from bisect import bisect_left, bisect_right

import pytest

from mise.operators.labor import CLOSED_BILLS_SQL
from mise.operators.reservations import CURRENT_SQL, approx_chain_turn_quantiles
from mise.sources.ingest import approx_distinct_guests
from tests.oracle import duck_frame


@pytest.mark.parametrize("which", ["odd", "sf0.01", "sf0.1"])
def test_distinct_guests(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    exact = duck_frame(root, f"""SELECT location_id, strftime(date_trunc('month', opened_at), '%Y-%m-%d') AS month, count(*) AS bills,
        count(DISTINCT customer_id) AS guests FROM {CLOSED_BILLS_SQL} b WHERE customer_id IS NOT NULL GROUP BY ALL""")
    want = {(r.location_id, r.month): (r.bills, r.guests) for r in exact.itertuples()}
    got = {(r.location_id, str(r.month)): (r.bills, r.guests) for r in approx_distinct_guests(spark, root).collect()}
    assert got.keys() == want.keys() and want
    for key, (bills, guests) in want.items():
        assert got[key][0] == bills and abs(got[key][1] - guests) <= max(0.02 * guests, 2), key


@pytest.mark.parametrize("which", ["odd", "sf0.01", "sf0.1"])
def test_chain_turn_times(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    exact = duck_frame(root, f"SELECT svc, turn_minutes FROM {CURRENT_SQL} c WHERE st = 'completed' AND turn_minutes > 0")
    turns = {service: sorted(rows.turn_minutes) for service, rows in exact.groupby("svc", dropna=False)}
    got = {r.service: r for r in approx_chain_turn_quantiles(spark, root).collect()}
    assert got.keys() == turns.keys() and turns
    for service, values in turns.items():
        row, n = got[service], len(values)
        assert row.seatings == n and row.mean_turn == pytest.approx(sum(values) / n)
        for value, share in ((row.p50, 0.5), (row.p90, 0.9)):
            first, last = bisect_left(values, value) + 1, bisect_right(values, value)
            assert first <= last and first <= share * n + max(1, 0.01 * n) and last >= share * n - 0.01 * n
