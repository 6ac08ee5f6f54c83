"""Vectorized prefiltering of payments must not change the results of the multi-card rule."""

import random

import pyarrow as pa
import pytest

from cardwatch.operators.multi_card import (
    _ENTRY_FIELDS,
    _RecentPayments,
    _ConflictPrefilter,
)


def arrivals(late_share: float, far_share: float) -> list[tuple]:
    """Generate payments for a single user, with many duplicate timestamps."""
    rng, now, rows = random.Random(0), 0, []
    for _ in range(20_000):
        now += rng.choice([0, 0, 60, 600])
        seconds = now - rng.choice([60, 600, 6000]) * (rng.random() < late_share)
        longitude = rng.choice([0.2, 2.0, 180.0]) * (rng.random() < far_share)
        rows.append((seconds * 10**6, rng.randrange(3), 0.0, longitude))
    return rows


def run_screening(machine: _RecentPayments, rows: list[tuple], batch_rows: int) -> dict:
    alarms = {}
    for start in range(0, len(rows), batch_rows):
        batch = rows[start : start + batch_rows]
        prefilter = _ConflictPrefilter(
            machine.size, 900, pa.record_batch(dict(zip(_ENTRY_FIELDS, zip(*batch))))
        )
        for bounds in ((0, len(batch) // 3), (len(batch) // 3, len(batch))):
            alarms |= {
                start + i: conflict
                for i, conflict in prefilter.run(machine, batch, *bounds).items()
            }
    return alarms


@pytest.mark.parametrize(("size", "batch_rows"), [(5, 7), (5, 10_000), (1, 50)])
@pytest.mark.parametrize(
    ("late_share", "far_share"), [(0, 0.02), (0.1, 0.3), (0.7, 0.03)]
)
def test_prefilter_matches_row_by_row_alarms_and_state(
    size, batch_rows, late_share, far_share
):
    rows = arrivals(late_share, far_share)
    reference = _RecentPayments(size, 900, [])
    machine = _RecentPayments(size, 900, [])
    expected = {
        i: conflict for i, conflict in enumerate(map(reference.step, rows)) if conflict
    }
    assert expected and run_screening(machine, rows, batch_rows) == expected
    assert machine.state() == reference.state()


def test_prefilter_skips_row_by_row_processing_for_normal_payments():
    machine = _RecentPayments(5, 900, [])
    step_calls = []
    machine.step = step_calls.append
    run_screening(machine, arrivals(late_share=0.03, far_share=0), 10_000)
    assert len(step_calls) < 100
