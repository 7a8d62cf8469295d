"""Per-aircraft streaming state gives the batch answer whatever order rows arrive in."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings, strategies as st

from groundtime.streaming.state import merge_clusters, merge_runs, radar_pairs


def batch_clusters(times, gap):
    times = sorted(times)
    out = []
    for t in times:
        if out and t - out[-1][1] <= gap:
            out[-1][1] = t
        else:
            out.append([t, t])
    return [tuple(c) for c in out]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 40000), min_size=1, max_size=60), st.randoms())
def test_cluster_merge_is_order_free(times, rnd):
    shuffled = list(times)
    rnd.shuffle(shuffled)
    starts = ends = np.zeros(0, dtype=np.int64)
    for chunk in np.array_split(np.array(shuffled, dtype=np.int64), 4):
        starts, ends = merge_clusters(starts, ends, chunk, 3600)
    assert list(zip(starts.tolist(), ends.tolist())) == batch_clusters(times, 3600)


def batch_pairs(returns, min_tt, max_tt):
    ordered = sorted(returns)
    return [(a[0], b[0] - a[0]) for a, b in zip(ordered, ordered[1:]) if a[2] < 0 < b[2] and min_tt <= b[0] - a[0] <= max_tt]


def pairs(runs, max_tt):
    return list(zip(*(side.tolist() for side in radar_pairs(runs, max_tt))))


def test_radar_pairs_need_adjacent_returns():
    for signs, expected in (([-1, 0, 1, -1, 1], [(5000.0, 1000.0)]), ([-1, -1, 1, -1, 1], [(600.0, 1400.0), (5000.0, 1000.0)])):
        returns = [(t, n, float(c)) for n, (t, c) in enumerate(zip([0.0, 600.0, 2000.0, 5000.0, 6000.0], signs))]
        assert pairs(merge_runs([], returns, 900), 86400) == expected == batch_pairs(returns, 900, 86400)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9000), st.sampled_from([-1.0, 0.0, 1.0])), min_size=1, max_size=60), st.randoms())
def test_runs_keep_every_pair_in_any_order(rows, rnd):
    returns = [(float(t), n, c) for n, (t, c) in enumerate(rows)]
    late, runs = returns[:], []
    rnd.shuffle(late)
    for at in range(0, len(late), 7):
        runs = merge_runs(runs, late[at:at + 7], 300)
    assert pairs(runs, 2000) == batch_pairs(returns, 300, 2000)
    assert len(runs) <= 9000 / 300 + 1
