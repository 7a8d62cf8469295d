"""Per-aircraft state updates used inside ``applyInPandasWithState``.

Plain NumPy and pandas on one aircraft's rows of one micro-batch; this module travels with the
tasks (pickled by value), so executors need no installed package.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = 86400


def merge_clusters(starts: np.ndarray, ends: np.ndarray, times: np.ndarray, gap: int):
    """Fold new message times into an aircraft's sorted clusters.

    A cluster is a maximal run of messages whose consecutive gaps are at most ``gap``; clusters
    lie more than ``gap`` apart, so merging intervals sorted by start reproduces the clusters of
    all messages seen so far, whatever order they arrived in.
    """
    s = np.concatenate([starts, times])
    e = np.concatenate([ends, times])
    order = np.lexsort((e, s))
    s, e = s[order], e[order]
    out_s, out_e = [], []
    for a, b in zip(s, e):
        if out_s and a - out_e[-1] <= gap:
            out_e[-1] = max(out_e[-1], b)
        else:
            out_s.append(a)
            out_e.append(b)
    return np.array(out_s, dtype=np.int64), np.array(out_e, dtype=np.int64)


def visit_update(key, batches, state, gap: int, min_tt: int, max_tt: int):
    """New state and current qualifying visits of one aircraft (a marker row when none)."""
    times = [b["UnixTime"].to_numpy(np.int64) for b in batches if len(b)]
    if not times:
        return
    if state.exists:
        starts, ends = (np.array(x, dtype=np.int64) for x in state.get)
    else:
        starts = ends = np.zeros(0, dtype=np.int64)
    starts, ends = merge_clusters(starts, ends, np.concatenate(times), gap)
    state.update((starts.tolist(), ends.tolist()))
    dur = ends - starts
    keep = (dur >= min_tt) & (dur <= max_tt)
    hex_code = key[0]
    if keep.any():
        yield pd.DataFrame({"Hexcode": hex_code, "Turnaround": dur[keep], "StartTime": starts[keep],
                            "EndTime": ends[keep], "present": True})
    else:
        # a marker row: the aircraft currently has no qualifying visit
        zero = np.zeros(1, dtype=np.int64)
        yield pd.DataFrame({"Hexcode": [hex_code], "Turnaround": zero, "StartTime": zero,
                            "EndTime": zero, "present": [False]})


Return = tuple[float, int, float]


def merge_runs(runs: list[tuple[Return, Return]], new: list[Return], min_tt: float) -> list[tuple[Return, Return]]:
    """Fold new returns (time, row id, climb sign) into an aircraft's sorted runs.

    A run is a maximal series of returns with less than ``min_tt`` between neighbours, known by its
    first and last one. No pair can begin or end inside a run, and a late return there only makes
    its gaps shorter, so nothing else of a run is ever needed.
    """
    out: list[tuple[Return, Return]] = []
    for first, last in sorted([*runs, *((r, r) for r in new)]):
        if out and first[0] - out[-1][1][0] < min_tt:
            out[-1] = out[-1][0], max(out[-1][1], last)
        else:
            out.append((first, last))
    return out


def radar_pairs(runs: list[tuple[Return, Return]], max_tt: float) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each gap between runs that a descending and a climbing return enclose."""
    pairs = [(before[0], after[0] - before[0]) for (_, before), (after, _) in zip(runs, runs[1:])
             if before[2] < 0 < after[2] and after[0] - before[0] <= max_tt]
    found = np.array(pairs, dtype=float).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def radar_update(key, batches, state, min_tt: float, max_tt: float, bridge_level: bool):
    """Add new returns to an aircraft's runs and re-emit the turnarounds of every UTC day whose
    pairs the new returns can change (a pair starts at most one day before its climb)."""
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    new = pd.concat(frames)
    if bridge_level:
        new = new[new["climb_rate_calc"] != 0]
    ends = list(zip(*state.get)) if state.exists else []
    nt = new["unix_time"].to_numpy(np.float64)
    arrived = zip(nt.tolist(), new["row_id"].tolist(), np.sign(new["climb_rate_calc"].to_numpy(np.float64)).tolist())
    runs = merge_runs(list(zip(ends[::2], ends[1::2])), list(arrived), min_tt)
    state.update(tuple(map(list, zip(*(end for run in runs for end in run)))) or ([], [], []))
    if nt.shape[0] == 0:
        return
    st, diff = radar_pairs(runs, max_tt)
    first_day = int((nt.min() - max_tt) // DAY)
    last_day = int((nt.max() + max_tt) // DAY)
    days = np.arange(first_day, last_day + 1)
    st_day = np.floor(st / DAY).astype(np.int64)
    in_range = (st_day >= first_day) & (st_day <= last_day)
    empty = np.setdiff1d(days, st_day[in_range])
    # pairs of the affected days, plus one marker row per affected day left without pairs
    yield pd.DataFrame({
        "mode_s_hex": key[0],
        "day": np.concatenate([st_day[in_range], empty]),
        "time_diff": np.concatenate([diff[in_range], np.zeros(empty.shape[0])]),
        "st_time": np.concatenate([st[in_range], np.zeros(empty.shape[0])]),
        "present": np.concatenate([np.ones(in_range.sum(), bool), np.zeros(empty.shape[0], bool)]),
    })
