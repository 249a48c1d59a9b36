import os
import random
import tempfile

import pandas as pd
import pytest

from eventlens.plans import lateness
from tests.sqlcheck import duck_result


def simulate_allowed_lateness(events, delay=5_000_000, lateness_us=5_000_000, size=5_000_000):
    """Replay (line_id, key, ts_us) in order, firing windows as the rule says."""
    high = None
    counts, fired, out = {}, set(), []
    for _, key, ts in sorted(events):
        wm_before = None if high is None else high - delay - 1000
        start = ts - ts % size
        end = start + size
        w = (key, start)
        if wm_before is not None and end - 1000 + lateness_us <= wm_before:
            pass  # dropped
        else:
            counts[w] = counts.get(w, 0) + 1
            if wm_before is not None and end - 1000 <= wm_before:
                out.append((key, start, counts[w], "update" if w in fired else "first"))
                fired.add(w)
        high = ts if high is None else max(high, ts)
        wm_after = high - delay - 1000
        for w2, n in sorted(counts.items()):
            if w2 not in fired and w2[1] + size - 1000 <= wm_after:
                out.append((w2[0], w2[1], n, "first"))
                fired.add(w2)
    for w2, n in sorted(counts.items()):
        if w2 not in fired:
            out.append((w2[0], w2[1], n, "first"))
    return sorted(out)


def _got(spark, folder, **settings):
    rows = lateness.allowed_lateness_updates(spark, folder, **settings).collect()
    return sorted((r.event_key, int(pd.Timestamp(r.window_start).value // 1000), r.row_count, r.label)
                  for r in rows)


@pytest.mark.parametrize("scale", ["small", "odd", "medium"])
def test_allowed_lateness_matches_replay(spark, request, scale):
    folder = request.getfixturevalue(scale)
    ev = duck_result(folder, """
        SELECT line_id, split_part(line_text, ' ', 1) AS k, CAST(split_part(line_text, ' ', 2) AS BIGINT) AS s
        FROM text_lines WHERE feed = 'keyed_a' AND regexp_full_match(line_text, '[^ ]+ [0-9]+')
          AND TRY_CAST(split_part(line_text, ' ', 2) AS BIGINT) BETWEEN 946684800 AND 4102444799""")
    events = [(int(i), k, int(s) * 1_000_000) for i, k, s in zip(ev.line_id, ev.k, ev.s)]
    assert _got(spark, folder) == simulate_allowed_lateness(events)


def test_allowed_lateness_golden_case(spark):
    """One key; arrivals @1 @2 @3 @10 @1 @1 @1 @15 @1 @1 @1 (seconds after a minute mark)."""
    base = 1_731_283_200  # 2024-11-11 00:00:00 UTC
    offsets = [1, 2, 3, 10, 1, 1, 1, 15, 1, 1, 1]
    folder = tempfile.mkdtemp(prefix="lateness-case-")
    pd.DataFrame({
        "line_id": range(1, len(offsets) + 1),
        "feed": ["keyed_a"] * len(offsets),
        "arrival_ts": [pd.Timestamp("2024-11-11", tz="UTC")] * len(offsets),
        "line_text": [f"k {base + o}" for o in offsets],
    }).to_parquet(os.path.join(folder, "text_lines.parquet"), coerce_timestamps="us")
    got = _got(spark, folder)
    start = base * 1_000_000
    assert got == sorted([
        ("k", start, 3, "first"), ("k", start, 4, "update"), ("k", start, 5, "update"),
        ("k", start, 6, "update"),
        ("k", start + 10_000_000, 1, "first"), ("k", start + 15_000_000, 1, "first")])


@pytest.mark.parametrize("delay", [3, 7])
def test_allowed_lateness_with_any_delay(spark, tmp_path, delay):
    rng = random.Random(delay)
    base = 1_731_283_200
    rows = [(i, rng.choice("ab"), base + i // 4 + rng.randrange(-12, 3)) for i in range(400)]
    pd.DataFrame({
        "line_id": [i for i, _, _ in rows], "feed": "keyed_a", "arrival_ts": pd.Timestamp("2024-11-11", tz="UTC"),
        "line_text": [f"{k} {s}" for _, k, s in rows],
    }).to_parquet(tmp_path / "text_lines.parquet", coerce_timestamps="us")
    want = simulate_allowed_lateness([(i, k, s * 1_000_000) for i, k, s in rows], delay=delay * 1_000_000)
    assert _got(spark, str(tmp_path), delay=f"{delay} seconds") == want
