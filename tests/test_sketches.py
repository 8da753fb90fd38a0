"""Approximate queries checked against exact answers, and the lateness replay against a per-line loop."""

from pyspark.sql import functions as F

from clickwise import queries as q
from clickwise.operators import activity, sketches


def test_distinct_per_window_error(spark, small_dir):
    clicks = q.signed_in_clicks(spark, small_dir)
    exact = activity.window_counts(clicks).groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))
    est = sketches.approx_distinct_per_window(clicks)
    joined = exact.join(est, "window_start", "full_outer").collect()
    assert all(r.n is not None and r.distinct_accounts is not None for r in joined)
    assert all(abs(r.distinct_accounts - r.n) <= max(2, 0.15 * r.n) for r in joined)


def test_heavy_hitters_bounds(spark, small_dir):
    clicks = q.signed_in_clicks(spark, small_dir)
    exact = {r.account_id: r["count"] for r in clicks.groupBy("account_id").count().collect()}
    n = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = sketches.heavy_hitters(clicks, capacity=50).collect()
    assert [r.rank for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r.est_clicks - exact[r.account_id]) <= n / 51 + 1
        assert exact[r.account_id] >= c20 - 0.04 * n


def _loop_replay(lines, every):
    """Record-by-record reading of the watermark rules (the brute-force version)."""
    hosts = {h for _, h, _, _, _ in lines}
    wm = {}
    out = {}
    for line_id, host, seq, account, ms in sorted(lines):
        w = min(wm.values()) if len(wm) == len(hosts) else None
        if account != "-1":
            last = ms - ms % 60000
            for k in range(10):
                end = last - k * 60000 + 600000
                if w is None or w < end - 1:
                    s = "on_time"
                elif w < end - 1 + 60000:
                    s = "late"
                else:
                    s = "dropped"
                out[(line_id, end)] = s
        if (seq + 1) % every == 0:
            wm[host] = max(wm.get(host, float("-inf")), ms - 60000)
    return out
