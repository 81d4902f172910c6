"""Property checks of the event-clock metrics on generated rows (made up for the test):
the span form equals counting every window directly, and input order does not matter."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.lines import ORIGIN, requests
from trafficpulse.config import MetricsConfig
from trafficpulse.operators import metrics, series

ROWS = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", "s3", "S1"]), st.integers(0, 90_000),
              st.sampled_from(["/sub/a", "/main", "/subscribe", "/SUB"]), st.sampled_from([200, 399, 400, 503])),
    min_size=1, max_size=40)


def window_form(rows):
    """Count every tick directly from the definition."""
    ks = [t // 1000 for _, t, _, _ in rows]
    out = {}
    for tick in range(min(ks) + 1, max(ks) + 31):
        sess = {s for s, t, _, _ in rows if tick - 30 <= t // 1000 <= tick - 1}
        err = {s for s, t, _, c in rows if tick - 30 <= t // 1000 <= tick - 1 and c >= 400}
        sub = sum(1 for _, t, u, _ in rows if t // 1000 == tick - 1 and u.startswith("/sub"))
        req = sum(1 for _, t, _, _ in rows if t // 1000 == tick - 1)
        out[tick] = (len(sess), sub, req, len(err))
    return out


def span_form(spark, rows, reverse=False):
    data = [(i, s, t, t, u, c) for i, (s, t, u, c) in enumerate(rows)]
    if reverse:
        data = data[::-1]
    df = requests(spark, data)
    cfg = MetricsConfig()
    ticks = metrics.event_tick_table(metrics.event_session_ticks(df, ["seq"], cfg), cfg)
    lo, hi = series.bounds(ticks, F.min("tick"), F.max(F.when(F.col("m_active") > 0, F.col("tick") - 1)))
    s = series.expand(spark, ticks, lo, hi, running=["d_active", "d_error"], plain=["c_sub", "c_req"])
    origin = int(ORIGIN.timestamp())
    return {r["tick"] - origin: (r["d_active"], r["c_sub"], r["c_req"], r["d_error"]) for r in s.collect()}


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_span_form_equals_window_form(spark, rows):
    assert span_form(spark, rows) == window_form(rows)


@settings(max_examples=5, deadline=None)
@given(ROWS)
def test_input_order_does_not_matter(spark, rows):
    assert span_form(spark, rows) == span_form(spark, rows, reverse=True)
