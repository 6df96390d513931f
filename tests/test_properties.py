"""Properties of the merge and of corrected-mode staging."""

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from silvertide import specs
from silvertide.context import CORRECTED, RunContext, utc
from silvertide.operators.merge import upsert
from silvertide.plans.staging import run_staging
from silvertide.sources.bronze import read_landed

SCHEMA = "K bigint, V string, N int"
rows = st.lists(st.tuples(st.integers(1, 12), st.one_of(st.none(), st.text("ab", max_size=2)),
                          st.one_of(st.none(), st.integers(-2, 2))), max_size=10,
                unique_by=lambda r: r[0])


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, delta=rows)
def test_replaying_a_delta_changes_nothing(spark, target, delta):
    t = spark.createDataFrame(target, SCHEMA)
    d = spark.createDataFrame(delta, SCHEMA)
    once = upsert(t, d, ["K"])
    once = spark.createDataFrame(once.collect(), once.schema)
    assert _sorted(upsert(once, d, ["K"])) == _sorted(once)
    keys = [r[0] for r in once.collect()]
    assert len(keys) == len(set(keys)) == len({r[0] for r in target} | {r[0] for r in delta})


def test_corrected_incremental_equals_full_rebuild(spark, sf_small, lake):
    bronze = read_landed(spark, sf_small, specs.ORDER_HEADERS)
    runs = [utc(2024, 6, 5) + timedelta(days=7 * i) for i in range(4)] + [utc(2024, 7, 1)]
    for i, as_of in enumerate(runs):
        out = run_staging(lake, bronze, specs.ORDER_HEADERS, RunContext(as_of, f"run-{i}", mode=CORRECTED)).table
    other = lake.__class__(spark, lake.root + "/full")
    full = run_staging(other, bronze, specs.ORDER_HEADERS, RunContext(runs[-1], "full", mode=CORRECTED)).table
    drop = ["_silver_load_timestamp", "_dbt_run_id"]
    assert _sorted(out.drop(*drop)) == _sorted(full.drop(*drop))


def _py_parse(text):
    """Python version of the landed text-date rule, for the brute force."""
    import re
    from datetime import datetime as dt
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}))?", text)
    if not m:
        return None
    try:
        return dt.fromisoformat(m.group(1) + " " + (m.group(2) or "00:00:00"))
    except ValueError:
        return None


latest_rows = st.lists(st.tuples(
    st.sampled_from([None, 1, 2]),
    st.sampled_from([1, 2, 3]),
    st.sampled_from([None, "2024-01-01", "2024-01-02 00:00:00", "n/a", "2024-02-30"]),
    st.sampled_from([None, "a", "b"]),
    st.sampled_from([None, True, False])), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=latest_rows)
def test_latest_per_key_matches_brute_force(spark, data):
    from functools import cmp_to_key

    from silvertide.operators.dedup import latest_per_key

    rows = [(k, utc(2024, 1, s), lmd, v, d) for k, s, lmd, v, d in data]
    df = spark.createDataFrame(rows, "K bigint, S timestamp, LAST_MODIFIED_DATE string, V string, D boolean")

    def desc_nulls_last(a, b):
        if a == b:
            return 0
        if a is None:
            return 1
        if b is None:
            return -1
        return -1 if a > b else 1

    def cmp(x, y):
        for a, b in ((x[1], y[1]), (_py_parse(x[2]), _py_parse(y[2])), (x[3], y[3]), (x[4], y[4]), (x[2], y[2])):
            c = desc_nulls_last(a, b)
            if c:
                return c
        return 0

    want = {}
    for r in sorted(rows, key=cmp_to_key(cmp)):
        want.setdefault(r[0], r)
    got = {r.K: (r.K, r.S, r.LAST_MODIFIED_DATE, r.V, r.D)
           for r in latest_per_key(df, ["K"], order_col="S").collect()}
    assert {k: (v[0], v[1].replace(tzinfo=None)) + v[2:] for k, v in want.items()} == got
