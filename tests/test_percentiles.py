"""Exact trailing percentiles against plain Python integer arithmetic."""

import datetime as dt
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerflow.operators import percentiles as pct
from ledgerflow.session import use_job_settings

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 1, 30, tzinfo=UTC)


def history(spark, rows):
    return spark.createDataFrame(rows, "value decimal(38,0), block_timestamp timestamp")


def exact(values, percentile):
    """Interpolated percentile with rational arithmetic, truncated toward zero."""
    values = sorted(values)
    n = len(values)
    h = (n - 1) * Fraction(pct.fraction_of(percentile))
    lo, hi = values[math.floor(h)], values[math.ceil(h)]
    return int(lo + (hi - lo) * (h - math.floor(h)))


def at_noon(day):
    return dt.datetime(2025, 1, day, 12, tzinfo=UTC)


def test_fraction_and_type():
    assert pct.fraction_of("99.99") == Decimal("0.9999000000")
    assert pct.fraction_of("33.333333333333") == Decimal("0.3333333333")
    assert pct.percentile_type("99.99").precision == 4 and pct.percentile_type("99.99").scale == 2
    assert pct.percentile_type("99").precision == 2 and pct.percentile_type("99").scale == 0


def test_small_cases(spark):
    use_job_settings(spark)
    h = history(spark, [(Decimal(0), at_noon(29)), (Decimal(10), at_noon(29))])
    assert pct.trailing_percentile(spark, h, AS_OF) == 9
    big = 10**20
    h = history(spark, [(Decimal(big + 1), at_noon(29)), (Decimal(big + 10002), at_noon(29))])
    assert pct.trailing_percentile(spark, h, AS_OF) == big + 10000


def test_trailing_range_bounds(spark):
    use_job_settings(spark)
    rows = [
        (Decimal(1), dt.datetime(2025, 1, 23, 23, 59, 59, tzinfo=UTC)),
        (Decimal(2), dt.datetime(2025, 1, 24, tzinfo=UTC)),
        (Decimal(3), dt.datetime(2025, 1, 29, 23, 59, 59, tzinfo=UTC)),
        (Decimal(4), AS_OF),
        (None, at_noon(25)),
    ]
    got = sorted(int(r["value"]) for r in pct.trailing_rows(history(spark, rows), AS_OF, 7).collect() if r["value"] is not None)
    assert got == [2, 3]


def test_empty_history_fails(spark):
    use_job_settings(spark)
    with pytest.raises(ValueError):
        pct.trailing_percentile(spark, history(spark, [(None, at_noon(29))]), AS_OF)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("percentile", ["99.99", "99", "50", "0", "100", "12.5"])
def test_matches_python(spark, seed, percentile):
    use_job_settings(spark)
    rng = random.Random(seed)
    pool = [0, 0, 0, 10**18, 5 * 10**21, 10**37 + 3, -(10**20), 123456789012345678901234567]
    values = [rng.choice(pool) if rng.random() < 0.4 else rng.randrange(10**rng.randrange(1, 38)) for _ in range(400)]
    rows = [(Decimal(v), at_noon(rng.randrange(24, 30))) for v in values]
    assert pct.trailing_percentile(spark, history(spark, rows), AS_OF, percentile) == exact(values, percentile)


def test_rank_bound_of_approximation(spark):
    use_job_settings(spark)
    rng = random.Random(7)
    values = [rng.randrange(10**24) for _ in range(3000)] + [0] * 500
    rows = [(Decimal(v), at_noon(28)) for v in values]
    e = Decimal("0.001")
    got = pct.trailing_percentile(spark, history(spark, rows), AS_OF, "99.99", rank_error=e)
    s = sorted(values)
    n = len(s)
    f = pct.fraction_of("99.99")
    low = s[max(0, math.floor((f - e) * (n - 1)))]
    high = s[min(n - 1, math.ceil((f + e) * (n - 1)))]
    assert low <= got <= high and got in set(values)


def test_schedule_equals_single_instants(spark):
    use_job_settings(spark)
    rng = random.Random(11)
    rows = []
    for _ in range(600):
        when = dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=rng.randrange(0, 29 * 86400))
        rows.append((Decimal(rng.randrange(10**22)), when))
    h = history(spark, rows)
    instants = [dt.datetime(2025, 1, d, hh, tzinfo=UTC) for d in (8, 15, 22) for hh in (0, 12)]
    scheduled = pct.scheduled_percentiles(spark, h, instants, 43200, "99.9", 7)
    for instant in instants:
        assert scheduled[instant] == pct.trailing_percentile(spark, h, instant, "99.9", 7)


def test_schedule_skips_or_fails_on_empty_instants(spark):
    use_job_settings(spark)
    h = history(spark, [(Decimal(5), at_noon(2))])
    instants = [dt.datetime(2025, 1, 3, tzinfo=UTC), dt.datetime(2025, 1, 20, tzinfo=UTC)]
    got = pct.scheduled_percentiles(spark, h, instants, 86400, on_empty="skip")
    assert list(got.values()) == [5]
    with pytest.raises(ValueError):
        pct.scheduled_percentiles(spark, h, instants, 86400, on_empty="error")


def clustered_values(seed, n=2000):
    """Values sharing their length and leading digits, so one bucket holds most of them."""
    rng = random.Random(seed)
    base = 123 * 10**30
    values = [base + rng.randrange(10**30) for _ in range(n)]
    values += [base + 5 * 10**29] * 50 + [base + 5 * 10**29 + 1] * 3
    return values


@pytest.mark.parametrize("percentile", ["99.99", "50", "12.5", "0.01"])
def test_refinement_passes_are_exact(spark, percentile):
    use_job_settings(spark)
    values = clustered_values(21)
    rows = [(Decimal(v), at_noon(27)) for v in values]
    passes = []
    original = spark.createDataFrame

    def counting(data, schema=None, *args, **kwargs):
        if isinstance(schema, str) and schema.startswith("grp long, name string"):
            passes.append(len(data))
        return original(data, schema, *args, **kwargs)

    spark.createDataFrame = counting
    try:
        got = pct.trailing_percentile(spark, history(spark, rows), AS_OF, percentile)
    finally:
        spark.createDataFrame = original
    assert got == exact(values, percentile)
    assert len(passes) > 1


def test_refinement_in_schedules(spark):
    use_job_settings(spark)
    rng = random.Random(5)
    values = clustered_values(8, 1500)
    rows = [(Decimal(v), dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=rng.randrange(0, 20 * 86400)))
            for v in values]
    h = history(spark, rows)
    instants = [dt.datetime(2025, 1, d, tzinfo=UTC) for d in (9, 14, 21)]
    scheduled = pct.scheduled_percentiles(spark, h, instants, 86400, "50", 7)
    for instant in instants:
        window = [int(v) for v, ts in rows if ts < instant and ts.date() > (instant - dt.timedelta(days=7)).date()]
        assert scheduled[instant] == exact(window, "50")


def test_approximation_with_refinement(spark):
    use_job_settings(spark)
    values = clustered_values(13)
    rows = [(Decimal(v), at_noon(28)) for v in values]
    e = Decimal("0.0001")
    got = pct.trailing_percentile(spark, history(spark, rows), AS_OF, "50", rank_error=e)
    s = sorted(values)
    n = len(s)
    f = pct.fraction_of("50")
    assert s[max(0, math.floor((f - e) * (n - 1)))] <= got <= s[min(n - 1, math.ceil((f + e) * (n - 1)))]
