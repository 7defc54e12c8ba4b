"""Properties of the cleaning chain on generated points (checked against a plain Python model)."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from indicio.operators import cleaning
from tests.helpers import frame

SERIES = ["A", "B", "C"]
point = st.tuples(
    st.sampled_from(SERIES),
    st.dates(min_value=dt.date(2021, 11, 1), max_value=dt.date(2022, 3, 31)),
    st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=3, allow_nan=False)),
)


def _model(points):
    """Keep-last, forward then backward fill and exact monthly means, written out plainly."""
    latest = {}
    for seq, (series, day, value) in enumerate(points):
        latest[(series, day)] = value
    out = {}
    for series in SERIES:
        days = sorted(d for s, d in latest if s == series)
        values = [latest[(series, d)] for d in days]
        last = None
        for i, v in enumerate(values):
            values[i] = last if v is None else v
            last = values[i]
        first = next((v for v in values if v is not None), None)
        if first is None:
            continue
        values = [first if v is None else v for v in values]
        months = {}
        for d, v in zip(days, values):
            months.setdefault(d.replace(day=1), []).append(v)
        for m, vs in months.items():
            out[(series, m)] = (sum(vs) / len(vs)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(point, min_size=1, max_size=40))
def test_monthly_means_match_model(spark, points):
    rows = [(str(i), s, d.strftime("%d/%m/%Y"), None if v is None else str(v)) for i, (s, d, v) in enumerate(points)]
    got = {(r.series_id, r.period_date): r.value for r in cleaning.clean_to_monthly(frame(spark, "api_points", rows)).collect()}
    assert got == _model(points)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(point, min_size=1, max_size=30))
def test_cleaning_long_rows_is_idempotent(spark, points):
    rows = [(str(i), s, "n", "c", d.isoformat(), None if v is None else str(v)) for i, (s, d, v) in enumerate(points)]
    once = cleaning.clean_points(frame(spark, "extract_rows", rows))
    again_rows = [(str(i), r.id_serie, r.nombre_serie, r.categoria, r.fecha.isoformat(),
                   None if r.valor is None else str(r.valor)) for i, r in enumerate(once.collect())]
    twice = cleaning.clean_points(frame(spark, "extract_rows", again_rows))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def _value_model(text):
    """Plain-Python reading of a raw value: drop commas, strip, plain numeral, ten places half up."""
    import re
    from decimal import InvalidOperation

    if text is None:
        return None
    t = text.replace(",", "").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.0000000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 18 else None


numeral = st.builds(
    lambda sign, whole, frac, exp, pad_l, pad_r, comma: pad_l + sign + (
        whole[:comma] + "," + whole[comma:] if comma and comma < len(whole) else whole) + frac + exp + pad_r,
    st.sampled_from(["", "-", "+"]),
    st.text("0123456789", min_size=1, max_size=14),
    st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=14).map(lambda s: "." + s)),
    st.one_of(st.just(""), st.integers(-30, 30).map(lambda e: f"e{e}")),
    st.sampled_from(["", " ", "\t", " ", "  "]),
    st.sampled_from(["", " ", "\n", " "]),
    st.integers(0, 4),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(numeral, st.sampled_from(["N/E", "", "n.d.", "inf", "NaN", "1.2.3", "—", "-"])),
                min_size=1, max_size=40))
def test_value_parsing_matches_model(spark, texts):
    rows = [(str(i), "S", "01/01/2022", t) for i, t in enumerate(texts)]
    got = [r.value for r in cleaning.coerce_values(frame(spark, "api_points", rows)).orderBy("seq").collect()]
    assert got == [_value_model(t) for t in texts]
