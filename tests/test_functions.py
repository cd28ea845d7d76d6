import datetime as dt
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edital.functions.codes import REGIONS, decode, region_of, SPHERES
from edital.functions.dates import parse_export_timestamp, parse_iso_timestamp
from edital.functions.numbers import amount_is_readable, mean_money, parse_amount, parse_integral, round_half_up, share, sum_money
from edital.functions.text import PAYLOAD_WHITESPACE, STAGING_WHITESPACE, fold, name_key, strip_payload, trim_staging

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

numberish = st.text(alphabet="0123456789.,+-eE ainf", max_size=12)
dateish = st.one_of(
    st.text(alphabet="0123456789-T:.+Z /", max_size=32),
    st.builds(
        lambda y, m, d, h, mi, s, frac, zone, sep: f"{y:04d}-{m:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
        st.integers(0, 2999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 60),
        st.integers(0, 60), st.sampled_from(["", ".5", ".123", ".123456789"]),
        st.sampled_from(["", "Z", "-03:00", "+0530", "+01"]), st.sampled_from(["T", " "]),
    ),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 2999), st.integers(0, 13), st.integers(0, 32)),
)
padded = st.builds(
    lambda a, core, b: a + core + b,
    st.text(alphabet=PAYLOAD_WHITESPACE, max_size=3),
    st.text(alphabet="abc\u00e7\u00e3\u00e9 \u00dc\t\u00a0", max_size=8),
    st.text(alphabet=PAYLOAD_WHITESPACE, max_size=3),
)


def _column(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


def _evaluate(spark, values, *exprs):
    rows = _column(spark, values).select("i", *exprs).orderBy("i").collect()
    return [tuple(r)[1:] for r in rows]


@SETTINGS
@given(values=st.lists(numberish, min_size=1, max_size=200))
def test_amounts_follow_the_plain_number_rule(spark, values):
    got = _evaluate(spark, values, parse_amount("v"), amount_is_readable("v"), parse_integral("v"))
    for v, (amount, readable, integral) in zip(values, got):
        assert amount == brute.amount(v)
        assert readable == (brute.PLAIN_NUMBER.fullmatch(v) is not None and brute.amount(v) == float(v))
        assert integral == brute.integral(v)


@SETTINGS
@given(values=st.lists(dateish, min_size=1, max_size=200))
def test_dates_follow_iso_reading(spark, values):
    got = _evaluate(spark, values, parse_iso_timestamp("v"))
    for v, (ts,) in zip(values, got):
        assert ts == brute.timestamp(v), v


@SETTINGS
@given(values=st.lists(padded, min_size=1, max_size=200))
def test_strip_trim_and_fold(spark, values):
    staging = set(STAGING_WHITESPACE)
    got = _evaluate(spark, values, strip_payload("v"), trim_staging("v"), fold("v"), name_key("v"))
    for v, (stripped, trimmed, folded, key) in zip(values, got):
        assert stripped == v.strip()
        start, end = 0, len(v)
        while start < end and v[start] in staging:
            start += 1
        while end > start and v[end - 1] in staging:
            end -= 1
        assert trimmed == v[start:end]
        assert folded == brute.fold(v)
        bare = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", v)).upper()
        assert key == " ".join(bare.split())


def test_codes_and_regions(spark):
    values = ["E", "F", "M", "N", "e", " E", "", None, "SP", "AC", "DF", "XX"]
    got = _evaluate(spark, values, decode("v", SPHERES), region_of("v"))
    for v, (sphere, region) in zip(values, got):
        assert sphere == SPHERES.get(v, "N\u00e3o informado")
        assert region == next((r for r, codes in REGIONS.items() if v in codes), "N\u00e3o informado")


@SETTINGS
@given(groups=st.lists(st.lists(st.integers(-10**9, 10**11), min_size=1, max_size=12), min_size=1, max_size=30))
def test_money_rounds_half_up_exactly(spark, groups):
    rows = [(g, cents / 100.0) for g, values in enumerate(groups) for cents in values]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {
        r["g"]: (r["total"], r["mean"], r["pct"])
        for r in df.groupBy("g")
        .agg(sum_money("v").alias("s"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("v") > 0).alias("p"))
        .select("g", round_half_up(F.col("s"), 2).alias("total"), mean_money(F.col("s"), F.col("n")).alias("mean"),
                share(F.col("p"), F.col("n"), 1).alias("pct"))
        .collect()
    }
    cent = Decimal("0.01")
    for g, values in enumerate(groups):
        total = sum(Decimal(c) / 100 for c in values)
        mean = (total / len(values)).quantize(cent, rounding=ROUND_HALF_UP)
        positive = sum(1 for c in values if c > 0)
        pct = (Decimal(positive * 100) / len(values)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert got[g] == (float(total.quantize(cent, rounding=ROUND_HALF_UP)), float(mean), float(pct))


export_stamps = st.one_of(
    st.builds(
        lambda y, m, d, h, mi, s, ms, form: (
            f"{y:04d}-{m:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}.{ms:03d}" if form else f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
        ),
        st.integers(0, 2999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
        st.integers(0, 61), st.integers(0, 999), st.booleans(),
    ),
    st.text(alphabet="0123456789-T: .", max_size=26),
)


def _export_stamp(text):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})\.(\d{3})| (\d{2}):(\d{2}):(\d{2}))", text)
    if not m:
        return None
    g = m.groups()
    h, mi, s = (g[3], g[4], g[5]) if g[3] is not None else (g[7], g[8], g[9])
    try:
        return dt.datetime(int(g[0]), int(g[1]), int(g[2]), int(h), int(mi), int(s), int(g[6] or 0) * 1000)
    except ValueError:
        return None


@SETTINGS
@given(values=st.lists(export_stamps, min_size=1, max_size=200))
def test_export_timestamps_follow_the_two_formats(spark, values):
    got = _evaluate(spark, values, parse_export_timestamp("v"))
    for v, (ts,) in zip(values, got):
        assert ts == _export_stamp(v), v
