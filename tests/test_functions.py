"""Compare column expressions with pure Python reference implementations."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallhouse.functions.dates import (
    date_key,
    date_from_key,
    days_between,
    seconds_between,
)
from stallhouse.functions.geography import EARTH_RADIUS_KM, distance_km
from stallhouse.functions.numbers import divide_rounded, rounded_mean
from stallhouse.functions.text import record_hash, title_case
from tests.support import from_arrow


def evaluate(spark, expression, **columns):
    return (
        from_arrow(spark, pa.table(columns)).select(expression).toArrow()[0].to_pylist()
    )


def round_to_decimal(value: Fraction, places: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


def test_title_case_capitalizes_after_non_alphanumeric_characters(spark):
    texts = ["VILA d'ólema-sul", "a  b\tc\u00a0d", "3RIOS x2y", "--a-", "", " a ", None]
    expected = [
        "Vila D'Ólema-Sul",
        "A  B\tC\u00a0D",
        "3rios X2y",
        "--A-",
        "",
        " A ",
        None,
    ]
    assert evaluate(spark, title_case(F.col("text")), text=texts) == expected


def test_title_case_matches_python_reference(spark):
    rng = random.Random(1)
    alphabet = "aBçÃЖя7 \t\n'-.$\\🙂"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2000)]
    expected = [
        "".join(
            c.lower() if prev.isalnum() else c.upper()
            for prev, c in zip(" " + text, text)
        )
        for text in texts
    ]
    assert evaluate(spark, title_case(F.col("text")), text=texts) == expected


@pytest.mark.parametrize("places", [2, 4])
def test_divide_rounded_rounds_once_with_ties_away_from_zero(spark, places):
    rng = random.Random(places)
    cents = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in (2, 4, 9, 15)
        for _ in range(500)
    ]
    divisors = [rng.choice([1, 2, 3, 8, 200, 20_001, 10**12]) for _ in cents]
    amounts = pa.array(
        [Decimal(value).scaleb(-2) for value in cents], pa.decimal128(28, 2)
    )
    expected = [
        round_to_decimal(Fraction(a, 100 * b), places) for a, b in zip(cents, divisors)
    ]
    assert (
        evaluate(spark, divide_rounded("a", "b", places), a=amounts, b=divisors)
        == expected
    )


def test_divide_rounded_returns_null_for_zero_or_null_divisor(spark):
    assert evaluate(spark, divide_rounded("a", "b", 2), a=[1, 1], b=[0, None]) == [
        None,
        None,
    ]


def test_rounded_mean_avoids_double_rounding(spark):
    amounts_df = spark.range(20_001).selectExpr(
        "CAST(if(id = 0, 100, 0) AS DECIMAL(18, 2)) AS amount"
    )
    assert amounts_df.agg(rounded_mean("amount")).first()[0] == 0


def test_durations_use_wall_clock_time_across_dst_transitions(spark):
    rng = random.Random(3)
    micros = [
        sign * (432_000_000 + offset) for sign in (1, -1) for offset in (-1, 0, 1)
    ]
    micros += [rng.randrange(-(10**14), 10**14) for _ in range(1000)]
    start = datetime(2017, 10, 14, 23, 59)
    columns = {
        "a": [start] * len(micros),
        "b": [start + timedelta(0, 0, delta) for delta in micros],
    }
    expected_days = [
        round_to_decimal(Fraction(delta, 86_400_000_000), 2) for delta in micros
    ]
    assert evaluate(spark, days_between("a", "b"), **columns) == expected_days
    assert evaluate(spark, seconds_between("a", "b"), **columns) == [
        delta / 1e6 for delta in micros
    ]


def test_date_keys_round_trip(spark):
    dates = [date(2018, 5, 6), date(1, 1, 1), date(9999, 12, 31), None]
    keys = [20180506, 10101, 99991231, None]
    assert evaluate(spark, date_key("day"), day=dates) == keys
    assert (
        evaluate(spark, date_from_key("key"), key=pa.array(keys, pa.int32())) == dates
    )


def test_record_hash_preserves_null_position(spark):
    hashes = evaluate(
        spark, record_hash("a", "b"), a=["x", None, ""], b=[None, "x", "x"]
    )
    assert hashes[0] != hashes[1] == hashes[2]


def test_distance_km_returns_great_circle_distance(spark):
    def build_points(*pairs):
        return [
            {"latitude": latitude, "longitude": longitude}
            for latitude, longitude in pairs
        ]

    origins = build_points((-23.5, -46.6), (0.0, 0.0), (12.0, 30.0), (None, 1.0))
    destinations = build_points(
        (-23.5, -46.6), (0.0, 90.0), (-12.0, -150.0), (1.0, 1.0)
    )
    same_point, quarter_circle, antipodal, unknown = evaluate(
        spark, distance_km("a", "b"), a=origins, b=destinations
    )
    assert (same_point, unknown) == (0, None)
    assert [2 * quarter_circle, antipodal] == pytest.approx(
        [math.pi * EARTH_RADIUS_KM] * 2
    )
