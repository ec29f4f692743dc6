import datetime as dt

import pytest
from pyspark.sql import functions as F
from matchcast.functions import dates, numeric, odds, text
from matchcast.runtime import create_small_df


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function(F.col("x"))).collect()]

    return evaluate


def test_code_trims_whitespace_and_uppercases(apply):
    assert apply(text.code, [" ab\t", "\r\nc d\n", None]) == ["AB", "C D", None]


def test_name_key_keeps_only_ascii_alphanumerics_and_single_spaces(apply):
    assert apply(text.name_key, [" St. Ada's  49ers", "Île - Bay", None]) == [
        "st adas 49ers",
        "le bay",
        "",
    ]


def test_iso_date_parses_only_well_formed_valid_dates(apply):
    actual = apply(
        dates.iso_date,
        ["2024-02-29", "2023-02-29", "2024-2-9", " 2024-02-09", "2024-02-09\n", "TBD"],
    )
    assert actual == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_iso_timestamps_convert_to_utc_dates(apply):
    actual = apply(
        lambda x: dates.to_utc_date(dates.parse_iso_timestamp(x)),
        ["2024-09-09T00:20:00Z", "2024-09-09T24:00:00Z"],
    )
    assert actual == [dt.date(2024, 9, 9), None]


def test_kickoff_hour(apply):
    assert apply(
        dates.kickoff_hour, [" 20:15", "21", "8:20 PM", "123:00", "TBD", None]
    ) == [20, 21, 8, -1, -1, -1]


def test_clip_preserves_null(apply):
    assert apply(
        lambda x: numeric.clip(x, 0.0, 1.0), [-1.0, 0.5, 2.0, None], "double"
    ) == [0, 0.5, 1, None]


def test_nan_and_infinity_are_not_finite(apply):
    values = [1.0, float("nan"), float("inf"), float("-inf"), None]
    assert apply(numeric.is_finite, values, "double") == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_logit_loss_does_not_overflow(apply):
    assert apply(
        lambda z: numeric.logit_loss(z, F.lit(1)), [-2000.0, 2000.0], "double"
    ) == [2000, 0]


def test_moneylines_and_spreads_convert_to_probabilities(apply):
    assert apply(odds.implied_probability, [-150.0, 130.0, 0.0, None], "double") == [
        0.6,
        100 / 230,
        1,
        None,
    ]
    assert apply(
        lambda x: odds.fair_probability(x, F.lit(130.0)), [-150.0], "double"
    ) == [pytest.approx(0.579832)]
    assert apply(odds.spread_probability, [-3.0], "double") == [pytest.approx(0.622459)]
