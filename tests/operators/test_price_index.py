"""Tests for the price index on synthetic sales with known true prices."""

from datetime import date, timedelta

import numpy as np
import pytest

from hearthline.operators.formulas import FormulaError
from hearthline.plans.price_index import compute_weekly_index
from tests.builders import frame
from tests.helpers import to_pandas, utc

SALES_SCHEMA = "row_no bigint, status string, datetime timestamp, area string, sqft double, price double"
QUALITY_TERMS = "area + log2(sqft)"
RATES = {"North": 200.0, "South": 300.0, "Island": 900.0}


def make_sale(week: int, area: str, sqft: float, price_level: float) -> tuple:
    return (
        "Sold",
        utc("2020-06-03") + timedelta(weeks=week),
        area,
        sqft,
        price_level * RATES[area] * sqft,
    )


def make_sales_df(spark, rows: list[tuple]):
    return frame(
        spark, SALES_SCHEMA, [(row_no, *row) for row_no, row in enumerate(rows)]
    )


def test_index_tracks_falling_prices_despite_mix_shift_to_larger_homes(spark):
    price_levels = [1.0, 0.9, 0.8]
    rows = [
        make_sale(week, area, sqft * 2**week, price_level)
        for week, price_level in enumerate(price_levels)
        for area in ("North", "South")
        for sqft in (800.0, 1500.0)
    ]
    isolated_sale = make_sale(3, "Island", 1000.0, 1.0)
    excluded = [
        make_sale(-1, "North", 900.0, 0.0),
        make_sale(-20, "North", 900.0, 1.0),
        ("For Sale", *rows[0][1:]),
    ]
    actual = to_pandas(
        compute_weekly_index(
            make_sales_df(spark, [isolated_sale, *excluded, *rows]), QUALITY_TERMS
        ).orderBy("week_start")
    )
    assert actual.week_start[0] == date(2020, 6, 1) and actual.n_sales.tolist() == [
        4,
        4,
        4,
        1,
    ]
    np.testing.assert_allclose(actual.raw_index[:3], [100, 180, 320])
    np.testing.assert_allclose(actual.price_index, [100, 90, 80, np.nan])
    np.testing.assert_allclose(actual.mix_index, [100, 200, 400, np.nan])


def test_index_is_empty_without_sales_and_rejects_week_as_feature(spark):
    assert compute_weekly_index(make_sales_df(spark, []), QUALITY_TERMS).isEmpty()
    with pytest.raises(FormulaError, match="week"):
        compute_weekly_index(make_sales_df(spark, []), "week:sqft")
