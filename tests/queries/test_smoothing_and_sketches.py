"""Test smoothed and approximate query results against exact values computed row by row."""

import numpy as np
import pandas as pd

from hearthline.queries.market import price_surface
from tests import brute_force
from tests.helpers import to_pandas, assert_same_rows, by_sql


def share_within_two_percent(nodes: pd.DataFrame, points: pd.DataFrame) -> float:
    exact = brute_force.surface(
        points[["lon", "lat"]].values, points.rate.values, nodes[["lon", "lat"]].values
    )
    exact[(exact < 100) | (exact > 750)] = np.nan
    return np.isclose(nodes.per_sqft, exact, rtol=0.02, equal_nan=True).mean()


def test_price_surface(results):
    nodes = results.frame("price_surface").sort_values(["ix", "iy"])
    assert list(zip(nodes.ix, nodes.iy, strict=True)) == [
        (ix, iy) for ix in range(201) for iy in range(201)
    ]
    np.testing.assert_allclose(
        nodes[["lon", "lat"]], nodes[["ix", "iy"]] * 0.002 + [-63.8, 44.45], rtol=1e-14
    )
    np.testing.assert_array_equal(nodes.band, nodes.per_sqft // 50 * 50)

    assert share_within_two_percent(nodes[::37], results.by_sql("located_rates")) > 0.99


def test_price_surface_is_within_tolerance_on_sparse_data(spark, data_root):
    data_dir = data_root / "sf0.001"
    nodes = to_pandas(price_surface(spark, str(data_dir)))
    assert (
        share_within_two_percent(
            nodes[::23], to_pandas(by_sql("located_rates", data_dir))
        )
        > 0.99
    )


def test_rate_trends(results):
    events = results.by_sql("dated_events").eval("rate = price / sqft_mla")
    events = events.query(
        "status in ['For Sale', 'Sold'] and prop_type in ['Single Family', 'Condominium']"
    )
    group_columns = ["loc_bin", "prop_type", "status"]
    expected = []
    for group_key, group_df in events[events.rate.between(1, 1000)].groupby(
        group_columns
    ):
        for day, day_df in group_df.groupby("obs_date") if len(group_df) > 20 else []:
            offsets = np.array(
                [[(obs_date - day).days] for obs_date in group_df.obs_date], float
            )
            trend = brute_force.local_quadratic(
                offsets, group_df.rate.values, 1.5 * np.abs(offsets).max()
            )
            expected.append((*group_key, day, len(day_df), day_df.rate.mean(), trend))
    columns = [*group_columns, "obs_date", "n", "mean_rate", "trend_rate"]
    assert_same_rows(
        results["rate_trend_smooth"], pd.DataFrame(expected, columns=columns), rel=1e-7
    )


def test_price_change_curves(results):
    expected = []
    for status, group_df in (
        results.by_sql("price_changes")
        .query("status in ['For Sale', 'Sold']")
        .groupby("status")
    ):
        epoch_micros = group_df.datetime.astype("int64").to_numpy()
        for point_no in range(80):
            point_seconds = (
                int(epoch_micros.min()) + int(np.ptp(epoch_micros)) * point_no // 79
            ) // 10**6
            offsets = (epoch_micros - point_seconds * 10**6)[:, None] / 1e6
            smooth_change = brute_force.loess(
                offsets, group_df.price_change.values, len(group_df) * 3 // 4
            )
            expected.append(
                (
                    status,
                    point_no,
                    pd.Timestamp(point_seconds, unit="s", tz="UTC"),
                    smooth_change,
                )
            )
    columns = ["status", "point_no", "at_time", "smooth_change"]
    assert_same_rows(
        results["price_change_smooth"],
        pd.DataFrame(expected, columns=columns),
        1e-6,
        1e-8,
    )


def test_approximate_quartile_rank_error_is_within_one_percent(results):
    sales = results.by_sql("days_to_sale").dropna(subset="days_to_sale")
    cube_levels = [
        sales.assign(**dict.fromkeys(rolled_up, "all"))
        for rolled_up in ([], ["loc_bin"], ["week_start"])
    ]
    groups = pd.concat(
        [*cube_levels, sales.assign(loc_bin="all", week_start="all")]
    ).groupby(["week_start", "loc_bin"])
    actual = results.frame("approx_days_to_sale_quartiles").fillna("all")
    assert len(actual) == groups.ngroups
    for row in actual.itertuples():
        days = groups.get_group((row.week_start, row.loc_bin)).days_to_sale
        assert row.n == len(days)
        for quantile, value in [
            (0.25, row.q1_days),
            (0.5, row.median_days),
            (0.75, row.q3_days),
        ]:
            assert value in days.values
            assert (days < value).mean() <= quantile + 0.01 and (
                days <= value
            ).mean() >= quantile - 0.01


def test_approximate_median_rank_error_is_within_one_percent(results):
    readings = results.by_sql("metro_readings").query(
        "status in ['For Sale', 'Sold'] and sqft_mla > 0"
    )
    groups = (
        readings.dropna(subset="price")
        .fillna({"postal_first": "none"})
        .groupby(["postal_first", "status"])
    )
    actual = results.frame("approx_rate_spread").fillna({"postal_first": "none"})
    assert len(actual) == groups.ngroups
    for row in actual.itertuples():
        rates = groups.get_group((row.postal_first, row.status)).eval(
            "price / sqft_mla"
        )
        assert row.n == len(rates)
        for values, median in [
            (rates, row.median_rate),
            (1.4826 * (rates - row.median_rate).abs(), row.mad_rate),
        ]:
            assert (values < median).mean() <= 0.51 and (values > median).mean() <= 0.51


def test_approximate_distinct_listing_counts_are_within_five_percent(results):
    readings = pd.DataFrame(results.stored("listing_updates")).dropna(
        subset=["datetime", "prop_id"]
    )
    week = (
        readings.datetime - pd.to_timedelta(readings.datetime.dt.weekday, unit="D")
    ).dt.date
    actual = results.frame("approx_weekly_listings")
    assert sorted(actual.week_start) == sorted(week.unique())
    for row in actual.itertuples():
        assert row.n_readings == (week == row.week_start).sum()
        week_mask = week == row.week_start
        cumulative_mask = week <= row.week_start
        for estimate, mask in [
            (row.n_listings, week_mask),
            (row.n_listings_to_date, cumulative_mask),
        ]:
            exact_count = readings.prop_id[mask].nunique()
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
