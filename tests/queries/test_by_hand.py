"""Test the market queries on a small synthetic dataset with hand-computed expected results.

1 June 2020 is a Monday. Readings are numbered in insertion order.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.builders import table, write_snapshot
from tests.helpers import assert_same_rows, utc
from tests.queries.conftest import QueryResults

DARTMOUTH = "Dartmouth"
PENINSULA = "Halifax Peninsula"
JUNE_1 = date(2020, 6, 1)
JUNE_2 = date(2020, 6, 2)
JUNE_7 = date(2020, 6, 7)
AUG_31 = date(2020, 8, 31)
SEP_6 = date(2020, 9, 6)
SEP_7 = date(2020, 9, 7)

PROPERTY_COLUMNS = "prop_id pid mls_no address unit loc_bin prop_type list_date sqft_mla assessment".split()
PROPERTIES = [
    (
        1,
        10,
        101,
        "1 Elm",
        None,
        DARTMOUTH,
        "Single Family",
        date(2020, 5, 28),
        1000.0,
        200_000.0,
    ),
    (
        1,
        99,
        999,
        "A later row of the same listing",
        None,
        PENINSULA,
        "Land",
        None,
        None,
        None,
    ),
    (
        2,
        10,
        102,
        "1 Elm St",
        None,
        DARTMOUTH,
        "Single Family",
        date(2020, 4, 1),
        4000.0,
        None,
    ),
    (
        3,
        None,
        103,
        "9 Oak",
        "3",
        PENINSULA,
        "Condominium",
        date(2020, 6, 9),
        450.0,
        0.0,
    ),
    (4, None, 103, "9 Oak", "4", PENINSULA, "Yurt", None, 449.0, None),
    (5, 50, 105, "5 Far", None, "Rest of Province", "Land", None, None, None),
    (6, 60, 106, None, None, DARTMOUTH, None, None, None, None),
]
READINGS = {
    1: (
        1,
        "2020-06-02 06:59:59",
        "For Sale",
        400_000.0,
    ),  # repeats row 2, which was inserted later but observed earlier
    2: (1, "2020-06-01 07:00:00", "For Sale", 400_000.0),
    3: (1, "2020-06-01 07:00:00", "For Sale", 400_000.0),  # same timestamp as row 2
    4: (1, "2020-06-02 12:59:00", "Pending", 400_000.0),
    5: (
        1,
        "2020-06-07 23:59:59",
        "Sold",
        300_000.0,
    ),  # last second of the week, at 1.5 times the assessed value
    6: (3, "2020-06-01 13:00:00", "For Sale", 200_000.0),
    7: (
        3,
        "2020-06-07 22:00:00",
        "Sold",
        100_000.0,
    ),  # half the previous price, and predates the list date
    8: (
        4,
        "2020-06-07 22:00:00",
        "Sold",
        110_000.0,
    ),  # same MLS number and timestamp as row 7
    9: (
        2,
        "2020-08-31 14:00:00",
        "For Sale",
        330_000.0,
    ),  # exactly seven days before the report
    10: (
        2,
        "2020-09-06 00:00:00",
        "For Sale",
        264_000.0,
    ),  # exactly at the start of the day before the report
    11: (2, "2020-09-07 17:00:00", "Expired", None),
    12: (
        2,
        "2020-09-07 17:00:00",
        "SOLD",
        None,
    ),  # wrong status casing; same timestamp as row 11, inserted later
    13: (5, "2020-06-01 08:00:00", "For Sale", 1.0),  # outside the metropolitan area
    14: (6, "2020-06-02 08:00:00", "For Sale", 1.0),  # null property type
    15: (1, None, "Withdrawn", 1.0),
    16: (None, "2020-06-01 09:00:00", "Sold", 1.0),
}
GEOCODES = [
    {
        "address": "1 Elm",
        "lon": -63.799,
        "lat": 44.45,
        "osm_id": 1,
    },  # between two grid nodes, on the southern edge
    {"address": "9 Oak"},
    {
        "address": "9 Oak",
        "lon": -63.6,
        "lat": 44.6,
        "osm_id": 2,
    },  # the earlier failed lookup takes precedence
]

# Query name -> (columns to compare, all expected rows).
EXPECTED_RESULTS = {
    "market_observations": (
        "row_no lat",
        [(n, 44.45 if n <= 5 else None) for n in [*range(1, 13), 14]],
    ),
    "market_transitions": (
        "row_no unit_address",
        [
            (2, "1 Elm"),
            (4, "1 Elm"),
            (5, "1 Elm"),
            (6, "3-9 Oak"),
            (7, "3-9 Oak"),
            (8, "4-9 Oak"),
        ]
        + [(n, "1 Elm St") for n in (9, 10, 11, 12)],
    ),
    "new_market_events": ("row_no", [(11,), (12,)]),
    "daily_net_flow": (
        "obs_date n_enter n_exit net_change",
        [
            (JUNE_1, 2, 0, 2),
            (JUNE_7, 0, 3, -3),
            (AUG_31, 1, 0, 1),
            (SEP_6, 1, 0, 1),
            (SEP_7, 0, 1, -1),
        ],
    ),
    "daily_status_flow": (
        "obs_date n signed_n rolling_mean",
        [
            (JUNE_1, 2, 2, None),
            (JUNE_7, 3, -3, None),
            (AUG_31, 1, 1, None),
            (SEP_6, 1, 1, None),
        ]
        + [(SEP_7, 1, -1, None), (SEP_7, 1, None, None)],
    ),
    "seven_day_status_flow": (
        "obs_date rolling_mean",
        [
            (JUNE_1, None),
            (JUNE_7, None),
            (AUG_31, 1 / 7),
            (SEP_6, 2 / 7),
            (SEP_7, None),
            (SEP_7, None),
        ],
    ),
    "weekly_status_flow": (
        "week_start status week_end signed_n",
        [
            (JUNE_1, "For Sale", JUNE_7, 2),
            (JUNE_1, "Sold", JUNE_7, -2),
            (AUG_31, "For Sale", SEP_6, 2),
        ]
        + [(SEP_7, "Expired", date(2020, 9, 13), -1)],
    ),
    "weekly_net_flow": (
        "week_start n_enter n_exit net_change",
        [(JUNE_1, 2, 2, 0), (AUG_31, 2, 0, 2), (SEP_7, 0, 1, None)],
    ),
    "daily_active_inventory": (
        "loc_bin obs_date n_for_sale n_pending",
        [
            (DARTMOUTH, JUNE_1, 1, 0),
            (DARTMOUTH, JUNE_2, 1, 1),
            (DARTMOUTH, JUNE_7, 1, 0),
            (DARTMOUTH, AUG_31, 2, 0),
        ]
        + [
            (DARTMOUTH, SEP_6, 2, 0),
            (DARTMOUTH, SEP_7, 1, 0),
            (PENINSULA, JUNE_1, 1, 0),
            (PENINSULA, JUNE_2, 1, 0),
        ]
        + [(PENINSULA, day, 0, 0) for day in (JUNE_7, AUG_31, SEP_6, SEP_7)],
    ),
    "readings_by_time_of_day": (
        "wording n_readings n_listings",
        [
            ("in the morning on Monday June 1, 2020", 4, 2),
            ("in the afternoon on Monday June 1, 2020", 1, 1),
            ("very early in the morning on Tuesday June 2, 2020", 1, 1),
            ("in the morning on Tuesday June 2, 2020", 2, 2),
            ("late in the evening on Sunday June 7, 2020", 3, 3),
            ("in the afternoon on Monday August 31, 2020", 1, 1),
            ("very early in the morning on Sunday September 6, 2020", 1, 1),
            ("in the evening on Monday September 7, 2020", 2, 1),
        ],
    ),
    "approx_weekly_listings": (
        "week_start n_readings n_listings n_listings_to_date",
        [(JUNE_1, 10, 5, 5), (AUG_31, 2, 1, 6), (SEP_7, 2, 1, 6)],
    ),
    "days_to_sale": (
        "row_no week_start days_to_sale",
        [(5, JUNE_1, 10), (7, JUNE_1, 1)],
    ),
    "days_to_first_sale": ("row_no days_to_sale", [(5, 10), (7, 1)]),
    "days_to_sale_weekly_box": (
        "n low_days q1_days median_days q3_days high_days n_outliers",
        [(2, 1, 10**0.25, 10**0.5, 10**0.75, 10, 0)],
    ),
    "approx_days_to_sale_quartiles": (
        "week_start loc_bin n q1_days q3_days",
        [
            (week, *row)
            for week in (JUNE_1, None)
            for row in [(DARTMOUTH, 1, 10, 10), (PENINSULA, 1, 1, 1)]
        ]
        + [(JUNE_1, None, 2, 1, 10), (None, None, 2, 1, 10)],
    ),
    "market_segment_summary": (
        "sort_no prop_type bin_rank type_rank n_listings n_sales median_sale_price",
        [
            (1, "Condominium", 1, 2, 1, 1, 1e5),
            (2, "Yurt", 1, None, 1, 1, 1.1e5),
            (3, "Single Family", 3, 1, 2, 1, 3e5),
        ],
    ),
    "assessment_ratio_bands": (
        "row_no ratio band",
        [(5, 1.5, "1.5 to 2"), (7, None, None)],
    ),
    "changed_and_sold_parcels": (
        "pid first_address sold_list_date n_events",
        [(10, "1 Elm", date(2020, 5, 28), 7), (None, "3-9 Oak", date(2020, 6, 9), 3)],
    ),
    "latest_sold_histories": (
        "panel_no row_no",
        [(1, 6), (1, 7), (1, 8), (2, 2), (2, 4), (2, 5), (2, 9), (2, 10)],
    ),
    # The mean price is 1,100,000 / 3 at 1,000 square feet and 297,000 at 4,000.
    "price_area_fits": (
        "loc_bin n slope slope_rounded intercept_rounded",
        [
            (DARTMOUTH, 5, -209 / 9, -23.2, 390_000.0),
            (PENINSULA, 2, None, None, 150_000.0),
        ],
    ),
    "price_area_points": (
        "row_no days_since line_price",
        [
            *((n, 57, 1.1e6 / 3) for n in (2, 4, 5)),
            (6, 69, None),
            (7, 69, None),
            (9, 0, 297e3),
            (10, 0, 297e3),
        ],
    ),
    "price_changes": (
        "row_no previous_price price_change",
        [
            (4, 4e5, 0.0),
            (5, 4e5, -0.25),
            (8, 1e5, 0.1),
            (9, 3e5, 0.1),
            (10, 3.3e5, -0.2),
        ],
    ),
    "recent_price_change": ("status n mean_change", [("For Sale", 1, -0.2)]),
    "price_change_smooth": (
        "status point_no smooth_change",
        [
            (status, point_no, None)
            for status in ("For Sale", "Sold")
            for point_no in range(80)
        ],
    ),
    "rate_trend_smooth": ("n", []),
    # Asking prices per square foot are 66, 82.5, 400 (three times) and 444. Sold prices are 222, 245 and 300.
    "approx_rate_spread": (
        "status n median_rate",
        [("For Sale", 6, 400.0), ("Sold", 3, 110_000 / 449)],
    ),
    "grid_cell_rates": (
        "ix iy lon n_points n_listings mean_rate",
        [(1, 0, -63.798, 5, 1, 380.0)],
    ),
    "link_relistings": (
        "prop_id home_id n_listings",
        [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2), (5, 5, 1), (6, 6, 1)],
    ),
    "market_report": ("n_updates n_properties new_today", [(16, 7, 2)]),
}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    properties = [dict(zip(PROPERTY_COLUMNS, row, strict=True)) for row in PROPERTIES]
    rows_by_table = {
        "listing_properties": [
            row | {"sqft_tla": row["sqft_mla"], "assessment_year": 2020}
            for row in properties
        ],
        "listing_updates": [
            {
                "row_no": row_no,
                "prop_id": prop_id,
                "datetime": time and utc(time),
                "status": status,
                "price": price,
            }
            for row_no, (prop_id, time, status, price) in READINGS.items()
        ],
        "geocodes": GEOCODES,
    }
    tables = {
        name: table(spark, name, rows).toArrow() for name, rows in rows_by_table.items()
    }
    with ThreadPoolExecutor(4) as pool:
        return QueryResults(
            spark,
            write_snapshot(tmp_path_factory.mktemp("by_hand"), tables),
            pool,
            list(EXPECTED_RESULTS),
        )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_market_query_matches_hand_computed_result(market, name):
    columns, rows = EXPECTED_RESULTS[name]
    expected = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    assert_same_rows(market[name].select(columns.split()), expected)
