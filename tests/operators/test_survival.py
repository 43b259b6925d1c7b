"""Compare cumulative incidence curves with hand-computed values and the true distribution of synthetic spells."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from hearthline.operators.survival import (
    cumulative_incidence_curves,
    with_outcome_probability,
)
from hearthline.plans.time_on_market import build_listing_spells
from tests.builders import frame, from_pandas, table
from tests.helpers import to_pandas, collect_tuples, utc

SPELLS_SCHEMA = "town string, first_day int, last_day int, outcome string"
OUTCOMES = ["sold", "delisted"]


def test_ties_delayed_entry_and_censoring_match_hand_computed_values(spark):
    rows = [
        (0, 2, "sold"),
        (0, 2, "delisted"),
        (0, 2, None),
        (0, 5, "sold"),
        (3, 7, "burnt"),
        (9, 8, "sold"),
    ]
    spells = frame(
        spark,
        SPELLS_SCHEMA,
        [(None, *row) for row in [*rows, (None, 4, "sold"), (9, 9, None)]],
    )
    curves = cumulative_incidence_curves(spells, ["town"], OUTCOMES)
    assert collect_tuples(curves.drop("town")) == [
        (2, 4, 2, 1, 1, 0.5, 0.25, 0.25, 0.25),
        (5, 2, 1, 1, 0, 0.25, pytest.approx(0.25 * math.sqrt(0.75)), 0.5, 0.25),
        (7, 1, 1, 0, 0, 0.0, None, 0.5, 0.25),
    ]
    censored_spells = spells.where("outcome IS NULL")
    for horizon, expected in [(2, (0, None)), (3, (1, 0.5)), (5, (2, 0.5))]:
        predictions = with_outcome_probability(
            censored_spells, curves, ["town"], "sold", horizon
        )
        assert collect_tuples(predictions, "last_day", "n_precedents", "chance") == [
            (2, *expected),
            (9, 0, None),
        ]
    assert cumulative_incidence_curves(spells.limit(0), ["town"], OUTCOMES).isEmpty()


def test_recovers_true_distribution_from_short_observation_window(spark):
    rng = np.random.default_rng(5)
    size = 400_000
    daily_hazard = 0.02
    sale_prob = 0.7
    list_days = rng.integers(-300, 40, size)
    durations = rng.geometric(daily_hazard, size) - 1
    outcome = np.where(
        list_days + durations >= 40,
        None,
        np.where(rng.random(size) < sale_prob, *OUTCOMES),
    )
    days = {
        "first_day": np.maximum(-list_days, 0),
        "last_day": np.minimum(durations, 39 - list_days),
    }
    observed = pd.DataFrame({"town": "Elmvale", **days, "outcome": outcome})[
        list_days + durations >= 0
    ]
    spells = from_pandas(spark, observed)

    curves = cumulative_incidence_curves(spells, ["town"], OUTCOMES)
    actual = to_pandas(curves.where("day < 150"))
    survival = (1 - daily_hazard) ** (actual.day + 1)
    assert (
        abs(actual.share_open - survival) < 4 * actual.open_error
    ).all() and actual.open_error.max() < 0.005
    np.testing.assert_allclose(actual.share_sold, sale_prob * (1 - survival), atol=0.01)
    np.testing.assert_allclose(
        actual.share_open + actual.share_sold + actual.share_delisted, 1
    )
    assert (
        observed.query("outcome == 'sold' and first_day == 0").last_day.median()
        < math.log(2) / daily_hazard / 2
    )

    predictions = to_pandas(
        with_outcome_probability(
            spells.where("outcome IS NULL AND last_day < 60"),
            curves,
            ["town"],
            "sold",
            30,
        )
    )
    np.testing.assert_allclose(
        predictions.chance, sale_prob * (1 - (1 - daily_hazard) ** 30), atol=0.02
    )


def test_listing_spell_spans_first_observation_to_first_exit(spark):
    histories = {
        1: [(3, "For Sale"), (5, "Sold"), (6, "For Sale"), (7, "Expired")],
        2: [(4, "Pending"), (4, "Withdrawn")],
        3: [(2, "Sold"), (3, "For Sale")],
        4: [(2, "For Sale"), (20, "Sold")],
        5: [(2, "Leased"), (3, None)],
    }
    updates = [
        {"prop_id": prop_id, "datetime": utc(f"2020-06-{day:02}"), "status": status}
        for prop_id, history in histories.items()
        for day, status in history
    ]
    list_dates = {1: date(2020, 6, 1), 2: date(2021, 1, 1)}
    properties = [
        {
            "prop_id": prop_id,
            "loc_bin": "Dartmouth",
            "list_date": list_dates.get(prop_id),
        }
        for prop_id in histories
    ]
    tables = table(spark, "listing_updates", updates), table(
        spark, "listing_properties", properties
    )
    spells = build_listing_spells(*tables, utc("2020-06-10")).drop("loc_bin")
    assert collect_tuples(spells) == [
        (1, 2, 4, "sold"),
        (2, 0, 0, "delisted"),
        (4, 0, 8, None),
    ]
