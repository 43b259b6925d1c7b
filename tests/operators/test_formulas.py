"""Test formula expansion and validation, and compare fitted models with ordinary least squares."""

import numpy as np
import pandas as pd
import pytest

from hearthline.jobs.models import fit_formulas, load_latest_model
from hearthline.operators.formulas import Formula, FormulaError
from tests import brute_force
from tests.builders import from_pandas
from tests.helpers import to_pandas, collect_tuples

COLUMN_KINDS = dict.fromkeys(["y", "x", "z"], "number") | dict.fromkeys(
    ["class", "flag"], "category"
)


def expand_formula(text: str) -> tuple:
    formula = Formula(text, COLUMN_KINDS)
    return formula.terms, formula._products


@pytest.mark.parametrize(
    "short, long",
    [
        ("y ~ x * class", "y ~ class:x + 1 + class + x"),
        ("y ~ class * (x + flag)", "y ~ class + x + flag + class:x + flag:class"),
        ("y ~ (x + z):(class + flag)", "y ~ x:class + x:flag + z:class + z:flag"),
        ("y ~ x * z:class", "y ~ x + z:class + x:z:class"),
        ("y ~ x:x + x", "y~x"),
        ("y ~ class * flag * x", "y ~ class:flag + class:flag:x"),
    ],
)
def test_equivalent_formulas_expand_to_same_terms(short, long):
    assert expand_formula(short) == expand_formula(long) != expand_formula("y ~ z")


def test_only_categorical_interactions_make_terms_redundant():
    term_counts = {
        "y ~ class * flag": 1,
        "y ~ x * class": 2,
        "y ~ x:class": 2,
        "y ~ x * z": 4,
        "y ~ x * z:class": 4,
    }
    assert {
        text: len(Formula(text, COLUMN_KINDS).terms) for text in term_counts
    } == term_counts


@pytest.mark.parametrize(
    "text",
    "y|y ~|~ x|y ~ x ~ z|y ~ x +|y ~ + x|y ~ (x|y ~ ()|y ~ x z|y ~ x ** z|y ~ x - 1|y ~ 2|y ~ X|y ~ sqrt(x)|y + z ~ x"
    "|class ~ x|y ~ log2(class)|y ~ log2(x * z)|y ~ log2()|y ~ log2(x, z)|y ~ `x`".split(
        "|"
    ),
)
def test_rejects_malformed_formulas_and_unknown_columns(text):
    with pytest.raises(FormulaError):
        Formula(text, COLUMN_KINDS)


def test_saved_model_predictions_match_ordinary_least_squares(spark, workspace):
    rng = np.random.default_rng(1)
    numeric_pdf = pd.DataFrame(
        rng.uniform([-1, -3, 0], 9, (300, 3)), columns=["y", "x", "z"]
    )
    pdf = numeric_pdf.mask(rng.random((300, 3)) < 0.03).assign(
        flag=rng.random(300) < 0.5
    )
    pdf["class"], pdf["status"] = rng.zipf(2, 300).astype(str), rng.choice(
        ["Sold", "Pending"], 300
    )
    features_df = from_pandas(spark, pdf.reset_index())

    with pytest.raises(FormulaError, match="'garden'"):
        fit_formulas(workspace, features_df, {"good": "y ~ x", "bad": "y ~ garden"})
    assert not (workspace.root / "models").exists()
    fit_formulas(workspace, features_df, {"mine": "y ~ 1"})
    report = fit_formulas(
        workspace,
        features_df,
        {"mine": "log2(y) ~ class * z + flag:(log2(x + 2) + x:z)"},
    )

    inputs = pdf.assign(
        height=np.log2((pdf.x + 2).where(pdf.x > -2)), both=pdf.x * pdf.z
    )
    terms = [
        (None, ["class"]),
        ("z", ["class"]),
        ("height", ["flag"]),
        ("both", ["flag"]),
    ]
    design = brute_force.design_matrix(inputs, terms)
    target = np.log2(pdf.y.where(pdf.y > 0))
    train_mask = (pdf.status == "Sold") & target.notna() & ~np.isnan(design[:, 0])
    model = load_latest_model(workspace, "mine")
    actual = to_pandas(model.predict(features_df.drop("y"))).sort_values("index")
    np.testing.assert_allclose(
        actual.predicted,
        brute_force.least_squares(design, target, train_mask)[0],
        atol=1e-7,
    )
    assert collect_tuples(report, "model_name", "n") == [("mine", train_mask.sum())]
    assert list(actual.columns) == [*features_df.drop("y").columns, "predicted"]
    with pytest.raises(FormulaError, match="category 'flag'"):
        model.predict(features_df.withColumn("flag", features_df.x))
