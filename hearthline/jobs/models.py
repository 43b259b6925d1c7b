"""Fit price models from user-supplied formulas and save them by name in a workspace."""

import re
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hearthline.operators.formulas import Formula, FormulaModel, infer_column_kinds
from hearthline.plans.formula_models import sales
from hearthline.schemas import DOUBLE, LONG, STRING, struct
from hearthline.session import run_concurrently
from hearthline.sources.literal import create_local_df
from hearthline.sources.tables import FULL, CommitFolder
from hearthline.sources.workspace import Workspace
from hearthline.vocabulary import SOLD

FIT_REPORT_SCHEMA = struct(model_name=STRING, n=LONG, rmse=DOUBLE, aic=DOUBLE)


def fit_formulas(
    workspace: Workspace, features: DataFrame, formulas: Mapping[str, str]
) -> DataFrame:
    """Fit each named formula on the sales in ``features``, save it as a new model version, and report fit metrics.

    Invalid names, malformed formulas and unknown columns are rejected before any model is fitted.
    """
    column_kinds = infer_column_kinds(features)
    specs = [
        (name, _model_versions(workspace, name), Formula(text, column_kinds))
        for name, text in formulas.items()
    ]

    def fit_and_save(name: str, versions: CommitFolder, formula: Formula) -> tuple:
        model = formula.fit(sales(features))
        versions.commit(FULL, model.save)
        return name, model.fit.n, model.fit.rmse, model.fit.aic

    report = run_concurrently(
        workspace.spark, *(partial(fit_and_save, *spec) for spec in specs)
    )
    return create_local_df(workspace.spark, report, FIT_REPORT_SCHEMA)


def load_latest_model(workspace: Workspace, name: str) -> FormulaModel:
    """Load the latest version of the named model."""
    latest = _model_versions(workspace, name).latest()
    if latest is None:
        raise FileNotFoundError(f"{workspace.root} has no model {name!r}")
    return FormulaModel.load(latest.location)


def predict_with_saved_models(
    workspace: Workspace, features: DataFrame, names: list[str]
) -> DataFrame:
    """Return actual and predicted values per saved model and row, flagging the sales eligible for training."""

    def predict(name: str) -> DataFrame:
        model = load_latest_model(workspace, name)
        is_training_row = (
            col("status").eqNullSafe(SOLD) & model.formula.is_complete()
        ).alias("trained")
        actual = expr(model.formula.target).alias("actual")
        return model.predict(features).select(
            lit(name).alias("model_name"),
            "row_no",
            is_training_row,
            actual,
            "predicted",
        )

    return reduce(DataFrame.union, map(predict, names))


def _model_versions(workspace: Workspace, name: str) -> CommitFolder:
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
        raise ValueError(
            f"a model's name may hold only letters, digits, '_' and '-': {name!r}"
        )
    return CommitFolder(workspace.root / "models" / name)
