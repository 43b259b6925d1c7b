"""Single-pass least squares regression that only returns predictions estimable from the training data.

Spark aggregates cross products per combination of categorical levels. The highest-cardinality category
is *absorbed*: executors eliminate the coefficients of each of its levels, so only the equations for the
remaining coefficients are collected, and even a free-text column can be a category. If too many coefficients
remain, all equations stay distributed as a sparse table and are solved iteratively, giving the
same predictions. Spark ML would hold every coefficient on the driver, and for collinear terms
or unseen levels it silently returns one of many equally valid solutions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_prepend,
    col,
    expr,
    from_json,
    lit,
    try_element_at,
)

from hearthline.operators import sparse_solver
from hearthline.operators.keys import lookup_join, salted_lookup_join
from hearthline.sources.location import Location
from hearthline.sources.scratch import materialize

# Relative tolerances below which an eigenvalue, a residual, or a row's non-estimable component is floating-point noise.
RANK_TOLERANCE = 1e-11
RESIDUAL_TOLERANCE = 1e-12
ESTIMABILITY_TOLERANCE = 1e-7
ITERATIVE_ESTIMABILITY_TOLERANCE = 1e-5

# Approximate limit on the number of coefficients solved as one dense system, in a task or on the driver.
MAX_DENSE = 256

COEFFICIENT_MAP_TYPE = "map<string, array<double>>"
LEVEL_SCHEMA = f"_level string, _leaves {COEFFICIENT_MAP_TYPE}"

# ``leaves`` has the records of a level's ``own`` coefficients with ``others`` at zero; ``slopes`` has their decrease per unit
# of each of ``others``. ``remainder`` has the cross products of ``others`` before (``whole``) and after (``left``) elimination.
ELIMINATED_SCHEMA = """_level string, own array<string>, others array<string>,
    leaves array<array<double>>, slopes array<array<double>>,
    remainder array<struct<a: string, b: string, left: double, whole: double, n: bigint, rank: bigint>>"""

# Placeholder for the target among the coefficient names. It sorts after all of them.
TARGET = "target"


class Term(NamedTuple):
    """A model term: a slope on the ``value`` column, or an intercept if it is None, per level of the ``by`` columns."""

    value: str | None = None
    by: Sequence[str] = ()

    @property
    def factor(self) -> str:
        """SQL expression for the regressor that the coefficient multiplies."""
        return f"double(`{self.value}`)" if self.value else "1D"

    def name(self, index: int) -> str:
        """Return the SQL expression for a row's coefficient name, given this term's index in the model."""
        parts = [f"'{index}'", *map(_level, self.by)]
        return f"to_json(array({', '.join(parts)}))"


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. ``levels`` holds coefficient records per level of the ``absorbed`` column; ``shared`` holds the rest.

    For an iteratively solved model, ``rank`` is None and ``levels`` holds every categorical coefficient.

    A coefficient record (``leaf`` in column names) holds the estimate, its components in two random null-space
    vectors, and the term's scale factor. A prediction is estimable if and only if shifting the coefficients
    along those vectors leaves it unchanged.
    """

    terms: list[Term]
    absorbed: str | None
    shared: dict[str, list[float]]
    levels: DataFrame
    n: int
    rank: int | None
    rss: float

    @property
    def rmse(self) -> float | None:
        """Training root mean squared error; None unless there are more rows than parameters."""
        return math.sqrt(self.rss / self.n) if self.n > (self.rank or 0) else None

    @property
    def aic(self) -> float | None:
        """Akaike information criterion assuming normal errors; None for a perfect fit or an unknown rank."""
        if not self.rmse or self.rank is None:
            return None
        return (
            self.n * math.log(2 * math.pi * self.rss / self.n)
            + self.n
            + 2 * (self.rank + 1)
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``; null if any input is null or the prediction is not estimable."""
        shared_map = from_json(lit(json.dumps(self.shared)), COEFFICIENT_MAP_TYPE)
        coef_cols = {}
        lookup_cols = {}
        for index, term in enumerate(self.terms):
            join_key = self._level_of(index, term)
            coef_map = (
                col(lookup_cols.setdefault(join_key, f"_leaves{index}"))
                if join_key
                else shared_map
            )
            coef_cols[f"_leaf{index}"] = try_element_at(
                coef_map, expr(term.name(index))
            )

        def sum_terms(component: int, sql_func: str = "") -> str:
            pairs = zip(self.terms, coef_cols, strict=True)
            return " + ".join(
                f"{sql_func}(IF({t.factor} = 0, 0D, {t.factor} * get({coef_col}, {component})))"
                for t, coef_col in pairs
            )

        tolerance = (
            ITERATIVE_ESTIMABILITY_TOLERANCE
            if self.rank is None
            else ESTIMABILITY_TOLERANCE
        )
        is_estimable = f"abs({sum_terms(1)}) + abs({sum_terms(2)}) <= {tolerance} * ({sum_terms(3, 'abs')})"
        prediction = expr(
            f"IF({_complete_case_condition(self.terms)} AND {is_estimable}, {sum_terms(0)}, NULL)"
        )
        for join_key, column in lookup_cols.items():
            df = lookup_join(
                df.withColumn("_level", expr(join_key)),
                self.levels.toDF("_level", column),
                ["_level"],
            )
        return (
            df.withColumns(coef_cols)
            .withColumn(output_col, prediction)
            .drop(*coef_cols, "_level", *lookup_cols.values())
        )

    def _level_of(self, index: int, term: Term) -> str | None:
        """Return the SQL join key for a term's coefficient in ``levels``, or None if the coefficient is shared."""
        if self.rank is None:
            return term.name(index) if term.by else None
        return _level(self.absorbed) if self.absorbed in term.by else None

    def save(self, model_dir: Location) -> None:
        self.levels.write.parquet((model_dir / "levels").path)
        (model_dir / "model.json").write_text(json.dumps(vars(self) | {"levels": None}))

    @classmethod
    def load(cls, model_dir: Location) -> LinearModel:
        metadata = json.loads((model_dir / "model.json").read_text())
        levels = model_dir.spark.read.schema(LEVEL_SCHEMA).parquet(
            (model_dir / "levels").path
        )
        return cls(
            **metadata
            | {
                "terms": [Term(value, tuple(by)) for value, by in metadata["terms"]],
                "levels": levels,
            }
        )


def fit_least_squares(
    df: DataFrame, target_col: str, terms: Sequence[Term], max_dense: int = MAX_DENSE
) -> LinearModel:
    """Regress ``target_col`` on ``terms``. Rows with a null input are excluded from training."""
    categorical_cols = sorted({column for term in terms for column in term.by})
    pairs = combinations_with_replacement(
        [term.factor for term in [*terms, Term(target_col)]], 2
    )
    training_df = df.where(_complete_case_condition([*terms, Term(target_col)]))
    level_counts = _approx_level_counts(training_df, categorical_cols)
    absorbed = max(reversed(categorical_cols), key=level_counts.get, default=None)
    names_sql = ", ".join(term.name(index) for index, term in enumerate(terms))
    cell_stats = (
        training_df.groupBy(*categorical_cols)
        .agg(
            expr("count(*) AS _n"),
            expr(f"array({', '.join(f'sum({a} * {b})' for a, b in pairs)}) AS _sums"),
        )
        .where("_n > 0")
        .selectExpr(
            f"{_level(absorbed)} AS _level",
            f"array({names_sql}, '{TARGET}') AS names",
            "_n",
            "_sums",
        )
    )
    if (
        sum(
            math.prod(level_counts[column] for column in term.by if column != absorbed)
            for term in terms
        )
        > max_dense
    ):
        return _fit_iteratively(cell_stats, list(terms))

    is_absorbed = [absorbed in term.by for term in terms] + [False]
    per_level_df = cell_stats.groupBy("_level").applyInArrow(
        lambda level: _eliminate_level(level, is_absorbed), ELIMINATED_SCHEMA
    )
    eliminated_df = materialize(per_level_df)
    reduced_df = eliminated_df.selectExpr("inline(remainder)")
    reduced_system = (
        reduced_df.groupBy("a", "b").sum().toDF(*reduced_df.columns).toArrow()
    )
    shared, rank, rss = _solve_shared_coefficients(reduced_system)
    n, absorbed_rank = (
        int(reduced_system[column].to_numpy().sum()) for column in ("n", "rank")
    )
    return LinearModel(
        list(terms),
        absorbed,
        shared,
        _back_substitute(eliminated_df, shared),
        n,
        rank + absorbed_rank,
        rss,
    )


def _fit_iteratively(cell_stats: DataFrame, terms: list[Term]) -> LinearModel:
    """Solve the sparse normal equations, which only have entries for coefficients that co-occur in a row.

    Two additional systems use the Gram matrix times a random probe vector as their right-hand side.
    The difference between each probe and its solution is a null-space vector, used to check estimability.
    """
    index_pairs = enumerate(combinations_with_replacement(range(len(terms) + 1), 2))
    entries_sql = ", ".join(
        f"struct(names[{a}] AS a, names[{b}] AS b, _sums[{offset}] AS value)"
        for offset, (a, b) in index_pairs
    )
    summed_df = (
        cell_stats.selectExpr("_n", f"inline(array({entries_sql}))")
        .groupBy("a", "b")
        .sum("value", "_n")
    )
    cross_products = materialize(summed_df.toDF("a", "b", "value", "n"))
    gram_df = cross_products.where(f"b != '{TARGET}' AND value != 0").drop("n")
    scales = gram_df.where("a = b").selectExpr("a", "pow(value, -0.5) AS unit")
    scaled_df = salted_lookup_join(gram_df, scales, ["a"], "b", "inner")
    scaled_df = salted_lookup_join(
        scaled_df, scales.toDF("b", "other_unit"), ["b"], "a", "inner", hot_in=gram_df
    )
    symmetric_pairs_sql = (
        "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b))))"
    )
    matrix_df = materialize(
        scaled_df.selectExpr(symmetric_pairs_sql, "value * unit * other_unit AS value")
    )

    probes_sql = ", ".join(f"xxhash64(a, {seed}) / {2.0**63}D" for seed in (1, 2))
    target_products = scales.join(cross_products.where(f"b = '{TARGET}'"), "a")
    probes_df = target_products.selectExpr(
        "a", "unit", "value * unit AS pull", f"array({probes_sql}) AS probes"
    )
    probe_products = sparse_solver.times(matrix_df, probes_df, "probes", 2)
    rhs_df = materialize(
        probes_df.join(probe_products, "a").withColumn(
            "right", array_prepend("image", col("pull"))
        )
    )
    coef_record_sql = "array(unit * solution[0], unit * (probes[0] - solution[1]), unit * (probes[1] - solution[2]), unit) AS leaf"
    solution_df = rhs_df.join(sparse_solver.solve(matrix_df, rhs_df, 3), "a")
    coef_df = materialize(
        solution_df.selectExpr("a", coef_record_sql, "pull * solution[0] AS explained")
    )

    shared_names = [
        expr(term.name(index)) for index, term in enumerate(terms) if not term.by
    ]
    shared = dict(
        coef_df.where(col("a").isin(shared_names)).select("a", "leaf").collect()
    )
    sum_squares, n = cross_products.where(f"a = '{TARGET}'").select(
        "value", "n"
    ).first() or (0.0, 0)
    rss = sum_squares - (coef_df.agg(F.sum("explained")).first()[0] or 0.0)
    levels = coef_df.selectExpr("a AS _level", "map(a, leaf) AS _leaves")
    return LinearModel(
        terms,
        None,
        shared,
        levels,
        n,
        None,
        0.0 if rss <= RESIDUAL_TOLERANCE * sum_squares else rss,
    )


def _eliminate_level(cell_stats: pa.Table, is_absorbed: list[bool]) -> pa.Table:
    """Solve one level's normal equations for its absorbed coefficients in terms of the shared ones."""
    size = len(is_absorbed)
    names, name_idx = np.unique(
        pc.list_flatten(cell_stats["names"]).to_numpy().reshape(-1, size),
        return_inverse=True,
    )
    blocks, (row_idx, col_idx) = np.zeros(
        (len(cell_stats), size, size)
    ), np.triu_indices(size)
    blocks[:, row_idx, col_idx] = blocks[:, col_idx, row_idx] = np.stack(
        cell_stats["_sums"].to_numpy()
    )
    gram = np.zeros((len(names), len(names)))
    np.add.at(gram, (name_idx[:, :, None], name_idx[:, None, :]), blocks)

    shared_idx = np.setdiff1d(name_idx, name_idx[:, is_absorbed])
    absorbed_idx = np.setdiff1d(np.flatnonzero(gram.diagonal()), shared_idx)
    scales = gram.diagonal()[absorbed_idx] ** -0.5
    inv_root, null_basis = _inverse_root(
        gram[np.ix_(absorbed_idx, absorbed_idx)], scales
    )
    coupling = inv_root.T @ gram[np.ix_(absorbed_idx, shared_idx)]
    shared_gram = gram[np.ix_(shared_idx, shared_idx)]
    null_vectors = null_basis @ np.random.default_rng(1).standard_normal(
        (null_basis.shape[1], 2)
    )
    coef_records = np.column_stack([inv_root @ coupling[:, -1], null_vectors, scales])
    slopes = inv_root @ coupling[:, :-1]

    a, b = np.triu_indices(len(shared_idx))
    schur_complement = shared_gram - coupling.T @ coupling
    is_target_entry = a == len(shared_idx) - 1
    entries = {
        "a": names[shared_idx[a]],
        "b": names[shared_idx[b]],
        "left": schur_complement[a, b],
        "whole": shared_gram[a, b],
    }
    entries |= {
        "n": is_target_entry * cell_stats["_n"].to_numpy().sum(),
        "rank": is_target_entry * inv_root.shape[1],
    }
    names_type = pa.list_(pa.string())
    matrix_type = pa.list_(pa.list_(pa.float64()))
    return pa.table(
        {
            "_level": cell_stats["_level"][:1],
            "own": pa.array([names[absorbed_idx].tolist()], names_type),
            "others": pa.array([names[shared_idx[:-1]].tolist()], names_type),
            "leaves": pa.array([coef_records.tolist()], matrix_type),
            "slopes": pa.array([slopes.tolist()], matrix_type),
            "remainder": pa.ListArray.from_arrays(
                [0, len(a)], pa.record_batch(entries).to_struct_array()
            ),
        }
    )


def _back_substitute(
    eliminated_df: DataFrame, shared: dict[str, list[float]]
) -> DataFrame:
    """Compute each level's coefficient records by back-substituting the shared coefficients."""
    adjustment_sql = "aggregate(zip_with(slope, others, (s, other) -> s * coalesce(known[other][i], 0)), 0D, (a, b) -> a + b)"
    coef_records_sql = f"zip_with(leaves, slopes, (leaf, slope) -> transform(leaf, (x, i) -> IF(i < 3, x - {adjustment_sql}, x)))"
    with_shared_df = eliminated_df.withColumn(
        "known", from_json(lit(json.dumps(shared)), COEFFICIENT_MAP_TYPE)
    )
    return with_shared_df.selectExpr(
        "_level", f"map_from_arrays(own, {coef_records_sql}) AS _leaves"
    )


def _level(column: str | None) -> str:
    return f"string(`{column}`)" if column else "''"


def _approx_level_counts(df: DataFrame, categorical_cols: list[str]) -> dict[str, int]:
    """Estimate each column's cardinality. A single column is always absorbed, so it is reported as 1 without counting."""
    approx_counts = (
        approx_count_distinct(column, 0.2).alias(column) for column in categorical_cols
    )
    return (
        df.agg(*approx_counts).first().asDict()
        if len(categorical_cols) > 1
        else dict.fromkeys(categorical_cols, 1)
    )


def _complete_case_condition(terms: Sequence[Term]) -> str:
    """Return a SQL predicate that requires all input columns of the terms to be non-null."""
    columns = {column for term in terms for column in (term.value, *term.by) if column}
    return (
        " AND ".join(f"`{column}` IS NOT NULL" for column in sorted(columns)) or "true"
    )


def _inverse_root(
    gram: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a full-rank R such that ``R @ R.T`` is a generalized inverse of ``gram``, and a null-space basis of ``gram``."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scales, scales))
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=1)
    eigenvectors = eigenvectors * scales[:, None]
    return (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]),
        eigenvectors[:, ~is_nonzero],
    )


def _solve_shared_coefficients(
    reduced_system: pa.Table,
) -> tuple[dict[str, list[float]], int, float]:
    """Return the shared coefficient records (omitting all-zero terms), their rank, and the residual sum of squares."""
    if not len(reduced_system):
        return {}, 0, 0.0
    names, (a, b) = np.unique(
        [reduced_system["a"].to_numpy(), reduced_system["b"].to_numpy()],
        return_inverse=True,
    )
    schur_complement = np.zeros((len(names), len(names)))
    sum_squares = np.zeros(len(names))
    schur_complement[a, b] = schur_complement[b, a] = reduced_system["left"].to_numpy()
    sum_squares[a[a == b]] = reduced_system["whole"].to_numpy()[a == b]

    active_idx = np.flatnonzero(sum_squares[:-1])
    scales = sum_squares[active_idx] ** -0.5
    inv_root, null_basis = _inverse_root(
        schur_complement[np.ix_(active_idx, active_idx)], scales
    )
    projection = inv_root.T @ schur_complement[active_idx, -1]
    null_vectors = null_basis @ np.random.default_rng(0).standard_normal(
        (null_basis.shape[1], 2)
    )
    coef_records = dict(
        zip(
            names[active_idx],
            np.column_stack([inv_root @ projection, null_vectors, scales]).tolist(),
            strict=True,
        )
    )
    rss = float(schur_complement[-1, -1] - projection @ projection)
    return (
        coef_records,
        inv_root.shape[1],
        0.0 if rss <= RESIDUAL_TOLERANCE * sum_squares[-1] else rss,
    )
