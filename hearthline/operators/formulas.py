"""Linear models from formulas in Wilkinson notation, such as ``log2(price) ~ area * sqft + style:bathrooms``.

``+`` adds terms, ``a:b`` is an interaction and ``a*b`` is ``a + b + a:b``; both distribute over parentheses.
Inside ``log2``, ``+`` is arithmetic and a non-positive argument yields null. String and boolean columns
are categorical. A term is the product of its numeric factors, with one coefficient for each combination
of its categorical levels. Every model has an intercept, which may be written as ``1``.
"""

from __future__ import annotations

import ast
import json
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from hearthline.operators.regression import LinearModel, Term, fit_least_squares
from hearthline.sources.location import Location

NUMBER, CATEGORY = "number", "category"

TOKEN_PATTERN = re.compile(
    r"(?P<name>[A-Za-z_][A-Za-z0-9_]*)|(?P<number>[0-9]*\.?[0-9]+)|(?P<sign>[+*:()])|\S"
)

# A factor is either (NUMBER, SQL expression) or (CATEGORY, column name).
Factors = frozenset[tuple[str, str]]


class FormulaError(ValueError):
    """Raised when a formula is malformed or incompatible with the input schema."""


class Formula:
    """A validated formula: its ``target`` SQL expression and its ``terms`` in canonical order."""

    def __init__(self, text: str, kinds: Mapping[str, str]):
        """Parse ``text``. ``kinds`` marks each column as numeric or categorical; see ``infer_column_kinds``."""
        self.text = text
        self._kinds = kinds
        self.columns = {}
        sides = text.split("~")
        if len(sides) != 2:
            raise self._error("it needs exactly one '~'")
        left, right = map(self._tree, sides)
        expanded = sorted(
            map(sorted, _drop_redundant_terms(self._expand(right) | {frozenset()}))
        )
        self._inputs = dict(self.columns)
        self.target = self._number(left, arithmetic=False)
        self.terms, self._products = [], {}
        for index, factors in enumerate(expanded):
            numeric, categorical = (
                [name for kind, name in factors if kind == expected]
                for expected in (NUMBER, CATEGORY)
            )
            if numeric:
                self._products[f"_term{index}"] = " * ".join(numeric)
            self.terms.append(
                Term(f"_term{index}" if numeric else None, tuple(categorical))
            )

    def is_complete(self) -> Column:
        """Return a predicate for rows usable in training: the target and all inputs are non-null."""
        required_exprs = {
            self.target,
            *self._products.values(),
            *(f"`{column}`" for column in self.columns),
        }
        return F.expr(
            " AND ".join(f"({expr}) IS NOT NULL" for expr in sorted(required_exprs))
        )

    def fit(self, df: DataFrame) -> FormulaModel:
        """Fit by least squares on the complete rows."""
        training_df = self.with_products(df).withColumn("_target", F.expr(self.target))
        return FormulaModel(self, fit_least_squares(training_df, "_target", self.terms))

    def with_products(self, df: DataFrame) -> DataFrame:
        """Validate the input columns and add the product columns referenced by the terms."""
        if missing_inputs := sorted(
            self._inputs.items() - infer_column_kinds(df).items()
        ):
            raise self._error(
                f"the rows lack the {missing_inputs[0][1]} {missing_inputs[0][0]!r}"
            )
        return df.withColumns(
            {name: F.expr(product) for name, product in self._products.items()}
        )

    def _tree(self, side: str) -> ast.expr:
        """Parse one side as Python, mapping ':' to '**' for precedence and prefixing names to avoid keywords."""
        python_tokens = []
        for token in TOKEN_PATTERN.finditer(side):
            if not token.lastgroup:
                raise self._error(f"{token[0]!r} is not allowed")
            normalized = (
                str(float(token[0])) if token["number"] else token[0].replace(":", "**")
            )
            python_tokens.append(f"_{normalized}" if token["name"] else normalized)
        try:
            return ast.parse(" ".join(python_tokens), mode="eval").body
        except SyntaxError:
            raise self._error(f"{side.strip()!r} is malformed") from None

    def _expand(self, node: ast.expr) -> set[Factors]:
        match node:
            case ast.BinOp(left, ast.Add(), right):
                return self._expand(left) | self._expand(right)
            case ast.BinOp(left, operator, right):
                left_terms = self._expand(left)
                right_terms = self._expand(right)
                interactions = {
                    left_term | right_term
                    for left_term in left_terms
                    for right_term in right_terms
                }
                return (
                    interactions | left_terms | right_terms
                    if isinstance(operator, ast.Mult)
                    else interactions
                )
            case ast.Constant(1):
                return {frozenset()}
            case ast.Name(name) if self._kind(name[1:]) == CATEGORY:
                return {frozenset([(CATEGORY, name[1:])])}
        return {frozenset([(NUMBER, self._number(node, arithmetic=False))])}

    def _number(self, node: ast.expr, arithmetic: bool = True) -> str:
        match node:
            case ast.Name(name):
                if self._kind(name[1:]) != NUMBER:
                    raise self._error(
                        f"{name[1:]!r} is a category, where a number is needed"
                    )
                return f"double(`{name[1:]}`)"
            case ast.Call(ast.Name("_log2"), [argument], []):
                return f"log2({self._number(argument)})"
            case ast.Constant(value) if arithmetic:
                return f"{value}D"
            case ast.BinOp(left, ast.Add(), right) if arithmetic:
                return f"({self._number(left)} + {self._number(right)})"
        raise self._error(
            "a number is a column, or log2 of a sum of numbers and constants"
        )

    def _kind(self, column: str) -> str:
        if column not in self._kinds:
            raise self._error(f"there is no numeric, text or boolean column {column!r}")
        return self.columns.setdefault(column, self._kinds[column])

    def _error(self, reason: str) -> FormulaError:
        return FormulaError(f"formula {self.text!r}: {reason}")


@dataclass(frozen=True)
class FormulaModel:
    """A formula and its fitted linear model, which records the categorical levels."""

    formula: Formula
    fit: LinearModel

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add predictions on the left-hand side's scale; null if an input is null or the value is not estimable."""
        scored_df = self.fit.score(self.formula.with_products(df), output_col)
        return scored_df.drop(
            *(term.value for term in self.formula.terms if term.value)
        )

    def save(self, model_dir: Location) -> None:
        self.fit.save(model_dir)
        (model_dir / "formula.json").write_text(
            json.dumps({"text": self.formula.text, "kinds": self.formula.columns})
        )

    @classmethod
    def load(cls, model_dir: Location) -> FormulaModel:
        return cls(
            Formula(**json.loads((model_dir / "formula.json").read_text())),
            LinearModel.load(model_dir),
        )


def infer_column_kinds(df: DataFrame) -> dict[str, str]:
    """Classify each column that a formula can use as numeric or categorical."""
    supported_fields = (
        field
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType | BooleanType)
    )
    return {
        field.name: NUMBER if isinstance(field.dataType, NumericType) else CATEGORY
        for field in supported_fields
    }


def _drop_redundant_terms(terms: set[Factors]) -> set[Factors]:
    """Drop terms that another extends with only categorical factors, as ``a:b`` does ``a``. The fit is unchanged."""

    def subsumes(other: Factors, term: Factors) -> bool:
        return term < other and all(kind == CATEGORY for kind, _ in other - term)

    return {term for term in terms if not any(subsumes(other, term) for other in terms)}
