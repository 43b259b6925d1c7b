"""A weekly hedonic (constant-quality) index of sale prices.

The mean price also moves when larger or better located homes happen to sell. Regressing the log price on
property attributes and weekly fixed effects separates that mix effect from the price change of comparable homes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, min_by, struct, to_date

from hearthline.functions.dates import week_start
from hearthline.operators.formulas import Formula, infer_column_kinds
from hearthline.plans.formula_models import sales
from hearthline.plans.sales import COLLECTION_START

QUALITY_TERMS = "area + style_bin + log2(sqft_tla) + bathrooms"


def compute_weekly_index(
    features: DataFrame, quality_terms: str = QUALITY_TERMS
) -> DataFrame:
    """Return the sale count and three indices for each week with sales, with the first such week as base 100.

    ``raw_index`` tracks the geometric mean price. It decomposes into ``price_index``, which controls for
    ``quality_terms``, times ``mix_index``, which captures the mix of homes sold. Both are null if the week's
    effect is not identifiable relative to the first, e.g. when all its sales are in an area with no other sales.
    Sales with a missing attribute or no positive price, and those found by the first crawl, are excluded.
    """
    model_columns = sorted(
        Formula(
            f"log2(price) ~ {quality_terms}", infer_column_kinds(features.drop("week"))
        ).columns
    )
    dated_sales = sales(features).where(col("datetime") > COLLECTION_START)
    sales_df = dated_sales.withColumn("week", week_start("datetime").cast("string"))
    formula = Formula(
        f"log2(price) ~ week + {quality_terms}", infer_column_kinds(sales_df)
    )
    weekly_stats = (
        sales_df.where(formula.is_complete())
        .groupBy("week")
        .agg(
            expr("count(*) AS n_sales"),
            expr(f"avg({formula.target}) AS mean_level"),
            min_by(struct(*model_columns), "row_no").alias("home"),
        )
    )

    def get_base_week_value(column: str) -> Column:
        return first(column).over(Window.orderBy("week"))

    def to_index(level_column: str) -> Column:
        return 100 * F.pow(2.0, col(level_column) - get_base_week_value(level_column))

    # Predict every week's price for one reference home from the base week. The choice does not affect the ratios.
    reference_home = weekly_stats.withColumn(
        "home", get_base_week_value("home")
    ).select("week", "n_sales", "mean_level", "home.*")
    predictions = (
        formula.fit(sales_df)
        .predict(reference_home, "level")
        .withColumn("mix_level", expr("mean_level - level"))
    )
    return predictions.select(
        to_date("week").alias("week_start"),
        "n_sales",
        to_index("mean_level").alias("raw_index"),
        to_index("level").alias("price_index"),
        to_index("mix_level").alias("mix_index"),
    )
