"""Return propensity model for sales lines, using features known at the point of sale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.functions.expressions import band, alias_expressions
from tillbook.operators.joins import lookup
from tillbook.risk.encoding import CategoricalColumn, Encoding, NumericColumn
from tillbook.risk.features import TRAINING_YEAR
from tillbook.risk.logistic import LogisticModel
from tillbook.rules.expected_loss import with_return_outcome
from tillbook.sources.schemas import CATEGORIES, CHANNELS, RISK_LEVELS
from tillbook.sources.scratch import materialize
from tillbook.warehouse.staging import DISCOUNT_THRESHOLDS

# Only the listed categorical values are encoded. Unknown values and nulls score like an average line.
ENCODING = Encoding(
    numeric=[NumericColumn("discount", fill=0.0, scale=0.1)],
    categorical=[
        CategoricalColumn("category", None, list(CATEGORIES)),
        CategoricalColumn("return_risk_level", None, list(RISK_LEVELS)),
        CategoricalColumn("channel", None, list(CHANNELS)),
        CategoricalColumn("discount_band", None, list(DISCOUNT_THRESHOLDS)),
        CategoricalColumn("calendar_month", None, list(range(1, 13))),
    ],
)


def score_lines(
    sales: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    training_year: int = TRAINING_YEAR,
) -> DataFrame:
    """Return the outcome and predicted `return_probability` of each sales line with a fiscal year.

    Lines with identical features and label are aggregated into one weighted row. This gives the
    same fit as individual lines, but each pass scans only a few thousand rows regardless of volume.
    """
    dates = calendar.select("date_id", "fiscal_year", "calendar_month").dropna()
    enriched_sales = lookup(
        sales, products, "product_id", "category", "return_risk_level"
    ).select(
        "*",
        *alias_expressions(
            discount="round(discount_pct, 2)",
            discount_band=band("discount_pct", DISCOUNT_THRESHOLDS, None),
        ),
    )
    lines = with_return_outcome(enriched_sales.join(dates, "date_id"), returns)

    grouped_lines = lines.filter(f"fiscal_year = {training_year}").groupBy(
        *ENCODING.columns, "returned"
    )
    train_df = materialize(
        grouped_lines.agg(*alias_expressions(lines="count(*)")), "return-cells"
    )
    labels = [row.returned for row in train_df.select("returned").distinct().collect()]
    if len(labels) == 2:
        model = LogisticModel.fit(train_df, ENCODING, "returned", "lines")
        scored_df = model.predict(lines, "return_probability")
    else:
        scored_df = lines.withColumn("return_probability", lit(float(any(labels))))
    return scored_df.select("sales_id", "fiscal_year", "returned", "return_probability")
