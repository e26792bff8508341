"""Linear regression with additive group effects."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, regr_slope, when, xxhash64, zeroifnull

from tallyframe.functions.columns import column, row_count
from tallyframe.functions.numbers import is_finite
from tallyframe.functions.statistics import has_multiple_values
from tallyframe.operators.joins import Lookup

# Shrink each group's effect toward zero as if it had this many extra rows with zero residual.
_PRIOR_ROWS = 10


@dataclass(frozen=True)
class AdditiveModel:
    """A model predicting ``intercept + slope * feature`` plus a learned effect per group column."""

    feature: str
    intercept: float
    slope: float
    effects: dict[str, Lookup] = field(default_factory=dict)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column. Groups not seen in training have zero effect."""
        df = df.withColumn(
            output_col, self.intercept + self.slope * column(self.feature)
        )
        for group_col, effects in self.effects.items():
            joined = effects.join(
                df.select("*", _group_key(group_col)), ["_group"], "left"
            )
            adjusted = joined.withColumn(
                output_col, column(output_col) + zeroifnull("_effect")
            )
            df = adjusted.drop("_group", "_effect")
        return df


def fit_additive_model(
    train_df: DataFrame,
    target_col: str,
    feature_col: str,
    group_cols: Sequence[str] = (),
) -> AdditiveModel:
    """Fit a least-squares line, then each group column's effects as smoothed mean residuals.

    Every step is a plain aggregation, so skewed group sizes add no extra cost.
    """
    train_df = train_df.filter(is_finite(target_col) & is_finite(feature_col))
    y, x = column(target_col), column(feature_col)
    agg_exprs = [when(has_multiple_values(x), regr_slope(y, x)), avg(x), avg(y)]
    slope, mean_x, mean_y = train_df.agg(*map(zeroifnull, agg_exprs)).first()
    model = AdditiveModel(feature_col, mean_y - slope * mean_x, slope)
    effect = F.sum(y - col("_so_far")) / (row_count() + _PRIOR_ROWS)
    for group_col in group_cols:
        predictions = model.predict(train_df, "_so_far")
        effects = Lookup(
            predictions.groupBy(_group_key(group_col)).agg(effect.alias("_effect"))
        )
        model = replace(model, effects={**model.effects, group_col: effects})
    return model


def _group_key(group_col: str) -> Column:
    """Build a null-safe join key, so nulls (such as guest customer IDs) form their own group."""
    return xxhash64(column(group_col)).alias("_group")
