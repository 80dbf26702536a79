"""Regression model for the expected unit price of a sale.

The log price is the vehicle model's baseline level plus a time trend, a volume discount and a
dealer premium. Levels are medians and residuals are clipped, so data entry errors such as amounts
100 times too high do not skew the fit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    regr_slope,
    when,
    zeroifnull,
)

from starmart.functions.dates import has_calendar_month, month_number
from starmart.functions.sales import has_price, revenue_per_unit
from starmart.lake.scratch import materialize
from starmart.operators.joins import join_lookups, lookup_join
from starmart.operators.quantiles import find_median_buckets

_BUCKETS_PER_LOG_UNIT = 200
_MAX_LOG_DEVIATION = 0.4
_MAX_DRIFT_MONTHS = 120
# Shrink each dealer's premium toward zero as if it had this many extra sales with no premium.
_PREMIUM_PRIOR_ROWS = 3


@dataclass(frozen=True)
class PriceLevels:
    """Median log prices per model, with product and then overall fallbacks for unseen models."""

    per_model: DataFrame
    per_product: DataFrame
    overall: float | None

    def added_to(self, sales: DataFrame) -> DataFrame:
        lookups = {"model_id": self.per_model, "product_name": self.per_product}
        level = coalesce("model_level", "product_level", lit(self.overall))
        joined = join_lookups(sales, lookups).withColumn("level", level)
        return joined.drop("model_level", "product_level")


@dataclass(frozen=True)
class UnitPriceModel:
    """Fitted unit price model returned by `fit_unit_prices`."""

    levels: PriceLevels
    trend: Column
    premiums: DataFrame

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_price`, which is null only if the training set was empty."""
        with_levels = self.levels.added_to(sales)
        joined = lookup_join(with_levels, self.premiums, ["dealer_id"], keys_from=sales)
        log_price = col("level") + self.trend + zeroifnull("premium")
        return joined.select(*sales.columns, exp(log_price).alias("predicted_price"))


def fit_unit_prices(sales: DataFrame, before_year: int) -> UnitPriceModel:
    """Fit the model on all priced sales before `before_year`, using three aggregations."""
    input_cols = (
        "model_id",
        "product_name",
        "dealer_id",
        "units_sold",
        "sale_year",
        "sale_month",
    )
    training = sales.filter(has_price() & (col("sale_year") < before_year)).select(
        *input_cols, log(revenue_per_unit()).alias("log_price")
    )
    levels = _fit_levels(training)
    residual = _clip(col("log_price") - col("level"), _MAX_LOG_DEVIATION)
    residuals = levels.added_to(training).withColumn("deviation", residual)

    trend = _fit_trend(residuals, before_year)
    premium = F.sum(col("deviation") - trend) / (count("*") + _PREMIUM_PRIOR_ROWS)
    premiums = materialize(residuals.groupBy("dealer_id").agg(premium.alias("premium")))
    return UnitPriceModel(levels, trend, premiums)


def _fit_levels(training: DataFrame) -> PriceLevels:
    bucket = floor(col("log_price") * _BUCKETS_PER_LOG_UNIT).alias("bucket")
    histogram = materialize(
        training.groupBy("model_id", "product_name", bucket)
        .count()
        .withColumn("all", lit(True))
    )

    def estimate_medians(keys: Sequence[str], output_col: str) -> DataFrame:
        counts = histogram.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))
        midpoint = (avg("bucket") + 0.5) / _BUCKETS_PER_LOG_UNIT
        return (
            find_median_buckets(counts, keys)
            .groupBy(*keys)
            .agg(midpoint.alias(output_col))
        )

    overall = estimate_medians(["all"], "level").first()
    return PriceLevels(
        materialize(estimate_medians(["model_id"], "model_level")),
        materialize(estimate_medians(["product_name"], "product_level")),
        overall.level if overall else None,
    )


def _fit_trend(residuals: DataFrame, before_year: int) -> Column:
    """Regress the residuals on month and order size separately, as they are nearly independent."""
    month_offset = _clip(month_number() - 12 * before_year, _MAX_DRIFT_MONTHS)
    features = [when(has_calendar_month(), month_offset), log("units_sold")]
    fit = residuals.agg(
        zeroifnull(avg("deviation")).alias("mean"),
        array(*[regr_slope("deviation", feature) for feature in features]).alias(
            "slopes"
        ),
        array(*[avg(feature) for feature in features]).alias("centres"),
    ).first()
    trend = lit(fit.mean)
    for feature, slope, feature_mean in zip(
        features, fit.slopes, fit.centres, strict=True
    ):
        if slope is not None:
            trend += zeroifnull((feature - feature_mean) * slope)
    return _clip(trend, _MAX_LOG_DEVIATION)


def _clip(value: Column, limit: float) -> Column:
    return greatest(lit(-limit), least(value, lit(limit)))
