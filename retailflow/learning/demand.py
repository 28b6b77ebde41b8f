"""Weekly demand forecasts per category, for purchase planning."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    median,
    try_divide,
    when,
)

from retailflow.functions.money import coalesce_zero
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Source, read_tables

logger = logging.getLogger(__name__)


def forecast_category_demand(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 6, 30),
    weeks: int = 13,
    share_weeks: int = 52,
) -> DataFrame:
    """Return forecast and actual units per category for `weeks` weeks starting on `cutoff`.

    The forecast is the product of the shop-wide trend, a monthly seasonal factor and the category's
    share over the last `share_weeks` weeks. All three are fitted only on orders before `cutoff`,
    using estimators that are robust to a single bulk order. The error is logged alongside that of a
    baseline forecast, the historical weekly mean.
    """
    orders, lines, books = read_tables(
        spark, source, "sales_orders", "order_lines", "books"
    )
    weekly_units = materialize(aggregate_weekly_units(orders, lines, books, cutoff))
    forecast = materialize(
        forecast_weekly_demand(weekly_units, cutoff, weeks, share_weeks)
    )
    logger.info(
        "absolute error %s, plain forecast %s",
        *compute_forecast_errors(forecast).first(),
    )
    return forecast.drop("plain_units")


def aggregate_weekly_units(
    orders: DataFrame, lines: DataFrame, books: DataFrame, cutoff: date
) -> DataFrame:
    """Sum the `units` sold per category and `week`. Week 0 starts on `cutoff`."""
    week = floor(datediff("order_date", lit(cutoff)) / 7).cast("int")
    return (
        lines.join(books.filter("category_id IS NOT NULL"), "book_id")
        .join(orders, "order_id")
        .groupBy("category_id", week.alias("week"))
        .agg(F.sum("quantity").alias("units"))
    )


def forecast_weekly_demand(
    weekly_units: DataFrame, cutoff: date, weeks: int, share_weeks: int
) -> DataFrame:
    """Return forecast, actual and baseline units per future week for each category with history."""
    history = weekly_units.filter("week < 0")
    history_weeks = -(history.agg(F.min("week")).first()[0] or -1)
    calendar = weekly_units.sparkSession.range(-history_weeks, 0, numPartitions=1).toDF(
        "week"
    )
    units_sold = history.groupBy("week").agg(F.sum("units").alias("shop_units"))
    weekly_totals = calendar.join(units_sold, "week", "left").fillna(0, "shop_units")

    week_start = date_add(lit(cutoff), col("week").cast("int") * 7)
    month = F.month(date_add(week_start, 3))
    trend = _fit_resistant_line(weekly_totals, history_weeks)
    seasonal_factors = (
        weekly_totals.filter(trend > 0)
        .groupBy(month.alias("month"))
        .agg(median(try_divide("shop_units", trend)).alias("factor"))
    )
    expected_units = trend * coalesce("factor", lit(1)) * greatest("share", lit(0))
    return (
        _compute_category_shares(history, weekly_totals, share_weeks)
        .withColumn("week", expr(f"explode(sequence(0, {weeks - 1}))"))
        .withColumn("month", month)
        .join(seasonal_factors, "month", "left")
        .join(weekly_units, ["category_id", "week"], "left")
        .select(
            "category_id",
            week_start.alias("week_start"),
            greatest(expected_units, lit(0.0)).alias("forecast_units"),
            coalesce_zero("units").alias("actual_units"),
            (col("earlier_units") / history_weeks).alias("plain_units"),
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the baseline."""
    return forecast.selectExpr(
        "sum(abs(forecast_units - actual_units)) AS error",
        "sum(abs(plain_units - actual_units)) AS plain_error",
    )


def _fit_resistant_line(weekly_totals: DataFrame, history_weeks: int) -> Column:
    """Return the trend at `week`: Tukey's resistant line, fitted to the outer thirds' medians."""
    week = col("week")
    units = col("shop_units")
    group_size = history_weeks // 3
    slope = 0.0
    if group_size:
        outer_thirds = [week < group_size - history_weeks, week >= -group_size]
        left_median, right_median = weekly_totals.agg(
            *(median(when(cond, units)) for cond in outer_thirds)
        ).first()
        slope = (right_median - left_median) / (history_weeks - group_size)
    return weekly_totals.agg(median(units - slope * week)).first()[0] + slope * week


def _compute_category_shares(
    history: DataFrame, weekly_totals: DataFrame, share_weeks: int
) -> DataFrame:
    """Compute each category's total `earlier_units` and mean `share` over the last `share_weeks`."""
    is_eligible = (col("week") >= -share_weeks) & (col("shop_units") > 0)
    num_eligible_weeks = weekly_totals.agg(count_if(is_eligible)).scalar()
    share_sum = F.sum(when(is_eligible, try_divide("units", "shop_units")))
    return (
        history.join(weekly_totals, "week")
        .groupBy("category_id")
        .agg(F.sum("units").alias("earlier_units"), share_sum.alias("shares"))
        .withColumn("share", try_divide("shares", num_eligible_weeks))
    )
