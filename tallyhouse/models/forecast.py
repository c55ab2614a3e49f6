"""Forecast daily order count and value."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_sum

# Half-life of the exponential recency weights used to estimate the current level.
_HALF_LIFE_DAYS = 14


def forecast_orders(
    orders_df: DataFrame, first_day: date, last_day: date, days: int = 28
) -> DataFrame:
    """Return daily `forecast_orders` and `forecast_total` for `days` days after `last_day`.

    Uses orders from `first_day` to `last_day` inclusive, treating days without orders as zero.
    Each forecast is the recency-weighted level, extrapolated along the long-term trend, scaled by
    day-of-week seasonality and floored at zero.
    """
    # Days are indexed relative to `last_day`, which is day 0.
    start_offset = (first_day - last_day).days
    daily_df = (
        orders_df.filter(F.col("order_date").between(first_day, last_day))
        .groupBy(F.datediff("order_date", F.lit(last_day)).alias("day"))
        .agg(F.count("*").alias("orders"), exact_sum("total_amount").alias("total"))
    )
    calendar_df = orders_df.sparkSession.range(start_offset, days + 1).selectExpr(
        "int(id) AS day"
    )
    series_df = (
        calendar_df.join(daily_df, "day", "left")
        .unpivot("day", ["orders", "total"], "measure", "value")
        .selectExpr(
            "measure",
            "day",
            "pmod(day, 7) AS weekday",
            "if(day <= 0, double(coalesce(value, 0)), NULL) AS value",
            f"if(day <= 0, pow(2, day / {_HALF_LIFE_DAYS}), NULL) AS recency",
        )
    )

    # From here on there is one row per measure and calendar day.
    measure_window = Window.partitionBy("measure")
    weekday_window = Window.partitionBy("measure", "weekday")
    seasonality = F.try_divide(
        F.avg("value").over(weekday_window), F.avg("value").over(measure_window)
    )
    fitted_df = series_df.withColumn(
        "rhythm", F.coalesce(seasonality, F.lit(1.0))
    ).withColumns(
        {
            "level": F.try_divide(
                F.expr("sum(recency * value)").over(measure_window),
                F.expr("sum(recency * rhythm)").over(measure_window),
            ),
            "level_day": F.expr("sum(recency * day)").over(measure_window)
            / F.sum("recency").over(measure_window),
            "trend": F.expr("regr_slope(try_divide(value, rhythm), day)").over(
                measure_window
            ),
        }
    )
    forecast_sql = (
        "greatest((level + coalesce(trend, 0) * (day - level_day)) * rhythm, 0)"
    )
    return (
        fitted_df.filter("day > 0")
        .groupBy(F.date_add(F.lit(last_day), "day").alias("order_date"))
        .agg(
            *(
                F.expr(
                    f"max({forecast_sql}) FILTER (WHERE measure = '{name}') AS forecast_{name}"
                )
                for name in ("orders", "total")
            )
        )
        .orderBy("order_date")
    )
