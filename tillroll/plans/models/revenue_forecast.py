"""Daily revenue forecasting per shop, using a level, a damped trend and multiplicative weekly seasonality.

Every step is a weighted sum over a shop's days, so all shops are fitted in parallel without Python UDFs.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.models.peaks import PEAK_MULTIPLE, daily_outlier_cap
from tillroll.plans.sales.revenue import daily_revenue
from tillroll.sources.sales import read_sales_history
from tillroll.workspace import checkpoint

# Exponential decay half-lives in days: one for the level and trend, and one for the weekly seasonality.
LEVEL_HALF_LIFE = 35
PATTERN_HALF_LIFE = 182

# Damping factor applied to the trend for each day of the forecast horizon.
TREND_DAMPING = 0.9

# Weight of the chain-wide seasonality prior, in equivalent weeks of a shop's own data.
PRIOR_WEEKS = 6

# Level shift threshold: a weekly mean within this many standard errors of the level is treated as noise.
JUMP_STANDARD_ERRORS = 2


def forecast_revenue(
    sales: DataFrame, start: date, n_days: int, peak_multiple: float = PEAK_MULTIPLE
) -> DataFrame:
    """Return forecast and actual revenue for ``n_days`` from ``start``, for shops active in the previous month.

    Training uses only days before ``start``, each capped at ``peak_multiple`` times the shop's 90th percentile.
    """
    daily_totals = checkpoint(daily_revenue(sales))
    history = checkpoint(aggregate_weekday_history(daily_totals, start, peak_multiple))
    seasonality = _fit_weekly_seasonality(history)
    horizon = f"datediff(order_day, DATE '{start}') + 1"
    damped_horizon = f"{TREND_DAMPING} * (1 - pow({TREND_DAMPING}, {horizon})) / (1 - {TREND_DAMPING})"
    return (
        _fit_level_and_trend(history.join(seasonality, "shop_id"))
        .join(seasonality, "shop_id")
        .withColumn(
            "order_day",
            F.expr(
                f"explode(sequence(DATE '{start}', DATE '{start + timedelta(n_days - 1)}'))"
            ),
        )
        .join(daily_totals, ["shop_id", "order_day"], "left")
        .selectExpr(
            "shop_id",
            "order_day",
            f"greatest((level + trend * {damped_horizon}) * coalesce(pattern[weekday(order_day)], 1), 0) AS forecast_revenue",
            "coalesce(revenue, 0) AS actual_revenue",
        )
    )


def aggregate_weekday_history(
    daily_totals: DataFrame, start: date, peak_multiple: float = PEAK_MULTIPLE
) -> DataFrame:
    """Aggregate the days before ``start`` into the model's sufficient statistics, one row per shop and ``weekday``.

    Age is 0 on the day before ``start``. Days without sales after a shop's first day are treated as zero revenue.
    They do not affect the revenue sums, and the weight sums can be derived from ``n_days`` observations spaced a
    week apart, starting at age ``youngest``. An outlying old date therefore generates no extra rows.
    """
    level_decay, seasonal_decay = (
        f"pow(0.5, age / {half_life})"
        for half_life in (LEVEL_HALF_LIFE, PATTERN_HALF_LIFE)
    )
    sum_terms = {
        "lasting": f"{seasonal_decay} * revenue",
        "recent": f"{level_decay} * revenue",
        "recent_by_age": f"{level_decay} * revenue * age",
        "recent_squared": f"{level_decay} * revenue * revenue",
        "last_week": f"{level_decay} * revenue * int(age < 7)",
    }
    training_days = (
        daily_totals.where(f"order_day < DATE '{start}'")
        .withColumn("ceiling", daily_outlier_cap("revenue", peak_multiple))
        .withColumn("age", F.expr(f"datediff(DATE '{start}', order_day) - 1"))
        .withColumn("revenue", F.expr("least(greatest(revenue, 0), ceiling)"))
    )
    weekday_sums = training_days.groupBy("shop_id", F.expr("age % 7 AS youngest")).agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in sum_terms.items())
    )
    return (
        training_days.groupBy("shop_id")
        .agg(F.max("age").alias("oldest"), F.max("order_day").alias("last_day"))
        .where(f"last_day >= add_months(DATE '{start}', -1)")
        .withColumn("youngest", F.expr("explode(sequence(0, least(oldest, 6)))"))
        .join(weekday_sums, ["shop_id", "youngest"], "left")
        .selectExpr(
            "shop_id",
            f"weekday(date_sub(DATE '{start}', youngest + 1)) AS weekday",
            "youngest",
            "double((oldest - youngest) DIV 7 + 1) AS n_days",
            *(f"nvl({name}, 0) AS {name}" for name in sum_terms),
        )
    )


def _weight_sums(half_life: int) -> tuple[str, str, str]:
    """Build SQL for the sums of weight, weight times age, and weight times age squared over a weekday's history."""
    ratio = f"{0.5 ** (7 / half_life)!r}D"
    ratio_pow_n = f"pow({ratio}, n_days)"
    first_weight = f"pow(0.5, youngest / {half_life})"
    # Closed forms of the geometric series over weeks: unweighted, weighted by week index, and by its square.
    geometric_sum = f"((1 - {ratio_pow_n}) / (1 - {ratio}))"
    linear_sum = (
        f"(({geometric_sum} - 1 - (n_days - 1) * {ratio_pow_n}) / (1 - {ratio}))"
    )
    quadratic_sum = f"((2 * {linear_sum} - {geometric_sum} + 1 - pow(n_days - 1, 2) * {ratio_pow_n}) / (1 - {ratio}))"
    return (
        f"({first_weight} * {geometric_sum})",
        f"({first_weight} * (youngest * {geometric_sum} + 7 * {linear_sum}))",
        f"({first_weight} * (youngest * youngest * {geometric_sum} + 14 * youngest * {linear_sum} + 49 * {quadratic_sum}))",
    )


def _fit_weekly_seasonality(history: DataFrame) -> DataFrame:
    """Fit each shop's ``pattern``: a map from weekday to seasonal factor, relative to its mean daily revenue."""
    weekday_stats = (
        history.selectExpr(
            "shop_id",
            "weekday",
            "lasting",
            f"{_weight_sums(PATTERN_HALF_LIFE)[0]} AS n_weeks",
        )
        .withColumn("usual", F.expr("lasting / n_weeks"))
        .selectExpr("*", "avg(usual) OVER (PARTITION BY shop_id) AS mean_day")
    )
    chain_factors = weekday_stats.groupBy("weekday").agg(
        F.expr("coalesce(try_divide(sum(usual), sum(mean_day)), 1) AS in_chain")
    )
    shop_factor = "coalesce(try_divide(usual, mean_day), 1)"
    seasonal_factor = f"(n_weeks * {shop_factor} + {PRIOR_WEEKS} * in_chain) / (n_weeks + {PRIOR_WEEKS})"
    return (
        weekday_stats.join(chain_factors, "weekday")
        .groupBy("shop_id")
        .agg(
            F.expr(
                f"map_from_entries(collect_list((weekday, {seasonal_factor}))) AS pattern"
            )
        )
    )


def _fit_level_and_trend(history: DataFrame) -> DataFrame:
    """Fit a weighted linear trend to each shop's seasonally adjusted revenue.

    The slope is scaled by R-squared, so a trend that is mostly noise shrinks toward zero.
    If the last week deviates significantly from the fit, such as after a shop closes, the level shifts toward it.
    """
    # Each day's weight is its decay times its seasonal factor, and its value is its revenue divided by that factor.
    weight, weighted_age, weighted_age_squared = (
        f"factor * {total}" for total in _weight_sums(LEVEL_HALF_LIFE)
    )
    moment_terms = {
        "mean_time": f"-{weighted_age}",
        "time_time": weighted_age_squared,
        "mean_value": "recent",
        "time_value": "-recent_by_age",
        "value_value": "try_divide(recent_squared, factor)",
    }
    r_squared = "least(abs(try_divide(slope * covariance, variance)), 1)"
    level_shift_weight = f"greatest(1 - try_divide({JUMP_STANDARD_ERRORS**2} * abs(variance) / 7, jump * jump), 0)"
    return (
        history.withColumn("factor", F.expr("pattern[weekday]"))
        .groupBy("shop_id")
        .agg(
            *(
                F.expr(f"try_divide(sum({term}), sum({weight})) AS {name}")
                for name, term in moment_terms.items()
            ),
            F.expr(
                f"try_divide(sum(last_week), sum(factor * pow(0.5, youngest / {LEVEL_HALF_LIFE}))) AS last_week"
            ),
        )
        .withColumn("variance", F.expr("value_value - mean_value * mean_value"))
        .withColumn("covariance", F.expr("time_value - mean_time * mean_value"))
        .withColumn(
            "slope", F.expr("try_divide(covariance, time_time - mean_time * mean_time)")
        )
        .withColumn("trend", F.expr(f"coalesce(slope * {r_squared}, 0)"))
        .withColumn("level", F.expr("mean_value - trend * mean_time"))
        .withColumn("jump", F.expr("coalesce(last_week - level, 0)"))
        .selectExpr("shop_id", f"level + jump * {level_shift_weight} AS level", "trend")
    )


def shop_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-01-01",
    n_days: int = 28,
    peak_multiple: float = PEAK_MULTIPLE,
) -> DataFrame:
    """Fit each shop's level, trend and weekly seasonality, and forecast its daily revenue."""
    return forecast_revenue(
        read_sales_history(spark, data_dir),
        date.fromisoformat(start),
        n_days,
        peak_multiple,
    )
