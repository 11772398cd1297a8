"""Daily completed GMV forecast based on a linear trend and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.clock import date_of
from cartpath.functions.columns import zero_if_null, safe_divide
from cartpath.functions.money import total
from cartpath.functions.stages import PAYMENT, is_stage
from cartpath.schemas import TOTAL
from cartpath.sources.warehouse import Warehouse


def daily_gmv(events: DataFrame, min_days: int = 1) -> DataFrame:
    """Return daily completed GMV up to the last event date, zero-filling days without payments.

    The series starts on the first event date and is padded backwards if needed to span
    ``min_days``. ``in_log`` is false for the padded days.
    """
    date_window = Window.orderBy("event_date")
    global_window = Window.partitionBy()
    date = F.col("event_date")
    prev_date = F.lag("event_date").over(date_window)
    start_date = F.least(date, F.max(date).over(global_window) - (min_days - 1))
    gmv = F.when(F.col("day") == date, F.col("gmv"))
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy(date_of("event_timestamp").alias("event_date"))
        .agg(total(F.when(is_stage(PAYMENT), F.col("cart_value_inr"))).alias("gmv"))
        .withColumns(
            {
                "since": F.coalesce(prev_date + 1, start_date),
                "opens": prev_date.isNull(),
            }
        )
        .withColumn("day", F.explode(F.sequence("since", date)))
        .select(
            F.col("day").alias("event_date"),
            zero_if_null(gmv).cast(TOTAL).alias("actual_gmv_inr"),
            (~F.col("opens") | (F.col("day") == date)).alias("in_log"),
        )
    )


def daily_gmv_forecast(
    warehouse: Warehouse, events: DataFrame, days: int = 28
) -> DataFrame:
    """Backtest the forecast on the last ``days`` days and report its MAE against a mean baseline.

    A linear trend is fitted on all earlier days and scaled by each weekday's median ratio of
    actual to trend. The median is robust to sale days and outages, and suits a forecast scored
    by absolute error. All windows run over one row per calendar day.
    """
    global_window = Window.partitionBy()
    dow_window = Window.partitionBy(F.weekday("event_date"))
    days_to_end = F.datediff(F.max("event_date").over(global_window), "event_date")
    days_ahead = F.col("days_ahead")
    actual = F.col("actual_gmv_inr").cast("double")
    train_gmv = F.when(F.col("in_log") & (days_ahead <= 0), actual)

    baseline = zero_if_null(F.avg(train_gmv).over(global_window))
    linear_fit = (
        F.regr_intercept(train_gmv, days_ahead).over(global_window)
        + F.regr_slope(train_gmv, days_ahead).over(global_window) * days_ahead
    )
    trend = F.greatest(F.coalesce(linear_fit, baseline), F.lit(0.0))
    weekday_factor = F.median(safe_divide(train_gmv, "trend")).over(dow_window)
    forecast = F.greatest(
        F.col("trend") * F.coalesce(weekday_factor, F.lit(1.0)), F.lit(0.0)
    )
    backtest = warehouse.replace_table(
        "daily_gmv_forecast",
        daily_gmv(events, days)
        .withColumn("days_ahead", days - days_to_end)
        .withColumns({"flat_gmv_inr": baseline, "trend": trend})
        .withColumn("forecast_gmv_inr", forecast)
        .where(days_ahead > 0)
        .select("event_date", "actual_gmv_inr", "forecast_gmv_inr", "flat_gmv_inr"),
    )
    [metrics] = backtest.agg(
        F.avg(F.abs(F.col("forecast_gmv_inr") - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("flat_gmv_inr") - actual)).alias("flat_mean_absolute_error"),
    ).collect()
    warehouse.write_report("daily_gmv_forecast", **metrics.asDict())
    return backtest.drop("flat_gmv_inr")
