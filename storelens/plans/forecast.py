"""Revenue forecast per billing country for the next twelve months.

Three parts make a forecast: the level and trend of a country's own sales, and the shape
of the year that all countries share. Level and trend follow the monthly history by
exponential smoothing with a trend that fades out, so a good month doesn't promise growth
for ever. How fast both follow is chosen on the last known year, which is forecast from
the months before it.

A country's history is one short array of months, and everything is done on these arrays
with Spark's functions. Countries spelled with other case or outer spaces are one.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import month_index
from storelens.sources import load_store

YEAR = 12
# How fast the level and the trend follow new months, and how much of the trend is left a month later.
LEVEL_RATES, TREND_RATES, FADING = (0.2, 0.4, 0.7), (0.05, 0.2, 0.5), (0.85, 0.95, 1.0)
SETTINGS = list(product(LEVEL_RATES, TREND_RATES, FADING))
SAME_MONTH = "place <=> of AND month = at"


def monthly_history(invoice: DataFrame) -> DataFrame:
    """Revenue per country and complete month: `place`, `billing_country`, `month` (counted from year 0) and `revenue`.

    `place` joins the spellings of a country (null for unknown ones); `billing_country` is
    the most frequent spelling. Months without sales after a country's first one have a
    revenue of 0. A last month that the data doesn't reach the end of is left out.
    """
    spelled = invoice.filter(F.col("invoice_date").isNotNull()).groupBy("billing_country", month_index().alias("month")).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("invoices"),
        F.max("invoice_date").alias("latest"),
    )
    day = F.to_date(F.max("latest").over(Window.partitionBy()))
    through = F.year(day) * YEAR + F.month(day) - F.when(day == F.last_day(day), 1).otherwise(2)
    complete = spelled.withColumn("through", through).filter(F.col("month") <= F.col("through"))
    place = F.upper(F.trim("billing_country"))
    sums = complete.groupBy(place.alias("place"), "month").agg(F.sum("revenue").alias("revenue"))
    spans = (
        complete.groupBy(place.alias("place"), "billing_country")
        .agg(F.min("month").alias("first"), F.sum("invoices").alias("invoices"), F.max("through").alias("through"))
        .groupBy("place")
        .agg(
            F.max_by("billing_country", F.struct("invoices", "billing_country")).alias("billing_country"),
            F.min("first").alias("first"),
            F.max("through").alias("through"),
        )
    )
    months = spans.select("place", "billing_country", F.explode(F.sequence("first", "through")).alias("month"))
    same = months["place"].eqNullSafe(sums["place"]) & (months["month"] == sums["month"])
    return months.join(sums, same, "left").select(
        months["place"], "billing_country", months["month"], F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


def year_shape(history: DataFrame) -> DataFrame:
    """How far each month of the year (`season`, 0 to 11) lies above or below its surroundings, over all countries.

    Each month is compared with the mean of the year around it. Months that no whole year
    surrounds, as in histories under 13 months, say nothing; a season without such a month counts as 1.
    """
    totals = history.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    around = Window.orderBy("month").rowsBetween(-YEAR // 2, YEAR // 2)
    # The two ends are the same month of the year and count half each.
    ends = (F.first("revenue").over(around) + F.last("revenue").over(around)) / 2
    centred = totals.withColumn("mean", (F.sum("revenue").over(around) - ends) / YEAR).withColumn("known", F.count(F.lit(1)).over(around))
    ratios = centred.filter((F.col("known") == YEAR + 1) & (F.col("mean") > 0))
    return ratios.groupBy((F.col("month") % YEAR).alias("season")).agg(F.avg(F.col("revenue") / F.col("mean")).alias("shape"))


def _smoothed(values: Column, setting: Column) -> Column:
    """Level and trend after an array of values."""

    def follow(state: Column, value: Column) -> Column:
        expected = state["level"] + setting["fading"] * state["trend"]
        level = setting["level_rate"] * value + (1 - setting["level_rate"]) * expected
        trend = setting["trend_rate"] * (level - state["level"]) + (1 - setting["trend_rate"]) * setting["fading"] * state["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    first = F.struct(values[0].alias("level"), F.lit(0.0).alias("trend"))
    return F.aggregate(F.slice(values, 2, F.greatest(F.size(values), F.lit(1))), first, follow)


def forecasts(history: DataFrame, settings: list[tuple[float, float, float]] = SETTINGS, horizon: int = YEAR) -> DataFrame:
    """The months after a history, once for each setting: `setting`, `place`, `billing_country`, `month` and `forecast`.

    A history of one month is carried on as it is. No forecast is below 0.
    """
    shape = year_shape(history)
    adjusted = history.withColumn("season", F.col("month") % YEAR).join(F.broadcast(shape), "season", "left").withColumn(
        "value", F.col("revenue") / F.when(F.col("shape") > 0, F.col("shape")).otherwise(1.0)
    )
    series = adjusted.groupBy("place", "billing_country").agg(
        F.array_sort(F.collect_list(F.struct("month", "value"))).alias("months")
    )
    names = ("level_rate", "trend_rate", "fading")
    choices = F.array(*(F.struct(*(F.lit(x).alias(name) for name, x in zip(names, setting))) for setting in settings))
    fitted = series.select("*", F.posexplode(choices).alias("setting", "rates")).withColumn(
        "state", _smoothed(F.col("months.value"), F.col("rates"))
    )
    ahead = fitted.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    # The trend of step 1 is its faded self, that of step 2 faded once more, and so on.
    fading = F.col("rates.fading")
    steps = F.aggregate(F.sequence(F.lit(1), F.col("ahead")), F.lit(0.0), lambda total, step: total + F.pow(fading, step))
    month = F.element_at("months", -1)["month"] + F.col("ahead")
    placed = ahead.withColumn("month", month).withColumn("season", month % YEAR).join(F.broadcast(shape), "season", "left")
    value = (F.col("state.level") + steps * F.col("state.trend")) * F.coalesce("shape", F.lit(1.0))
    return placed.select("setting", "place", "billing_country", "month", F.greatest(value, F.lit(0.0)).alias("forecast"))


def _before(history: DataFrame, month: int) -> DataFrame:
    return history.filter(F.col("month") < month)


def _last_month(history: DataFrame) -> int | None:
    return history.agg(F.max("month")).first()[0]


def best_setting(history: DataFrame) -> tuple[float, float, float]:
    """The setting whose forecast of the last year, made from the months before it, is off by the least revenue.

    With nothing before the last year, the middle setting.
    """
    start = (_last_month(history) or 0) - YEAR + 1
    actual = history.select(F.col("place").alias("of"), F.col("month").alias("at"), "revenue")
    tried = forecasts(_before(history, start)).join(actual, F.expr(SAME_MONTH))
    errors = tried.groupBy("setting").agg(F.sum(F.abs(F.col("forecast") - F.col("revenue"))).alias("off")).orderBy("off", "setting")
    best = errors.first()
    return SETTINGS[best["setting"] if best else len(SETTINGS) // 2]


def backtest(history: DataFrame) -> DataFrame:
    """The last year forecast without knowing it, beside "the same month of the year before".

    Returns `billing_country`, `month`, `revenue`, `forecast` and `year_before` (0 where
    the country had no sales yet). The setting is chosen without the last year, too.
    """
    start = (_last_month(history) or 0) - YEAR + 1
    known = _before(history, start)
    made = forecasts(known, [best_setting(known)])
    by_month = Window.partitionBy("place").orderBy("month")
    own = history.withColumn("year_before", F.coalesce(F.lag("revenue", YEAR).over(by_month), F.lit(0.0)))
    actual = own.select(F.col("place").alias("of"), F.col("month").alias("at"), "revenue", "year_before")
    return made.join(actual, F.expr(SAME_MONTH)).select("billing_country", "month", "revenue", "forecast", "year_before")


def revenue_forecast(invoice: DataFrame) -> DataFrame:
    """Expected invoice revenue of the next twelve months per billing country.

    Returns `billing_country`, `month` (its first day), `forecast` and `months_known`, the
    length of the country's history. Short histories are carried on from what there is; without
    invoices there are no rows.
    """
    history = monthly_history(invoice).checkpoint()
    known = history.groupBy("place").agg(F.count(F.lit(1)).cast("int").alias("months_known")).withColumnRenamed("place", "of")
    made = forecasts(history, [best_setting(history)])
    first_day = F.make_date(F.floor(F.col("month") / YEAR).cast("int"), F.col("month") % YEAR + 1, F.lit(1))
    return made.join(known, F.col("place").eqNullSafe(F.col("of"))).select(
        "billing_country", first_day.alias("month"), F.round("forecast", 2).alias("forecast"), "months_known"
    )


def revenue_forecast_job(spark: SparkSession, path: str) -> DataFrame:
    """The forecast from a store's whole invoice table."""
    return revenue_forecast(load_store(spark, path).invoice)
