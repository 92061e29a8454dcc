"""Forecast of the calls per hour, to plan agents' shifts.

Calls follow the clock and the week. A forecast is the mean of earlier hours at the same
time of the day (``period`` 24) or of the week (168), over some last weeks. Few weeks
follow changes, many weeks are less noisy; which is best, the months before tell: each
candidate forecasts them from what came before, and the one with the smallest
squared error makes the forecast.

Calls are counted by hour first, so all later steps handle a row for each hour on record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS = 28 * 24
#: Length of the season in hours, and the number of weeks to learn from.
CANDIDATES = tuple((period, weeks) for period in (24, 168) for weeks in (2, 4, 8, 13, 26, 52))
TRIALS = 4


def _at(moment: dt.datetime) -> Column:
    """A moment by the clock, whatever the session's time zone."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def _hour(moment: str) -> Column:
    """Hours since 1970."""
    return F.timestamp_diff("HOUR", _at(dt.datetime(1970, 1, 1)), F.col(moment))


def calls_per_hour(calls: DataFrame) -> DataFrame:
    return calls.groupBy(F.date_trunc("hour", "inicio").cast("timestamp_ntz").alias("hora")).agg(F.count(F.lit(1)).alias("llamadas"))


def _span(df: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """Every hour from ``start`` on, for each row of ``df``."""
    last = start + dt.timedelta(hours=hours - 1)
    return df.select("*", F.explode(F.sequence(_at(start), _at(last), F.expr("interval 1 hour"))).alias("hora"))


def train(calls: DataFrame, until: dt.datetime) -> DataFrame:
    """The model: ``period``, ``weeks`` and the ``prevision`` of each ``slot`` of the period. Reads calls before ``until`` only."""
    spark = calls.sparkSession
    end = (until - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1)
    past = calls_per_hour(calls.filter(F.col("inicio") < _at(until))).withColumn("h", _hour("hora"))
    options = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(w).alias("weeks"), F.lit(t).alias("trial"))
                        for p, w in CANDIDATES for t in range(TRIALS + 1)])
    # trial 0 is the forecast itself, the others end so many times four weeks earlier
    begin = F.lit(end) - F.col("trial") * HOURS
    means = (past.select("h", "llamadas", F.inline(options)).filter((F.col("h") < begin) & (F.col("h") >= begin - F.col("weeks") * 168))
             .groupBy("period", "weeks", "trial", (F.col("h") % F.col("period")).alias("slot"))
             .agg((F.sum("llamadas") * F.col("period") / (F.col("weeks") * 168)).alias("prevision")))
    tested = (_span(spark.range(1).select(F.inline(options)).filter("trial > 0"), until - dt.timedelta(hours=TRIALS * HOURS), TRIALS * HOURS)
              .withColumn("h", _hour("hora")).filter((F.col("h") >= begin) & (F.col("h") < begin + HOURS))
              .withColumn("slot", F.col("h") % F.col("period")))
    error = F.coalesce("llamadas", F.lit(0)) - F.coalesce("prevision", F.lit(0.0))
    best = (tested.join(past.select("h", "llamadas"), "h", "left").join(means, ["period", "weeks", "trial", "slot"], "left")
            .groupBy("period", "weeks").agg(F.sum(error * error).alias("error")).orderBy("error", "period", "weeks").limit(1))
    slots = best.select("period", "weeks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("period").cast("long") - 1)).alias("slot"))
    return (slots.join(means.filter("trial = 0").drop("trial"), ["period", "weeks", "slot"], "left")
            .withColumn("prevision", F.coalesce("prevision", F.lit(0.0))))


def forecast(model: DataFrame, start: dt.datetime, hours: int = HOURS) -> DataFrame:
    """The forecast for each hour from ``start`` on."""
    times = _span(model.select("period").distinct(), start, hours).withColumn("slot", _hour("hora") % F.col("period"))
    return times.join(model, ["period", "slot"]).select("hora", "prevision")


def compared(expected: DataFrame, calls: DataFrame) -> DataFrame:
    """A forecast beside the calls that came."""
    return (expected.join(calls_per_hour(calls), "hora", "left")
            .select("hora", F.coalesce("llamadas", F.lit(0)).cast("long").alias("llamadas"), "prevision"))
