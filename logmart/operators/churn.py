"""Which of the recently active users will stay away: a model learned from the log's own past."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources.workspace import Workspace

USER = "user_pseudo_id"
HORIZON_DAYS = 28
# Earlier cut-offs to learn from, a week apart; history that each of them looks back on.
PAST_CUTS = 8
HISTORY_DAYS = 112
FEATURES = ["recency", "days_7", "days_14", "days_28", "days_before", "events_28", "events_per_day"]


def user_days(log: DataFrame, last: dt.date) -> DataFrame:
    """Events per user and local date, up to and including ``last``."""
    past = log.where(C.local_days_predicate("event_timestamp", None, last) & F.col(USER).isNotNull())
    return past.groupBy(USER, C.local_date("event_timestamp").alias("day")).agg(F.count("*").alias("events"))


def habits(days: DataFrame, cuts: list[dt.date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """For each cut-off, the habits of its users active in the ``horizon`` days up to it, and whether they then stayed away.

    ``away`` looks at the ``horizon`` dates after the cut-off, all other
    columns only at dates up to it.
    """
    ago = F.datediff("cut", "day")
    at = days.withColumn("cut", F.explode(F.array(*map(F.lit, cuts)))).withColumn("ago", ago).where(F.col("ago").between(-horizon, HISTORY_DAYS - 1))

    def active(first: int, until: int, what: Column = F.lit(1)) -> Column:
        return F.coalesce(F.sum(F.when((F.col("ago") >= first) & (F.col("ago") < until), what)), F.lit(0)).cast("double")

    found = at.groupBy("cut", USER).agg(
        F.min(F.when(F.col("ago") >= 0, F.col("ago"))).cast("double").alias("recency"),
        active(0, 7).alias("days_7"),
        active(0, 14).alias("days_14"),
        active(0, 28).alias("days_28"),
        F.log1p(active(28, HISTORY_DAYS)).alias("days_before"),
        F.log1p(active(0, 28, F.col("events"))).alias("events_28"),
        (active(-horizon, 0) == 0).cast("double").alias("away"),
    )
    found = found.where(F.col("recency") < horizon)
    return found.withColumn("events_per_day", F.col("events_28") - F.log1p("days_28"))


def churn_scores(log: DataFrame, cut: dt.date | str, work: Workspace, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Probability of each user active in the ``horizon`` dates up to ``cut`` to have no event on as many dates after it.

    A logistic regression learns from earlier cut-offs whose outcome the log
    shows by ``cut``; later events have no influence. Without two outcomes to
    learn from, every user gets the smoothed share of those who stayed away.
    """
    cut = C.to_date(cut)
    days = work.keep(user_days(log, cut), "user-days")
    past = [cut - dt.timedelta(days=horizon + 7 * week) for week in range(PAST_CUTS)]
    known = work.keep(habits(days, past, horizon), "past-habits")
    users = habits(days, [cut], horizon)
    seen = known.agg(F.count("*").alias("all"), F.coalesce(F.sum("away"), F.lit(0)).alias("away")).first()
    if seen.away in (0, seen.all):
        return users.select(USER, F.lit((seen.away + 1) / (seen.all + 2)).alias("churn_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="away", regParam=0.001).fit(vectors.transform(known))
    scored = model.transform(vectors.transform(users))
    return scored.select(USER, vector_to_array("probability")[1].alias("churn_probability"))


def outcomes(log: DataFrame, cut: dt.date | str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """What the log shows for the dates after ``cut``: ``away`` per user that :func:`churn_scores` scores."""
    cut = C.to_date(cut)
    return habits(user_days(log, cut + dt.timedelta(days=horizon)), [cut], horizon).select(USER, (F.col("away") == 1).alias("away"))
