"""What users do one after the other: funnels, and purchases after a push message.

Both put events of one user in order of time. A device can hold a large share
of the log, so no step sorts or joins all events of a user in one task: events
are cut into time slices, and slices are linked by one summary row each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources.workspace import Workspace
from .events import DATED_LOG_SQL
from .hygiene import EVENT_LOG_DEDUP_SQL, event_log_dedup

USER = "user_pseudo_id"
VIEWING_STEPS = ("session_start", "content_click", "play_start", "play_end")
MINUTE = 60_000_000
HOUR = 60 * MINUTE


def viewing_funnel(dated: DataFrame, work: Workspace, steps: Sequence[str] = VIEWING_STEPS) -> DataFrame:
    """Per date and platform, how many users went through ``steps`` in order, up to each of them.

    For every user the earliest time at which a step can be reached is the
    earliest event of its name that is not before the time of the previous
    step. It lies in the same minute, found among that minute's events, or in
    a later one, found among the first events of all minutes. Events at the
    same time count as in order; null platforms form a group.
    """
    known = dated.where(F.col(USER).isNotNull())
    # An array compares its null elements as equal, so null platforms can be joined.
    person = known.select("event_date", F.array("platform").alias("on"), USER, "event_name", F.unix_micros("event_timestamp").alias("t"))
    keys, names = ["event_date", "on", USER], {name: i for i, name in enumerate(steps, 1)}
    number = F.coalesce(*[F.when(F.col("event_name") == name, i) for name, i in names.items()])
    points = person.withColumn("step", number).where(F.col("step").isNotNull()).drop("event_name").distinct()
    points = work.keep(points.withColumn("minute", F.floor(F.col("t") / MINUTE)), "points")
    firsts = work.keep(points.groupBy(*keys, "step", "minute").agg(F.min("t").alias("t")), "firsts")
    reached = firsts.where("step = 1").groupBy(*keys).agg(F.min("t").alias("reached"))
    counts = []
    for step in range(1, len(steps) + 1):
        if step > 1:
            before = reached.withColumn("minute", F.floor(F.col("reached") / MINUTE))
            same = points.where(F.col("step") == step).join(before, [*keys, "minute"]).where("t >= reached")
            later = firsts.where(F.col("step") == step).withColumnRenamed("minute", "then").join(before, keys).where("then > minute")
            reached = same.select(*keys, "t").unionByName(later.select(*keys, "t")).groupBy(*keys).agg(F.min("t").alias("reached"))
        reached = work.keep(reached, f"step-{step}")
        counts.append(reached.groupBy("event_date", "on").agg(F.count("*").alias("users")).withColumn("step", F.lit(step)))
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    listed = F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("event_name")) for name, i in names.items()]))
    groups = person.select("event_date", "on").distinct().select("event_date", "on", listed.alias("s")).select("event_date", "on", "s.*")
    all_steps = groups.join(found, ["event_date", "on", "step"], "left").withColumn("users", F.coalesce("users", F.lit(0)))
    first = F.max(F.when(F.col("step") == 1, F.col("users"))).over(Window.partitionBy("event_date", "on"))
    return all_steps.select(
        "event_date",
        F.get("on", 0).alias("platform"),
        F.col("step").cast("bigint").alias("step"),
        "event_name",
        "users",
        F.when(first > 0, F.col("users") / first).alias("share_of_first"),
    )


VIEWING_FUNNEL_SQL = f"""
WITH l AS (SELECT * FROM ({DATED_LOG_SQL}) WHERE user_pseudo_id IS NOT NULL),
e AS (SELECT event_date, coalesce(platform, '<null>') AS platform, user_pseudo_id AS u, event_name AS name, event_timestamp AS t FROM l),
s1 AS (SELECT event_date, platform, u, min(t) AS t FROM e WHERE name = 'session_start' GROUP BY ALL),
s2 AS (SELECT event_date, platform, u, min(e.t) AS t FROM e JOIN s1 USING (event_date, platform, u)
       WHERE name = 'content_click' AND e.t >= s1.t GROUP BY ALL),
s3 AS (SELECT event_date, platform, u, min(e.t) AS t FROM e JOIN s2 USING (event_date, platform, u)
       WHERE name = 'play_start' AND e.t >= s2.t GROUP BY ALL),
s4 AS (SELECT event_date, platform, u, min(e.t) AS t FROM e JOIN s3 USING (event_date, platform, u)
       WHERE name = 'play_end' AND e.t >= s3.t GROUP BY ALL),
n AS (SELECT 1 AS step, event_date, platform FROM s1 UNION ALL SELECT 2, event_date, platform FROM s2
      UNION ALL SELECT 3, event_date, platform FROM s3 UNION ALL SELECT 4, event_date, platform FROM s4),
g AS (SELECT DISTINCT event_date, platform FROM e),
names AS (SELECT unnest([1, 2, 3, 4]) AS step, unnest(['session_start', 'content_click', 'play_start', 'play_end']) AS event_name),
c AS (SELECT g.event_date, g.platform, names.step, event_name, count(n.step) AS users
      FROM g CROSS JOIN names LEFT JOIN n ON n.step = names.step AND n.event_date = g.event_date AND n.platform = g.platform GROUP BY ALL)
SELECT event_date, nullif(platform, '<null>') AS platform, CAST(step AS BIGINT) AS step, event_name, users,
       users / nullif(max(users) FILTER (WHERE step = 1) OVER (PARTITION BY event_date, platform), 0) AS share_of_first
FROM c
"""

WINDOW_DAYS = 7


def credited_purchases(log: DataFrame, work: Workspace, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Every purchase with the campaign of the last push that its buyer opened before it.

    An as-of join in two steps: within each user's hour the last push so far
    is a running maximum, and a second window over one row per user and hour
    hands on the last push of earlier hours. Client retries count once.
    """
    wanted = event_log_dedup(log.where(F.col("event_name").isin("purchase", "push_open")), work).select(
        USER,
        F.unix_micros("event_timestamp").alias("t"),
        F.when(F.col("event_name") == "purchase", F.coalesce(C.keyed_int("event_params", "amount"), F.lit(0))).alias("amount"),
        C.keyed_value("event_params", "campaign", "string_value").alias("campaign"),
    )
    wanted = work.keep(wanted, "purchases-and-pushes")
    bought = wanted.where(F.col("amount").isNotNull()).select(USER, "t", "amount")
    opened = wanted.where(F.col("amount").isNull()).select(USER, "t", "campaign")
    # Of pushes at the same time the smallest campaign counts.
    opened = opened.where(F.col(USER).isNotNull() & F.col("campaign").isNotNull()).groupBy(USER, "t").agg(F.min("campaign").alias("campaign"))
    push = F.struct("t", "campaign").alias("push")
    both = opened.select(USER, "t", F.lit(None).cast("bigint").alias("amount"), push).unionByName(
        bought.where(F.col(USER).isNotNull()).withColumn("push", F.lit(None).cast("struct<t:bigint,campaign:string>"))
    )
    both = both.withColumn("hour", F.floor(F.col("t") / HOUR))
    so_far = Window.partitionBy(USER, "hour").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(USER).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(USER, "hour").agg(F.max("push").alias("push")).select(USER, "hour", F.max("push").over(earlier).alias("carried"))
    sales = both.withColumn("last", F.max("push").over(so_far)).where(F.col("amount").isNotNull()).join(hours, [USER, "hour"])
    last = F.coalesce("last", "carried")
    near = F.col("t") - last["t"] <= window_days * 24 * HOUR
    return sales.select(USER, F.when(near, last["campaign"]).alias("campaign"), "amount").unionByName(
        bought.where(F.col(USER).isNull()).select(USER, F.lit(None).cast("string").alias("campaign"), "amount")
    )


def campaign_revenue(log: DataFrame, work: Workspace, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Purchases, buyers and revenue per push campaign; null for purchases that no push preceded."""
    return credited_purchases(log, work, window_days).groupBy("campaign").agg(
        F.count("*").alias("purchases"), F.count_distinct(USER).alias("buyers"), F.sum("amount").alias("revenue")
    )


def _keyed_sql(key: str, field: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}' AND p.value.{field} IS NOT NULL)[1].value.{field}"


CAMPAIGN_REVENUE_SQL = f"""
WITH d AS ({EVENT_LOG_DEDUP_SQL}),
b AS (SELECT row_number() OVER () AS id, user_pseudo_id AS u, event_timestamp AS t, coalesce({_keyed_sql('amount', 'int_value')}, 0) AS amount
      FROM d WHERE event_name = 'purchase'),
o AS (SELECT user_pseudo_id AS u, event_timestamp AS t, {_keyed_sql('campaign', 'string_value')} AS campaign
      FROM d WHERE event_name = 'push_open'),
c AS (SELECT b.id, first(campaign ORDER BY o.t DESC, campaign) AS campaign
      FROM b JOIN o ON o.u = b.u AND o.t <= b.t AND o.t >= b.t - INTERVAL 168 HOUR WHERE campaign IS NOT NULL GROUP BY 1)
SELECT campaign, count(*) AS purchases, count(DISTINCT u) AS buyers, CAST(sum(amount) AS BIGINT) AS revenue
FROM b LEFT JOIN c USING (id) GROUP BY 1
"""
