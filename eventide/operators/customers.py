"""What customers do over time: profiles, retention, the way to a purchase, distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.asof import latest_before, stretch_of

FUNNEL = ("VIEW", "BASKET_ADD", "BUY")
DAY_US = 86_400_000_000
SKETCH_BITS = 14  # 16,384 registers: a standard error of about 0.8%, and 16 KB for a busy day and type


def _day(ts: str) -> Column:
    """The UTC day of a time, as days since 1970, whatever the session's time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int")


def profiles(events: DataFrame) -> DataFrame:
    """A row per customer: events, first and last time, purchases, returns, and staff members met.

    Rows are first combined per customer and staff member, so a busy customer reaches
    its final task as a row for each member and upstream task.
    """
    per_staff = events.groupBy("customer_id", "staff_id").agg(
        F.count("*").alias("events"), F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"),
        F.count_if(F.col("event_type") == "BUY").alias("purchases"), F.count_if(F.col("event_type") == "RETURN").alias("returns"))
    return per_staff.groupBy("customer_id").agg(
        F.sum("events").alias("events"), F.min("first_event_ts").alias("first_event_ts"), F.max("last_event_ts").alias("last_event_ts"),
        F.sum("purchases").alias("purchases"), F.sum("returns").alias("returns"),
        F.count_if(F.col("staff_id") != "").alias("staff_members"))


def weekly_retention(log: DataFrame) -> DataFrame:
    """How many customers of each first week have events in each later week.

    Weeks begin on Monday, UTC.  ``share`` is relative to the first week's customers.
    """
    day = _day("event_ts")
    week = (day - F.pmod(day + 3, F.lit(7))).alias("week")  # day 0 was a Thursday
    active = log.select("customer_id", week).distinct()
    weeks = active.groupBy("customer_id").agg(F.min("week").alias("cohort"), F.collect_set("week").alias("weeks"))
    counts = weeks.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("week") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select(F.date_from_unix_date("cohort").alias("cohort_week"), ((F.col("week") - F.col("cohort")) / 7).cast("int").alias("weeks_later"),
                         "customers", (F.col("customers") / size).alias("share"))


def funnel(log: DataFrame, steps: tuple[str, str, str] = FUNNEL, days: int = 7, stretch_seconds: int = 3600) -> DataFrame:
    """How many customers get to each of three steps, in order and within ``days`` of the first.

    A customer's steps must have strictly rising times; anything may lie between.  The
    latest possible first step is tracked, since it leaves the most time.  A busy
    customer is cut into stretches of time, which are summed up apart and then joined.
    """
    limit = F.lit(days * DAY_US)
    first, second, third = (F.when(F.col("event_type") == s, F.col("us")) for s in steps)
    rows = (log.where(F.col("event_type").isin(*steps))
            .select("customer_id", "event_type", F.unix_micros("event_ts").alias("us"), stretch_of("event_ts", stretch_seconds).alias("stretch")).distinct())
    before = Window.partitionBy("customer_id", "stretch").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    # In a stretch: the latest first step before each second one, and the latest of those before each third.
    rows = rows.withColumn("pair", F.when(second.isNotNull(), F.max(first).over(before))).withColumn("from", F.max("pair").over(before))
    rows = rows.withColumn("follows", F.min(second).over(before).isNotNull())
    parts = rows.groupBy("customer_id", "stretch").agg(
        F.max(first).alias("first"), F.min(second).alias("second"), F.min(third).alias("third"), F.max("pair").alias("pair"),
        F.min(F.when(F.col("follows"), third)).alias("second_third"),
        F.min(second - F.col("pair")).alias("took2"), F.min(third - F.col("from")).alias("took3"))
    earlier = Window.partitionBy("customer_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("first_before", F.max("first").over(earlier))
    parts = parts.withColumn("pair_before", F.max(F.greatest("pair", F.when(F.col("second").isNotNull(), F.col("first_before")))).over(earlier))
    took2 = F.least("took2", F.col("second") - F.col("first_before"))
    took3 = F.least("took3", F.col("second_third") - F.col("first_before"), F.col("third") - F.col("pair_before"))
    reached = parts.groupBy("customer_id").agg(F.max("first").isNotNull().alias("r1"), (F.min(took2) <= limit).alias("r2"), (F.min(took3) <= limit).alias("r3"))
    counted = reached.agg(*[F.count_if(F.col(f"r{i}")).alias(f"n{i}") for i in (1, 2, 3)])
    return counted.select(F.inline(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(s).alias("event_type"), F.col(f"n{i}").alias("customers"))
                                             for i, s in enumerate(steps, 1)])))


def repeat_purchases(log: DataFrame, within: str = "14 days", stretch_seconds: int = 3600) -> DataFrame:
    """Purchases by customers who had bought before and returned something: buy, return, buy again.

    A row per such purchase, with the latest return before it and the latest purchase before that.
    Each comes strictly later than the one before, at most ``within`` that time.  Matches may overlap: a
    purchase can end one and begin another, and a return can lie in several.  Of several rows at one
    time the greatest id is named.
    """
    named = lambda kind, at: log.where(F.col("event_type") == kind).select("customer_id", F.col("event_ts").alias(at), "event_uuid", "id")
    returned = latest_before(named("BUY", "bought_at"), named("RETURN", "bought_at"), "customer_id", "bought_at", "id",
                             "returned_at", "return_id", within, stretch_seconds, strict=True).where("returned_at is not null")
    first = latest_before(returned, named("BUY", "returned_at"), "customer_id", "returned_at", "id",
                          "first_bought_at", "first_id", within, stretch_seconds, strict=True).where("first_bought_at is not null")
    return first.select("customer_id", "event_uuid", "id", "bought_at", "returned_at", "return_id", "first_bought_at", "first_id")


def busiest_customers(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with most events on each UTC day, ranked from 1; of equally busy ones the smaller id comes first.

    Events are counted per task before they are shuffled, and each task passes on only its first ``n`` customers a day.
    """
    counted = log.groupBy(_day("event_ts").alias("day"), "customer_id").agg(F.count("*").alias("events"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("events"), "customer_id"))
    return (counted.withColumn("rank", rank).where(F.col("rank") <= n)
            .select(F.date_from_unix_date("day").alias("day"), "rank", "customer_id", "events"))


def daily_customers(log: DataFrame) -> DataFrame:
    """A sketch of the distinct customers of every UTC day and event type.  Sketches of any days can be united."""
    return log.groupBy(_day("event_ts").alias("day"), "event_type").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def customers_between(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct customers per event type from one day to another (both ``YYYY-MM-DD``, inclusive), from the daily sketches."""
    period = daily.where(F.col("day").between(F.unix_date(F.lit(first_day).cast("date")), F.unix_date(F.lit(last_day).cast("date"))))
    return period.groupBy("event_type").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))


def active_customers(daily: DataFrame, days: int = 7) -> DataFrame:
    """For every day, distinct customers per event type in the ``days`` days that end with it, from the daily sketches."""
    last = daily.agg(F.max("day")).first()[0]
    covers = F.explode(F.sequence("day", F.least(F.col("day") + days - 1, F.lit(last))))
    spread = daily.select(covers.alias("day"), "event_type", "customers")
    counted = spread.groupBy("day", "event_type").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
    return counted.select(F.date_from_unix_date("day").alias("day"), "event_type", "customers")
