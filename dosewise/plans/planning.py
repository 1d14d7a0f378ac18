"""Planning figures: site capacity, vaccine stock, second-dose lags and late reports.

Doses are ``male_doses + female_doses`` of the feed's current state. Null codes
form groups of their own. Sides that share a key are stacked and aggregated
once, so no join meets a very busy area or site.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions import ratio, utc_date
from dosewise.operators.current_state import FEED_KEY
from dosewise.operators.validation import validate_site_doses
from dosewise.plans.ingest import SITE_DOSES_CURRENT_STATE_SQL, latest_feed_columns

#: Days over which daily use of a vaccine is averaged.
USE_DAYS = 28
#: Days after which late site reports are in.
SETTLED_DAYS = 60
DEFAULT_RELEASE = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def _doses() -> Column:
    return F.col("male_doses") + F.col("female_doses")


def _feed_days(site_doses: DataFrame) -> DataFrame:
    """One row with the first and last day of the feed; every valid row's day is in the current state too."""
    typed, _ = validate_site_doses(site_doses)
    return typed.agg(F.min("admin_day").alias("_first"), F.max("admin_day").alias("_last"))


def site_capacity_utilisation(site_doses: DataFrame, site_capacity: DataFrame) -> DataFrame:
    """Doses against declared capacity per site and day.

    A period without a first day covers nothing. Overlapping periods give way
    to the one that began last.
    """
    period = "struct<valid_from:date,valid_to:date,daily_capacity:bigint>"
    given = latest_feed_columns(site_doses, "male_doses", "female_doses").select(
        "site_code", F.col("admin_day").alias("day"), _doses().alias("doses"), F.lit(None).cast(period).alias("period")
    )
    begin, end = F.greatest("valid_from", "_first"), F.least(F.coalesce("valid_to", "_last"), "_last")
    covered = (
        site_capacity.where(F.col("valid_from").isNotNull())
        .join(F.broadcast(_feed_days(site_doses)), (F.col("valid_from") <= F.col("_last")) & (F.coalesce("valid_to", "_last") >= F.col("_first")))
        .where(begin <= end)
        .select(
            "site_code", F.explode(F.sequence(begin, end)).alias("day"), F.lit(0).cast("long").alias("doses"),
            F.struct("valid_from", "valid_to", "daily_capacity").alias("period"),
        )
    )
    daily = given.union(covered).groupBy("site_code", "day").agg(
        F.sum("doses").alias("doses"), F.max("period")["daily_capacity"].alias("daily_capacity")
    )
    doses, capacity = F.col("doses"), F.col("daily_capacity")
    status = (
        F.when(capacity.isNull(), F.lit(None).cast("string")).when(doses > capacity, "overloaded")
        .when((doses == 0) & (capacity > 0), "idle").otherwise("normal")
    )
    return daily.select(
        "site_code", "day", "doses", "daily_capacity", F.when(capacity > 0, doses / capacity).alias("utilisation"), status.alias("status")
    )


def supplier_stock_days(site_doses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Stock per area and supplier on the feed's last day, and the days it lasts at recent use."""
    last = F.broadcast(_feed_days(site_doses).select(F.col("_last").alias("as_of")))
    none = F.lit(0).cast("long")
    per_day = latest_feed_columns(site_doses, "area_code", "male_doses", "female_doses").groupBy(
        "area_code", "supplier", "admin_day"
    ).agg(F.sum(_doses()).alias("used"))
    recent = F.col("admin_day") > F.date_sub("as_of", USE_DAYS)
    used = per_day.join(last, F.col("admin_day") <= F.col("as_of")).select(
        "area_code", "supplier", "as_of", none.alias("delivered"), "used", F.when(recent, F.col("used")).otherwise(0).alias("recent")
    )
    delivered = deliveries.dropDuplicates().join(last, F.col("delivery_day") <= F.col("as_of")).select(
        "area_code", "supplier", "as_of", F.coalesce("doses_delivered", none).alias("delivered"), none.alias("used"), none.alias("recent")
    )
    total = used.union(delivered).groupBy("area_code", "supplier").agg(
        F.max("as_of").alias("as_of"), *[F.sum(c).alias(c) for c in ("delivered", "used", "recent")]
    )
    stock, daily_use = F.col("delivered") - F.col("used"), F.col("recent") / USE_DAYS
    return total.select(
        "area_code", "supplier", "as_of", "delivered", "used", stock.alias("stock"), daily_use.alias("daily_use"),
        F.when(F.col("recent") != 0, F.when(stock < 0, 0.0).otherwise(stock / daily_use)).alias("days_left"),
    )


def second_dose_lag_by_supplier(dose_cohorts: DataFrame) -> DataFrame:
    """Median and mean days between first and second doses, every person counting once.

    Cohorts that lack their first week have no lag; they count as persons only.
    """
    early = F.coalesce(F.col("second_dose_week") < F.col("first_dose_week"), F.lit(False))
    lag = F.datediff("second_dose_week", "first_dose_week")
    per_lag = dose_cohorts.dropDuplicates().where((F.col("persons") >= 1) & ~early).groupBy(
        "area_code", "supplier", lag.alias("lag")
    ).agg(F.sum("persons").alias("persons"), F.coalesce(F.sum(F.when(F.col("second_dose_week").isNotNull(), F.col("persons"))), F.lit(0)).alias("second"))
    # One row a lag is left here, so the windows hold as many rows as the campaign has weeks.
    group = Window.partitionBy("area_code", "supplier")
    known = F.when(F.col("lag").isNotNull(), F.col("persons"))
    placed = per_lag.withColumns({
        "_reached": F.sum(known).over(group.orderBy(F.col("lag").asc_nulls_first())), "_all": F.sum(known).over(group),
    })
    return placed.groupBy("area_code", "supplier").agg(
        F.sum("persons").alias("first_persons"), F.sum("second").alias("second_persons"),
        F.min(F.when(2 * F.col("_reached") >= F.col("_all"), F.col("lag"))).alias("median_lag_days"),
        (F.sum(F.col("lag") * known) / F.sum(known)).alias("mean_lag_days"),
    )


def nowcast_recent_doses_by_area(site_doses: DataFrame, release: dt.datetime = DEFAULT_RELEASE) -> DataFrame:
    """Expected final doses of the days before ``release`` whose late reports are still to come.

    Settled days tell which share of the doses was reported within so many
    days; recent doses are divided by the share for their age.
    """
    typed, _ = validate_site_doses(site_doses.where(F.col("reported_at") < F.lit(release)))
    age = F.datediff(F.lit(release.astimezone(dt.timezone.utc).date()), F.col("admin_day"))

    settled = typed.where(age > SETTLED_DAYS).groupBy(*FEED_KEY).agg(
        F.max_by(_doses(), "reported_at").alias("doses"), F.min("reported_at").alias("_first")
    )
    delay = F.least(F.datediff(utc_date("_first"), F.col("admin_day")), F.lit(SETTLED_DAYS))
    by_delay = settled.groupBy(delay.alias("delay")).agg(F.sum("doses").alias("doses"))
    within = [F.coalesce(F.sum(F.when(F.col("delay") < a, F.col("doses"))), F.lit(0)) for a in range(1, SETTLED_DAYS + 1)]
    curve = by_delay.agg(F.array(*within).alias("_within"), F.sum("doses").alias("_all"))

    recent = typed.where(age.between(1, SETTLED_DAYS)).groupBy(*FEED_KEY).agg(
        F.max_by(F.struct("area_code", _doses().alias("doses")), "reported_at").alias("_latest")
    )
    reported = recent.groupBy(F.col("_latest.area_code").alias("area_code"), "admin_day").agg(
        F.sum("_latest.doses").alias("reported_doses")
    )
    # The curve is one row.
    estimated = reported.join(F.broadcast(curve), how="cross").withColumn(
        "completeness", ratio(F.element_at("_within", age), F.col("_all"))
    )
    return estimated.select(
        "area_code", "admin_day", "reported_doses", "completeness", ratio(F.col("reported_doses"), F.col("completeness")).alias("expected_doses")
    )


SITE_CAPACITY_UTILISATION_SQL = f"""
WITH s AS ({SITE_DOSES_CURRENT_STATE_SQL}),
d AS (SELECT site_code, admin_day AS day, sum(male_doses + female_doses) AS doses FROM s GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(admin_day), max(admin_day), INTERVAL 1 DAY))::DATE AS day FROM s),
c AS (SELECT site_code, day, arg_max(daily_capacity, valid_from) AS daily_capacity
      FROM site_capacity JOIN days ON day >= valid_from AND (valid_to IS NULL OR day <= valid_to) GROUP BY ALL)
SELECT coalesce(d.site_code, c.site_code) AS site_code, coalesce(d.day, c.day) AS day,
       coalesce(doses, 0)::BIGINT AS doses, daily_capacity,
       CASE WHEN daily_capacity > 0 THEN coalesce(doses, 0) / daily_capacity END AS utilisation,
       CASE WHEN daily_capacity IS NULL THEN NULL WHEN coalesce(doses, 0) > daily_capacity THEN 'overloaded'
            WHEN coalesce(doses, 0) = 0 AND daily_capacity > 0 THEN 'idle' ELSE 'normal' END AS status
FROM d FULL JOIN c ON d.site_code = c.site_code AND d.day = c.day
"""

SUPPLIER_STOCK_DAYS_SQL = f"""
WITH s AS (SELECT *, male_doses + female_doses AS n FROM ({SITE_DOSES_CURRENT_STATE_SQL})),
a AS (SELECT max(admin_day) AS as_of FROM s),
u AS (SELECT area_code, supplier, sum(n) AS used, coalesce(sum(n) FILTER (admin_day > as_of - 28), 0) AS recent
      FROM s, a GROUP BY ALL),
d AS (SELECT area_code, supplier, coalesce(sum(doses_delivered), 0) AS delivered
      FROM (SELECT DISTINCT * FROM deliveries), a WHERE delivery_day <= as_of GROUP BY ALL),
k AS (SELECT area_code, supplier FROM u UNION SELECT area_code, supplier FROM d),
t AS (SELECT k.*, coalesce(delivered, 0)::BIGINT AS delivered, coalesce(used, 0)::BIGINT AS used, coalesce(recent, 0) / 28 AS daily_use
      FROM k LEFT JOIN u ON k.area_code IS NOT DISTINCT FROM u.area_code AND k.supplier IS NOT DISTINCT FROM u.supplier
      LEFT JOIN d ON k.area_code IS NOT DISTINCT FROM d.area_code AND k.supplier IS NOT DISTINCT FROM d.supplier)
SELECT area_code, supplier, as_of, delivered, used, delivered - used AS stock, daily_use,
       CASE WHEN daily_use = 0 THEN NULL WHEN delivered < used THEN 0 ELSE (delivered - used) / daily_use END AS days_left
FROM t, a
"""

SECOND_DOSE_LAG_BY_SUPPLIER_SQL = """
WITH c AS (SELECT DISTINCT * FROM dose_cohorts),
v AS (SELECT *, second_dose_week - first_dose_week AS lag FROM c
      WHERE persons >= 1 AND NOT coalesce(second_dose_week < first_dose_week, false)),
p AS (SELECT area_code, supplier, lag FROM v, range(persons) WHERE lag IS NOT NULL)
SELECT v.area_code, v.supplier, sum(persons)::BIGINT AS first_persons,
       coalesce(sum(persons) FILTER (second_dose_week IS NOT NULL), 0)::BIGINT AS second_persons,
       (SELECT quantile_disc(lag, 0.5) FROM p WHERE p.area_code IS NOT DISTINCT FROM v.area_code
        AND p.supplier IS NOT DISTINCT FROM v.supplier)::INTEGER AS median_lag_days,
       sum(lag * persons) / sum(persons) FILTER (lag IS NOT NULL) AS mean_lag_days
FROM v GROUP BY v.area_code, v.supplier
"""

NOWCAST_RECENT_DOSES_BY_AREA_SQL = f"""
WITH f AS (SELECT * FROM site_doses WHERE reported_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'),
s AS ({SITE_DOSES_CURRENT_STATE_SQL.replace("FROM site_doses", "FROM f")}),
e AS (SELECT try_strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE AS admin_day, site_code, supplier, age_band,
             min(reported_at) AS first_report FROM f GROUP BY ALL),
k AS (SELECT s.area_code, admin_day, male_doses + female_doses AS n, DATE '2022-01-01' - admin_day AS age,
             first_report::TIMESTAMP::DATE - admin_day AS delay FROM s JOIN e USING (admin_day, site_code, supplier, age_band)),
r AS (SELECT area_code, admin_day, age, sum(n)::BIGINT AS reported_doses FROM k WHERE age BETWEEN 1 AND 60 GROUP BY ALL),
h AS (SELECT r.age, sum(n) FILTER (delay < r.age) / nullif(sum(n), 0) AS share
      FROM (SELECT DISTINCT age FROM r) r, k WHERE k.age > 60 GROUP BY r.age)
SELECT area_code, admin_day, reported_doses, share AS completeness, reported_doses / nullif(share, 0) AS expected_doses
FROM r LEFT JOIN h USING (age)
"""
