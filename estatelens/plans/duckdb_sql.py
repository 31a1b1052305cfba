"""Reference SQL for DuckDB over the raw exports (registered as views named
``adverts``, ``flats``, ``places``, ``place_kinds`` and ``advert_changes``).

Each statement restates what a job returns, in plain SQL, so the Spark plan
can be compared with an independent engine. Every output column is cast to
the job's type. Queries whose results are approximate or learned (sketches,
models, outlier fences) or free-form (the conclusions table) have no entry.
"""

from __future__ import annotations

# Cleaned listings: the rules of the ingest job restated in SQL.
LISTINGS_CTE = r"""
adv AS (
    SELECT DISTINCT ON (advert_id) * FROM adverts
),
place_dir AS (
    SELECT p.place_id,
           replace(replace(regexp_replace(regexp_replace(p.place_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'),
                   'ё', 'е'), 'Ё', 'Е') AS settlement,
           k.kind_name AS settlement_kind
    FROM places p LEFT JOIN place_kinds k ON k.kind_id = p.kind_id
),
listings AS (
    SELECT a.advert_id AS listing_id,
           a.flat_id,
           pd.settlement,
           pd.settlement_kind,
           CASE WHEN pd.place_id = 1 THEN 'hub' WHEN pd.place_id IS NOT NULL THEN 'periphery' END AS region_group,
           CAST(a.published_at AS DATE) AS published_date,
           CAST(a.exposure_days AS INTEGER) AS exposure_days,
           CASE WHEN a.last_price > 0 THEN TRY_CAST(a.last_price AS DECIMAL(14,2)) END AS price,
           CASE WHEN f.total_area > 0 THEN TRY_CAST(f.total_area AS DECIMAL(8,2)) END AS area_m2,
           f.rooms,
           f.balconies,
           a.agency_id,
           f.floor,
           f.floors_total,
           f.ceiling_height,
           f.center_dist_m
    FROM adv a
    LEFT JOIN flats f ON f.flat_id = a.flat_id
    LEFT JOIN place_dir pd ON pd.place_id = f.place_id
    WHERE a.published_at IS NOT NULL AND (a.exposure_days IS NULL OR a.exposure_days >= 0)
),
lx AS (
    SELECT *,
           CAST(price AS DOUBLE) / CAST(area_m2 AS DOUBLE) AS ppm,
           published_date + exposure_days AS removed_date,
           CASE WHEN exposure_days IS NULL THEN 5 WHEN exposure_days <= 30 THEN 1 WHEN exposure_days <= 90 THEN 2
                WHEN exposure_days <= 180 THEN 3 ELSE 4 END AS bucket_order
    FROM listings
),
lb AS (
    SELECT *, ['0-30', '31-90', '91-180', '181+', 'open'][bucket_order] AS bucket FROM lx
)"""

SEGMENTS_CTE = """
seg AS (
    SELECT region_group, CAST(bucket_order AS INTEGER) AS bucket_order, bucket,
           CAST(count(*) AS BIGINT) AS n,
           CAST(avg(price) AS DOUBLE) AS avg_price,
           CAST(avg(area_m2) AS DOUBLE) AS avg_area_m2,
           avg(ppm) AS avg_price_per_m2,
           CAST(quantile_disc(rooms, 0.5) AS INTEGER) AS median_rooms,
           CAST(avg(rooms) AS DOUBLE) AS avg_rooms,
           CAST(quantile_disc(balconies, 0.5) AS INTEGER) AS median_balconies,
           CAST(avg(balconies) AS DOUBLE) AS avg_balconies
    FROM lb WHERE region_group IS NOT NULL
    GROUP BY region_group, bucket_order, bucket
)"""

EVENTS_CTE = """
ev AS (
    SELECT listing_id, 'published' AS event, published_date AS event_date, ppm, CAST(area_m2 AS DOUBLE) AS area
    FROM lx
    UNION ALL
    SELECT listing_id, 'removed', removed_date, ppm, CAST(area_m2 AS DOUBLE) FROM lx WHERE removed_date IS NOT NULL
),
evw AS (
    SELECT *, CAST(month(event_date) AS INTEGER) AS month FROM ev
    WHERE (event = 'published' AND event_date BETWEEN DATE '2015-01-01' AND DATE '2018-12-31')
       OR (event = 'removed' AND event_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31')
),
counts AS (
    SELECT month,
           CAST(count(*) FILTER (WHERE event = 'published') AS BIGINT) AS published,
           CAST(count(*) FILTER (WHERE event = 'removed') AS BIGINT) AS removed
    FROM evw GROUP BY month
),
peaks AS (
    SELECT event, CAST(row_number() OVER (PARTITION BY event ORDER BY n DESC, month) AS INTEGER) AS pos, month, n
    FROM (SELECT 'published' AS event, month, published AS n FROM counts WHERE published > 0
          UNION ALL SELECT 'removed', month, removed FROM counts WHERE removed > 0)
    QUALIFY pos <= 3
),
monthly AS (
    SELECT CAST(month(published_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS n,
           avg(ppm) AS avg_price_per_m2, CAST(avg(area_m2) AS DOUBLE) AS avg_area_m2
    FROM lx WHERE published_date BETWEEN DATE '2015-01-01' AND DATE '2018-12-31'
    GROUP BY 1
)"""

SETTLEMENTS_CTE = """
stl AS (
    SELECT settlement,
           CAST(count(*) AS BIGINT) AS n,
           CAST(count(exposure_days) AS BIGINT) AS removed,
           avg(ppm) AS avg_price_per_m2,
           CAST(avg(area_m2) AS DOUBLE) AS avg_area_m2,
           CAST(avg(exposure_days) AS DOUBLE) AS avg_exposure_days
    FROM lx WHERE region_group = 'periphery'
    GROUP BY settlement
),
stlx AS (
    SELECT *, CAST(removed AS DOUBLE) / n AS removed_share,
           CAST((200 * removed + n) // (2 * n) AS INTEGER) AS removed_pct
    FROM stl
),
short AS (
    SELECT *, CAST(row_number() OVER (ORDER BY n DESC, settlement) AS INTEGER) AS volume_pos
    FROM stlx QUALIFY volume_pos <= 10
)"""

FEED_CTE = """
fe AS (
    SELECT *, lower(trim(change_type)) AS kind FROM (SELECT DISTINCT ON (change_id) * FROM advert_changes)
),
first_removal AS (
    SELECT advert_id, min(changed_at) AS removed_at FROM fe WHERE kind = 'removed' GROUP BY advert_id
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_L = _with(LISTINGS_CTE)
_S = _with(LISTINGS_CTE, SEGMENTS_CTE)
_E = _with(LISTINGS_CTE, EVENTS_CTE)
_T = _with(LISTINGS_CTE, SETTLEMENTS_CTE)
_F = _with(FEED_CTE)
_LF = _with(LISTINGS_CTE, FEED_CTE)

TIME_ON_MARKET_BODY = """
SELECT region_group, bucket_order, bucket, n, CAST(n AS DOUBLE) / sum(n) OVER () AS share,
       avg_price, avg_area_m2, avg_price_per_m2, median_rooms, median_balconies
FROM seg"""

SEASONALITY_BODY = """
SELECT m.month, m.published, m.removed,
       CAST(m.published AS DOUBLE) / 4 AS published_per_year,
       CAST(m.removed AS DOUBLE) / 3 AS removed_per_year,
       CAST(rank() OVER (ORDER BY m.published DESC) AS INTEGER) AS published_rank,
       CAST(rank() OVER (ORDER BY m.removed DESC) AS INTEGER) AS removed_rank,
       p.avg_price_per_m2, p.avg_area_m2
FROM counts m
LEFT JOIN (SELECT month, avg(ppm) AS avg_price_per_m2, avg(area) AS avg_area_m2
           FROM evw WHERE event = 'published' GROUP BY month) p ON p.month = m.month"""

SETTLEMENT_REPORT_BODY = """
SELECT settlement, n, removed, removed_pct, avg_price_per_m2, avg_area_m2, avg_exposure_days FROM short"""

INGEST_LISTINGS_SQL = _L + """
SELECT listing_id, flat_id, settlement, settlement_kind, region_group, published_date, exposure_days,
       price, area_m2, rooms, balconies
FROM listings"""

LISTING_QUALITY_REPORT_SQL = """
WITH per AS (
    SELECT advert_id, count(*) AS copies, any_value(flat_id) AS flat_id,
           bool_or(published_at IS NULL) AS null_published,
           bool_or(exposure_days < 0) AS negative_exposure,
           bool_or(last_price IS NULL OR last_price <= 0) AS bad_price
    FROM adverts GROUP BY advert_id
),
j AS (
    SELECT per.*, (f.total_area IS NULL OR f.total_area <= 0) AS bad_area, f.place_id IS NULL AS no_place
    FROM per LEFT JOIN flats f ON f.flat_id = per.flat_id
),
t AS (
    SELECT count(*) AS d,
           coalesce(sum(copies - 1), 0) AS repeated_row,
           count(*) FILTER (WHERE null_published) AS null_published,
           count(*) FILTER (WHERE negative_exposure) AS negative_exposure,
           count(*) FILTER (WHERE bad_price) AS bad_price,
           count(*) FILTER (WHERE bad_area) AS bad_area,
           count(*) FILTER (WHERE no_place) AS no_place
    FROM j
)
SELECT reason, CAST(rows AS BIGINT) AS rows, CAST(rows AS DOUBLE) / NULLIF(d, 0) AS share
FROM (
    SELECT 'repeated_row' AS reason, repeated_row AS rows, d FROM t
    UNION ALL SELECT 'null_published', null_published, d FROM t
    UNION ALL SELECT 'negative_exposure', negative_exposure, d FROM t
    UNION ALL SELECT 'bad_price', bad_price, d FROM t
    UNION ALL SELECT 'bad_area', bad_area, d FROM t
    UNION ALL SELECT 'no_place', no_place, d FROM t
)"""

TIME_ON_MARKET_REPORT_SQL = _S + TIME_ON_MARKET_BODY

SEASONALITY_REPORT_SQL = _E + SEASONALITY_BODY

SETTLEMENT_REPORT_SQL = _T + SETTLEMENT_REPORT_BODY

EXPORT_DASHBOARD_TABLES_SQL = _with(LISTINGS_CTE, SEGMENTS_CTE, EVENTS_CTE, SETTLEMENTS_CTE) + """
SELECT 'time_on_market' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM seg
UNION ALL SELECT 'seasonality', CAST(count(*) AS BIGINT) FROM counts
UNION ALL SELECT 'settlements', CAST(count(*) AS BIGINT) FROM short"""

LISTING_FEATURES_SQL = _L + """
SELECT listing_id, region_group, ppm AS price_per_m2, removed_date, exposure_days IS NOT NULL AS is_removed,
       bucket, CAST(bucket_order AS INTEGER) AS bucket_order,
       CAST(year(published_date) AS INTEGER) AS year, CAST(month(published_date) AS INTEGER) AS month,
       CASE WHEN month(published_date) IN (12, 1, 2) THEN 'winter' WHEN month(published_date) IN (3, 4, 5) THEN 'spring'
            WHEN month(published_date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM lb"""

LISTING_EVENTS_SQL = _E + """
SELECT listing_id, event, event_date, CAST(month(event_date) AS INTEGER) AS month, ppm AS price_per_m2,
       area AS area_m2
FROM ev"""

LISTING_CALENDAR_SQL = _L + """
SELECT listing_id, CAST(year(published_date) AS INTEGER) AS year, CAST(month(published_date) AS INTEGER) AS month,
       ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October',
        'November', 'December'][month(published_date)] AS month_en,
       ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь', 'Октябрь',
        'Ноябрь', 'Декабрь'][month(published_date)] AS month_ru,
       CASE WHEN month(published_date) IN (12, 1, 2) THEN 'winter' WHEN month(published_date) IN (3, 4, 5) THEN 'spring'
            WHEN month(published_date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM listings"""

SEGMENT_PROFILE_SQL = _S + """
SELECT region_group, bucket_order, bucket, n, avg_price, avg_area_m2, avg_price_per_m2 FROM seg"""

SEGMENT_LAYOUT_SQL = _S + """
SELECT region_group, bucket_order, median_rooms, avg_rooms, median_balconies, avg_balconies FROM seg"""

SEGMENT_SHARE_SQL = _S + """
SELECT region_group, bucket_order, n,
       CAST(n AS DOUBLE) / sum(n) OVER () AS share_total,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY region_group) AS share_in_region
FROM seg"""

FAST_SLOW_GAP_SQL = _S + """
SELECT region_group,
       max(avg_price) FILTER (WHERE bucket_order = 4) - max(avg_price) FILTER (WHERE bucket_order = 1) AS price_gap,
       max(avg_price_per_m2) FILTER (WHERE bucket_order = 4)
         - max(avg_price_per_m2) FILTER (WHERE bucket_order = 1) AS price_per_m2_gap,
       max(avg_area_m2) FILTER (WHERE bucket_order = 4) - max(avg_area_m2) FILTER (WHERE bucket_order = 1) AS area_gap,
       max(avg_rooms) FILTER (WHERE bucket_order = 4) - max(avg_rooms) FILTER (WHERE bucket_order = 1) AS rooms_gap,
       max(avg_balconies) FILTER (WHERE bucket_order = 4)
         - max(avg_balconies) FILTER (WHERE bucket_order = 1) AS balconies_gap
FROM seg GROUP BY region_group"""

EXTREME_SEGMENTS_SQL = _S + """,
sh AS (SELECT *, CAST(n AS DOUBLE) / sum(n) OVER () AS share FROM seg),
c AS (SELECT * FROM sh WHERE bucket_order <= 4),
e AS (SELECT region_group, min(bucket_order) AS lo, max(bucket_order) AS hi FROM c GROUP BY region_group)
SELECT c.region_group, 'fastest' AS "end", bucket, n, share, avg_price, avg_area_m2, avg_price_per_m2
FROM c JOIN e ON c.region_group = e.region_group AND c.bucket_order = e.lo
UNION ALL
SELECT c.region_group, 'slowest', bucket, n, share, avg_price, avg_area_m2, avg_price_per_m2
FROM c JOIN e ON c.region_group = e.region_group AND c.bucket_order = e.hi"""

REGION_SUMMARY_BODY = """
reg AS (
    SELECT region_group, CAST(count(*) AS BIGINT) AS n, CAST(count(exposure_days) AS BIGINT) AS removed,
           CAST(avg(price) AS DOUBLE) AS avg_price, CAST(avg(area_m2) AS DOUBLE) AS avg_area_m2,
           avg(ppm) AS avg_price_per_m2,
           CAST(quantile_disc(rooms, 0.5) AS INTEGER) AS median_rooms,
           CAST(quantile_disc(balconies, 0.5) AS INTEGER) AS median_balconies,
           CAST(avg(rooms) AS DOUBLE) AS avg_rooms, CAST(avg(balconies) AS DOUBLE) AS avg_balconies
    FROM lx WHERE region_group IS NOT NULL GROUP BY region_group
)"""

REGION_SUMMARY_SQL = _with(LISTINGS_CTE, REGION_SUMMARY_BODY) + "SELECT * FROM reg"

REGION_RATIO_SQL = _with(LISTINGS_CTE, REGION_SUMMARY_BODY) + """
SELECT CAST(max(n) FILTER (WHERE region_group = 'hub') AS DOUBLE)
         / NULLIF(max(n) FILTER (WHERE region_group = 'periphery'), 0) AS count_ratio,
       max(avg_price) FILTER (WHERE region_group = 'hub')
         / NULLIF(max(avg_price) FILTER (WHERE region_group = 'periphery'), 0) AS price_ratio,
       max(avg_price_per_m2) FILTER (WHERE region_group = 'hub')
         / NULLIF(max(avg_price_per_m2) FILTER (WHERE region_group = 'periphery'), 0) AS price_per_m2_ratio,
       max(avg_area_m2) FILTER (WHERE region_group = 'hub')
         / NULLIF(max(avg_area_m2) FILTER (WHERE region_group = 'periphery'), 0) AS area_ratio
FROM reg"""

LAYOUT_DEMAND_SQL = _L + """,
c AS (
    SELECT region_group, rooms, balconies, CAST(count(*) AS BIGINT) AS removed
    FROM listings WHERE region_group IS NOT NULL AND exposure_days IS NOT NULL
    GROUP BY region_group, rooms, balconies
)
SELECT region_group, rooms, balconies, removed,
       CAST(removed AS DOUBLE) / sum(removed) OVER (PARTITION BY region_group) AS share,
       CAST(rank() OVER (PARTITION BY region_group ORDER BY removed DESC) AS INTEGER) AS demand_rank
FROM c"""

TOWN_TIME_ON_MARKET_SQL = _with(LISTINGS_CTE, SEGMENTS_CTE.replace(
    "FROM lb WHERE region_group IS NOT NULL", "FROM lb WHERE region_group IS NOT NULL AND settlement_kind = 'город'"
)) + TIME_ON_MARKET_BODY

ROOM_SEGMENT_PROFILE_SQL = _L + """,
r AS (
    SELECT region_group, rooms, CAST(count(*) AS BIGINT) AS n, avg(ppm) AS avg_price_per_m2,
           CAST(avg(area_m2) AS DOUBLE) AS avg_area_m2, CAST(count(exposure_days) AS BIGINT) AS removed,
           CAST(avg(exposure_days) AS DOUBLE) AS avg_exposure_days,
           CAST(quantile_disc(exposure_days, 0.5) AS INTEGER) AS median_exposure_days
    FROM lx WHERE region_group IS NOT NULL GROUP BY region_group, rooms
)
SELECT region_group, rooms, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY region_group) AS share,
       avg_price_per_m2, avg_area_m2, removed, avg_exposure_days, median_exposure_days
FROM r"""

MONTHLY_PUBLICATIONS_SQL = _L + """
SELECT CAST(month(published_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS published
FROM listings WHERE published_date BETWEEN DATE '2015-01-01' AND DATE '2018-12-31'
GROUP BY 1"""

MONTHLY_REMOVALS_SQL = _L + """
SELECT CAST(month(removed_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS removed
FROM lx WHERE removed_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
GROUP BY 1"""

MONTHLY_YEARLY_AVERAGE_SQL = _E + """
SELECT event, month, n, n / CAST(y AS DOUBLE) AS per_year, CAST((2 * n + y) // (2 * y) AS BIGINT) AS per_year_rounded
FROM (SELECT event, month, CAST(count(*) AS BIGINT) AS n, CASE WHEN event = 'published' THEN 4 ELSE 3 END AS y
      FROM evw GROUP BY event, month)"""

MONTHLY_PRICE_AREA_SQL = _E + "SELECT month, n, avg_price_per_m2, avg_area_m2 FROM monthly"

SEASON_PROFILE_SQL = _E + """
SELECT event,
       CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
            WHEN month IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       CAST(count(*) AS BIGINT) AS n, avg(ppm) AS avg_price_per_m2, avg(area) AS avg_area_m2
FROM evw GROUP BY 1, 2"""

ALIGN_MONTHS_SQL = _E + """,
p AS (SELECT month, published FROM counts WHERE published > 0),
r AS (SELECT month, removed FROM counts WHERE removed > 0)
SELECT coalesce(p.month, r.month) AS month, coalesce(p.published, 0) AS published, coalesce(r.removed, 0) AS removed,
       coalesce(p.published, 0) - coalesce(r.removed, 0) AS diff
FROM p FULL OUTER JOIN r ON p.month = r.month"""

MONTH_RANKS_SQL = _E + """
SELECT month, published, removed,
       CAST(rank() OVER (ORDER BY published DESC) AS INTEGER) AS published_rank,
       CAST(rank() OVER (ORDER BY removed DESC) AS INTEGER) AS removed_rank
FROM counts"""

PEAK_MONTHS_SQL = _E + "SELECT event, pos, month, n FROM peaks"

MONTH_EXTREMES_SQL = _E + """,
long AS (
    SELECT 'price_per_m2' AS metric, month, avg_price_per_m2 AS value FROM monthly WHERE avg_price_per_m2 IS NOT NULL
    UNION ALL SELECT 'area_m2', month, avg_area_m2 FROM monthly WHERE avg_area_m2 IS NOT NULL
)
SELECT metric, 'high' AS "end", CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, month) AS INTEGER) AS pos,
       month, value
FROM long QUALIFY pos <= 3
UNION ALL
SELECT metric, 'low', CAST(row_number() OVER (PARTITION BY metric ORDER BY value ASC, month) AS INTEGER) AS pos,
       month, value
FROM long QUALIFY pos <= 3"""

SHARED_PEAK_MONTHS_SQL = _E + """
SELECT month FROM peaks WHERE event = 'published'
INTERSECT
SELECT month FROM peaks WHERE event = 'removed'"""

EXCLUSIVE_PEAK_MONTHS_SQL = _E + """
SELECT 'published' AS event, month FROM
  (SELECT month FROM peaks WHERE event = 'published' EXCEPT SELECT month FROM peaks WHERE event = 'removed')
UNION ALL
SELECT 'removed', month FROM
  (SELECT month FROM peaks WHERE event = 'removed' EXCEPT SELECT month FROM peaks WHERE event = 'published')"""

MONTH_METRIC_SPREAD_SQL = _E + """
SELECT metric, min_value, max_value, max_value - min_value AS spread, max_value / NULLIF(min_value, 0) AS ratio
FROM (
    SELECT 'price_per_m2' AS metric, min(avg_price_per_m2) AS min_value, max(avg_price_per_m2) AS max_value FROM monthly
    UNION ALL SELECT 'area_m2', min(avg_area_m2), max(avg_area_m2) FROM monthly
)"""

SETTLEMENT_VOLUME_SQL = _T + "SELECT settlement, n FROM stlx"

SETTLEMENT_REMOVAL_RATE_SQL = _T + "SELECT settlement, n, removed, removed_share, removed_pct FROM stlx"

SETTLEMENT_PRICE_AREA_SQL = _T + "SELECT settlement, avg_price_per_m2, avg_area_m2 FROM stlx"

SETTLEMENT_EXPOSURE_SQL = _T + "SELECT settlement, removed, avg_exposure_days FROM stlx"

TOP_SETTLEMENTS_SQL = _T + "SELECT volume_pos AS pos, settlement, n FROM short"

TOP_REMOVAL_RATE_SQL = _T + """
SELECT CAST(row_number() OVER (ORDER BY removed_share DESC, settlement) AS INTEGER) AS pos, settlement, n, removed,
       removed_pct, avg_exposure_days
FROM short QUALIFY pos <= 3"""

SETTLEMENT_EXTREMES_SQL = _T + """,
long AS (
    SELECT 'price_per_m2' AS metric, settlement, avg_price_per_m2 AS value FROM short WHERE avg_price_per_m2 IS NOT NULL
    UNION ALL SELECT 'area_m2', settlement, avg_area_m2 FROM short WHERE avg_area_m2 IS NOT NULL
)
SELECT metric, 'high' AS "end",
       CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, settlement) AS INTEGER) AS pos, settlement, value
FROM long QUALIFY pos <= 2
UNION ALL
SELECT metric, 'low', CAST(row_number() OVER (PARTITION BY metric ORDER BY value ASC, settlement) AS INTEGER) AS pos,
       settlement, value
FROM long QUALIFY pos <= 2"""

SETTLEMENT_SPEED_SQL = _T + """,
long AS (SELECT settlement, avg_exposure_days FROM short WHERE avg_exposure_days IS NOT NULL)
SELECT 'fast' AS "end", CAST(row_number() OVER (ORDER BY avg_exposure_days ASC, settlement) AS INTEGER) AS pos,
       settlement, avg_exposure_days
FROM long QUALIFY pos <= 2
UNION ALL
SELECT 'slow', CAST(row_number() OVER (ORDER BY avg_exposure_days DESC, settlement) AS INTEGER) AS pos,
       settlement, avg_exposure_days
FROM long QUALIFY pos <= 2"""

RANKS_CTE = """
ranks AS (
    SELECT settlement,
           CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS volume_rank,
           CAST(rank() OVER (ORDER BY removed_share DESC NULLS LAST) AS INTEGER) AS removal_rank,
           CAST(rank() OVER (ORDER BY avg_exposure_days ASC NULLS LAST) AS INTEGER) AS speed_rank
    FROM short
)"""

SETTLEMENT_RANKS_SQL = _with(LISTINGS_CTE, SETTLEMENTS_CTE, RANKS_CTE) + """
SELECT settlement, volume_rank, removal_rank, speed_rank, volume_rank + removal_rank + speed_rank AS rank_sum
FROM ranks"""

ATTRACTIVE_SETTLEMENTS_SQL = _with(LISTINGS_CTE, SETTLEMENTS_CTE, RANKS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY rank_sum, settlement) AS INTEGER) AS pos, settlement, rank_sum
FROM (SELECT settlement, volume_rank + removal_rank + speed_rank AS rank_sum FROM ranks)
QUALIFY pos <= 5"""

SHORTLISTED_LISTINGS_SQL = _T + """
SELECT listing_id, settlement, published_date, exposure_days, price, area_m2, rooms, balconies
FROM listings WHERE settlement IN (SELECT settlement FROM short)"""

SETTLEMENT_METRIC_SPREAD_SQL = _T + """
SELECT metric, min_value, max_value, max_value - min_value AS spread, max_value / NULLIF(min_value, 0) AS ratio
FROM (
    SELECT 'price_per_m2' AS metric, min(avg_price_per_m2) AS min_value, max(avg_price_per_m2) AS max_value FROM short
    UNION ALL SELECT 'area_m2', min(avg_area_m2), max(avg_area_m2) FROM short
    UNION ALL SELECT 'exposure_days', min(avg_exposure_days), max(avg_exposure_days) FROM short
)"""

SETTLEMENT_KIND_PROFILE_SQL = _L + """
SELECT settlement_kind, CAST(count(DISTINCT settlement) AS BIGINT) AS settlements, CAST(count(*) AS BIGINT) AS n,
       CAST(count(exposure_days) AS BIGINT) AS removed,
       CAST(count(exposure_days) AS DOUBLE) / count(*) AS removed_share,
       avg(ppm) AS avg_price_per_m2, CAST(avg(exposure_days) AS DOUBLE) AS avg_exposure_days
FROM lx WHERE region_group = 'periphery'
GROUP BY settlement_kind"""

ADVERT_STATE_UPSERT_SQL = _F + """,
latest_price AS (
    SELECT advert_id, new_price FROM fe WHERE kind = 'price'
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT e.advert_id,
       CAST(count(*) FILTER (WHERE kind = 'price') AS BIGINT) AS price_events,
       any_value(lp.new_price) AS current_price,
       min(changed_at) FILTER (WHERE kind = 'removed') AS removed_at,
       max(changed_at) AS last_changed_at
FROM fe e LEFT JOIN latest_price lp ON lp.advert_id = e.advert_id
WHERE kind IN ('price', 'removed')
GROUP BY e.advert_id"""

REMOVAL_EVENTS_STREAM_SQL = _F + """
SELECT CAST(year(removed_at) AS INTEGER) AS year, CAST(month(removed_at) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS removed
FROM first_removal GROUP BY 1, 2"""

PRICE_REVISION_SUMMARY_SQL = _F + """,
p AS (
    SELECT *,
           row_number() OVER (PARTITION BY advert_id ORDER BY changed_at, change_id) AS up,
           row_number() OVER (PARTITION BY advert_id ORDER BY changed_at DESC, change_id DESC) AS down
    FROM fe WHERE kind = 'price'
)
SELECT advert_id, revisions, first_price, last_price, min_price, max_price,
       CASE WHEN first_price <> 0 THEN 100.0 * (last_price - first_price) / first_price END AS change_pct
FROM (
    SELECT advert_id, CAST(count(*) AS BIGINT) AS revisions,
           any_value(new_price) FILTER (WHERE up = 1) AS first_price,
           any_value(new_price) FILTER (WHERE down = 1) AS last_price,
           min(new_price) AS min_price, max(new_price) AS max_price
    FROM p GROUP BY advert_id
)"""

PRICE_CUT_BEFORE_REMOVAL_SQL = _LF + """,
p AS (
    SELECT advert_id, changed_at, new_price,
           lag(new_price) OVER (PARTITION BY advert_id ORDER BY changed_at, change_id) AS prev_price
    FROM fe WHERE kind = 'price'
),
cut AS (SELECT advert_id, min(changed_at) AS first_cut_at FROM p WHERE new_price < prev_price GROUP BY advert_id)
SELECT l.region_group, CAST(count(*) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE c.first_cut_at <= r.removed_at) AS BIGINT) AS with_cut,
       CAST(count(*) FILTER (WHERE c.first_cut_at <= r.removed_at) AS DOUBLE) / count(*) AS cut_share
FROM first_removal r
JOIN listings l ON l.listing_id = r.advert_id AND l.region_group IS NOT NULL
LEFT JOIN cut c ON c.advert_id = r.advert_id
GROUP BY l.region_group"""

EXPOSURE_FROM_FEED_SQL = _LF + """
SELECT l.listing_id, l.exposure_days, CAST(CAST(r.removed_at AS DATE) - l.published_date AS INTEGER) AS exposure_feed,
       coalesce(l.exposure_days = CAST(CAST(r.removed_at AS DATE) - l.published_date AS INTEGER), false) AS agrees
FROM listings l JOIN first_removal r ON r.advert_id = l.listing_id"""

FEED_SNAPSHOT_RECONCILIATION_SQL = _F + """,
a AS (SELECT DISTINCT ON (advert_id) * FROM adverts),
latest_price AS (
    SELECT advert_id, new_price FROM fe WHERE kind = 'price'
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY changed_at DESC, change_id DESC) = 1
),
feed_adverts AS (SELECT DISTINCT advert_id FROM fe),
c AS (
    SELECT
      (SELECT count(*) FROM feed_adverts f WHERE f.advert_id NOT IN (SELECT advert_id FROM a)) AS unknown_advert,
      (SELECT count(*) FROM first_removal r JOIN a ON a.advert_id = r.advert_id WHERE a.exposure_days IS NULL)
        AS removed_but_open,
      (SELECT count(*) FROM first_removal r JOIN a ON a.advert_id = r.advert_id
        WHERE a.published_at IS NOT NULL AND a.exposure_days IS NOT NULL
          AND CAST(r.removed_at AS DATE) <> CAST(a.published_at AS DATE) + CAST(a.exposure_days AS INTEGER))
        AS removal_day_mismatch,
      (SELECT count(*) FROM latest_price lp JOIN a ON a.advert_id = lp.advert_id
        WHERE a.last_price IS NOT NULL AND lp.new_price IS DISTINCT FROM a.last_price) AS price_mismatch
)
SELECT "check", CAST(adverts AS BIGINT) AS adverts FROM (
    SELECT 'unknown_advert' AS "check", unknown_advert AS adverts FROM c
    UNION ALL SELECT 'removed_but_open', removed_but_open FROM c
    UNION ALL SELECT 'removal_day_mismatch', removal_day_mismatch FROM c
    UNION ALL SELECT 'price_mismatch', price_mismatch FROM c
)"""

LATE_FEED_EVENTS_SQL = _F + """,
d AS (
    SELECT CAST(floor(epoch(received_at - changed_at) / 86400) AS INTEGER) AS days_late, CAST(count(*) AS BIGINT) AS events
    FROM fe GROUP BY 1
)
SELECT days_late, events, CAST(events AS DOUBLE) / sum(events) OVER () AS share,
       CAST(sum(events) OVER (ORDER BY days_late ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / sum(events) OVER () AS cum_share
FROM d"""

RELISTED_FLATS_SQL = _L + """
SELECT flat_id, CAST(count(*) AS BIGINT) AS adverts, min(published_date) AS first_published,
       max(published_date) AS last_published, CAST(count(exposure_days) AS BIGINT) AS removed
FROM listings GROUP BY flat_id HAVING count(*) >= 2"""

OPEN_STOCK_BY_MONTH_SQL = _L + """,
month_ends AS (
    SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
    FROM generate_series(TIMESTAMP '2014-11-01', TIMESTAMP '2019-04-01', INTERVAL 1 MONTH) t(d)
),
grid AS (SELECT month_end, g AS region_group FROM month_ends, (VALUES ('hub'), ('periphery')) v(g))
SELECT grid.month_end, grid.region_group, CAST(count(l.listing_id) AS BIGINT) AS open_listings
FROM grid LEFT JOIN lx l
  ON l.region_group = grid.region_group AND l.published_date <= grid.month_end
 AND (l.removed_date IS NULL OR l.removed_date > grid.month_end)
GROUP BY grid.month_end, grid.region_group"""

CLEAN_PLACE_NAMES_SQL = r"""
WITH c AS (
    SELECT place_id,
           replace(replace(regexp_replace(regexp_replace(place_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'),
                   'ё', 'е'), 'Ё', 'Е') AS clean_name
    FROM places
)
SELECT place_id, clean_name, min(place_id) OVER (PARTITION BY clean_name) AS canonical_place_id,
       CAST(count(*) OVER (PARTITION BY clean_name) AS BIGINT) AS variants
FROM c"""

MONTHLY_TREND_SQL = _E + """,
ym AS (SELECT *, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month FROM ev)
SELECT year, month,
       CAST(count(*) FILTER (WHERE event = 'published') AS BIGINT) AS published,
       CAST(count(*) FILTER (WHERE event = 'removed') AS BIGINT) AS removed,
       quantile_disc(ppm, 0.5) FILTER (WHERE event = 'published' AND ppm IS NOT NULL) AS median_price_per_m2
FROM ym GROUP BY year, month"""

AGENCY_SHARE_SQL = _L + """,
a AS (
    SELECT region_group, agency_id, CAST(count(*) AS BIGINT) AS n, CAST(avg(exposure_days) AS DOUBLE) AS avg_exposure_days
    FROM listings WHERE region_group IS NOT NULL GROUP BY region_group, agency_id
),
s AS (SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY region_group) AS share FROM a)
SELECT region_group, agency_id, n, share, avg_exposure_days FROM s
WHERE agency_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region_group ORDER BY n DESC, agency_id) <= 10"""

_FEATURES = {
    "price": "CAST(price AS DOUBLE)",
    "price_per_m2": "ppm",
    "area_m2": "CAST(area_m2 AS DOUBLE)",
    "rooms": "CAST(rooms AS DOUBLE)",
    "balconies": "CAST(balconies AS DOUBLE)",
    "ceiling_height": "ceiling_height",
    "center_dist_m": "center_dist_m",
}

EXPOSURE_DRIVER_CORRELATION_SQL = _L + """,
r AS (SELECT *, CAST(exposure_days AS DOUBLE) AS y FROM lx WHERE region_group IS NOT NULL AND exposure_days IS NOT NULL),
long AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT region_group, '{name}' AS feature, {expr} AS x, y FROM r" for name, expr in _FEATURES.items()
) + """
)
SELECT region_group, feature, CAST(count(*) FILTER (WHERE x IS NOT NULL) AS BIGINT) AS pairs,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL) >= 2
             AND var_pop(x) > 0 AND var_pop(CASE WHEN x IS NOT NULL THEN y END) > 0
            THEN corr(x, y) END AS pearson
FROM long GROUP BY region_group, feature"""

YEARLY_MARKET_SUMMARY_SQL = _L + """
SELECT CAST(year(published_date) AS INTEGER) AS year, region_group, CAST(count(*) AS BIGINT) AS n,
       CAST(count(exposure_days) AS BIGINT) AS removed, CAST(count(exposure_days) AS DOUBLE) / count(*) AS removed_share,
       avg(ppm) AS avg_price_per_m2, quantile_disc(ppm, 0.5) AS median_price_per_m2,
       CAST(avg(exposure_days) AS DOUBLE) AS avg_exposure_days
FROM lx WHERE region_group IS NOT NULL GROUP BY 1, 2"""

FLOOR_POSITION_PROFILE_SQL = _L + """
SELECT region_group,
       CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last'
            WHEN floors_total IS NOT NULL AND floor < floors_total THEN 'other' ELSE 'unknown' END AS floor_type,
       CAST(count(*) AS BIGINT) AS n, avg(ppm) AS avg_price_per_m2, CAST(avg(exposure_days) AS DOUBLE) AS avg_exposure_days
FROM lx WHERE region_group IS NOT NULL GROUP BY 1, 2"""

CENTER_DISTANCE_PROFILE_SQL = _L + """
SELECT CAST(floor(center_dist_m / 1000) AS INTEGER) AS km, CAST(count(*) AS BIGINT) AS n, avg(ppm) AS avg_price_per_m2,
       CAST(avg(exposure_days) AS DOUBLE) AS avg_exposure_days
FROM lx WHERE region_group = 'hub' AND center_dist_m IS NOT NULL GROUP BY 1"""

FLAT_QUALITY_CHECKS_SQL = """
WITH t AS (
    SELECT count(*) AS d,
           count(*) FILTER (WHERE total_area <= 0) AS zero_area,
           count(*) FILTER (WHERE floor > floors_total) AS floor_above_total,
           count(*) FILTER (WHERE ceiling_height > 10) AS ceiling_over_10m,
           count(*) FILTER (WHERE living_area + kitchen_area > total_area) AS parts_exceed_total,
           count(*) FILTER (WHERE place_id IS NULL) AS no_place,
           count(*) FILTER (WHERE rooms > 7) AS rooms_over_7
    FROM flats
)
SELECT "check", CAST(flats AS BIGINT) AS flats, CAST(flats AS DOUBLE) / NULLIF(d, 0) AS share FROM (
    SELECT 'zero_area' AS "check", zero_area AS flats, d FROM t
    UNION ALL SELECT 'floor_above_total', floor_above_total, d FROM t
    UNION ALL SELECT 'ceiling_over_10m', ceiling_over_10m, d FROM t
    UNION ALL SELECT 'parts_exceed_total', parts_exceed_total, d FROM t
    UNION ALL SELECT 'no_place', no_place, d FROM t
    UNION ALL SELECT 'rooms_over_7', rooms_over_7, d FROM t
)"""


COMPARABLE_LISTINGS_SQL = _L + """,
offered AS (
    SELECT DISTINCT ON (flat_id) * FROM lx
    WHERE settlement IS NOT NULL AND area_m2 IS NOT NULL AND exposure_days IS NOT NULL AND price IS NOT NULL
    ORDER BY flat_id, removed_date DESC, listing_id DESC
)
SELECT o.listing_id,
       CAST(row_number() OVER (PARTITION BY o.listing_id
                               ORDER BY abs(c.area_m2 - o.area_m2), c.removed_date DESC, c.listing_id DESC) AS INTEGER) AS pos,
       c.listing_id AS comparable_id, c.area_m2, c.price, CAST(c.removed_date AS DATE) AS removed_date
FROM lx o JOIN offered c ON c.settlement = o.settlement AND c.rooms = o.rooms AND c.flat_id != o.flat_id
WHERE o.exposure_days IS NULL AND o.area_m2 IS NOT NULL
QUALIFY pos <= 5"""

WHAT_TO_SELL_SQL = _L + """,
typical AS (
    SELECT region_group, rooms, quantile_disc(area_m2, 0.5) AS area, quantile_disc(price, 0.5) AS price
    FROM listings WHERE region_group IS NOT NULL AND price IS NOT NULL AND area_m2 IS NOT NULL GROUP BY ALL
),
kinds AS (
    SELECT l.region_group, l.rooms, CASE WHEN l.area_m2 <= t.area THEN 'smaller' ELSE 'larger' END AS size,
           CASE WHEN l.price <= t.price THEN 'cheaper' ELSE 'dearer' END AS price_level, l.area_m2, l.price, l.exposure_days,
           coalesce(l.exposure_days, DATE '2019-05-01' - l.published_date) AS observed
    FROM listings l JOIN typical t USING (region_group, rooms) WHERE l.price IS NOT NULL AND l.area_m2 IS NOT NULL
),
removals AS (
    SELECT region_group, rooms, size, price_level, exposure_days AS d, count(*) AS removed
    FROM kinds WHERE exposure_days <= 180 GROUP BY ALL
),
factors AS (
    SELECT r.region_group, r.rooms, r.size, r.price_level, r.d,
           1 - CAST(r.removed AS DOUBLE) / (SELECT count(*) FROM kinds k WHERE (k.region_group, k.rooms, k.size, k.price_level)
                                            = (r.region_group, r.rooms, r.size, r.price_level) AND k.observed >= r.d) AS f
    FROM removals r
),
curves AS (
    SELECT region_group, rooms, size, price_level,
           1 - product(CASE WHEN d <= 30 THEN f ELSE 1 END) AS removed_30,
           1 - product(CASE WHEN d <= 90 THEN f ELSE 1 END) AS removed_90, 1 - product(f) AS removed_180
    FROM factors GROUP BY ALL
)
SELECT region_group, rooms, size, price_level, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY region_group) AS share,
       CAST(avg(area_m2) AS DOUBLE) AS avg_area_m2, CAST(avg(price) AS DOUBLE) AS avg_price,
       coalesce(any_value(removed_30), 0) AS removed_30, coalesce(any_value(removed_90), 0) AS removed_90,
       coalesce(any_value(removed_180), 0) AS removed_180
FROM kinds LEFT JOIN curves USING (region_group, rooms, size, price_level)
GROUP BY region_group, rooms, size, price_level"""

SALE_ATTEMPTS_SQL = _L + """,
marked AS (
    SELECT *, coalesce(published_date - max(coalesce(removed_date, DATE '9999-12-31')) OVER earlier > 30, true) AS starts
    FROM lx WINDOW earlier AS (PARTITION BY flat_id ORDER BY published_date, listing_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (PARTITION BY flat_id ORDER BY published_date, listing_id) AS INTEGER) AS attempt
    FROM marked
)
SELECT flat_id, attempt, CAST(count(*) AS BIGINT) AS listings, min(published_date) AS first_published,
       CASE WHEN count(*) = count(removed_date) THEN CAST(max(removed_date) AS DATE) END AS removed_date,
       CASE WHEN count(*) = count(removed_date) THEN CAST(max(removed_date) AS DATE) - min(published_date) END AS days_on_market,
       first(price ORDER BY published_date, listing_id) AS first_price, last(price ORDER BY published_date, listing_id) AS last_price
FROM numbered GROUP BY flat_id, attempt"""

REFRESH_LISTINGS_SQL = _LF + """,
state AS (
    SELECT advert_id, last(new_price ORDER BY changed_at, change_id) FILTER (WHERE kind = 'price') AS current_price,
           min(changed_at) FILTER (WHERE kind = 'removed') AS removed_at
    FROM fe GROUP BY advert_id
)
SELECT listing_id, flat_id, settlement, settlement_kind, region_group, published_date,
       CASE WHEN CAST(removed_at AS DATE) >= published_date THEN CAST(removed_at AS DATE) - published_date
            ELSE exposure_days END AS exposure_days,
       coalesce(CASE WHEN current_price > 0 THEN TRY_CAST(current_price AS DECIMAL(14,2)) END, price) AS price, area_m2, rooms, balconies
FROM listings LEFT JOIN state ON advert_id = listing_id"""

ADVERT_PRICE_HISTORY_SQL = _F + """
SELECT change_id, advert_id, price, valid_from, valid_to, ended_by
FROM (SELECT change_id, advert_id, kind, new_price AS price, changed_at AS valid_from,
             lead(changed_at) OVER following AS valid_to, lead(kind) OVER following AS ended_by
      FROM fe WHERE kind IN ('price', 'removed')
      WINDOW following AS (PARTITION BY advert_id ORDER BY changed_at, change_id))
WHERE kind = 'price'"""

LIKE_FOR_LIKE_SEASON_PRICES_SQL = _L + """,
priced AS (
    SELECT CAST(month(published_date) AS INTEGER) AS month, ppm, avg(ppm) OVER () AS overall,
           avg(ppm) OVER (PARTITION BY settlement, rooms, year(published_date)) AS peers
    FROM lx WHERE settlement IS NOT NULL AND ppm IS NOT NULL AND year(published_date) BETWEEN 2015 AND 2018
)
SELECT month, CAST(count(*) AS BIGINT) AS n, avg(ppm / peers) AS like_for_like, avg(ppm) / any_value(overall) AS raw
FROM priced GROUP BY month"""

SETTLEMENT_COMPETITION_SQL = _L + """,
held AS (
    SELECT settlement, agency_id, count(*) AS c FROM listings WHERE settlement IS NOT NULL GROUP BY ALL
)
SELECT settlement, CAST(sum(c) AS BIGINT) AS n,
       CAST(coalesce(sum(c) FILTER (WHERE agency_id IS NULL), 0) AS DOUBLE) / sum(c) AS private_share,
       count(agency_id) AS agencies,
       first(agency_id ORDER BY c DESC, agency_id) FILTER (WHERE agency_id IS NOT NULL) AS leader_id,
       CAST(max(c) FILTER (WHERE agency_id IS NOT NULL) AS DOUBLE) / sum(c) AS leader_share,
       CAST(sum(c * c) FILTER (WHERE agency_id IS NOT NULL) AS DOUBLE)
           / pow(sum(c) FILTER (WHERE agency_id IS NOT NULL), 2) AS concentration
FROM held GROUP BY settlement"""

SELLER_LEADS_SQL = _L + """,
seen AS (
    SELECT *, coalesce(exposure_days, DATE '2019-05-01' - published_date) AS days_open
    FROM listings WHERE region_group IS NOT NULL AND published_date <= DATE '2019-05-01'
),
factors AS (
    SELECT r.region_group, r.rooms, r.exposure_days AS d,
           1 - CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM seen s WHERE s.region_group = r.region_group AND s.rooms = r.rooms
                                           AND s.days_open >= r.exposure_days) AS f
    FROM seen r WHERE r.exposure_days IS NOT NULL GROUP BY r.region_group, r.rooms, r.exposure_days
)
SELECT s.listing_id, s.settlement, s.price, CAST(s.days_open AS INTEGER) AS days_open, coalesce(1 - product(f.f), 0) AS share_gone
FROM seen s LEFT JOIN factors f ON f.region_group = s.region_group AND f.rooms = s.rooms AND f.d <= s.days_open
WHERE s.exposure_days IS NULL AND s.agency_id IS NULL
GROUP BY ALL"""

PRICE_CUT_EFFECT_SQL = _LF + """,
cuts AS (
    SELECT advert_id, CAST(min(changed_at) AS DATE) AS cut_date
    FROM (SELECT *, lag(new_price) OVER (PARTITION BY advert_id ORDER BY changed_at, change_id) AS previous FROM fe WHERE kind = 'price')
    WHERE new_price < previous GROUP BY advert_id
),
known AS (
    SELECT l.*, c.cut_date - l.published_date AS age FROM listings l LEFT JOIN cuts c ON c.advert_id = l.listing_id
    WHERE l.region_group IS NOT NULL AND l.published_date >= DATE '2017-07-01'
),
compared AS (
    SELECT c.listing_id, c.region_group, c.rooms, coalesce(c.exposure_days <= c.age + 30, false) AS removed,
           avg(CASE WHEN p.exposure_days <= c.age + 30 THEN 1.0 ELSE 0.0 END) AS peers
    FROM known c JOIN known p ON p.region_group = c.region_group AND p.rooms = c.rooms AND (p.age IS NULL OR p.age > c.age)
         AND (p.exposure_days IS NULL OR p.exposure_days > c.age) AND p.published_date + CAST(c.age + 30 AS INTEGER) < DATE '2019-05-01'
    WHERE c.age >= 0 AND (c.exposure_days IS NULL OR c.exposure_days > c.age) AND c.published_date + CAST(c.age + 30 AS INTEGER) < DATE '2019-05-01'
    GROUP BY ALL
)
SELECT region_group, rooms, CAST(count(*) AS BIGINT) AS cuts, avg(CAST(removed AS INTEGER)) AS removed_share, avg(peers) AS peer_removed_share
FROM compared GROUP BY region_group, rooms"""

ADVERT_WORDING_SQL = _L + """,
described AS (
    SELECT lx.region_group, coalesce(lx.exposure_days <= 30, false) AS fast, lx.ppm, lx.listing_id,
           list_distinct(regexp_extract_all(replace(lower(a.description), 'ё', 'е'), '[а-я]+')) AS words
    FROM lx JOIN adv a ON a.advert_id = lx.listing_id
    WHERE lx.region_group IS NOT NULL AND a.description IS NOT NULL AND lx.published_date <= DATE '2019-03-31'
),
everything AS (
    SELECT region_group, count(*) AS n, count(*) FILTER (WHERE fast) AS fast, sum(ppm) AS ppm, count(ppm) AS priced FROM described GROUP BY ALL
),
per_word AS (
    SELECT region_group, word, count(*) AS n, count(*) FILTER (WHERE fast) AS fast, coalesce(sum(ppm), 0) AS ppm, count(ppm) AS priced
    FROM (SELECT *, unnest(words) AS word FROM described) GROUP BY ALL
)
SELECT region_group, w.word, CAST(w.n AS BIGINT) AS n, CAST(w.fast AS DOUBLE) / w.n AS fast_share,
       CASE WHEN e.n > w.n THEN CAST(e.fast - w.fast AS DOUBLE) / (e.n - w.n) END AS other_fast_share,
       CASE WHEN w.priced > 0 AND e.priced > w.priced THEN (w.ppm / w.priced) / ((e.ppm - w.ppm) / (e.priced - w.priced)) END AS price_ratio
FROM per_word w JOIN everything e USING (region_group)"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "ingest_listings": INGEST_LISTINGS_SQL,
        "listing_quality_report": LISTING_QUALITY_REPORT_SQL,
        "time_on_market_report": TIME_ON_MARKET_REPORT_SQL,
        "seasonality_report": SEASONALITY_REPORT_SQL,
        "settlement_report": SETTLEMENT_REPORT_SQL,
        "export_dashboard_tables": EXPORT_DASHBOARD_TABLES_SQL,
        "listing_features": LISTING_FEATURES_SQL,
        "listing_events": LISTING_EVENTS_SQL,
        "listing_calendar": LISTING_CALENDAR_SQL,
        "segment_profile": SEGMENT_PROFILE_SQL,
        "segment_layout": SEGMENT_LAYOUT_SQL,
        "segment_share": SEGMENT_SHARE_SQL,
        "fast_slow_gap": FAST_SLOW_GAP_SQL,
        "extreme_segments": EXTREME_SEGMENTS_SQL,
        "region_summary": REGION_SUMMARY_SQL,
        "region_ratio": REGION_RATIO_SQL,
        "layout_demand": LAYOUT_DEMAND_SQL,
        "town_time_on_market": TOWN_TIME_ON_MARKET_SQL,
        "room_segment_profile": ROOM_SEGMENT_PROFILE_SQL,
        "monthly_publications": MONTHLY_PUBLICATIONS_SQL,
        "monthly_removals": MONTHLY_REMOVALS_SQL,
        "monthly_yearly_average": MONTHLY_YEARLY_AVERAGE_SQL,
        "monthly_price_area": MONTHLY_PRICE_AREA_SQL,
        "season_profile": SEASON_PROFILE_SQL,
        "align_months": ALIGN_MONTHS_SQL,
        "month_ranks": MONTH_RANKS_SQL,
        "peak_months": PEAK_MONTHS_SQL,
        "month_extremes": MONTH_EXTREMES_SQL,
        "shared_peak_months": SHARED_PEAK_MONTHS_SQL,
        "exclusive_peak_months": EXCLUSIVE_PEAK_MONTHS_SQL,
        "month_metric_spread": MONTH_METRIC_SPREAD_SQL,
        "settlement_volume": SETTLEMENT_VOLUME_SQL,
        "settlement_removal_rate": SETTLEMENT_REMOVAL_RATE_SQL,
        "settlement_price_area": SETTLEMENT_PRICE_AREA_SQL,
        "settlement_exposure": SETTLEMENT_EXPOSURE_SQL,
        "top_settlements": TOP_SETTLEMENTS_SQL,
        "top_removal_rate": TOP_REMOVAL_RATE_SQL,
        "settlement_extremes": SETTLEMENT_EXTREMES_SQL,
        "settlement_speed": SETTLEMENT_SPEED_SQL,
        "settlement_ranks": SETTLEMENT_RANKS_SQL,
        "attractive_settlements": ATTRACTIVE_SETTLEMENTS_SQL,
        "shortlisted_listings": SHORTLISTED_LISTINGS_SQL,
        "settlement_metric_spread": SETTLEMENT_METRIC_SPREAD_SQL,
        "settlement_kind_profile": SETTLEMENT_KIND_PROFILE_SQL,
        "advert_state_upsert": ADVERT_STATE_UPSERT_SQL,
        "removal_events_stream": REMOVAL_EVENTS_STREAM_SQL,
        "price_revision_summary": PRICE_REVISION_SUMMARY_SQL,
        "price_cut_before_removal": PRICE_CUT_BEFORE_REMOVAL_SQL,
        "exposure_from_feed": EXPOSURE_FROM_FEED_SQL,
        "feed_snapshot_reconciliation": FEED_SNAPSHOT_RECONCILIATION_SQL,
        "late_feed_events": LATE_FEED_EVENTS_SQL,
        "relisted_flats": RELISTED_FLATS_SQL,
        "open_stock_by_month": OPEN_STOCK_BY_MONTH_SQL,
        "clean_place_names": CLEAN_PLACE_NAMES_SQL,
        "monthly_trend": MONTHLY_TREND_SQL,
        "agency_share": AGENCY_SHARE_SQL,
        "exposure_driver_correlation": EXPOSURE_DRIVER_CORRELATION_SQL,
        "yearly_market_summary": YEARLY_MARKET_SUMMARY_SQL,
        "floor_position_profile": FLOOR_POSITION_PROFILE_SQL,
        "center_distance_profile": CENTER_DISTANCE_PROFILE_SQL,
        "flat_quality_checks": FLAT_QUALITY_CHECKS_SQL,
        "comparable_listings": COMPARABLE_LISTINGS_SQL,
        "what_to_sell": WHAT_TO_SELL_SQL,
        "sale_attempts": SALE_ATTEMPTS_SQL,
        "refresh_listings": REFRESH_LISTINGS_SQL,
        "advert_price_history": ADVERT_PRICE_HISTORY_SQL,
        "like_for_like_season_prices": LIKE_FOR_LIKE_SEASON_PRICES_SQL,
        "settlement_competition": SETTLEMENT_COMPETITION_SQL,
        "seller_leads": SELLER_LEADS_SQL,
        "price_cut_effect": PRICE_CUT_EFFECT_SQL,
        "advert_wording": ADVERT_WORDING_SQL,
    }
