"""The loaded trip table expressed as one lazy plan over the landed drops.

Loading each month from its latest drop, in landing order, leaves every month
holding exactly the cleaned rows of its latest drop with rows. That end state
is a single declarative plan: pick the drop per month from the small drop
catalog, read only those drops' rows and clean them with each drop's own month
as a column. The plan scans the raw tables once and has no shuffle apart from
the per-drop row count that finds drops without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.sqltext import r2
from tripflow.operators.cleaning import clean_month, with_partition_columns
from tripflow.operators.models import fact, stage
from tripflow.sources.tables import TripSources, latest_drops, raw_records


def cleaned_drops(src: TripSources, drops: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows of the given drops, each filtered to its own month, with year/month."""
    raw = raw_records(src, drops)
    return with_partition_columns(clean_month(raw, "drop_year", "drop_month", extra=extra))


def loaded_trips(src: TripSources, landed_until=None) -> DataFrame:
    """Rows of the trip table after loading every drop (or those landed by a time)."""
    return cleaned_drops(src, latest_drops(src, landed_until))


def fact_trips(src: TripSources) -> DataFrame:
    """The fact table over the fully loaded trip table, as a lazy plan."""
    return fact(stage(loaded_trips(src), src.taxi_zones))


# Reference SQL (DuckDB dialect) for the chain above, written independently of
# the DataFrame code: drop catalog, conformed raw rows, the loaded table (latest
# drop with rows per month, cleaned), staging, fact and monthly summary. Each
# report's reference SQL is a SELECT over these named results.
_MODEL_CTES_TEMPLATE = f"""
drops AS (
  SELECT drop_id, data_month, landed_at, layout,
         CAST(substr(data_month, 1, 4) AS INTEGER) AS drop_year,
         CAST(substr(data_month, 6, 2) AS INTEGER) AS drop_month,
         make_timestamp(CAST(substr(data_month, 1, 4) AS BIGINT), CAST(substr(data_month, 6, 2) AS BIGINT), 1, 0, 0, 0)
           AS month_lo,
         make_timestamp(CAST(substr(data_month, 1, 4) AS BIGINT), CAST(substr(data_month, 6, 2) AS BIGINT), 1, 0, 0, 0)
           + INTERVAL 1 MONTH AS month_hi
  FROM trip_drops
),
raw AS (
  SELECT c.VendorID, c.tpep_pickup_datetime, c.tpep_dropoff_datetime, c.passenger_count, c.trip_distance,
         c.RatecodeID, c.store_and_fwd_flag, c.PULocationID, c.DOLocationID, c.payment_type, c.fare_amount,
         c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.improvement_surcharge, c.total_amount,
         c.congestion_surcharge, c.Airport_fee, c.drop_id,
         d.data_month, d.drop_year, d.drop_month, d.month_lo, d.month_hi
  FROM yellow_raw c JOIN drops d ON c.drop_id = d.drop_id AND d.layout = 'current'
  UNION ALL
  SELECT g.VendorID, g.tpep_pickup_datetime, g.tpep_dropoff_datetime, CAST(g.passenger_count AS DOUBLE),
         g.trip_distance, CAST(g.RatecodeID AS DOUBLE), g.store_and_fwd_flag, g.PULocationID, g.DOLocationID,
         g.payment_type, g.fare_amount, g.extra, g.mta_tax, g.tip_amount, g.tolls_amount,
         g.improvement_surcharge, g.total_amount, CAST(NULL AS DOUBLE), g.airport_fee, g.drop_id,
         d.data_month, d.drop_year, d.drop_month, d.month_lo, d.month_hi
  FROM yellow_raw_legacy g JOIN drops d ON g.drop_id = d.drop_id AND d.layout = 'legacy'
),
judged AS (
  SELECT raw.*,
    CASE
      WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
        OR passenger_count IS NULL OR isnan(passenger_count)
        OR trip_distance IS NULL OR isnan(trip_distance)
        OR fare_amount IS NULL OR isnan(fare_amount)
        OR total_amount IS NULL OR isnan(total_amount) THEN 'missing_required'
      WHEN fare_amount < 0 THEN 'negative_fare'
      WHEN total_amount < 0 THEN 'negative_total'
      WHEN NOT (trip_distance >= 0 AND trip_distance <= 500) THEN 'distance_out_of_range'
      WHEN NOT (passenger_count > 0) THEN 'bad_passenger_count'
      WHEN NOT (tpep_pickup_datetime >= month_lo AND tpep_pickup_datetime < month_hi) THEN 'outside_month'
    END AS reject_reason
  FROM raw
),
drop_counts AS (
  SELECT drop_id, count(*) AS raw_rows, count(*) FILTER (WHERE reject_reason IS NULL) AS kept_rows
  FROM judged GROUP BY drop_id
),
latest AS (
  SELECT drop_id FROM (
    SELECT drop_id, row_number() OVER (PARTITION BY data_month ORDER BY landed_at DESC, drop_id DESC) AS rn
    FROM drops WHERE drop_id IN (SELECT drop_id FROM drop_counts)
  ) WHERE rn = 1
),
earliest AS (
  SELECT drop_id FROM (
    SELECT drop_id, row_number() OVER (PARTITION BY data_month ORDER BY landed_at, drop_id) AS rn
    FROM drops WHERE drop_id IN (SELECT drop_id FROM drop_counts)
  ) WHERE rn = 1
),
cleaned AS (
  SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         passenger_count, trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
         PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         Airport_fee AS airport_fee,
         CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60 AS trip_duration_minutes,
         CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS cost_per_mile,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         drop_id, data_month
  FROM judged WHERE reject_reason IS NULL
),
loaded AS (
  SELECT * EXCLUDE (drop_id, data_month) FROM cleaned WHERE {{loaded_filter}}
),
stg AS (
  SELECT l.vendor_id, l.pickup_datetime, l.dropoff_datetime, l.passenger_count, l.trip_distance, l.ratecode_id,
         l.store_and_fwd_flag, l.pu_location_id, l.do_location_id, l.payment_type, l.fare_amount, l.extra,
         l.mta_tax, l.tip_amount, l.tolls_amount, l.improvement_surcharge, l.congestion_surcharge, l.airport_fee,
         l.total_amount, l.trip_duration_minutes, l.cost_per_mile,
         CASE l.payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
              WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_type_desc,
         CASE l.vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone'
              ELSE 'Unknown' END AS vendor_name,
         CASE WHEN l.ratecode_id = 1 THEN 'Standard Rate' WHEN l.ratecode_id = 2 THEN 'JFK'
              WHEN l.ratecode_id = 3 THEN 'Newark' WHEN l.ratecode_id = 4 THEN 'Nassau or Westchester'
              WHEN l.ratecode_id = 5 THEN 'Negotiated Fare' WHEN l.ratecode_id = 6 THEN 'Group Ride'
              ELSE 'Unknown' END AS ratecode_desc,
         CASE l.store_and_fwd_flag WHEN 'Y' THEN 'Store and Forward' WHEN 'N' THEN 'Live Trip'
              ELSE 'Unknown' END AS store_and_fwd_desc,
         pz.Borough AS pu_borough, pz.Zone AS pu_zone, dz.Borough AS do_borough, dz.Zone AS do_zone,
         CAST(date_trunc('month', l.pickup_datetime) AS TIMESTAMP) AS trip_month
  FROM loaded l
  LEFT JOIN taxi_zones pz ON l.pu_location_id = pz.LocationID
  LEFT JOIN taxi_zones dz ON l.do_location_id = dz.LocationID
  WHERE l.trip_duration_minutes > 0 AND l.trip_duration_minutes < 480 AND l.cost_per_mile < 100
),
fct AS (
  SELECT pickup_datetime, dropoff_datetime, trip_month, vendor_id, vendor_name, pu_location_id, pu_borough,
         pu_zone, do_location_id, do_borough, do_zone, passenger_count, payment_type, payment_type_desc,
         ratecode_id, ratecode_desc, store_and_fwd_flag, store_and_fwd_desc, trip_distance,
         trip_duration_minutes, fare_amount, tip_amount, tolls_amount, congestion_surcharge, airport_fee,
         total_amount, cost_per_mile,
         CASE WHEN fare_amount > 0 THEN {r2("tip_amount / fare_amount * 100")} END AS tip_pct
  FROM stg
),
agg AS (
  SELECT trip_month, vendor_name, payment_type_desc, pu_borough,
         CAST(count(*) AS BIGINT) AS trip_count,
         sum(passenger_count) AS total_passengers,
         {r2("avg(trip_distance)")} AS avg_trip_distance_miles,
         {r2("avg(trip_duration_minutes)")} AS avg_trip_duration_minutes,
         {r2("avg(fare_amount)")} AS avg_fare,
         {r2("avg(tip_amount)")} AS avg_tip,
         {r2("avg(tip_pct)")} AS avg_tip_pct,
         {r2("avg(total_amount)")} AS avg_total_amount,
         {r2("sum(total_amount)")} AS total_revenue,
         {r2("avg(cost_per_mile)")} AS avg_cost_per_mile
  FROM fct GROUP BY trip_month, vendor_name, payment_type_desc, pu_borough
)
"""


LATEST_DROPS_FILTER = "drop_id IN (SELECT drop_id FROM latest)"
TRIP_MODEL_CTES_SQL = _MODEL_CTES_TEMPLATE.replace("{loaded_filter}", LATEST_DROPS_FILTER)


def with_model_ctes(select_sql: str, loaded_filter: str = LATEST_DROPS_FILTER) -> str:
    """A complete reference query: the model CTEs followed by ``select_sql``.

    ``loaded_filter`` picks which cleaned drop rows form the loaded table; by
    default the latest drop with rows of every month.
    """
    return f"WITH {_MODEL_CTES_TEMPLATE.replace('{loaded_filter}', loaded_filter)} {select_sql}"


LOADED_TRIPS_SQL = "SELECT * FROM loaded"
STAGED_TRIPS_SQL = "SELECT * FROM stg"
FACT_TRIPS_SQL = "SELECT * FROM fct"
MONTHLY_SUMMARY_SQL = "SELECT * FROM agg"
