"""Seller-to-customer distances from raw survey points, and routes that are slower than their distance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.functions.stats import exact_percentiles, one_row_totals
from shipwise.operators.features import ORDER_FEATURES_SQL

EARTH_RADIUS_KM = 6371.0


def survey_points(geolocation: DataFrame) -> DataFrame:
    """Every survey point once, with ``valid``: both coordinates are on the globe."""
    within = lambda c, most: (F.abs(c) <= most) & ~F.isnan(c)
    valid = within("geolocation_lat", 90) & within("geolocation_lng", 180)
    return geolocation.dropDuplicates(["geolocation_id"]).withColumn("valid", F.coalesce(valid, F.lit(False)))


def prefix_locations(points: DataFrame) -> DataFrame:
    """One row per zip prefix: the median latitude and the median longitude of
    its valid points, which a few misplaced points do not move. ``points`` is a
    stored table."""
    found = points.filter("valid and geolocation_zip_code_prefix is not null").withColumnRenamed("geolocation_zip_code_prefix", "zip_prefix")
    lat = exact_percentiles(found, "geolocation_lat", [0.5], ["zip_prefix"]).withColumnRenamed("p0", "lat")
    lng = exact_percentiles(found, "geolocation_lng", [0.5], ["zip_prefix"]).withColumnRenamed("p0", "lng")
    return lat.join(lng, "zip_prefix")


def great_circle_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Distance on a sphere (haversine formula), in degrees from and to."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = lambda angle: F.pow(F.sin(angle / 2), 2)
    chord = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(other_lng) - F.radians(lng))
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(chord > 1, 1.0).otherwise(F.sqrt(chord)))  # null stays null


def order_distances(features: DataFrame, customers: DataFrame, sellers: DataFrame, locations: DataFrame) -> DataFrame:
    """Each order's distance from its primary seller to its customer; null if
    either place is unknown. ``locations`` is a stored table."""

    def placed(people: DataFrame, key: str, zip_code: str, side: str) -> DataFrame:
        there = locations.select(F.col("zip_prefix").alias(zip_code), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))
        return people.select(key, zip_code).join(there, zip_code).drop(zip_code)

    buyers = placed(customers, "customer_id", "customer_zip_code_prefix", "customer")
    shops = placed(sellers, "seller_id", "seller_zip_code_prefix", "seller").withColumnRenamed("seller_id", "primary_seller_id")
    orders = features.select("order_id", "customer_id", "primary_seller_id").join(buyers, "customer_id", "left").join(shops, "primary_seller_id", "left")
    return orders.select("order_id", great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng").alias("distance_km"))


def slow_routes(features: DataFrame, distances: DataFrame) -> DataFrame:
    """Per customer and seller state, the days beyond what a straight line over
    distance, fitted to all orders, leads one to expect."""
    known = distances.filter("distance_km is not null")
    orders = features.filter("customer_state is not null and primary_seller_state is not null").join(known, "order_id")
    pairs = orders.groupBy("customer_state", F.col("primary_seller_state").alias("seller_state")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("distance_km").alias("mean_distance_km"), F.avg("delivery_days").alias("mean_delivery_days")
    )
    spread = F.var_pop("distance_km")
    slope = F.when(spread > 0, F.covar_pop("distance_km", "delivery_days") / spread).otherwise(0.0)
    line = one_row_totals(orders, slope.alias("b"), F.avg("distance_km").alias("km"), F.avg("delivery_days").alias("days"))
    expected = F.col("days") + F.col("b") * (F.col("mean_distance_km") - F.col("km"))
    return pairs.crossJoin(line).withColumn("expected_days", expected).select(
        *pairs.columns, "expected_days", (F.col("mean_delivery_days") - F.col("expected_days")).alias("excess_days")
    )


# Reference SQL (DuckDB).
ORDER_DISTANCES_SQL = f"""
WITH f AS ({ORDER_FEATURES_SQL}),
places AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(median(geolocation_lat)) AS lat, radians(median(geolocation_lng)) AS lng
  FROM (SELECT DISTINCT ON (geolocation_id) * FROM geolocation)
  WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
  GROUP BY 1
)
SELECT f.order_id,
       CASE WHEN a.lat = b.lat AND a.lng = b.lng THEN 0 WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL
            THEN 6371 * acos(greatest(-1, least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng)))) END AS distance_km
FROM f LEFT JOIN customers c USING (customer_id) LEFT JOIN sellers s ON s.seller_id = f.primary_seller_id
LEFT JOIN places a ON a.zip = c.customer_zip_code_prefix LEFT JOIN places b ON b.zip = s.seller_zip_code_prefix
"""

SLOW_ROUTES_SQL = f"""
WITH r AS (
  SELECT * FROM ({ORDER_FEATURES_SQL}) JOIN ({ORDER_DISTANCES_SQL}) USING (order_id)
  WHERE customer_state IS NOT NULL AND primary_seller_state IS NOT NULL AND distance_km IS NOT NULL
),
line AS (SELECT regr_slope(delivery_days, distance_km) AS b, regr_intercept(delivery_days, distance_km) AS a FROM r)
SELECT customer_state, primary_seller_state AS seller_state, count(*) AS n_orders, avg(distance_km) AS mean_distance_km,
       avg(delivery_days) AS mean_delivery_days, any_value(a) + any_value(b) * avg(distance_km) AS expected_days,
       avg(delivery_days) - any_value(a) - any_value(b) * avg(distance_km) AS excess_days
FROM r, line GROUP BY 1, 2
"""
