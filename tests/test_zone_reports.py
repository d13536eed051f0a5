"""Busiest routes against SQL, and the laws that tie the zone balance to the counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result
from tripflow.plans import reports, zone_reports


def test_busiest_routes_match_sql(spark, sf_small):
    assert_same(zone_reports.busiest_routes(spark, sf_small).toArrow(), duckdb_result(sf_small, zone_reports.BUSIEST_ROUTES_SQL))


def test_zone_balance_adds_up(spark, sf_small):
    balance = zone_reports.zone_balance(spark, sf_small).cache()
    assert balance.count() == balance.select("window", "location_id").distinct().count()
    picked = reports.pickup_counts(spark, sf_small).agg(F.sum("trip_pickup_count")).first()[0]
    dropped = reports.dropoff_counts(spark, sf_small).agg(F.sum("trip_dropoff_count")).first()[0]
    assert balance.agg(F.sum("trip_pickup_count"), F.sum("trip_dropoff_count")).first()[:] == (picked, dropped)
    last = balance.groupBy("location_id").agg(F.max_by("net_to_date", "window").alias("last"), F.sum("net_dropoffs").alias("net"))
    assert last.where("last <> net").count() == 0
