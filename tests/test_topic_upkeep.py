"""Resent messages, schema upgrades and revenue of the ride topic."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result
from tripflow.operators import messages
from tripflow.plans import topic_reports, topic_upkeep


def _equal(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_first_deliveries_match_sql(spark, sf_small):
    kept = topic_upkeep.ride_topic_dedup(spark, sf_small).cache()
    assert kept.agg(F.max("copies")).first()[0] > 1
    assert_same(kept.toArrow(), duckdb_result(sf_small, topic_upkeep.DEDUPLICATED_TOPIC_SQL))
    assert topic_upkeep.without_resends(kept.drop("copies")).where("copies > 1").count() == 0


def test_every_delivery_is_counted(spark, odd_dir):
    copies = topic_upkeep.ride_topic_dedup(spark, odd_dir).agg(F.sum("copies")).first()[0]
    assert copies == topic_reports.topic(spark, odd_dir).count()


def test_revenue_covers_every_kept_ride(spark, sf_small):
    kept = topic_upkeep.ride_topic_dedup(spark, sf_small)
    rides, _ = messages.decode_values(kept, topic_reports.value_schemas(spark, sf_small), on_error="reject")
    want = rides.agg(F.count("*"), F.round(F.sum("total_amount"), 2)).first()
    revenue = topic_upkeep.daily_revenue(spark, sf_small)
    assert revenue.agg(F.sum("rides"), F.round(F.sum("total_amount"), 2)).first()[:] == want[:]


def test_upgraded_rides_read_as_before(spark, sf_small, scratch):
    values, topic = topic_reports.value_schemas(spark, sf_small), topic_reports.topic(spark, sf_small)
    upgraded, quarantine = topic_upkeep.upgrade_topic(topic, values, 15, f"{scratch}/once")
    keep = ["partition", "offset"]
    before, rejects = messages.decode_values(topic, values, on_error="reject", keep=keep)
    after, _ = messages.decode_values(upgraded, {15: values[15]}, on_error="reject", keep=keep)
    assert _equal(before, after)
    assert quarantine.count() == rejects.where("reason <> 'null_value'").count() > 0
    assert upgraded.count() + quarantine.count() == topic.count()
    old = topic.where("hex(substring(value, 2, 4)) = '0000000C'").select(*keep, F.col("value").alias("old"))
    changed = old.join(upgraded, keep).where("hex(value) <> concat('000000000F', substring(hex(old), 11), '00')")
    assert changed.count() == 0
    assert _equal(upgraded, topic_upkeep.upgrade_topic(upgraded, values, 15, f"{scratch}/twice")[0])
