"""The schema registry as a table: latest versions, binding ids to schemas, registering results.

A registry table has the columns schema_id, subject, version, schema_type, schema and
registered_at. Jobs bind the schemas they need once, at start-up, and pass them to the
executors with the job; the registry is metadata and stays small, which ``bind_schemas`` checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import REGISTRY_SCHEMA
from tripflow.sources import fs

MAX_BOUND_SCHEMAS = 10_000


def latest_versions(registry: DataFrame) -> DataFrame:
    """One row per subject: the greatest version's schema_id, version and schema text."""
    latest = F.max_by(F.struct("schema_id", "version", "schema"), "version")
    return registry.groupBy("subject").agg(latest.alias("v")).select(
        "subject", "v.schema_id", "v.version", "v.schema"
    )


def bind_schemas(registry: DataFrame, subject: str) -> dict[int, str]:
    """All schema versions of ``subject`` as {schema_id: schema JSON}."""
    rows = (
        registry.where(F.col("subject") == subject)
        .select("schema_id", "schema")
        .limit(MAX_BOUND_SCHEMAS + 1)
        .collect()
    )
    if len(rows) > MAX_BOUND_SCHEMAS:
        raise ValueError(f"subject {subject} has over {MAX_BOUND_SCHEMAS} schema versions")
    return {int(r.schema_id): r.schema for r in rows}


def latest_schema(registry: DataFrame, subject: str) -> tuple[int, str]:
    """(schema_id, schema JSON) of the latest version of ``subject``."""
    rows = latest_versions(registry.where(F.col("subject") == subject)).collect()
    if not rows:
        raise KeyError(f"subject {subject} is not registered")
    return int(rows[0].schema_id), rows[0].schema


def register(spark: SparkSession, path: str, subject: str, schema: str, known: DataFrame | None = None, first_id: int = 1) -> int:
    """Register ``schema`` under ``subject`` in the registry table at ``path``; returns its id.

    A schema that the subject has already keeps its version and id, and nothing is written. A new one
    gets the subject's next version, from 1, and an id that no other schema has: ``first_id`` if that
    is free, else the next after all others. ``known`` are schemas registered elsewhere.
    """
    rows = spark.createDataFrame([], REGISTRY_SCHEMA) if known is None else known.select(*REGISTRY_SCHEMA.names)
    if fs.exists(spark, path):
        rows = rows.union(spark.read.schema(REGISTRY_SCHEMA).parquet(path))
    own = F.col("subject") == subject
    equal, version, taken, last = rows.agg(
        F.min(F.when(own & (F.col("schema") == schema), F.col("schema_id"))), F.max(F.when(own, F.col("version"))),
        F.max(F.col("schema_id") == first_id), F.max("schema_id"),
    ).first()
    if equal is not None:
        return equal
    schema_id = last + 1 if taken else first_id
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    row = spark.createDataFrame([(schema_id, subject, (version or 0) + 1, "AVRO", schema, now)], REGISTRY_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(path)
    return schema_id
