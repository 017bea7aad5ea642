"""Explicit schemas of every table the library reads or writes.

Nothing is inferred: each reader passes one of these to ``spark.read.schema``
so that a wrong file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Parent table: one row per entity, tags are names joined by '/'.
ENTITIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]
)

# Long attribute table: one row per entity and attribute name.
ATTRIBUTES = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("attr", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)

ATTR_MAP = T.MapType(T.StringType(), T.LongType())

# Normalised incoming records, in arrival order by ``seq``.
RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("attrs", ATTR_MAP),
    ]
)

# Landed HTTP responses of the linked JSON API.
FETCH_LOG = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# HTTP requests behind the responses: one row per try of a fetch.
FETCH_ATTEMPTS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])),
        ),
    ]
)

# Shape in which a sync job reports both new tables, one row per id.
TABLE_STATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("in_entities", T.BooleanType()),
        T.StructField("attrs", ATTR_MAP),
    ]
)
