"""The fields that an API's documents have held, to notice changes that would break an ingest."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.functions.documents import parse_document
from entityflow.session import keep_repeated_keys

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def field_types(body: str) -> list[tuple[str, str]]:
    """The distinct paths inside a JSON object with the types of their values, sorted.

    A path joins keys by ``.`` and has ``[]`` for each array entered.
    """
    # Numbers of any length are read as floats; only their type matters.
    open_values, found = [(None, json.loads(body, strict=False, parse_int=float))], set()
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, TYPES[type(v)]) for p, v in inner)
        open_values += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    # An unpaired surrogate can stand in JSON text, but not in a column.
    return sorted({(p.encode("utf-8", "replace").decode(), kind) for p, kind in found})


def document_fields(fetch_log: DataFrame, land: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every field of every stage's documents: ``stage, path, type, documents, first_seen, last_seen``.

    Older responses count like current ones, landed copies once. Most documents
    have the same fields as others. So responses are counted per set of fields,
    without their bodies, and only the sets are spread out into paths.
    """
    keep_repeated_keys(fetch_log.sparkSession)
    usable = F.col("status").between(200, 299) & parse_document(F.col("body")).isNotNull()
    kind = "array<struct<path:string,type:string>>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
        for batch in batches:
            found = [[{"path": p, "type": t} for p, t in field_types(body.as_py())] for body in batch.column("body")]
            yield batch.drop_columns("body").append_column("fields", pa.array(found, fields))

    answers = fetch_log.where(usable).select("fetch_id", "stage", "fetched_at", "body")
    read_fields = answers.mapInArrow(read, f"fetch_id long, stage string, fetched_at timestamp, fields {kind}")
    documents = land(read_fields.withColumn("shape", F.sha2(F.to_json("fields"), 256)), "document_fields")
    seen = documents.select("fetch_id", "stage", "fetched_at", "shape").dropDuplicates(["fetch_id"])
    counts = seen.groupBy("stage", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    shapes = documents.groupBy("shape").agg(F.first("fields").alias("fields"))
    rows = counts.join(shapes, "shape").select("stage", "n", "first", "last", F.inline("fields"))
    return rows.groupBy("stage", "path", "type").agg(
        F.sum("n").alias("documents"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
