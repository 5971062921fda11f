"""Schemas of the brand event and of the tables the jobs read and write.

The brand event is described once, as a tree of ``Field`` specs, in wire
order.  The typed Spark schema, the binder that reads JSON into it, the
default filler and the schema-drift walk are all generated from this tree.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional

from pyspark.sql import types as T

# Leaf kinds of the brand event.
STRING = "string"
INT = "int"
DOUBLE = "double"
BOOLEAN = "boolean"
INSTANT = "instant"


@dataclass(frozen=True)
class Spec:
    """Shape of one value: a leaf kind, a record, a list or a map of records."""

    kind: str  # a leaf kind, "record", "list" or "map"
    fields: tuple = ()  # for records: tuple of Field
    element: Optional["Spec"] = None  # for lists and maps


@dataclass(frozen=True)
class Field:
    name: str
    spec: Spec
    # Defaults the publish API gives to absent primitives of a present record.
    default: object = field(default=None)


def leaf(kind: str) -> Spec:
    return Spec(kind)


def record(*fields: Field) -> Spec:
    return Spec("record", tuple(fields))


def list_of(element: Spec) -> Spec:
    return Spec("list", element=element)


def map_of(element: Spec) -> Spec:
    return Spec("map", element=element)


S = leaf(STRING)

# The brand event, member names and order exactly as on the wire.
EVENT = record(
    Field(
        "eventMetadata",
        record(
            Field("eventId", S),
            Field("eventType", S),
            Field("eventVersion", S),
            Field("eventTimestamp", leaf(INSTANT)),
            Field("sourceSystem", S),
            Field("initiatedBy", S),
            Field("environment", S),
        ),
    ),
    Field(
        "tailoredBrand",
        record(
            Field("tailoredBrandId", S),
            Field("enterpriseBrandCode", S),
            Field("displayName", S),
            Field("legalName", S),
            Field("brandCategory", S),
            Field("ownershipType", S),
            Field("status", S),
            Field("isExclusive", leaf(BOOLEAN), False),
            Field("isCustomFitSupported", leaf(BOOLEAN), False),
            Field("businessPriority", leaf(INT), 0),
            Field("qualityRating", leaf(DOUBLE), 0.0),
            Field(
                "lifecycle",
                record(
                    Field("introducedDate", S),
                    Field("lastReviewedDate", S),
                    Field("sunsetPlanned", leaf(BOOLEAN), False),
                ),
            ),
            Field("segments", list_of(S)),
            Field(
                "supportedMarkets",
                list_of(
                    record(
                        Field("country", S),
                        Field("currency", S),
                        Field("channels", list_of(S)),
                    )
                ),
            ),
            Field(
                "fitCapabilities",
                record(
                    Field("supportsMadeToMeasure", leaf(BOOLEAN), False),
                    Field("supportsAlterations", leaf(BOOLEAN), False),
                    Field("standardFitTypes", list_of(S)),
                ),
            ),
            Field(
                "compliance",
                record(
                    Field("taxCategory", S),
                    Field("countryOfOrigin", S),
                    Field("certifications", list_of(S)),
                ),
            ),
            Field(
                "localization",
                map_of(record(Field("marketingName", S), Field("tagline", S))),
            ),
            Field(
                "digitalAssets",
                record(
                    Field("logo", record(Field("url", S), Field("format", S))),
                    Field(
                        "brandGallery",
                        list_of(
                            record(
                                Field("assetType", S),
                                Field("url", S),
                                Field("resolution", S),
                            )
                        ),
                    ),
                ),
            ),
            Field(
                "operationalAttributes",
                record(
                    Field("averageAlterationTimeDays", leaf(INT), 0),
                    Field("storeCount", leaf(INT), 0),
                    Field("onlineOnlySkuPercentage", leaf(DOUBLE), 0.0),
                    Field("madeToOrderEnabled", leaf(BOOLEAN), False),
                ),
            ),
        ),
    ),
    Field(
        "processingContext",
        record(
            Field("traceId", S),
            Field("correlationId", S),
            Field("retryCount", leaf(INT), 0),
            Field("isReplay", leaf(BOOLEAN), False),
        ),
    ),
)

_LEAF_TYPES = {
    STRING: T.StringType(),
    INT: T.IntegerType(),
    DOUBLE: T.DoubleType(),
    BOOLEAN: T.BooleanType(),
    INSTANT: T.TimestampType(),
}


def spark_type(spec: Spec) -> T.DataType:
    """The Spark type a value of ``spec`` binds to."""
    if spec.kind == "record":
        return T.StructType(
            [T.StructField(f.name, spark_type(f.spec), True) for f in spec.fields]
        )
    if spec.kind == "list":
        return T.ArrayType(spark_type(spec.element), True)
    if spec.kind == "map":
        return T.MapType(T.StringType(), spark_type(spec.element), True)
    return _LEAF_TYPES[spec.kind]


EVENT_TYPE: T.StructType = spark_type(EVENT)

MESSAGE = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SNAPSHOT_DOCUMENT = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("snapshot", T.IntegerType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("document", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("inserted_at", T.TimestampType()),
    ]
)

CHANGE_MESSAGE = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)

ERROR = T.StructType(
    [
        T.StructField("errorCode", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("details", T.ArrayType(T.StringType())),
    ]
)

# Top-level members a stored brand document is expected to have.
DOCUMENT_MEMBERS = ("_id", "eventMetadata", "tailoredBrand", "processingContext")

# Error codes a row can be labelled with, and their HTTP status.
ERROR_STATUS = {
    "MALFORMED_JSON": 400,
    "VALIDATION_FAILED": 400,
    "CONSTRAINT_VIOLATION": 400,
    "INTERNAL_SERVER_ERROR": 500,
    "PUBSUB_CONSUME_ERROR": 500,
}
