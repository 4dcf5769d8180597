"""Schemas and vocabulary of marketplace events, graphs and snapshots."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight fields of one marketplace event, all nullable: the schema that
# ingestion enforces on incoming JSON.
EVENT_FIELDS = (
    "timestamp",
    "user_id",
    "user_city",
    "product_id",
    "product_cat",
    "seller_id",
    "action_type",
    "price",
)

EVENT_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType(), True),
        StructField("user_id", StringType(), True),
        StructField("user_city", StringType(), True),
        StructField("product_id", StringType(), True),
        StructField("product_cat", StringType(), True),
        StructField("seller_id", StringType(), True),
        StructField("action_type", StringType(), True),
        StructField("price", DoubleType(), True),
    ]
)

# Events as stored after ingestion: the eight fields plus the landing file.
INTERACTION_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField("file_name", StringType(), True)])

# Raw landed lines, before any schema.
EVENT_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("line", StringType(), True),
    ]
)

# Typed result of ingesting landed lines.
INGESTED_SCHEMA = StructType(
    [StructField("file_name", StringType(), True), StructField("line_no", IntegerType(), True)]
    + EVENT_SCHEMA.fields
)

# Action codes: like, intent to buy, purchase; and the offer relationship.
ACTION_LIKE = "AIME"
ACTION_INTENT = "VOUT"
ACTION_PURCHASE = "ACHAT"
ACTIONS = (ACTION_LIKE, ACTION_INTENT, ACTION_PURCHASE)
RELATION_OFFER = "PROPOSE"

# Vertex types and the fixed labels the dashboard shows.
TYPE_USER = "User"
TYPE_SELLER = "Seller"
TYPE_PRODUCT = "Product"
USER_LABEL_PREFIX = "Acheteur ("
USER_LABEL_SUFFIX = ")"
SELLER_LABEL = "Vendeur"

# Id prefixes that keep the vertex types apart when degrees join on id alone.
USER_ID_PREFIX = "usr_"
SELLER_ID_PREFIX = "sel_"
PRODUCT_ID_PREFIX = "prod_"

VERTEX_SCHEMA = StructType(
    [
        StructField("id", StringType(), True),
        StructField("type", StringType(), True),
        StructField("label", StringType(), True),
    ]
)

EDGE_SCHEMA = StructType(
    [
        StructField("src", StringType(), True),
        StructField("dst", StringType(), True),
        StructField("relationship", StringType(), True),
        StructField("price", DoubleType(), True),
    ]
)

VERTEX_DEGREE_SCHEMA = StructType(
    VERTEX_SCHEMA.fields
    + [
        StructField("in_degree", LongType(), True),
        StructField("out_degree", LongType(), True),
        StructField("degree", LongType(), True),
    ]
)

STATS_SCHEMA = StructType(
    [
        StructField("timestamp", StringType(), True),
        StructField("total_active_interactions", LongType(), True),
        StructField("active_users_count", LongType(), True),
        StructField("active_sellers_count", LongType(), True),
        StructField("active_products_count", LongType(), True),
    ]
)

# A published snapshot as one nested row: the shape of the table of graph
# publications, where vertex degrees keep the short names ``in`` and ``out``.
SNAPSHOT_VERTEX_SCHEMA = StructType(
    VERTEX_SCHEMA.fields
    + [
        StructField("in", LongType(), True),
        StructField("out", LongType(), True),
        StructField("degree", LongType(), True),
    ]
)

PUBLICATION_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType(), True),
        StructField("source", StringType(), True),
        StructField("batch_id", LongType(), True),
        StructField("stats", STATS_SCHEMA, True),
        StructField("vertices", ArrayType(SNAPSHOT_VERTEX_SCHEMA, True), True),
        StructField("edges", ArrayType(EDGE_SCHEMA, True), True),
    ]
)

PEOPLE_SCHEMA = StructType(
    [
        StructField("name", StringType(), True),
        StructField("age", LongType(), True),
        StructField("city", StringType(), True),
    ]
)

# Defaults of the live job: graph horizon, window size and slide, lateness.
DEFAULT_HORIZON = "5 minutes"
DEFAULT_WINDOW = "5 minutes"
DEFAULT_SLIDE = "1 minute"
DEFAULT_DELAY = "10 minutes"
