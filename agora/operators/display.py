"""Display attributes of the drawn graph: kinds, sizes, captions, weights, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions import edge_caption, edge_key, edge_weight, vertex_kind, vertex_size


def vertex_display(collapsed: DataFrame) -> DataFrame:
    """Per collapsed vertex: its kind in words and its drawn size from degree."""
    return collapsed.select(
        "id",
        "type",
        vertex_kind(F.col("type")).alias("kind"),
        "degree",
        vertex_size(F.col("type"), F.col("degree")).alias("size"),
    )


def edge_display(collapsed_edges: DataFrame) -> DataFrame:
    """Per collapsed edge: its text key, caption and line weight."""
    rel = F.col("relationship")
    return collapsed_edges.select(
        "src",
        "dst",
        "relationship",
        edge_key(F.col("src"), F.col("dst"), rel).alias("edge_key"),
        edge_caption(rel, F.col("price")).alias("caption"),
        edge_weight(rel).alias("weight"),
    )
