"""The activity graph: vertices, edges, degree centrality and KPIs.

Vertices are users (one per user and city seen), sellers and products (one
per product and category). Edges are one user-to-product edge per event,
carrying its action and price, plus one seller-to-product ``PROPOSE`` edge per
distinct (seller, product, price). Degrees count edges, parallel ones
included, and are matched to vertices on the id alone.

Plan shape. :func:`vertex_degrees` needs no edge table and no join and
reads the events once: every event emits three vertex rows and one offer
row, one hash aggregate sums the vertex contributions and de-duplicates the
offers together (map-side partial aggregation absorbs popular products),
a second one sums the offers' edge ends per id, and a window over the
vertex id spreads the id's degree to every vertex row of that id. The two
shuffles after the first run on pre-aggregated, vertex-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions import user_label

VERTEX_COLUMNS = ("id", "type", "label")
EDGE_COLUMNS = ("src", "dst", "relationship", "price")


def _vertex(id_col: Column, vertex_type: str, label: Column) -> Column:
    return F.struct(id_col.alias("id"), F.lit(vertex_type).alias("type"), label.alias("label"))


def user_vertex(events_id: str = "user_id", city: str = "user_city") -> Column:
    return _vertex(F.col(events_id), S.TYPE_USER, user_label(F.col(city)))


def seller_vertex(seller: str = "seller_id") -> Column:
    return _vertex(F.col(seller), S.TYPE_SELLER, F.lit(S.SELLER_LABEL))


def product_vertex(product: str = "product_id", category: str = "product_cat") -> Column:
    return _vertex(F.col(product), S.TYPE_PRODUCT, F.col(category))


def user_vertices(active: DataFrame) -> DataFrame:
    """One buyer vertex per distinct (user, city); a null city gives a null label."""
    return active.select(user_vertex().alias("v")).select("v.*").distinct()


def seller_vertices(active: DataFrame) -> DataFrame:
    """One seller vertex per distinct seller id."""
    return active.select(seller_vertex().alias("v")).select("v.*").distinct()


def product_vertices(active: DataFrame) -> DataFrame:
    """One product vertex per distinct (product, category), labelled with the category."""
    return active.select(product_vertex().alias("v")).select("v.*").distinct()


def vertex_rows(active: DataFrame, *extra: str) -> DataFrame:
    """Three vertex rows per event (buyer, seller, product), before de-duplication."""
    return active.select(*extra, F.inline(F.array(user_vertex(), seller_vertex(), product_vertex())))


def graph_vertices(active: DataFrame) -> DataFrame:
    """All vertices without repeats, in one pass and one aggregate."""
    return vertex_rows(active).distinct()


def interaction_edges(active: DataFrame, *group: str) -> DataFrame:
    """One user-to-product edge per active event, repeats kept."""
    return active.select(
        *group,
        F.col("user_id").alias("src"),
        F.col("product_id").alias("dst"),
        F.col("action_type").alias("relationship"),
        F.col("price"),
    )


def offer_edges(active: DataFrame, *group: str) -> DataFrame:
    """One seller-to-product offer edge per distinct (seller, product, price)."""
    return active.select(
        *group,
        F.col("seller_id").alias("src"),
        F.col("product_id").alias("dst"),
        F.lit(S.RELATION_OFFER).alias("relationship"),
        F.col("price"),
    ).distinct()


def graph_edges(active: DataFrame, *group: str) -> DataFrame:
    """Interaction and offer edges together, parallel edges kept; one graph per value of ``group``."""
    return interaction_edges(active, *group).unionByName(offer_edges(active, *group))


def out_degree(edges: DataFrame) -> DataFrame:
    """Edges leaving each source value; a null source is one group."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """Edges reaching each target value; a null target is one group."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def _row(kind: int, id_col: Column, vertex_type: Column, label: Column, d_in: int, d_out: int,
         product: Column | None = None, price: Column | None = None) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        id_col.alias("id"),
        vertex_type.alias("type"),
        label.alias("label"),
        (product if product is not None else F.lit(None).cast("string")).alias("product"),
        (price if price is not None else F.lit(None).cast("double")).alias("price"),
        F.lit(d_in).cast("long").alias("d_in"),
        F.lit(d_out).cast("long").alias("d_out"),
    )


def _end(id_col: Column, vertex_type: Column, label: Column, d_in: Column, d_out: Column, vertex: bool) -> Column:
    return F.struct(
        id_col.alias("id"),
        vertex_type.alias("type"),
        label.alias("label"),
        d_in.cast("long").alias("d_in"),
        d_out.cast("long").alias("d_out"),
        F.lit(vertex).alias("vertex"),
    )


VERTEX_ROW, OFFER_ROW = 0, 1


def vertex_degrees(active: DataFrame, *group: str) -> DataFrame:
    """Degree centrality of every vertex row: in-, out- and total degree.

    A user seen with two cities gives two rows, each with the full degree of
    the id. A null id matches no edge and gets 0. With ``group``, each value
    of those columns has a graph of its own.

    One scan, three shuffles, hash aggregates only. Every event emits its
    buyer (one interaction edge out), its product (one edge in) and its
    seller as vertex rows, plus one offer row keyed by (seller, product,
    price); the first aggregate sums the vertex rows and de-duplicates the
    offers in the same shuffle. Each row of that result then emits either
    itself or, for an offer, its two edge ends keyed by id alone (one out of
    the seller, one into the product); a second aggregate sums per vertex
    row and per id, and a window over the id adds the edge ends to every
    vertex row of the id, after which the edge-end rows are dropped.
    """
    seller, product = F.col("seller_id"), F.col("product_id")
    emitted = active.select(
        *group,
        F.inline(
            F.array(
                _row(VERTEX_ROW, F.col("user_id"), F.lit(S.TYPE_USER), user_label(F.col("user_city")), 0, 1),
                _row(VERTEX_ROW, product, F.lit(S.TYPE_PRODUCT), F.col("product_cat"), 1, 0),
                _row(VERTEX_ROW, seller, F.lit(S.TYPE_SELLER), F.lit(S.SELLER_LABEL), 0, 0),
                _row(OFFER_ROW, seller, F.lit(None).cast("string"), F.lit(None).cast("string"), 0, 0,
                     product=product, price=F.col("price")),
            )
        )
    )
    first = emitted.groupBy(*group, "kind", "id", "type", "label", "product", "price").agg(
        F.sum("d_in").alias("d_in"), F.sum("d_out").alias("d_out")
    )
    no_text = F.lit(None).cast("string")
    ends = F.when(
        F.col("kind") == F.lit(OFFER_ROW),
        F.array(
            _end(F.col("id"), no_text, no_text, F.lit(0), F.lit(1), False),
            _end(F.col("product"), no_text, no_text, F.lit(1), F.lit(0), False),
        ),
    ).otherwise(F.array(_end(F.col("id"), F.col("type"), F.col("label"), F.col("d_in"), F.col("d_out"), True)))
    own = first.select(*group, F.inline(ends)).groupBy(*group, "id", "type", "label", "vertex").agg(
        F.sum("d_in").alias("own_in"), F.sum("d_out").alias("own_out")
    )
    by_id = Window.partitionBy(*group, "id")
    matched = F.col("id").isNotNull()
    in_deg = F.when(matched, F.sum("own_in").over(by_id)).otherwise(F.lit(0)).cast("long")
    out_deg = F.when(matched, F.sum("own_out").over(by_id)).otherwise(F.lit(0)).cast("long")
    return (
        own.select(*group, *VERTEX_COLUMNS, "vertex", in_deg.alias("in_degree"), out_deg.alias("out_degree"))
        .where(F.col("vertex"))
        .drop("vertex")
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))
    )


def vertex_degrees_by_join(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Degrees of given vertices over given edges, by two left joins on id.

    The general form for arbitrary vertex and edge tables; the active graph
    uses the single-aggregate :func:`vertex_degrees` instead.
    """
    endpoint = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("d_in"), F.lit(0).alias("d_out")),
                F.struct(F.col("src").alias("id"), F.lit(0).alias("d_in"), F.lit(1).alias("d_out")),
            )
        )
    ).where(F.col("id").isNotNull())
    degrees = endpoint.groupBy("id").agg(
        F.sum("d_in").cast("long").alias("in_degree"), F.sum("d_out").cast("long").alias("out_degree")
    )
    return (
        vertices.join(degrees, on="id", how="left")
        .select(
            *vertices.columns,
            F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
        )
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))
    )


def graph_stats(active: DataFrame, *group: str) -> DataFrame:
    """The four dashboard KPIs plus the number of distinct non-null users.

    Counts are exact and treat null as a value: buyers are distinct (user,
    city) pairs, sellers distinct ids and products distinct (product,
    category). Each event emits exactly one seller row, so the active
    interactions are the sum of seller-row counts, and all five figures come
    from one aggregate over the de-duplicated vertex rows.
    """
    counted = vertex_rows(active, *group).groupBy(*group, *VERTEX_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    is_user = F.col("type") == F.lit(S.TYPE_USER)
    is_seller = F.col("type") == F.lit(S.TYPE_SELLER)
    is_product = F.col("type") == F.lit(S.TYPE_PRODUCT)
    grouped = counted.groupBy(*group) if group else counted
    result = grouped.agg(
        F.coalesce(F.sum(F.when(is_seller, F.col("n"))), F.lit(0)).cast("long").alias("total_active_interactions"),
        F.count_if(is_user).alias("active_users_count"),
        F.count_if(is_seller).alias("active_sellers_count"),
        F.count_if(is_product).alias("active_products_count"),
        F.count_distinct(F.when(is_user, F.col("id"))).alias("distinct_users"),
    )
    return result


def collapse_vertices(degrees: DataFrame) -> DataFrame:
    """One vertex per id, as the dashboard draws them.

    Of the id's rows, the smallest (type, label) is kept, a null label first;
    the degrees are those of the id. ``min`` over a struct aggregates
    map-side, so a user with many cities costs one partial row per task.
    """
    best = F.min(F.struct("type", "label", "in_degree", "out_degree", "degree")).alias("v")
    return degrees.groupBy("id").agg(best).select(
        "id", "v.type", "v.label", "v.in_degree", "v.out_degree", "v.degree"
    )


def collapse_edges(edges: DataFrame) -> DataFrame:
    """One edge per (src, dst, relationship) with the greatest price and the parallel count."""
    return edges.groupBy("src", "dst", "relationship").agg(
        F.max("price").alias("price"), F.count(F.lit(1)).alias("edge_count")
    )


def ranked(df: DataFrame, order: list[Column], k: int, partition: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by a total order, numbered from 1 in ``rank``.

    With a partition, Spark plans the rank filter as a partial per-task top-k
    before the shuffle (window group limit), so a dominant group never moves
    more than ``k`` rows per task.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_central(degrees: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vertex rows of highest degree across all types, ties by id, type, label."""
    order = [
        F.desc_nulls_last(F.coalesce("degree", F.lit(0))),
        F.asc_nulls_last("id"),
        F.asc_nulls_last("type"),
        F.asc_nulls_last("label"),
    ]
    return ranked(degrees, order, k).select(
        F.col("rank").cast("int"), "id", "type", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )


def most_connected(collapsed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` distinct ids of highest degree, ties by id with a null id last."""
    order = [F.desc_nulls_last("degree"), F.asc_nulls_last("id")]
    return ranked(collapsed, order, k).select(F.col("rank").cast("int"), "id", "type", "degree")


def top_central_per_type(collapsed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most connected ids of each type."""
    order = [F.desc_nulls_last("degree"), F.asc_nulls_last("id")]
    return ranked(collapsed, order, k, partition=["type"]).select(
        "type", F.col("rank").cast("int"), "id", "degree"
    )
