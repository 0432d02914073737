"""Product groups: connected components of items linked by shared pictures."""

from pyspark.sql import DataFrame

from offermill.functions.sql import to_columns, struct_of
from offermill.operators.distribution import skew_join
from offermill.operators.graph import connected_components
from offermill.operators.pictures import explode_images
from offermill.schemas import ITEM_KEY
from offermill.workspace import checkpointed

_ITEM_NODE_ID = "concat(supplier_id, '/', item_uid)"


def build_product_groups(mart: DataFrame) -> DataFrame:
    """Return each item with its product group's minimum item key and size.

    The graph is bipartite, with items and pictures as nodes, so a picture shared by n items adds
    n edges rather than n squared.
    """
    image_refs = checkpointed(explode_images(mart, *ITEM_KEY).distinct())
    edges = image_refs.selectExpr(
        f"{_ITEM_NODE_ID} AS src", "concat('#', image_name) AS dst"
    )
    items = (
        mart.select(*ITEM_KEY).distinct().selectExpr("*", f"{_ITEM_NODE_ID} AS node")
    )
    members = items.join(connected_components(edges), "node", "left").selectExpr(
        *ITEM_KEY, "coalesce(component, node) AS family"
    )
    groups = members.groupBy("family").agg(
        *to_columns(
            f"min({struct_of(ITEM_KEY)}) AS head",
            "count(*) AS n_items",
            "count(DISTINCT supplier_id) AS n_suppliers",
        )
    )
    return skew_join(members, groups, ["family"]).selectExpr(
        *ITEM_KEY,
        "head.supplier_id AS group_supplier_id",
        "head.item_uid AS group_item_uid",
        "n_items",
        "n_suppliers",
    )
