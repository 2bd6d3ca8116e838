"""Entity resolution for shop IDs that belong to the same restaurant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.functions.identifiers import extract_onboarded_shop_id
from tiffinlake.functions.text import cell, null_if_empty, strip
from tiffinlake.operators.components import connected_components
from tiffinlake.operators.joins import with_group_aggregates
from tiffinlake.sources.exports import open_exports
from tiffinlake.sources.feeds import CHAT_ORDERS


def shop_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs of re-registered shops, using the smallest as the group ID.

    Each raw chat order line is an edge between its provider ID and the ID in its onboarding
    details. The groups are the connected components of that graph.
    """
    order_lines = open_exports(spark, data_dir)[CHAT_ORDERS]
    raw_pairs = order_lines.select("provider_id", "onboarded_date").distinct()
    edges = raw_pairs.select(
        null_if_empty(strip(cell("provider_id"))).alias("provider"),
        null_if_empty(strip(extract_onboarded_shop_id("onboarded_date"))).alias(
            "onboarded"
        ),
    )
    groups = connected_components(edges, "provider", "onboarded").toDF(
        "shop_id", "group_id"
    )
    return with_group_aggregates(groups, ["group_id"], F.count("*").alias("group_size"))
