"""Group coins that share a ticker, name or logo."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinassay.functions.text import normalize_name
from coinassay.operators.components import connected_components
from coinassay.operators.skew import with_group_aggregate


def lookalike_groups(coins: DataFrame) -> DataFrame:
    """Assign each coin to a connected component of coins with shared tickers, names or logos.

    The group id is the minimum `coin_id`. Each coin is linked only to the minimum id per shared
    attribute, so a ticker used by a million coins produces a million edges rather than all pairs.
    """
    coin_id = F.col("coin_id")
    match_attributes = F.array("symbol", "image_url", normalize_name(F.col("name")))
    attributes = coins.select(
        coin_id, F.posexplode(match_attributes).alias("kind", "trait")
    )
    edges = with_group_aggregate(
        attributes.filter(F.col("trait") != ""),
        "anchor",
        F.min,
        coin_id,
        ["kind", "trait"],
        "coin_id",
    )
    components = connected_components(edges.select(coin_id, "anchor")).toDF(
        "coin_id", "root"
    )
    coin_groups = coins.join(components, "coin_id", "left").select(
        coin_id, F.coalesce("root", coin_id).alias("group_id")
    )
    sized_groups = with_group_aggregate(
        coin_groups, "group_size", F.sum, F.lit(1), ["group_id"], "coin_id"
    )
    return sized_groups.select(coin_id, "group_id", "group_size")
