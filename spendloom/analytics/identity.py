"""Entity resolution for campaigns. Reports group by name, so a rename splits a campaign."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.numbers import exact_sum
from spendloom.funnel.rows import totals
from spendloom.ingest.unified import VendorRows
from spendloom.operators.components import connected_components
from spendloom.operators.joins import lookup_join
from spendloom.workspace import materialize

_CAMPAIGN_ID_KEYS = ["network", "campaign_id"]
_CAMPAIGN_NAME_KEYS = ["network", "campaign_name"]


def build_name_history(stats: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of campaign names over [`valid_from`, `valid_to`) periods.

    If a date has multiple names, the maximum is used. Days without data do not close a period.
    """
    daily = (
        stats.dropna(subset=["campaign_id", "campaign_name"])
        .groupBy(*_CAMPAIGN_ID_KEYS, F.col("date").alias("valid_from"))
        .agg(F.max("campaign_name").alias("campaign_name"))
    )
    campaign_window = Window.partitionBy(*_CAMPAIGN_ID_KEYS).orderBy("valid_from")
    name_changed = ~F.col("campaign_name").eqNullSafe(
        F.lag("campaign_name").over(campaign_window)
    )
    changes = daily.withColumn("is_new", name_changed).where("is_new")
    valid_to = F.lead("valid_from").over(campaign_window)
    return changes.select(
        *_CAMPAIGN_ID_KEYS, "campaign_name", "valid_from", valid_to.alias("valid_to")
    )


def group_linked_campaigns(stats: DataFrame) -> DataFrame:
    """Return each campaign with its family's id, size and total spend.

    A family is a connected component of campaigns in one network, linked by any name they have
    shared. The family id is its minimum campaign id.
    """
    campaign_names = materialize(
        stats.where(F.col("campaign_id").isNotNull())
        .groupBy(*_CAMPAIGN_ID_KEYS, "campaign_name")
        .agg(*totals("spend"))
        .withColumn("node", F.concat_ws(":", *_CAMPAIGN_ID_KEYS))
    )
    # Link each campaign to the minimum node with the same name to avoid generating all pairs.
    named_nodes = campaign_names.where(F.col("campaign_name") != "")
    min_nodes = named_nodes.groupBy(*_CAMPAIGN_NAME_KEYS).agg(
        F.min("node").alias("smallest")
    )
    roots = connected_components(
        lookup_join(named_nodes, min_nodes, _CAMPAIGN_NAME_KEYS), "node", "smallest"
    )

    campaigns = campaign_names.groupBy("node", *_CAMPAIGN_ID_KEYS).agg(*totals("spend"))
    members = campaigns.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    family_totals = members.groupBy("root").agg(
        F.min("campaign_id").alias("family_id"),
        F.count("*").alias("family_size"),
        exact_sum("spend").alias("family_spend"),
    )
    return lookup_join(members, family_totals, ["root"]).drop("node", "root", "spend")


def campaign_name_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each campaign's name history, to trace renames that split it in the reports.

    One row per campaign id and period. `valid_to` is exclusive, and null for the current name.
    """
    return build_name_history(
        VendorRows(spark, data_dir, warehouse).read("campaign_id", "campaign_name")
    )


def campaign_identity_groups(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Link renamed and relaunched campaigns, so that their spend can be reported together.

    One row per network and campaign id, with the id, size and spend of its family.
    """
    source = VendorRows(spark, data_dir, warehouse)
    return group_linked_campaigns(source.read("campaign_id", "campaign_name", "spend"))
