"""Campaign rename history and relaunch detection, built from ``staging.get_reported_names``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.components import connected_components
from spendloom.operators.joins import salted_lookup_join
from spendloom.storage.scratch import checkpoint


def build_name_history(reported_names: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per platform and campaign, without gaps or overlaps.

    If a day has several names, the lexicographically greatest is used. Reverting to an earlier
    name starts a new version; a gap in reporting does not.
    """
    history_window = Window.partitionBy("campaign_id", "platform").orderBy("valid_from")
    return (
        reported_names.dropna()
        .groupBy("campaign_id", F.col("report_date").alias("valid_from"), "platform")
        .agg(F.max("campaign_name").alias("campaign_name"))
        .withColumn("name_before", F.lag("campaign_name").over(history_window))
        .where("campaign_name IS DISTINCT FROM name_before")
        .select(
            "platform",
            "campaign_id",
            F.row_number().over(history_window).alias("version_no"),
            "campaign_name",
            "valid_from",
            F.date_sub(F.lead("valid_from").over(history_window), 1).alias("valid_to"),
        )
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )


def cluster_relaunched_campaigns(reported_names: DataFrame) -> DataFrame:
    """Return each campaign with its family's ID (the minimum campaign ID) and size.

    A family is a connected component of campaigns that ever shared a name, ignoring case and
    surrounding spaces. Each campaign is linked only to the minimum campaign ID with that name,
    so a name shared by n campaigns produces n edges rather than all pairs.
    """
    campaign_names = checkpoint(
        reported_names.where("campaign_id IS NOT NULL")
        .select("campaign_id", "campaign_name")
        .distinct()
        .selectExpr("campaign_id", "nullif(lower(trim(campaign_name)), '') AS name")
    )
    named_campaigns = campaign_names.where("name IS NOT NULL")
    min_id_by_name = named_campaigns.groupBy("name").agg(
        F.min("campaign_id").alias("b")
    )
    edges = salted_lookup_join(named_campaigns, min_id_by_name, "name").selectExpr(
        "campaign_id AS a", "b"
    )
    members = connected_components(edges).withColumnRenamed("node", "campaign_id")
    families = members.groupBy("component").agg(
        F.expr("min(campaign_id) AS family_id"), F.expr("count(*) AS family_size")
    )
    return (
        campaign_names.select("campaign_id")
        .distinct()
        .join(salted_lookup_join(members, families, "component"), "campaign_id", "left")
        .selectExpr(
            "campaign_id",
            "nvl(family_id, campaign_id) AS family_id",
            "nvl(family_size, 1) AS family_size",
        )
    )
