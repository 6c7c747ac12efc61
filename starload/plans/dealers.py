"""Entity resolution and network analysis jobs for dealers and branches."""

from pyspark.sql import DataFrame, SparkSession

from starload.analytics import identities, matching
from starload.model import DEALER
from starload.sources.datasets import DataFolder


def dealer_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of dealer names with an edit distance of one or two."""
    return identities.find_similar_dealer_names(DataFolder(spark, data_dir).sales())


def dealer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealer ids linked transitively by shared names, across renames and misspelt ids."""
    return identities.group_dealers_by_shared_name(DataFolder(spark, data_dir).sales())


def branch_dealer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of branches and dealers linked by sales."""
    return identities.find_trading_networks(DataFolder(spark, data_dir).sales())


def dealer_master_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each dealer id to its master record, learning from ids, names, branches and periods."""
    data = DataFolder(spark, data_dir)
    return matching.resolve_dealer_masters(data.sales(), data.dimension(DEALER))
