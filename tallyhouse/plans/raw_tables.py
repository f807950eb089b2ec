"""Reload a single raw table independently of a full nine-file delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tallyhouse.plans.models import Models
from tallyhouse.plans.staging import publish_staging_view, staging_name
from tallyhouse.session import configure
from tallyhouse.sources.tables import Table


class RawTable:
    """A stored raw table that is fully overwritten by each load and published as the temp view ``raw_<table>``."""

    def __init__(self, spark: SparkSession, root: str, table: str):
        self.spark = configure(spark)
        self.stored = Table(spark, root)
        self.table = table

    def load(self, df: DataFrame) -> None:
        """Overwrite the table and publish it. Its view returns the previous data until the write completes."""
        self.stored.replace(df)
        self.publish()

    def publish(self) -> None:
        """Point the raw view, the staging view and any dependent published marts at the latest load."""
        Models(lambda _: self.stored.read()).publish([self.table], marts=())

    def publish_staging(self) -> str:
        """Publish the staging view and return its name. The view picks up later loads automatically."""
        publish_staging_view(self.spark, self.table)
        return staging_name(self.table)


def summarize_order_load(orders_df: DataFrame) -> DataFrame:
    """Return row count, distinct orders and purchase time range per status, to help spot stale or duplicate loads."""
    return orders_df.groupBy("order_status").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("distinct_orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
