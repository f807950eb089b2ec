"""SCD Type 2 order status history from extracts that may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, zeroifnull

from tallyhouse.operators.ordering import with_row_numbers
from tallyhouse.streaming.runner import BucketedStateTable


def build_status_periods(order_versions: DataFrame) -> DataFrame:
    """Collapse an order's consecutive versions with the same status into one period. The last period is open-ended.

    A period starts where the status differs from the previous version. Sorting those changes in descending order then
    gives each period its end time and version count, which scales to any number of versions per order.
    """
    distinct_versions = order_versions.select(
        "order_id", "extracted_at", "order_status"
    ).distinct()
    period_starts = (
        with_row_numbers(
            distinct_versions, ["order_id"], ["extracted_at"], previous=["order_status"]
        )
        .filter(
            (col("position") == 1)
            | ~col("order_status").eqNullSafe(col("previous_order_status"))
        )
        .select(
            "order_id",
            col("extracted_at").alias("valid_from"),
            "order_status",
            (col("group_size") - col("position") + 1).alias("versions_left"),
        )
    )
    return with_row_numbers(
        period_starts,
        ["order_id"],
        [desc("valid_from")],
        previous=["valid_from", "versions_left"],
    ).select(
        "order_id",
        "valid_from",
        col("previous_valid_from").alias("valid_to"),
        "order_status",
        (col("versions_left") - zeroifnull("previous_versions_left")).alias("versions"),
    )


class StatusHistory(BucketedStateTable):
    """Status periods per order, recomputed whenever another version of the order arrives."""

    key = ("order_id",)

    def changed_rows(self, batch_df: DataFrame, version: int) -> DataFrame:
        updates_df = batch_df.select(
            "order_id", "extracted_at", "order_status"
        ).distinct()
        return build_status_periods(self.remember("versions", updates_df, version))
