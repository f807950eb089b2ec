"""Track which deliveries are ready to load as their files land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from tallyhouse.landing.deliveries import is_empty, is_expected, is_unmapped
from tallyhouse.schemas import MANIFEST
from tallyhouse.streaming.runner import StreamingAggregateTable


class DeliveryStates(StreamingAggregateTable):
    """The state of each delivery: ``waiting``, ``complete``, or ``blocked`` by an unmapped or empty file."""

    key = ("delivery_id",)

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        tables_ready = count_if(is_expected() & ~is_empty())
        state = (
            when(bool_or(is_unmapped() | (is_expected() & is_empty())), "blocked")
            .when(tables_ready == len(MANIFEST), "complete")
            .otherwise("waiting")
        )
        last_landed_at = F.max(when(is_expected(), col("landed_at")))
        return stream_df.groupBy("delivery_id").agg(
            count("*").alias("files_seen"),
            tables_ready.alias("tables_ready"),
            count_if(is_unmapped()).alias("unmapped_files"),
            state.alias("state"),
            when(state == "complete", last_landed_at).alias("completed_at"),
        )
