"""Registry of streaming jobs and their input tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema.feeds import CUSTOMERS, FEEDBACK, ORDERS, PRODUCTS
from tillhouse.schema.platform import (
    LANDING_LINES,
    SOURCE_ORDERS,
    STEP_LOG,
    TableLayout,
)
from tillhouse.schema.table import TableSchema
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import read_table, table_path
from tillhouse.streaming import deliveries, orders, reviews, steps
from tillhouse.streaming.runtime import FILES_PER_BATCH, read_parquet_stream


@dataclass(frozen=True)
class StreamJob:
    """A `start_*` function and its inputs in argument order: streaming (`streamed`), then static (`fixed`)."""

    function: Callable[..., StreamingQuery]
    streamed: tuple[TableSchema | TableLayout, ...]
    fixed: tuple[TableSchema, ...] = ()

    def start(
        self,
        lake: Lake,
        data_dir: str,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume the job. Each streaming input is a folder in `data_dir` that receives new files."""
        stream_dfs = (
            read_parquet_stream(
                lake.spark, table_path(data_dir, table.name), table, files_per_batch
            )
            for table in self.streamed
        )
        static_dfs = (read_table(lake.spark, data_dir, table) for table in self.fixed)
        return self.function(*stream_dfs, *static_dfs, lake, every)


STREAM_JOBS = {
    "landing_to_bronze": StreamJob(
        deliveries.start_landing_to_bronze, (LANDING_LINES,)
    ),
    "latest_order_state": StreamJob(
        deliveries.start_latest_order_state, (LANDING_LINES,)
    ),
    "order_quality_gate": StreamJob(
        orders.start_order_quality_gate, (ORDERS,), (CUSTOMERS, PRODUCTS)
    ),
    "segment_revenue": StreamJob(orders.start_segment_revenue, (ORDERS,), (CUSTOMERS,)),
    "order_rate_windows": StreamJob(orders.start_order_rate_windows, (SOURCE_ORDERS,)),
    "review_order_match": StreamJob(
        reviews.start_review_order_match, (FEEDBACK, ORDERS), (FEEDBACK,)
    ),
    "step_monitor": StreamJob(steps.start_step_monitor, (STEP_LOG,)),
}
