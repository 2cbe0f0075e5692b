"""Stock cover report, computed in SQL over published lake and source system tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema.feeds import LAST_ORDER_DATE, ORDERS
from tillhouse.schema.platform import PRODUCT_CATALOG
from tillhouse.sources.catalog import Catalog, run_sql
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import table_path

STOCK_COVER_QUERY = """
WITH sold AS (
    SELECT product_id, sum(order_qty) AS units
    FROM lake.orders_data
    WHERE order_status = 'Delivered'
      AND order_qty >= 1
      AND order_date BETWEEN date_sub(:last_day, 89) AND :last_day
    GROUP BY product_id
), cover AS (
    SELECT product_id, product_name, stock_qty,
           coalesce(units, 0) AS units_90d,
           90 * CAST(if(stock_qty < 0, 0, stock_qty) AS DOUBLE) / units AS days_of_cover
    FROM sources.product_catalog LEFT JOIN sold USING (product_id)
    WHERE is_active = 1
)
SELECT *, coalesce(days_of_cover < :low_days, false) AS running_low FROM cover
"""


def sql_stock_cover(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    last_day: date = LAST_ORDER_DATE,
    low_days: int = 14,
) -> DataFrame:
    """Return days of stock cover per active product, based on sales in the 90 days ending on `last_day`."""
    lake = Lake.open(spark, lake_root)
    Catalog(lake, "lake").register(ORDERS, table_path(data_dir, ORDERS.name))
    Catalog(lake, "sources").register(
        PRODUCT_CATALOG, table_path(data_dir, PRODUCT_CATALOG.name)
    )
    return run_sql(spark, STOCK_COVER_QUERY, last_day=last_day, low_days=low_days)
