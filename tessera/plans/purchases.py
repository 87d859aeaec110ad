"""Customer order-line jobs: exact spend totals, top spenders, product popularity and dense ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ordered
from tessera.operators.relational import top_k
from tessera.sources.tables import read_table


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def spend_per_customer(purchases: DataFrame) -> DataFrame:
    """(cust_id, total) with each amount first rounded half-up to cents as a decimal.

    Decimal sums are exact, so the result cannot depend on row order or
    partitioning; refunds (negative amounts) subtract, null amounts are ignored.
    """
    cents = F.col("amount").cast("decimal(18,2)")
    return (purchases.filter(F.col("amount").isNotNull())
            .groupBy("cust_id").agg(F.sum(cents).cast("decimal(28,2)").alias("total")))


def total_spent_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spent per customer to the cent, smallest first."""
    totals = spend_per_customer(_purchases(spark, data_dir))
    return totals.orderBy(F.col("total").asc(), F.col("cust_id").asc())


TOTAL_SPENT_BY_CUSTOMER_SQL = """
SELECT cust_id, CAST(SUM(CAST(amount AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS total
FROM purchases WHERE amount IS NOT NULL GROUP BY cust_id ORDER BY total, cust_id
"""


def top_spenders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest total spend, ties to the smaller id."""
    totals = spend_per_customer(_purchases(spark, data_dir))
    ranked = top_k(totals, [F.col("total").desc(), F.col("cust_id").asc()], k)
    return ranked.select("rank", "cust_id", "total")


TOP_SPENDERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, cust_id) AS INTEGER) AS rank, cust_id, total
  FROM ({TOTAL_SPENT_BY_CUSTOMER_SQL})) WHERE rank <= 10
"""


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per product (any amount), most bought first."""
    counts = _purchases(spark, data_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("product_id").asc())


PRODUCT_POPULARITY_SQL = "SELECT product_id, COUNT(*) AS n FROM purchases GROUP BY product_id ORDER BY n DESC, product_id"


def dense_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 1-based ids for the distinct customers in id order."""
    return ordered.dense_ids(_purchases(spark, data_dir), "cust_id", "dense_id", 1)


DENSE_CUSTOMER_IDS_SQL = """
SELECT cust_id, CAST(dense_rank() OVER (ORDER BY cust_id) AS BIGINT) AS dense_id FROM (SELECT DISTINCT cust_id FROM purchases)
"""
