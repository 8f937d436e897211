"""Sales that arrive before their customer: two streams joined without losing either.

Sales and customer deliveries land as files of their own and are read as two streams. Each is kept
in a stored table by Spark's file sink, which commits a micro-batch once, however often it is
replayed. A sale is matched by load times alone: as soon as both it and a delivery of its customer have
been loaded. So it does not matter how the rows were cut into batches or which stream was ahead, and a
sale waits in its table for as long as it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.timeline import last_before
from starloom.plans.customers import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY
from starloom.plans.web_reference import CONFORMED_WEB
from starloom.sources.shared import dataset_folder
from starloom.streaming.fact_stream import landing_stream, run_until_caught_up

DELIVERY_SCHEMA = f"{CUSTOMER_KEY} bigint, " + ", ".join(f"{c} string" for c in CUSTOMER_ATTRIBUTES) + ", source_file string, loaded_at timestamp"


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Customer deliveries of the Parquet files under a landing folder, as a stream."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA).options(pathGlobFilter="*.parquet", recursiveFileLookup="true")
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(landing)


def keep_arrivals(stream: DataFrame, folder: str) -> DataFrame:
    """Add what has arrived since the last run to the table kept in the folder, and return that table."""
    run_until_caught_up(stream.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
                        .option("path", f"{folder}/table"))
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/table")


def match_sales(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every sale with the customer's region and loyalty tier as known when the two were matched.

    matched_at is the later of the sale's load time and the customer's first. The attributes come from
    the customer's last delivery until then. A sale whose customer never came, or that names none,
    keeps NULLs. Customers with very many sales are spread over several tasks.
    """
    known = deliveries.where(f"{CUSTOMER_KEY} IS NOT NULL").dropDuplicates([CUSTOMER_KEY, "loaded_at"])
    attributes = F.struct("region", "loyalty_tier")
    events = sales.select("sales_key", F.col(CUSTOMER_KEY).cast("bigint").alias("_customer"), CUSTOMER_KEY, "sales_amount", "loaded_at",
                          F.lit(None).cast("struct<region: string, loyalty_tier: string>").alias("_delivered"))
    events = events.unionByName(known.select(F.col(CUSTOMER_KEY).alias("_customer"), "loaded_at", attributes.alias("_delivered")),
                                allowMissingColumns=True)
    # At one load time deliveries come before sales.
    events = events.withColumn("_at", F.struct("loaded_at", F.col("_delivered").isNull()))
    seen = last_before(events, ["_customer"], "_at", F.col("_delivered"), "_then").where("_delivered IS NULL")
    first = known.groupBy(F.col(CUSTOMER_KEY).alias("_first_customer")).agg(
        F.min("loaded_at").alias("_first_at"), F.min_by(attributes, "loaded_at").alias("_first"))
    matched = seen.join(first, F.col("_customer") == F.col("_first_customer"), "left")
    row = F.coalesce("_then", "_first")
    return matched.select("sales_key", CUSTOMER_KEY, "sales_amount", "loaded_at",
                          F.when(F.col("_first_at").isNotNull(), F.greatest("loaded_at", "_first_at")).alias("matched_at"),
                          row["region"].alias("region"), row["loyalty_tier"].alias("loyalty_tier"))


EARLY_ARRIVING_SALES_SQL = CONFORMED_WEB + """
, first AS (SELECT customer_key, min(loaded_at) AS first_at FROM customer_extract GROUP BY 1),
sale AS (
  SELECT row_number() OVER () AS n, f.*, greatest(f.loaded_at, first_at) AS matched_at, first_at
  FROM f LEFT JOIN first ON f.customer_key = first.customer_key),
matched AS (
  SELECT s.n, arg_max({'region': e.region, 'tier': e.loyalty_tier}, e.loaded_at) AS e
  FROM sale s JOIN customer_extract e ON s.customer_key = e.customer_key AND e.loaded_at <= s.matched_at GROUP BY 1)
SELECT sales_key, customer_key, sales_amount, loaded_at, CASE WHEN first_at IS NOT NULL THEN matched_at END AS matched_at,
       e.region AS region, e.tier AS loyalty_tier
FROM sale LEFT JOIN matched ON sale.n = matched.n
"""


def early_arriving_sales_job(spark: SparkSession, sales_landing: str, delivery_landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Load what has arrived on both streams since the last run, also after a stop midway, and match all sales."""
    base = dataset_folder(spark, "streams/early_arrivals", sales_landing)
    # Only what the match reads is typed and kept; the landed files hold the whole rows.
    arriving = landing_stream(spark, sales_landing, files_per_batch).select("sales_key", CUSTOMER_KEY, "sales_amount", "loaded_at")
    sales = keep_arrivals(arriving, f"{base}/sales")
    return match_sales(sales, keep_arrivals(delivery_stream(spark, delivery_landing, files_per_batch), f"{base}/deliveries"))
