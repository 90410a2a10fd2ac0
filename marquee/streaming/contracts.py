"""Match sales to contracts while both arrive as streams.

Sales often come in before their contract is entered, and a later contract row may widen a span that was
known before. So every sale is held in the table that the job writes, together with the contract rows received
so far, and is released once for each contract that comes to cover it. Each micro-batch matches its own sales
with all contracts known by then, and the sales held before only with the spans that it widens.

Held sales are stored in parts by vendor id and region, so a contract row has only its own parts read again. A
micro-batch ends with a row of its own; readers leave out what a stopped job wrote without one, and a
micro-batch that has its row isn't written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators import contracts, enrich, feeds
from marquee.operators.contracts import CONTRACT_KEY
from marquee.session import complete_tables
from marquee.streaming.feeds import Landing, feed_stream

PARTS = 8
#: The columns of a sale with its region.
SALE = [*schemas.SALES.fieldNames(), "month", "year", "region"]
TERMS = ["title", "rights_holder", "regime", "commission"]
DATES = ["fiscal_start", "end_date"]
COLUMNS = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schemas.SALES.fields)
#: Sales as they arrived, contract rows and released sales, told apart by ``kind``.
EVENTS = (
    f"{COLUMNS}, month date, year int, region string, title string, rights_holder string, regime string, commission double, "
    "fiscal_start date, end_date date, batch bigint, attempt string, kind string, part int"
)


def match_contracts(
    spark: SparkSession, landing: Landing, contracts: str, regions: DataFrame, table: str, checkpoint: str, files_per_batch: int = 50, parts: int = PARTS
) -> StreamingQuery:
    """Hold sales from ``landing`` until rows in the folder ``contracts`` cover them; appends events to ``table``.

    ``released_sales`` and ``waiting_sales`` read the table. ``parts`` must stay the same as long as a table
    is used.
    """
    located = enrich.attach_region(feeds.with_period(feeds.clean_sales(feed_stream(spark, landing, files_per_batch))), regions)
    sales = located.where("vendor_id is not null and region is not null").withColumn("kind", F.lit("sale"))
    rows = spark.readStream.schema(schemas.TITLE_CONTRACTS).option("maxFilesPerTrigger", files_per_batch).parquet(contracts)
    entered = rows.withColumnRenamed("vendor_identifier", "vendor_id").dropna(subset=CONTRACT_KEY)
    both = sales.unionByName(entered.select(*CONTRACT_KEY, *DATES, F.lit("contract").alias("kind")), allowMissingColumns=True)
    arriving = both.withColumn("part", F.pmod(F.xxhash64("vendor_id", "region"), F.lit(parts)).cast("int"))

    def match(batch: DataFrame, batch_id: int) -> None:
        done = {path.split("/kind=")[0] for path in complete_tables(spark, f"{table}/batch=*/attempt=*/kind=done/part=*")}
        if any(f"/batch={batch_id}/" in path for path in done):
            return
        target = f"{table}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"
        batch.write.partitionBy("kind", "part").parquet(target)
        events = spark.read.schema(EVENTS).option("basePath", table).parquet(target, *done)
        same = events.drop("batch", "attempt", "kind", "part").limit(0)  # so that every file has all columns
        same.unionByName(_releases(events, batch_id), allowMissingColumns=True).write.parquet(f"{target}/kind=release/part=0")
        end = spark.createDataFrame([("end",)], "feed string")
        same.unionByName(end, allowMissingColumns=True).write.parquet(f"{target}/kind=done/part=0")

    return arriving.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _releases(events: DataFrame, batch_id: int) -> DataFrame:
    """Sales that contracts cover since micro-batch ``batch_id``, the latest in ``events``."""
    sales, rows = _held(events), events.where("kind = 'contract'")
    now = F.col("batch") == batch_id
    released = enrich.attach_contract(sales.where(now).select(*SALE), _terms(rows))
    parts = [row[0] for row in rows.where(now).select("part").distinct().collect()]
    if not parts:
        return released
    old = _terms(rows.where(~now)).withColumnsRenamed({"lo": "old_lo", "hi": "old_hi"})
    moved = _terms(rows.where(F.col("part").isin(parts))).join(old, CONTRACT_KEY, "left")
    # The months that a contract has gained lie before or after those it had.
    gained = F.when(F.col("old_lo").isNull(), F.array(F.struct("lo", "hi"))).otherwise(
        F.array(
            F.struct("lo", F.add_months("old_lo", -1).alias("hi")),
            F.struct(F.add_months("old_hi", 1).alias("lo"), "hi"),
        )
    )
    widened = moved.select(*CONTRACT_KEY, F.inline(gained)).where("lo <= hi")
    earlier = sales.where(~now & F.col("part").isin(parts)).select(*SALE)
    return released.unionByName(enrich.attach_contract(earlier, widened))


def _held(events: DataFrame) -> DataFrame:
    return events.where("kind = 'sale'")


def _terms(rows: DataFrame) -> DataFrame:
    return contracts.contract_terms(rows.withColumnRenamed("vendor_id", "vendor_identifier"))


def _complete(events: DataFrame) -> DataFrame:
    """Events of micro-batches that were written to the end."""
    run = ["batch", "attempt"]
    return events.join(F.broadcast(events.where("kind = 'done'").select(*run)), run, "left_semi")


def released_sales(events: DataFrame) -> DataFrame:
    """Each sale with each contract that covers it, in the columns of ``enrich.attach_contract``."""
    return _complete(events).where("kind = 'release'").select(*SALE, *TERMS)


def waiting_sales(events: DataFrame) -> DataFrame:
    """Sales that no contract covers yet."""
    complete = _complete(events)
    s, c = _held(complete).select(*SALE).alias("s"), _terms(complete.where("kind = 'contract'")).alias("c")
    covers = (F.col("s.vendor_id") == F.col("c.vendor_id")) & (F.col("s.region") == F.col("c.region")) & F.col("s.month").between(F.col("c.lo"), F.col("c.hi"))
    return s.join(c, covers, "left_anti")
