"""Orders enriched with the latest customer record, customer profiles and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.operators.enrich import enrich_latest, latest_per_key
from orderly.operators.ordered import Agg, running
from orderly.plans.messages import CUSTOMERS_SQL, ORDERS_SQL
from orderly.session import materialize, run_dir
from orderly.sources import messages as M
from orderly.sources.sinks import write_quarantine
from orderly.sources.tables import read_table
from orderly.sources.versioned import VersionedTable

ENRICHED = ["seq", "order_id", "customer_id", "amount", "status", "name", "email"]


def _inputs(spark: SparkSession, tables_dir: str):
    orders = M.decode_orders(read_table(spark, tables_dir, "order_messages")).valid
    customers = M.decode_customer_updates(read_table(spark, tables_dir, "customer_messages")).valid
    return orders, customers


def _enrich(spark, tables_dir, order, bounds_col):
    orders, customers = _inputs(spark, tables_dir)
    # Decoded once: the enrichment reads both inputs several times.
    orders = materialize(orders, "decoded/orders")
    customers = materialize(customers, "decoded/customers")
    bounds = orders.select(bounds_col).unionByName(customers.select(bounds_col))
    e = enrich_latest(orders, customers, "customer_id", order,
                      ["seq", "order_id", "customer_id", "amount", "ts_ms"], ["name", "email", "seq", "ts_ms"],
                      bounds_from=bounds, bounds_col=bounds_col)
    return e.select("seq", "order_id", "customer_id", "amount", "status",
                    F.col("latest.name").alias("name"), F.col("latest.email").alias("email"))


def order_enrichment_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid order with the latest customer record that arrived before it, or pending."""
    return _enrich(spark, tables_dir, ["seq"], "seq")


def order_enrichment_by_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid order with the customer record current at the order's timestamp, or pending."""
    return _enrich(spark, tables_dir, ["ts_ms", "seq"], "ts_ms")


def _enrichment_sql(cond: str, rank: str) -> str:
    return f"""
WITH o AS ({ORDERS_SQL}), c AS ({CUSTOMERS_SQL}),
m AS (SELECT o.seq, max_by({{'name': c.name, 'email': c.email}}, {rank}) AS r, count(c.seq) AS k
      FROM o LEFT JOIN c ON c.customer_id = o.customer_id AND {cond} GROUP BY o.seq)
SELECT o.seq, o.order_id, o.customer_id, o.amount,
       CASE WHEN m.k > 0 THEN 'enriched' ELSE 'pending' END AS status,
       CASE WHEN m.k > 0 THEN m.r.name END AS name, CASE WHEN m.k > 0 THEN m.r.email END AS email
FROM o JOIN m ON o.seq = m.seq
"""


ORDER_ENRICHMENT_BATCH_SQL = _enrichment_sql("c.seq < o.seq", "c.seq")
ORDER_ENRICHMENT_BY_EVENT_TIME_SQL = _enrichment_sql("c.ts_ms <= o.ts_ms", "{'t': c.ts_ms, 's': c.seq}")


PROFILE_COLS = ["customer_id", "name", "email", "ts_ms", "seq"]


def merge_latest_profiles(table: VersionedTable, records: DataFrame) -> DataFrame:
    """Merge customer records into the profile table by ``customer_id``.

    The stored row and the new records compete by ``seq``; the largest wins
    and is kept whole.  Merging the same records in any batches gives the
    same table.  Writes a new version and returns it.
    """
    current = table.read()
    candidates = records.select(*PROFILE_COLS)
    if current is not None:
        candidates = candidates.unionByName(current.select(*PROFILE_COLS))
    merged = latest_per_key(candidates, "customer_id", ["seq"], PROFILE_COLS[1:])
    return table.write(merged.select(*PROFILE_COLS))


def customer_latest_profile(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """The profile table after merging every valid customer record; bad records are quarantined."""
    raw = read_table(spark, tables_dir, "customer_messages")
    dec = M.decode_customer_updates(raw)
    write_quarantine(dec.invalid, quarantine_path or run_dir(spark, "quarantine/customer_messages"),
                     "customer_messages")
    table = VersionedTable(spark, table_path or run_dir(spark, "customer_profiles"))
    return merge_latest_profiles(table, dec.valid)


CUSTOMER_LATEST_PROFILE_SQL = f"""
SELECT customer_id, r.name, r.email, r.ts_ms, r.seq FROM (
  SELECT customer_id, max_by({{'name': name, 'email': email, 'ts_ms': ts_ms, 'seq': seq}}, seq) AS r
  FROM ({CUSTOMERS_SQL}) GROUP BY customer_id)
"""


def customer_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: valid orders, their total amount, and how many arrived before any record.

    An order is pending when its customer's first valid record arrived later
    (or never): a comparison with one ``min(seq)`` per customer, not an
    as-of join.
    """
    orders, customers = _inputs(spark, tables_dir)
    # Stored, so that Spark can split the orders of a very large customer in the join.
    first = materialize(customers.groupBy("customer_id").agg(F.min("seq").alias("__first")), "first_records")
    j = orders.join(first, "customer_id", "left")
    pending = F.col("__first").isNull() | (F.col("__first") > F.col("seq"))
    return j.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("amount").alias("total_amount"),
        F.sum(pending.cast("long")).alias("n_pending"))


CUSTOMER_ORDER_TOTALS_SQL = f"""
WITH o AS ({ORDERS_SQL}), f AS (SELECT customer_id, min(seq) AS first FROM ({CUSTOMERS_SQL}) GROUP BY 1)
SELECT o.customer_id, count(*) AS n_orders, sum(amount) AS total_amount,
       sum(CASE WHEN f.first IS NULL OR f.first > o.seq THEN 1 ELSE 0 END) AS n_pending
FROM o LEFT JOIN f ON o.customer_id = f.customer_id GROUP BY o.customer_id
"""


def customer_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid customer record with the arrival range in which it was current.

    ``valid_to_seq`` is the ``seq`` of the customer's next valid record, NULL
    for the latest: the history the enrichment reads from, one version per
    record.  The next ``seq`` is a running minimum over later arrivals,
    folded over ``seq`` ranges.
    """
    customers = M.decode_customer_updates(read_table(spark, tables_dir, "customer_messages")).valid
    nxt = running(customers.withColumn("__s", F.col("seq")), ["customer_id"], ["seq"],
                  {"valid_to_seq": Agg("min", "__s")}, exclusive=True, descending=True)
    return nxt.select("customer_id", "name", "email", "ts_ms", F.col("seq").alias("valid_from_seq"),
                      "valid_to_seq")


CUSTOMER_PROFILE_HISTORY_SQL = f"""
SELECT customer_id, name, email, ts_ms, seq AS valid_from_seq,
       lead(seq) OVER (PARTITION BY customer_id ORDER BY seq) AS valid_to_seq
FROM ({CUSTOMERS_SQL})
"""
