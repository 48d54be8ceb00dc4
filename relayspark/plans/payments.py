"""Money that runs in circles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.functions.time import MICROS_PER_HOUR
from relayspark.session import Scratch
from relayspark.sources.tables import read_table


def _in_turn(payments: list[Column]) -> Column:
    """Whether payments that form a loop also follow each other in time, from whichever of them came first."""
    falls = sum((F.when(a < b, 0).otherwise(1) for a, b in zip(payments, payments[1:] + payments[:1])), F.lit(0))
    return falls == 1


def payment_loops(payments: DataFrame, hours: int = 24) -> DataFrame:
    """Loops of three or four payments, each later than the one before, that bring money back within ``hours``.

    ``payments`` has ``payment_id, payer_id, payee_id, amount, paid_at``. Every
    loop is put together at its busiest account: from there two payments lead on
    over a less busy one, and one or two lead back. So the many payments of a
    busy account are never paired with each other. Payments meet only if their
    accounts match and they lie in neighbouring spans of time.
    """
    span = hours * MICROS_PER_HOUR
    scratch = Scratch(payments.sparkSession, "payment_loops")
    paid = payments.where("payee_id IS NOT NULL AND payer_id <> payee_id").select(
        "payer_id", "payee_id", F.struct(F.unix_micros("paid_at").alias("t"), "payment_id", "payer_id", "amount", "paid_at").alias("p"))
    busy = (paid.select(F.explode(F.array("payer_id", "payee_id")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
            .select("id", F.struct("n", "id").alias("rank")))
    ranked = scratch.store(paid.join(busy.select(F.col("id").alias("payer_id"), F.col("rank").alias("from")), "payer_id")
                           .join(busy.select(F.col("id").alias("payee_id"), F.col("rank").alias("to")), "payee_id")
                           .select("from", "to", "p", F.floor(F.col("p.t") / span).alias("span")))

    def near(rows: DataFrame) -> DataFrame:
        return rows.withColumn("span", F.explode(F.array(F.col("span") - 1, F.col("span"), F.col("span") + 1)))

    def within(a: str, b: str) -> Column:
        return F.abs(F.col(f"{a}.t") - F.col(f"{b}.t")) <= span

    # top is the busiest account of the loop; the way from it leads over mid to end.
    first = ranked.where("from > to").select(F.col("from").alias("top"), F.col("to").alias("mid"), F.col("p").alias("p1"), "span")
    second = near(ranked).select(F.col("from").alias("mid"), F.col("to").alias("end"), F.col("p").alias("p2"), "span")
    out = first.join(second, ["mid", "span"]).where((F.col("end") < F.col("top")) & within("p1", "p2"))
    last = ranked.where("from < to").select(F.col("to").alias("top"), F.col("from").alias("mid2"), F.col("p").alias("p4"), "span")
    third = near(ranked).select(F.col("from").alias("end"), F.col("to").alias("mid2"), F.col("p").alias("p3"), "span")
    back = last.join(third, ["mid2", "span"]).where((F.col("end") < F.col("top")) & within("p3", "p4"))

    out = scratch.store(out)
    closing = near(ranked.where("from < to")).select(F.col("to").alias("top"), F.col("from").alias("end"), F.col("p").alias("p3"), "span")
    p1, p2, p3, p4 = (F.col(f"p{i}") for i in range(1, 5))
    of_three = out.join(closing, ["top", "end", "span"]).where(_in_turn([p1, p2, p3])).select(F.array(p1, p2, p3).alias("loop"))
    of_four = (out.join(near(back), ["top", "end", "span"]).where((F.col("mid") != F.col("mid2")) & _in_turn([p1, p2, p3, p4]))
               .select(F.array(p1, p2, p3, p4).alias("loop")))
    loops = of_three.unionByName(of_four).select(F.array_sort("loop").alias("loop"))
    start, end = F.col("loop")[0], F.element_at("loop", -1)
    return loops.where(end["t"] - start["t"] <= span).select(
        *[F.get("loop", F.lit(i))["payment_id"].alias(f"payment_{i + 1}") for i in range(4)], start["payer_id"].alias("account_id"),
        start["paid_at"].alias("started_at"), end["paid_at"].alias("ended_at"), start["amount"].alias("sent_amount"),
        end["amount"].alias("returned_amount"))


def transfer_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Payments that return to their sender within a day over two or three other accounts."""
    return payment_loops(read_table(spark, root, "instant_payments"))


TRANSFER_CYCLES_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY paid_at, payment_id) AS n FROM instant_payments
           WHERE payee_id IS NOT NULL AND payer_id <> payee_id),
two AS (SELECT a.n AS n1, b.n AS n2, a.payer_id AS x, b.payer_id AS y, b.payee_id AS z, a.paid_at AS t FROM p a
        JOIN p b ON b.payer_id = a.payee_id AND b.n > a.n AND b.paid_at <= a.paid_at + INTERVAL 24 HOUR AND b.payee_id <> a.payer_id),
three AS (SELECT two.*, c.n AS n3, c.payee_id AS w FROM two
          JOIN p c ON c.payer_id = z AND c.n > n2 AND c.paid_at <= t + INTERVAL 24 HOUR AND c.payee_id <> y),
loops AS (SELECT n1, n2, n3, NULL AS n4 FROM three WHERE w = x
          UNION ALL
          SELECT n1, n2, n3, d.n FROM three JOIN p d ON d.payer_id = w AND d.n > n3 AND d.payee_id = x
                 AND d.paid_at <= t + INTERVAL 24 HOUR WHERE w <> x)
SELECT a.payment_id AS payment_1, b.payment_id AS payment_2, c.payment_id AS payment_3, d.payment_id AS payment_4,
       a.payer_id AS account_id, a.paid_at AS started_at, coalesce(d.paid_at, c.paid_at) AS ended_at, a.amount AS sent_amount,
       coalesce(d.amount, c.amount) AS returned_amount
FROM loops JOIN p a ON a.n = n1 JOIN p b ON b.n = n2 JOIN p c ON c.n = n3 LEFT JOIN p d ON d.n = n4
"""
