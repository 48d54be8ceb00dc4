"""The versioned bucket table: batches in one step, repeats, stops and earlier versions."""

import pytest
from pyspark.sql import functions as F

from relayspark.plans.replicas import apply_batch, current_accounts, replica_table


def added(old, new):
    return old.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))


def rows(df):
    return {r.k: r.n for r in df.collect()}


def test_late_change_does_not_revive_a_deleted_account(spark, tmp_path):
    table = replica_table(spark, str(tmp_path / "accounts"), 4)
    change = "seq long, op string, account_id long, owner string, status string, balance double, currency string, updated_at timestamp"
    row = lambda seq, op, account, balance=None: (seq, op, account, "o", "s", balance, "EUR", None)
    apply_batch(table, "1", spark.createDataFrame([row(1, "c", 1, 1.0), row(2, "c", 2, 2.0), row(9, "d", 3)], change))
    apply_batch(table, "2", spark.createDataFrame([row(5, "d", 1), row(4, "u", 1, 7.0), row(3, "c", 3, 3.0), row(6, "u", 2, 2.0)], change))
    apply_batch(table, "3", spark.createDataFrame([row(4, "u", 1, 7.0), row(None, "u", None)], change))
    assert {r.account_id: r.balance for r in current_accounts(table).collect()} == {2: 2.0}
    assert {r.account_id for r in current_accounts(table, 0).collect()} == {1, 2}
    changed = table.rewritten().where("version = changed_in AND change IS NOT NULL").select("version", "account_id", "change").collect()
    assert sorted(map(tuple, changed)) == [(0, 1, "created"), (0, 2, "created"), (1, 1, "removed")]
