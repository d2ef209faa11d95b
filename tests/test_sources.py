"""Table reading: Parquet by default, headered CSV when only that exists."""

from __future__ import annotations

import os
import tempfile

from txnrisk.sources.tables import read_table, transactions


def test_csv_table_reads_like_parquet(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="csv-tables-")
    src = spark.read.parquet(os.path.join(small_dir, "card_txn.parquet"))
    # keep the stray spaces of e-mail domains: the CSV writer trims them by default
    (src.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, "card_txn.csv")))
    from_csv = read_table(spark, folder, "card_txn", schema=src.schema)
    assert from_csv.schema == src.schema
    assert from_csv.exceptAll(src).count() == 0 and src.exceptAll(from_csv).count() == 0


def test_transactions_are_distinct(spark, small_dir):
    t = transactions(spark, small_dir)
    assert t.count() == t.select("transaction_id").distinct().count()
