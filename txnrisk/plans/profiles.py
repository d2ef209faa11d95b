"""Entity profile jobs: build, store and look up card, device and address profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiles as P
from ..session import cut_lineage, scratch_path
from ..sources.tables import (AMOUNT, CARD, DEVICE, ID, IDENTITY, LABEL, TIME, UNLABELLED, read_table, transactions,
                              transactions_with_identity, with_identity)
from .evaluation import DISTINCT_TXN_SQL


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_with_identity(spark, data_dir)


def card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card spending profile of the labelled history."""
    return P.card_profile(transactions(spark, data_dir))


CARD_PROFILE_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()}
SELECT card1, count(*) AS rows, avg(transaction_amt) AS mean_amt, coalesce(stddev_samp(transaction_amt), 0) AS std_amt,
       max(transaction_amt) AS max_amt, min(transaction_amt) AS min_amt, avg(is_fraud) AS fraud_rate,
       max(transaction_dt) AS last_dt
FROM lt GROUP BY card1"""


def device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device amount count, fraud rate and mean amount."""
    return P.device_profile(_history(spark, data_dir))


DEVICE_PROFILE_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()}
SELECT i.device_info, count(lt.transaction_amt) AS amt_count, avg(lt.is_fraud) AS fraud_rate,
       avg(lt.transaction_amt) AS mean_amt
FROM lt JOIN txn_identity i USING (transaction_id) WHERE i.device_info IS NOT NULL GROUP BY i.device_info"""


def address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-address row count and fraud rate."""
    return P.address_profile(transactions(spark, data_dir))


ADDRESS_PROFILE_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()}
SELECT addr1, count(*) AS rows, avg(is_fraud) AS fraud_rate FROM lt WHERE addr1 IS NOT NULL GROUP BY addr1"""


def card_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unlabelled transaction with its card's stored profile (null when the card is new)."""
    prof = P.card_profile(transactions(spark, data_dir))
    new = transactions(spark, data_dir, UNLABELLED).select(ID, CARD)
    return new.join(prof, CARD, "left").select(ID, CARD, "rows", "mean_amt", "std_amt", "max_amt", "min_amt",
                                               "fraud_rate", "last_dt")


CARD_LOOKUP_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
p AS ({CARD_PROFILE_SQL.split(chr(10), 1)[1]}),
u AS (SELECT DISTINCT transaction_id, card1 FROM txn_unscored)
SELECT u.transaction_id, u.card1, p.rows, p.mean_amt, p.std_amt, p.max_amt, p.min_amt, p.fraud_rate, p.last_dt
FROM u LEFT JOIN p USING (card1)"""


def device_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unlabelled transaction with its device and that device's stored profile."""
    prof = P.device_profile(_history(spark, data_dir))
    new = with_identity(transactions(spark, data_dir, UNLABELLED).select(ID),
                        read_table(spark, data_dir, IDENTITY).select(ID, DEVICE))
    return new.join(prof, DEVICE, "left").select(ID, DEVICE, "amt_count", "fraud_rate", "mean_amt")


DEVICE_LOOKUP_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
p AS ({DEVICE_PROFILE_SQL.split(chr(10), 1)[1]}),
u AS (SELECT DISTINCT u.transaction_id, i.device_info FROM txn_unscored u LEFT JOIN txn_identity i USING (transaction_id))
SELECT u.transaction_id, u.device_info, p.amt_count, p.fraud_rate, p.mean_amt FROM u LEFT JOIN p USING (device_info)"""


#: The statistics that each kind of profile has, by the names they get beside a transaction.
PROFILE_COLUMNS = {
    "card": {"card_rows": "rows", "card_mean_amt": "mean_amt", "card_std_amt": "std_amt", "card_max_amt": "max_amt",
             "card_min_amt": "min_amt", "card_fraud_rate": "fraud_rate", "card_last_dt": "last_dt"},
    "device": {"device_rows": "amounts", "device_mean_amt": "mean_amt", "device_fraud_rate": "fraud_rate"},
    "address": {"address_rows": "rows", "address_fraud_rate": "fraud_rate"}}


def point_in_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with the profiles of its card, device and address as they were just before it.

    Models trained on these see what they will see when they score. Only labelled transactions add to profiles.
    """
    identity = read_table(spark, data_dir, IDENTITY).select(ID, DEVICE)
    columns = [ID, TIME, CARD, "addr1", AMOUNT]
    labelled = transactions(spark, data_dir).select(*columns, LABEL, F.lit("labelled").alias("period"))
    new = transactions(spark, data_dir, UNLABELLED).select(*columns, F.lit(None).cast("int").alias(LABEL), F.lit("unlabelled").alias("period"))
    rows = cut_lineage(with_identity(labelled.unionByName(new), identity))
    found = P.profiles_before(P.entity_events(rows), F.col("period") == "labelled", ["period", ID])
    # A transaction has at most one row of each kind.
    wide = found.groupBy("period", ID).agg(*[F.max(F.when(F.col("kind") == kind, F.col(c))).alias(name)
                                             for kind, names in PROFILE_COLUMNS.items() for name, c in names.items()])
    return rows.select("period", ID).join(wide, ["period", ID], "left")


POINT_IN_TIME_PROFILES_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
t AS (
  SELECT 'labelled' AS period, transaction_id, transaction_dt, card1, addr1, transaction_amt, is_fraud FROM lt
  UNION ALL
  SELECT DISTINCT 'unlabelled', transaction_id, transaction_dt, card1, addr1, transaction_amt, NULL FROM txn_unscored),
j AS (SELECT t.* REPLACE (CASE WHEN isnan(transaction_amt) THEN NULL ELSE transaction_amt END AS transaction_amt), device_info,
             period = 'labelled' AS known FROM t LEFT JOIN txn_identity USING (transaction_id)),
w AS (
  SELECT *, count(*) FILTER (known) OVER c AS cn, count(*) FILTER (known) OVER d AS dn, count(*) FILTER (known) OVER a AS an,
         avg(transaction_amt) FILTER (known) OVER c AS c_mean, stddev_samp(transaction_amt) FILTER (known) OVER c AS c_std,
         max(transaction_amt) FILTER (known) OVER c AS c_max, min(transaction_amt) FILTER (known) OVER c AS c_min,
         avg(is_fraud) FILTER (known) OVER c AS c_fraud, max(transaction_dt) FILTER (known) OVER c AS c_last,
         count(transaction_amt) FILTER (known) OVER d AS d_rows, avg(transaction_amt) FILTER (known) OVER d AS d_mean,
         avg(is_fraud) FILTER (known) OVER d AS d_fraud, avg(is_fraud) FILTER (known) OVER a AS a_fraud
  FROM j WINDOW
    c AS (PARTITION BY card1 ORDER BY transaction_dt, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    d AS (PARTITION BY device_info ORDER BY transaction_dt, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    a AS (PARTITION BY addr1 ORDER BY transaction_dt, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT period, transaction_id, nullif(cn, 0) AS card_rows, c_mean AS card_mean_amt,
       CASE WHEN cn > 0 THEN coalesce(c_std, 0) END AS card_std_amt, c_max AS card_max_amt, c_min AS card_min_amt,
       c_fraud AS card_fraud_rate, c_last AS card_last_dt,
       CASE WHEN device_info IS NOT NULL AND dn > 0 THEN d_rows END AS device_rows,
       CASE WHEN device_info IS NOT NULL THEN d_mean END AS device_mean_amt,
       CASE WHEN device_info IS NOT NULL THEN d_fraud END AS device_fraud_rate,
       CASE WHEN addr1 IS NOT NULL THEN nullif(an, 0) END AS address_rows,
       CASE WHEN addr1 IS NOT NULL THEN a_fraud END AS address_fraud_rate
FROM w"""


def profile_store_build(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Builds all profiles, writes one table per kind, reloads the store and returns it in long form."""
    path = path or scratch_path(spark, "profile-store")
    P.ProfileStore.build(_history(spark, data_dir)).save(path)
    return P.ProfileStore.load(spark, path).long_table()


PROFILE_STORE_BUILD_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
j AS (SELECT lt.*, i.device_info FROM lt LEFT JOIN txn_identity i USING (transaction_id))
SELECT 'card' AS kind, CAST(card1 AS VARCHAR) AS entity, count(*) AS rows, avg(transaction_amt) AS mean_amt,
       coalesce(stddev_samp(transaction_amt), 0) AS std_amt, max(transaction_amt) AS max_amt,
       min(transaction_amt) AS min_amt, avg(is_fraud) AS fraud_rate, max(transaction_dt) AS last_dt
FROM j GROUP BY card1
UNION ALL
SELECT 'device', device_info, count(transaction_amt), avg(transaction_amt), NULL, NULL, NULL, avg(is_fraud), NULL
FROM j WHERE device_info IS NOT NULL GROUP BY device_info
UNION ALL
SELECT 'address', CAST(CAST(addr1 AS BIGINT) AS VARCHAR), count(*), NULL, NULL, NULL, NULL, avg(is_fraud), NULL
FROM j WHERE addr1 IS NOT NULL GROUP BY addr1"""
