"""Feature jobs: per-card history windows and the static per-row transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import log_amount, sanitize, sentinel_impute, time_parts
from ..operators.history import HISTORY_COUNT_WINDOWS, entity_history, finite_or_zero
from ..operators.order import chronological_positions
from ..operators.prefix import running_sums, value_chunks
from ..sources.tables import (AMOUNT, CARD, DEVICE, ID, LABELLED, TIME, read_table, transactions,
                              transactions_with_identity)
from .evaluation import DISTINCT_TXN_SQL, SPLIT_SQL
from .splits import labelled_split

ROLLING_STAT_WINDOWS = (86400, 604800, 2592000)


def velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier transactions of the same card within 1 hour, 1 day and 7 days."""
    txn = transactions(spark, data_dir).select(ID, CARD, TIME)
    return entity_history(txn, count_windows=HISTORY_COUNT_WINDOWS).select(
        ID, CARD, "cnt_3600", "cnt_86400", "cnt_604800")


# A self-join states the frame directly: earlier rows of the card, no older than w seconds.
_EARLIER_JOIN = """FROM lt a LEFT JOIN lt b ON a.card1 = b.card1
  AND (b.transaction_dt < a.transaction_dt
       OR (b.transaction_dt = a.transaction_dt AND b.transaction_id < a.transaction_id))
  AND b.transaction_dt >= a.transaction_dt - {w}"""

VELOCITY_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()}
SELECT a.transaction_id, a.card1,
       count(b.transaction_id) FILTER (WHERE b.transaction_dt >= a.transaction_dt - 3600) AS cnt_3600,
       count(b.transaction_id) FILTER (WHERE b.transaction_dt >= a.transaction_dt - 86400) AS cnt_86400,
       count(b.transaction_id) AS cnt_604800
{_EARLIER_JOIN.format(w=604800)}
GROUP BY a.transaction_id, a.card1"""


def rolling_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std, max and min of the card's earlier amounts over 1, 7 and 30 days."""
    txn = transactions(spark, data_dir).select(ID, CARD, TIME, AMOUNT)
    out = entity_history(txn, stat_windows=ROLLING_STAT_WINDOWS, stat_name="{stat}_{w}")
    return out.select(ID, *[f"{s}_{w}" for w in ROLLING_STAT_WINDOWS for s in ("mean", "std", "max", "min")])


def _stat_sql(w: int) -> str:
    f = f"b.transaction_dt >= a.transaction_dt - {w}"
    return ",\n       ".join([
        f"coalesce(avg(b.transaction_amt) FILTER (WHERE {f}), 0) AS mean_{w}",
        f"coalesce(stddev_pop(b.transaction_amt) FILTER (WHERE {f}), 0) AS std_{w}",
        f"coalesce(max(b.transaction_amt) FILTER (WHERE {f}), 0) AS max_{w}",
        f"coalesce(min(b.transaction_amt) FILTER (WHERE {f}), 0) AS min_{w}"])


ROLLING_AMOUNT_STATS_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()}
SELECT a.transaction_id,
       {_stat_sql(86400)},
       {_stat_sql(604800)},
       {_stat_sql(2592000)}
{_EARLIER_JOIN.format(w=2592000)}
GROUP BY a.transaction_id"""


def time_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the card's previous transaction (0 for its first)."""
    txn = transactions(spark, data_dir).select(ID, CARD, TIME)
    return entity_history(txn, since_last="secs_since_last").select(ID, "secs_since_last")


TIME_SINCE_LAST_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()}
SELECT transaction_id, coalesce(transaction_dt - lag(transaction_dt) OVER
       (PARTITION BY card1 ORDER BY transaction_dt, transaction_id), 0) AS secs_since_last
FROM lt"""


def running_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices the card has used so far, this row included (null is a device)."""
    txn = transactions_with_identity(spark, data_dir).select(ID, CARD, TIME, DEVICE)
    return entity_history(txn, device=DEVICE, devices="devices").select(ID, "devices")


RUNNING_DISTINCT_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
j AS (SELECT lt.transaction_id, lt.card1, lt.transaction_dt, i.device_info
      FROM lt LEFT JOIN txn_identity i USING (transaction_id)),
f AS (SELECT *, row_number() OVER (PARTITION BY card1, device_info ORDER BY transaction_dt, transaction_id) = 1
                AS first_use FROM j)
SELECT transaction_id, sum(first_use::INTEGER) OVER (PARTITION BY card1 ORDER BY transaction_dt, transaction_id
                                                     ROWS UNBOUNDED PRECEDING) AS devices
FROM f"""


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All per-card history features, with every null or non-finite value set to 0."""
    txn = transactions_with_identity(spark, data_dir).select(ID, CARD, TIME, AMOUNT, DEVICE)
    out = entity_history(txn, device=DEVICE, count_windows=HISTORY_COUNT_WINDOWS,
                         stat_windows=HISTORY_COUNT_WINDOWS, since_last="secs_since_last", devices="devices")
    feats = [f"cnt_{w}" for w in HISTORY_COUNT_WINDOWS] + \
        [f"amt_{s}_{w}" for w in HISTORY_COUNT_WINDOWS for s in ("mean", "std", "max", "min")] + \
        ["secs_since_last", "devices"]
    return out.select(ID, *[finite_or_zero(F.col(c)).alias(c) for c in feats])


def _hist_stat_sql(w: int) -> str:
    f = f"b.transaction_dt >= a.transaction_dt - {w}"
    return ",\n       ".join(
        [f"count(b.transaction_id) FILTER (WHERE {f}) AS cnt_{w}"] +
        [f"coalesce({fn}(b.transaction_amt) FILTER (WHERE {f}), 0) AS amt_{s}_{w}"
         for s, fn in (("mean", "avg"), ("std", "stddev_pop"), ("max", "max"), ("min", "min"))])


HISTORY_FEATURES_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
w AS (SELECT a.transaction_id,
       {_hist_stat_sql(3600)},
       {_hist_stat_sql(86400)},
       {_hist_stat_sql(604800)}
{_EARLIER_JOIN.format(w=604800)}
GROUP BY a.transaction_id),
s AS (SELECT transaction_id, coalesce(transaction_dt - lag(transaction_dt) OVER
        (PARTITION BY card1 ORDER BY transaction_dt, transaction_id), 0) AS secs_since_last FROM lt),
j AS (SELECT lt.transaction_id, lt.card1, lt.transaction_dt, i.device_info
      FROM lt LEFT JOIN txn_identity i USING (transaction_id)),
f AS (SELECT *, row_number() OVER (PARTITION BY card1, device_info ORDER BY transaction_dt, transaction_id) = 1
                AS first_use FROM j),
r AS (SELECT transaction_id, sum(first_use::INTEGER) OVER (PARTITION BY card1 ORDER BY transaction_dt,
             transaction_id ROWS UNBOUNDED PRECEDING) AS devices FROM f)
SELECT transaction_id, cnt_3600, cnt_86400, cnt_604800,
       amt_mean_3600, amt_std_3600, amt_max_3600, amt_min_3600,
       amt_mean_86400, amt_std_86400, amt_max_86400, amt_min_86400,
       amt_mean_604800, amt_std_604800, amt_max_604800, amt_min_604800, s.secs_since_last, r.devices
FROM w JOIN s USING (transaction_id) JOIN r USING (transaction_id)"""


def chronological_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position in (time, id) order, globally and within the card."""
    txn = read_table(spark, data_dir, LABELLED)
    glob = chronological_positions(txn).frame.select(ID, F.col("r").alias("global_pos"))
    card = entity_history(transactions(spark, data_dir).select(ID, CARD, TIME), position="card_pos")
    return card.join(glob, ID).select(ID, CARD, "global_pos", "card_pos")


CHRONOLOGICAL_RANK_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()}
SELECT transaction_id, card1,
       row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS global_pos,
       row_number() OVER (PARTITION BY card1 ORDER BY transaction_dt, transaction_id) - 1 AS card_pos
FROM lt"""


def time_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day and day of week on the elapsed-seconds clock, with cyclic encodings."""
    txn = transactions(spark, data_dir).select(ID, TIME)
    return time_parts(txn, TIME).select(ID, "hour", "day", "hour_sin", "hour_cos", "day_sin", "day_cos")


TIME_PARTS_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
p AS (SELECT transaction_id, (floor(transaction_dt / 3600) % 24)::INTEGER AS hour,
             (floor(transaction_dt / 86400) % 7)::INTEGER AS day FROM lt)
SELECT transaction_id, hour, day, sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
       sin(2 * pi() * day / 7.0) AS day_sin, cos(2 * pi() * day / 7.0) AS day_cos FROM p"""


def log_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + amount) per transaction."""
    txn = transactions(spark, data_dir).select(ID, AMOUNT)
    return txn.select(ID, log_amount(F.col(AMOUNT)).alias("log_amt"))


LOG_AMOUNT_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()}
SELECT transaction_id, ln(1 + transaction_amt) AS log_amt FROM lt"""


def sanitize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric column with null, NaN and infinities replaced by 0."""
    return sanitize(transactions(spark, data_dir))


def sentinel_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every double column with null and NaN replaced by -999."""
    return sentinel_impute(transactions(spark, data_dir))


def amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-count amount bins 0-9 within each split (ties in split order); null amounts get null.

    The per-split rank is a chunked running count over (amount, position), so no
    split has to sit in one task.
    """
    return split_deciles(labelled_split(spark, data_dir, [AMOUNT]))


def split_deciles(s: DataFrame) -> DataFrame:
    """(id, split, decile) for a split frame with ``r``, ``split`` and the amount."""
    ranked_src = s.where(F.col(AMOUNT).isNotNull()).select(ID, "split", "r", AMOUNT, F.lit(1).alias("one"))
    ranked_src = value_chunks(ranked_src, AMOUNT)
    ranked = running_sums(ranked_src, ["split"], "_chunk", [AMOUNT, "r"], ["one"])
    m = ranked_src.groupBy("split").agg(F.count(F.lit(1)).alias("m"))
    dec = ranked.join(m, "split").select(
        ID, "split", F.floor(10 * (F.col("cum_one") - 1) / F.col("m")).cast("int").alias("decile"))
    nulls = s.where(F.col(AMOUNT).isNull()).select(ID, "split", F.lit(None).cast("int").alias("decile"))
    return dec.unionByName(nulls)


AMOUNT_DECILE_SQL = f"""WITH {SPLIT_SQL.strip()},
k AS (SELECT transaction_id, split, row_number() OVER (PARTITION BY split ORDER BY transaction_amt, r) - 1 AS k,
             count(*) OVER (PARTITION BY split) AS m
      FROM sp WHERE transaction_amt IS NOT NULL)
SELECT transaction_id, split, floor(10 * k / m)::INTEGER AS decile FROM k
UNION ALL
SELECT transaction_id, split, NULL FROM sp WHERE transaction_amt IS NULL"""
