"""Per-entity history features over earlier rows in ``(time, id)`` order.

All features look only at the entity's earlier rows, so appending later rows
never changes an earlier value (no leakage).

* ``cnt_{w}``: earlier rows at most ``w`` seconds old. The lower bound is
  inclusive, the row itself is excluded, earlier rows in the same second count.
* amount statistics over the same frame (mean, population std, max, min; 0 when
  the frame has no non-null amount);
* seconds since the previous row (0 for the first row and same-second rows);
* a running count of distinct devices including the current row (null counts
  as a value), and the row's 0-based position within its entity.

**Counts as running totals.** A row enters its windows at its own second and
leaves window ``w`` at ``time + w + 1``. With one event for each, the running
total of entries less leavings is the count, so a row costs the same however
many rows its window holds.

**Amount statistics from blocks.** Time is cut into blocks as long as the window.
A window then holds the end of the block before the row's own, from ``time - w`` on,
and the start of its own block up to the row. Both are running aggregates, one
backwards and one forwards in time, so again a row costs the same whatever its
window holds, and nothing is ever subtracted. Counts over the same windows come with them.

**Hot entities.** A card that holds a large share of all rows would make one
window partition huge. For running totals (counts, position, distinct devices,
previous time), entities above ``hot_rows`` rows are split into time chunks, which
add the totals of earlier chunks, taken from a small per-(entity, chunk) table.
Blocks split an entity by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import AMOUNT, CARD, DEVICE, ID, TIME

DEFAULT_HOT_ROWS = 5_000


def _hot_table(base: DataFrame, entity: str, time: str, hot_rows: int) -> DataFrame:
    """(entity, _t0, _t1, _len) for entities with more than ``hot_rows`` rows.

    The chunk length spreads the entity's time span over about ``rows / hot_rows``
    chunks, but is never shorter than 1 s.
    At most ``rows_total / hot_rows`` entities qualify, which bounds the table.
    """
    stats = base.groupBy(entity).agg(F.count(F.lit(1)).alias("_n"), F.min(time).alias("_t0"),
                                     F.max(time).alias("_t1"))
    hot = stats.where(F.col("_n") > hot_rows)
    span = (F.col("_t1") - F.col("_t0") + 1).cast("double")
    pieces = F.ceil(F.col("_n") / F.lit(hot_rows))
    length = F.greatest(F.ceil(span / pieces), F.lit(1)).cast("long")
    return hot.select(entity, "_t0", "_t1", length.alias("_len"))


def _window_stats(rows: DataFrame, entity: str, time: str, key: str, amount: str, windows: tuple[int, ...]) -> DataFrame:
    """``key``, ``entity`` and for each window ``w`` the columns ``{count,mean,std,max,min}_{w}`` over the earlier rows.

    The count includes rows without an amount; the statistics are null where there is no amount.
    """
    length, block = F.col("_w"), F.floor(F.col(time) / F.col("_w")).cast("long")
    event = lambda block, at, x, own: F.struct(block.alias("_block"), at.alias("_at"), x.cast("double").alias("_x"), F.lit(own).alias("_own"))
    events = rows.withColumn("_w", F.explode(F.array(*[F.lit(w).cast("long") for w in windows]))).select(key, entity, "_w", F.inline(F.array(
        event(block, F.col(time), F.col(amount), True), event(block - 1, F.col(time) - length, F.lit(None), False))))
    inside = Window.partitionBy(entity, "_w", "_block")
    before = inside.orderBy("_at", key).rowsBetween(Window.unboundedPreceding, -1)
    since = inside.orderBy(F.desc("_at"), F.desc("_own")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = {"_rows": F.count_if("_own"), "_n": F.count("_x"), "_sum": F.sum("_x"), "_var": F.var_pop("_x"),
             "_max": F.max("_x"), "_min": F.min("_x")}
    parts = events.select(key, entity, "_w", *[F.when(F.col("_own"), f.over(before)).otherwise(f.over(since)).alias(c)
                                               for c, f in parts.items()])
    out = [F.first(entity).alias(entity)]
    for w in windows:
        rows_, n, own, var, high, low = (F.when(length == w, F.col(c)) for c in ("_rows", "_n", "_sum", "_var", "_max", "_min"))
        total, mean = F.nullif(F.sum(n), F.lit(0)), own / F.nullif(n, F.lit(0))
        apart = F.max(mean) - F.min(mean)
        out += [F.sum(rows_).alias(f"count_{w}"), (F.sum(own) / total).alias(f"mean_{w}"),
                F.sqrt((F.sum(n * var) + apart * apart * F.min(n) * F.max(n) / total) / total).alias(f"std_{w}"),
                F.max(high).alias(f"max_{w}"), F.min(low).alias(f"min_{w}")]
    return parts.groupBy(key).agg(*out)


def entity_history(df: DataFrame, entity: str = CARD, time: str = TIME, key: str = ID,
                   amount: str | None = AMOUNT, device: str | None = None,
                   count_windows: tuple[int, ...] = (), stat_windows: tuple[int, ...] = (),
                   stats: tuple[str, ...] = ("mean", "std", "max", "min"),
                   count_name: str = "cnt_{w}", stat_name: str = "amt_{stat}_{w}",
                   since_last: str | None = None, devices: str | None = None,
                   position: str | None = None, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """History features for every row of ``df`` (one row per ``key``).

    Returns ``key``, ``entity`` and the requested feature columns. Rows with a
    null entity get 0 for every feature (and a null position).
    """
    cols = [key, entity, time] + ([amount] if amount and stat_windows else []) + \
        ([device] if device and devices else [])
    base = df.select(*dict.fromkeys(cols)).withColumn(time, F.col(time).cast("long"))
    valid = base.where(F.col(entity).isNotNull())
    totalled = [w for w in dict.fromkeys(count_windows) if w not in stat_windows]

    # The hot table has at most rows/hot_rows entries; AQE broadcasts it when its measured size allows.
    tagged = valid.join(_hot_table(valid, entity, time, hot_rows), entity, "left")

    if devices:
        firsts = (valid.groupBy(entity, device).agg(F.min(F.struct(time, key)).alias("_f"))
                  .select(F.col(f"_f.{key}").alias(key), F.lit(1).alias("_first_dev")))
        tagged = tagged.join(firsts, key, "left").withColumn("_first_dev", F.coalesce("_first_dev", F.lit(0)))
    else:
        tagged = tagged.withColumn("_first_dev", F.lit(0))

    # One event for the row itself (_left is null) and one for each window that it leaves.
    # The chunk number is 0 except for hot entities.
    is_row = F.col("_left").isNull()
    chunk = F.coalesce(F.floor((F.col(time) - F.col("_t0")) / F.col("_len")), F.lit(0)).cast("long")
    own = (tagged.withColumn("_left", F.explode(F.array(F.lit(None).cast("long"), *map(F.lit, totalled))))
           .withColumn(time, F.col(time) + F.coalesce(F.col("_left") + 1, F.lit(0)))
           .where(is_row | F.col("_t1").isNull() | (F.col(time) <= F.col("_t1")))
           .withColumns({"_chunk": chunk, "_own": is_row}))
    change = {w: F.when(F.col("_own"), 1).when(F.col("_left") == w, -1).otherwise(0) for w in totalled}

    # Totals of earlier chunks, per (hot entity, chunk).
    chunk_tot = own.where(F.col("_t0").isNotNull()).groupBy(entity, "_chunk").agg(
        F.count(F.when(is_row, 1)).alias("_c_rows"), F.sum(F.when(is_row, F.col("_first_dev"))).alias("_c_dev"),
        F.max(F.when(is_row, F.col(time))).alias("_c_max"), *[F.sum(c).alias(f"_c_{w}") for w, c in change.items()])
    before = Window.partitionBy(entity).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_tot.select(
        entity, "_chunk",
        F.coalesce(F.sum("_c_rows").over(before), F.lit(0)).alias("_o_rows"),
        F.coalesce(F.sum("_c_dev").over(before), F.lit(0)).alias("_o_dev"),
        F.max("_c_max").over(before).alias("_o_max"),
        *[F.sum(f"_c_{w}").over(before).alias(f"_o_{w}") for w in totalled])

    rows = own.join(offsets, [entity, "_chunk"], "left")
    part = [entity, "_chunk"]
    by_row = Window.partitionBy(*part).orderBy(time, is_row, key)  # leavings come before the second's rows
    running = by_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    feats: list[Column] = []
    for w in totalled:
        count = F.coalesce(f"_o_{w}", F.lit(0)) + F.sum(change[w]).over(running) - 1
        feats.append(count.cast("long").alias(count_name.format(w=w)))
    if since_last:
        earlier = by_row.rowsBetween(Window.unboundedPreceding, -1)
        prev = F.coalesce(F.max(F.when(is_row, F.col(time))).over(earlier), F.col("_o_max"))
        feats.append(F.coalesce(F.col(time) - prev, F.lit(0)).cast("long").alias(since_last))
    if position:
        own_run = F.sum(F.col("_own").cast("long")).over(running)
        feats.append((F.coalesce("_o_rows", F.lit(0)) + own_run - 1).cast("long").alias(position))
    if devices:
        dev_run = F.sum(F.when(F.col("_own"), F.col("_first_dev")).otherwise(0)).over(running)
        feats.append((F.coalesce("_o_dev", F.lit(0)) + dev_run).cast("long").alias(devices))

    out = rows.select(key, entity, "_own", *feats).where("_own").drop("_own")
    if stat_windows:
        found = _window_stats(valid, entity, time, key, amount, tuple(dict.fromkeys(stat_windows)))
        found = found.select(key, entity, *[F.col(f"count_{w}").alias(count_name.format(w=w)) for w in dict.fromkeys(count_windows)
                                            if w not in totalled],
                             *[F.coalesce(f"{s}_{w}", F.lit(0.0)).alias(stat_name.format(stat=s, w=w)) for w in stat_windows for s in stats])
        out = out.join(found.drop(entity), key) if feats else found
    feat_names = [*[count_name.format(w=w) for w in count_windows], *[stat_name.format(stat=s, w=w) for w in stat_windows for s in stats],
                  *[c for c in (since_last, position, devices) if c]]
    if not feat_names:
        return out
    out = out.select(key, entity, *feat_names)
    nulls = base.where(F.col(entity).isNull()).select(
        key, entity,
        *[(F.lit(None) if c == position else F.lit(0)).cast(out.schema[c].dataType).alias(c) for c in feat_names])
    return out.unionByName(nulls)


HISTORY_COUNT_WINDOWS = (3600, 86400, 604800)


def card_history_features(df: DataFrame, entity: str = CARD, device: str = DEVICE,
                          hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The full model feature set: counts and amount statistics over 1 h, 1 d, 7 d,
    seconds since the last row and running distinct devices, all finite."""
    return entity_history(
        df, entity=entity, device=device, count_windows=HISTORY_COUNT_WINDOWS,
        stat_windows=HISTORY_COUNT_WINDOWS, since_last="secs_since_last", devices="devices",
        hot_rows=hot_rows)


def finite_or_zero(c: Column) -> Column:
    """Null, NaN and infinities become 0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0)).otherwise(c)
