"""Seven-point moving averages over the distinct sale instants, and momentum from them.

By default the series has one point per distinct ``datum`` (the exact instant, not the
day; ``grain="day"`` pools each calendar day); every category and the ``all`` series
share those points. Two plans are used:

* **Momentum** needs only the first 14 and the last 13 points of each series (the
  baseline averages positions 8-14, the recent figure the last seven positions). They
  are picked with a per-group row limit that Spark applies before the shuffle, so the
  work stays parallel even when one group holds most rows.
* **The full moving average** gives every point a global position (range partitioning,
  then per-partition offsets), cuts the series into fixed-size blocks and copies each
  block's last six points into the next block. Each block is then one window task, so
  no single task ever sorts the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.catalog import resolve_categories
from rxlens.operators.common import top_k_per_group, total_of, unit_sums
from rxlens.session import checkpoint_root
from rxlens.sources.ingest import SALES_CTE
from rxlens.sqlparts import NAMES, total_sql, unit_sums_sql, unpivot_sql

ALL_SERIES = "all"
GRAINS = ("instant", "day")
BASELINES = ("early", "previous")


def series_time(grain: str = "instant") -> Column:
    """The time of a series point: the exact sale instant, or its calendar day."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    if grain == "day":
        return F.to_date("datum").cast("timestamp_ntz").alias("datum")
    return F.col("datum")


def instant_points(sales: DataFrame, keys: Sequence[str] = (), categories=None,
                   grain: str = "instant") -> DataFrame:
    """Units per distinct instant (or day) per group: one column per category plus ``all``."""
    cats = resolve_categories(categories)
    return (sales.groupBy(*keys, series_time(grain)).agg(*unit_sums(cats))
            .withColumn(ALL_SERIES, total_of(cats)))


def edge_moving_averages(points: DataFrame, keys: Sequence[str], series: Sequence[str],
                         window: int = 7, baseline_end: int = 14,
                         baseline: str = "early") -> DataFrame:
    """Recent and baseline moving-average figures for each group and series.

    ``ma`` at 1-based position i is the mean of points i-window+1..i, defined from
    position ``window``. ``recent`` averages the defined ``ma`` among the last ``window``
    positions. The ``early`` baseline averages those at positions window+1..baseline_end;
    the ``previous`` baseline the ``window`` positions just before the recent ones. Each
    figure is NULL when no ``ma`` is defined. Output: keys, ``series``, ``recent_avg``,
    ``baseline_avg``.
    """
    if baseline not in BASELINES:
        raise ValueError(f"baseline must be one of {BASELINES}")
    keys = list(keys)
    tail_n = (3 if baseline == "previous" else 2) * window - 1
    head = (top_k_per_group(points, keys, [F.col("datum").asc()], baseline_end, "_k")
            .withColumn("_part", F.lit("head")))
    tail = (top_k_per_group(points, keys, [F.col("datum").desc()], tail_n, "_k")
            .withColumn("_k", -F.col("_k")).withColumn("_part", F.lit("tail")))
    edges = head.unionByName(tail)
    frame = (Window.partitionBy(*keys, "_part").orderBy("_k")
             .rangeBetween(-(window - 1), 0))
    full = F.count(F.lit(1)).over(frame) == window
    with_ma = edges.select(*keys, "_part", "_k",
                           *[F.when(full, F.avg(s).over(frame)).alias(s) for s in series])
    if baseline == "previous":
        in_baseline = ((F.col("_part") == "tail") & (F.col("_k") < -window)
                       & (F.col("_k") >= -2 * window))
    else:
        in_baseline = (F.col("_part") == "head") & (F.col("_k") >= window + 1)
    in_recent = (F.col("_part") == "tail") & (F.col("_k") >= -window)
    figures = with_ma.groupBy(*keys).agg(
        *[F.struct(F.avg(F.when(in_recent, F.col(s))).alias("recent_avg"),
                   F.avg(F.when(in_baseline, F.col(s))).alias("baseline_avg")).alias(s)
          for s in series])
    long = figures.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s)["recent_avg"].alias("recent_avg"),
                 F.col(s)["baseline_avg"].alias("baseline_avg")) for s in series])))
    return long


def growth_from(recent: Column, baseline: Column) -> Column:
    """100 x (recent - baseline) / baseline when baseline > 0, else 0."""
    return (F.when(baseline > 0, F.lit(100.0) * (recent - baseline) / baseline)
            .otherwise(F.lit(0.0)))


def category_momentum(sales: DataFrame, keys: Sequence[str] = (), categories=None,
                      window: int = 7, grain: str = "instant",
                      baseline: str = "early") -> DataFrame:
    """Recent and early moving-average units per category (per group) and their growth."""
    cats = resolve_categories(categories)
    filtered = sales
    for k in keys:
        filtered = filtered.where(F.col(k).isNotNull())
    points = instant_points(filtered, keys, [c.name for c in cats], grain)
    figures = edge_moving_averages(points, keys, [c.name for c in cats], window,
                                   baseline=baseline)
    return figures.select(*keys, F.col("series").alias("category"), "recent_avg",
                          "baseline_avg",
                          growth_from(F.col("recent_avg"), F.col("baseline_avg"))
                          .alias("growth_pct"))


def market_trend(sales: DataFrame, categories=None, window: int = 7, grain: str = "instant",
                 baseline: str = "early") -> DataFrame:
    """One row: recent and early moving average of all units, and Upward or Downward."""
    cats = resolve_categories(categories)
    points = instant_points(sales, (), [c.name for c in cats], grain).select("datum", ALL_SERIES)
    figures = edge_moving_averages(points, (), [ALL_SERIES], window, baseline=baseline)
    up = (F.col("recent_avg").isNotNull() & F.col("baseline_avg").isNotNull()
          & (F.col("recent_avg") > F.col("baseline_avg")))
    return figures.select("recent_avg", "baseline_avg",
                          F.when(up, "Upward").otherwise("Downward").alias("trend"))


def with_position(df: DataFrame, order_col: str, name: str = "pos",
                  num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order_col`` order (values distinct).

    Rows are range-partitioned and sorted, each row takes its index within its partition,
    and a per-partition offset (one row per partition) is added. The partitioned rows are
    checkpointed so that a lost executor cannot reshuffle them between the two uses.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, F.col(order_col))
               .sortWithinPartitions(order_col)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                           .alias("_offset"))
    # One row per partition: a bounded broadcast.
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def moving_average(sales: DataFrame, categories=None, window: int = 7,
                   block_size: int = 1 << 20, grain: str = "instant") -> DataFrame:
    """Trailing ``window``-point mean at every distinct instant, for ``all`` and each category.

    Output ``(series, datum, units, ma)``; ``ma`` is NULL for the first ``window - 1``
    points of each series.
    """
    if block_size < window:
        raise ValueError("block_size must be at least the window length")
    cats = resolve_categories(categories)
    series = [ALL_SERIES, *[c.name for c in cats]]
    points = instant_points(sales, (), [c.name for c in cats], grain)
    placed = with_position(points, "datum").withColumn(
        "_block", F.floor(F.col("pos") / F.lit(block_size)))
    halo = (placed.where(F.col("pos") % F.lit(block_size) >= block_size - (window - 1))
            .withColumn("_block", F.col("_block") + 1).withColumn("_halo", F.lit(True)))
    blocks = placed.withColumn("_halo", F.lit(False)).unionByName(halo)
    frame = Window.partitionBy("_block").orderBy("pos").rowsBetween(-(window - 1), 0)
    defined = F.col("pos") >= window - 1
    with_ma = blocks.select(
        "datum", "_halo",
        *[F.struct(F.col(s).alias("units"), F.when(defined, F.avg(s).over(frame)).alias("ma"))
          .alias(s) for s in series]).where(~F.col("_halo"))
    return with_ma.select("datum", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s)["units"].alias("units"),
                 F.col(s)["ma"].alias("ma")) for s in series]))).select(
        "series", "datum", "units", "ma")


def momentum_sql(keys: str = "", where: str = "", grain: str = "instant", baseline: str = "early") -> str:
    """Reference SQL body (after ``SALES_CTE``): recent and baseline figures per group and
    series over the whole instant or daily series, with plain windows."""
    time = "date_trunc('day', datum)" if grain == "day" else "datum"
    first, last = ("n - 13", "n - 7") if baseline == "previous" else ("8", "14")
    kc = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}, category" if keys else "PARTITION BY category"
    return f""",
points AS (SELECT {kc}{time} AS datum, {unit_sums_sql()} FROM sales {where} GROUP BY {kc}{time}),
long AS (SELECT * FROM {unpivot_sql(f'SELECT *, {total_sql()} AS "{ALL_SERIES}" FROM points',
                                    names=[*NAMES, f'"{ALL_SERIES}"'])}),
ma AS (SELECT {kc}category, row_number() OVER w AS i, COUNT(*) OVER ({part}) AS n,
         CASE WHEN row_number() OVER w >= 7
              THEN AVG(units) OVER ({part} ORDER BY datum ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         END AS ma
       FROM long WINDOW w AS ({part} ORDER BY datum)),
figures AS (SELECT {kc}category, AVG(ma) FILTER (WHERE i > n - 7) AS recent_avg,
              AVG(ma) FILTER (WHERE i BETWEEN {first} AND {last}) AS baseline_avg
            FROM ma GROUP BY {kc}category),
momentum AS (SELECT *, CASE WHEN baseline_avg > 0
                THEN 100.0 * (recent_avg - baseline_avg) / baseline_avg ELSE 0.0 END AS growth_pct
             FROM figures)
"""


# Reference SQL: recent and early moving-average units per category and their growth.
CATEGORY_MOMENTUM_SQL = SALES_CTE + momentum_sql() + f"""
SELECT category, recent_avg, baseline_avg, growth_pct FROM momentum
WHERE category <> '{ALL_SERIES}'"""

# Reference SQL: overall market direction.
MARKET_TREND_SQL = SALES_CTE + momentum_sql() + f"""
SELECT recent_avg, baseline_avg,
  CASE WHEN recent_avg > baseline_avg THEN 'Upward' ELSE 'Downward' END AS trend
FROM momentum WHERE category = '{ALL_SERIES}'"""

# Reference SQL: seven-point trailing mean at every instant, per series.
MOVING_AVERAGE_SQL = SALES_CTE + f""",
points AS (SELECT datum, {unit_sums_sql()} FROM sales GROUP BY datum)
SELECT category AS series, datum, units,
  CASE WHEN row_number() OVER w >= 7
       THEN AVG(units) OVER (PARTITION BY category ORDER BY datum
                             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma
FROM {unpivot_sql(f'SELECT *, {total_sql()} AS "{ALL_SERIES}" FROM points',
                  names=[*NAMES, f'"{ALL_SERIES}"'])}
WINDOW w AS (PARTITION BY category ORDER BY datum)"""
