"""Profiling aggregates per group and channel: the tables behind the exploration charts.

Everything starts from a long (group..., channel, x) table and reduces with partial
aggregation, so a hot group costs no more shuffle than a cold one. Statistics that
need a second look at the values (box whiskers, histograms, densities) join a small
per-group statistics table back to the values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType


def to_long(df: DataFrame, ids: list[str], channels: list[str]) -> DataFrame:
    """(ids..., channel, x) with x as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in channels])
    return cast.unpivot(ids, channels, "channel", "x")


def approx_quantiles(long_df: DataFrame, group: list[str], probs=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10000) -> DataFrame:
    """n and approximate quantiles (rank error below n / accuracy) per group and channel."""
    q = F.percentile_approx("x", list(probs), accuracy)
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    agg = long_df.groupBy(*group, "channel").agg(F.count("x").alias("n"), q.alias("_q"))
    return agg.select(*group, "channel", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def summary(long_df: DataFrame, group: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation) and max."""
    q = F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = long_df.groupBy(*group, "channel").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        q.alias("_q"),
        F.max("x").alias("max"),
    )
    return agg.select(
        *group, "channel", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
    )


def missing(long_df: DataFrame, group: list[str]) -> DataFrame:
    """nulls, rows and share per group and channel, only channels with a NULL."""
    agg = long_df.groupBy(*group, "channel").agg(F.count_if(F.col("x").isNull()).alias("nulls"), F.count(F.lit(1)).alias("rows"))
    return agg.where(F.col("nulls") > 0).select(*group, "channel", "nulls", "rows", (F.col("nulls") / F.col("rows")).alias("share"))


def histogram(long_df: DataFrame, group: list[str]) -> DataFrame:
    """Equal-width bins per group and channel, bin width from the data.

    Width = min((max - min) / (log2(n) + 1), 2 IQR n^(-1/3)), the first alone when the IQR
    is 0; bins = ceil((max - min) / width) with edges equally spaced from min to max; a
    constant column gets one bin of width 1 around its value. Empty bins are listed.
    """
    keys = [*group, "channel"]
    values = long_df.where(F.col("x").isNotNull())
    stats = values.groupBy(*keys).agg(
        F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
    )
    n, lo, hi = F.col("n").cast("double"), F.col("lo"), F.col("hi")
    iqr = F.col("_q")[1] - F.col("_q")[0]
    sturges = (hi - lo) / (F.log2(n) + 1)
    fd = 2 * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    width = F.when(iqr == 0, sturges).otherwise(F.least(sturges, fd))
    bins = F.when(hi == lo, F.lit(1)).otherwise(F.ceil((hi - lo) / width)).cast("int")
    shaped = stats.select(*keys, "n", "lo", "hi", bins.alias("bins"))
    step = (F.col("hi") - F.col("lo")) / F.col("bins")
    # The quotient is rounded and may miss by one bin; the edges themselves decide.
    near = F.least(F.floor((F.col("x") - F.col("lo")) / step) + 1, F.col("bins"))
    # A row for each group and channel is small; the values then stay where they are.
    guess = values.join(F.broadcast(shaped), keys).select("*", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(near).alias("_b"))
    below = F.col("x") < F.col("lo") + (F.col("_b") - 1) * step
    above = (F.col("x") >= F.col("lo") + F.col("_b") * step) & (F.col("_b") < F.col("bins"))
    placed = F.when(below, F.col("_b") - 1).when(above, F.col("_b") + 1).otherwise(F.col("_b"))
    counts = guess.select(*keys, placed.cast("int").alias("bin")).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("rows"))
    edges = shaped.select(*keys, "lo", "hi", "bins", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin")).select(
        *keys,
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo") - 0.5).otherwise(F.col("lo") + (F.col("bin") - 1) * step).alias("lo"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi") + 0.5)
        .when(F.col("bin") == F.col("bins"), F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * step)
        .alias("hi"),
    )
    return edges.join(counts, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"), "lo", "hi", F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )


def box_stats(long_df: DataFrame, group: list[str]) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR (clamped to data) and outlier counts per group and channel."""
    keys = [*group, "channel"]
    values = long_df.where(F.col("x").isNotNull())
    q = values.groupBy(*keys).agg(
        F.count("x").alias("n"), F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q")
    ).select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    # A row for each group and channel is small; the values then stay where they are.
    fenced = values.join(F.broadcast(q), keys).select(
        *keys, "x", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"), (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hf")
    )
    # A value lies below the low whisker exactly when it lies below the low fence (the
    # whisker is the smallest value at or above the fence), so one pass gives both.
    wh = fenced.groupBy(*keys).agg(
        F.min(F.when(F.col("x") >= F.col("_lf"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("_hf"), F.col("x"))).alias("whisker_high"),
        F.count_if((F.col("x") < F.col("_lf")) | (F.col("x") > F.col("_hf"))).alias("outliers"),
    )
    return q.join(wh, keys).select(
        *keys, "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"), "whisker_low", "whisker_high", "outliers"
    )


def pearson(a: Column, b: Column) -> Column:
    """Pearson r of two columns over rows where both are present; NULL when either is constant."""
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    sxy = F.covar_samp(x, y)
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((sx > 0) & (sy > 0), sxy / (sx * sy))


def correlation_with(df: DataFrame, group: list[str], channels: list[str], label: str) -> DataFrame:
    """r of each channel with `label` per group, ranked ascending (NULL last, ties by name)."""
    aggs = [pearson(F.col(c).cast("double"), F.col(label).cast("double")).alias(c) for c in channels]
    wide = df.groupBy(*group).agg(*aggs)
    long = wide.unpivot(group, channels, "channel", "r")
    w = Window.partitionBy(*group).orderBy(F.col("r").asc_nulls_last(), F.col("channel").asc())
    return long.select(*group, "channel", "r", F.row_number().over(w).cast("int").alias("rank"))


def _pair_sums(x: np.ndarray) -> np.ndarray:
    """For every channel pair (a, b), over the rows of `x` where both are present: their number, the
    mean, squared deviations, minimum and maximum of a, and the product of both deviations."""
    there = ~np.isnan(x)
    with_each = there.astype(float)
    rows = with_each.T @ with_each
    middle = np.where(there, x, 0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
    apart = np.where(there, x - middle, 0)
    sums, count = apart.T @ with_each, np.maximum(rows, 1)
    # Channels as rows: a minimum then runs over neighbouring values.
    there_too, values = np.ascontiguousarray(there.T), np.ascontiguousarray(x.T)
    least, most = np.where(there_too, values, np.inf), np.where(there_too, values, -np.inf)
    gone = np.where(there_too, -np.inf, np.inf)
    low = np.stack([np.maximum(least, g).min(axis=1) for g in gone], axis=1)
    high = np.stack([np.minimum(most, -g).max(axis=1) for g in gone], axis=1)
    squares = (apart**2).T @ with_each - sums**2 / count
    return np.stack([rows, middle[:, None] + sums / count, squares, low, high, apart.T @ apart - sums * sums.T / count])


def _merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sums of two sets of rows taken together."""
    rows = one[0] + other[0]
    share, gap = other[0] / np.maximum(rows, 1), np.where((one[0] > 0) & (other[0] > 0), other[1] - one[1], 0)
    mean = np.where(one[0] > 0, one[1] + gap * share, other[1])
    between = one[0] * share
    return np.stack([
        rows, mean, one[2] + other[2] + gap**2 * between, np.minimum(one[3], other[3]), np.maximum(one[4], other[4]),
        one[5] + other[5] + gap * gap.T * between,
    ])


def _groups(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, np.ndarray]]:
    """The rows of each group of a batch."""
    codes = batch.select(keys).to_pandas().groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
    order = np.argsort(codes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
        if len(rows):
            yield tuple(batch.column(k)[int(rows[0])].as_py() for k in keys), rows


def correlation_pairs(df: DataFrame, group: list[str], channels: list[str]) -> DataFrame:
    """n and r for every unordered channel pair (a before b in `channels`), pairwise complete.

    Tasks sum up all pairs of their rows at once as matrix products; what they send on is one
    small row for each task and group.
    """
    size = len(channels)
    pairs = list(combinations(range(size), 2))
    rows = df.select(*group, *[F.col(c).cast("double").alias(c) for c in channels])
    keys = [rows.schema[g] for g in group]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in channels])
            for key, own in _groups(batch, group):
                sums = _pair_sums(x[own])
                found[key] = _merged(found[key], sums) if key in found else sums
        for key, sums in found.items():
            yield pa.RecordBatch.from_arrays([*(pa.array([k], t) for k, t in zip(key, types)), pa.array([sums.ravel()])], [*group, "sums"])

    def correlated(table: pa.Table) -> pa.Table:
        n, _, squares, low, high, products = reduce(_merged, (np.array(s).reshape(6, size, size) for s in table.column("sums").to_pylist()))
        out = []
        for i, j in pairs:
            known = n[i, j] >= 2 and low[i, j] < high[i, j] and low[j, i] < high[j, i]
            r = float(products[i, j] / np.sqrt(squares[i, j] * squares[j, i])) if known else None
            out.append((channels[i], channels[j], int(n[i, j]), r))
        first = [pa.array([table.column(g)[0].as_py()] * len(out), t) for g, t in zip(group, types)]
        return pa.Table.from_arrays([*first, *(pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.string(), pa.int64(), pa.float64())))], [*group, "a", "b", "n", "r"])

    types = [to_arrow_type(k.dataType) for k in keys]
    partial = rows.mapInArrow(summed, StructType([*keys, StructField("sums", ArrayType(DoubleType()))]))
    result = StructType([*keys, StructField("a", StringType()), StructField("b", StringType()), StructField("n", LongType()), StructField("r", DoubleType())])
    return partial.groupBy(*group).applyInArrow(correlated, result)


def collinear(pairs: DataFrame, group: list[str], threshold: float = 0.9) -> DataFrame:
    """Pairs with |r| above the threshold, ranked per group by r descending."""
    w = Window.partitionBy(*group).orderBy(F.col("r").desc(), F.col("a"), F.col("b"))
    strong = pairs.where(F.abs("r") > threshold)
    return strong.select(*group, "a", "b", "n", "r", F.row_number().over(w).cast("int").alias("rank"))


def class_density(long_df: DataFrame, group: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per group and channel on a grid of `points` points.

    Bandwidth s * n^(-1/5) (s the sample std); the grid spans min - 3 bw to max + 3 bw.
    Tasks sum the kernels of their values at all grid points as arrays, so no row is made for
    a value and a point; one array for each task and group is sent on.
    """
    keys = [*group, "channel"]
    values = long_df.where(F.col("x").isNotNull())
    stats = values.groupBy(*keys).agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    )
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        *keys, "n", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("bw"), "lo", "hi"
    )
    start = F.col("lo") - 3 * F.col("bw")
    step = (F.col("hi") - F.col("lo") + 6 * F.col("bw")) / (points - 1)

    def grid_x(i: Column) -> Column:
        return start + i.cast("double") * step

    shape = [*keys, "n", "bw", "lo", "hi"]
    joined = values.join(stats, keys).select(*shape, "x")
    fields = [joined.schema[c] for c in shape]
    types = [to_arrow_type(f.dataType) for f in fields]

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            all_x = batch.column("x").to_numpy()
            for key, own in _groups(batch, shape):
                _, bw, lo, hi = key[-4:]
                at = lo - 3 * bw + np.arange(points) * ((hi - lo + 6 * bw) / (points - 1))
                x, times = np.unique(all_x[own], return_counts=True)
                found[key] = found.get(key, 0) + np.exp(-0.5 * ((at[:, None] - x) / bw) ** 2) @ times
        for key, sums in found.items():
            yield pa.RecordBatch.from_arrays([*(pa.array([k], t) for k, t in zip(key, types)), pa.array([sums])], [*shape, "sums"])

    partial = joined.mapInArrow(kernels, StructType([*fields, StructField("sums", ArrayType(DoubleType()))]))
    summed = partial.select(*shape, F.posexplode("sums").alias("_p", "_k")).groupBy(*shape, "_p").agg(F.sum("_k").alias("_s"))
    norm = F.col("n") * F.col("bw") * F.lit(math.sqrt(2 * math.pi))
    return summed.select(
        *keys, (F.col("_p") + 1).cast("int").alias("point"), grid_x(F.col("_p")).alias("x"), (F.col("_s") / norm).alias("density")
    )
