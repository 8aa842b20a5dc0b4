"""Window helpers for keyed, time-ordered series.

`prev_rows(w, n)` is the frame of the n rows just before a row; `last_rows(w, n)` is
the row itself and the n - 1 rows before it.

A series is normally one window partition. `chunk_series` cuts a long series into
fixed-size pieces of consecutive rows plus a halo of the rows just before each piece,
so that every look-back of at most `halo` rows sees exactly the rows it would see on
the whole series, while one very long (hot) series spreads over many tasks. Row
positions are found without a whole-series window: rows are counted per coarse time
bucket, a running sum over that small count table gives each bucket's first position,
and a window over (series, bucket) numbers the rows inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

CHUNK = "_chunk"
CORE = "_core"
POS = "_pos"


def series_window(keys: list[str], ts: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(ts)


def prev_rows(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-n, -1)


def last_rows(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), 0)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def day_number(ts: str) -> Column:
    """Days since 1970-01-01 of a naive timestamp, independent of the session time zone."""
    return F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date"))


def row_positions(df: DataFrame, keys: list[str], ts: str, bucket_days: int = 28) -> DataFrame:
    """Add `_pos`, the 0-based position of each row in its series ordered by `ts`.

    Only windows over (series, time bucket) and over the small bucket-count table are
    used, so no task ever holds a whole series.
    """
    b = "_bucket"
    bucketed = df.withColumn(b, F.floor(day_number(ts) / bucket_days))
    counts = bucketed.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *keys,
        b,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    joined = bucketed.join(offsets, [*keys, b])
    within = Window.partitionBy(*keys, b).orderBy(ts)
    return joined.withColumn(POS, F.col("_off") + F.row_number().over(within) - 1).drop(b, "_off")


def chunk_series(df: DataFrame, keys: list[str], ts: str, halo: int, chunk_rows: int) -> DataFrame:
    """Assign rows to chunks of `chunk_rows` consecutive rows with a look-back halo.

    Each row appears once as a core row (`_core` true) of chunk `_pos div chunk_rows`,
    and again as a halo row of each later chunk whose first `halo` look-back rows it is
    part of. Windows then partition by `keys + ["_chunk"]`, and only core rows are kept
    afterwards.
    """
    if chunk_rows < 1 or halo < 0:
        raise ValueError("chunk_rows must be positive and halo non-negative")
    positioned = row_positions(df, keys, ts)
    core_chunk = F.floor(F.col(POS) / chunk_rows)
    # chunks c such that the row lies in [c*chunk_rows - halo, c*chunk_rows) besides its own
    first_halo_chunk = F.floor((F.col(POS) + halo) / chunk_rows)
    halo_chunks = F.when(
        first_halo_chunk > core_chunk, F.sequence(core_chunk + 1, first_halo_chunk)
    ).otherwise(F.array().cast("array<bigint>"))
    tags = F.concat(
        F.array(F.struct(core_chunk.alias("c"), F.lit(True).alias("core"))),
        F.transform(halo_chunks, lambda c: F.struct(c.alias("c"), F.lit(False).alias("core"))),
    )
    tagged = positioned.select("*", F.explode(tags).alias("_tag"))
    return tagged.select(
        *[c for c in positioned.columns], F.col("_tag.c").alias(CHUNK), F.col("_tag.core").alias(CORE)
    )
