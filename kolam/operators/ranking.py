"""Ranks and running sums that stay distributed when one key is hot.

``global_positions`` numbers all rows of a frame in a total order without a
single-partition window: rows are range-partitioned on the sort key, numbered
inside each partition, and each partition's offset comes from the per-
partition counts (one small row per partition).

``running_sums`` computes per-key running totals in two levels: rows are
range-partitioned on (key, order) into chunks, totals run inside each chunk,
and each chunk adds the totals of the key's earlier chunks.  A key holding a
third of all rows is then spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kolam.session import checkpoint_root

_PARTITION_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's position in ``order``.

    ``order`` must be a total order (end it with a unique column).  The frame
    is written to the checkpoint folder once so the numbering and the counts
    it is offset by come from the same rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_BITS)
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("long"))
        .drop("_pid", "_mid", "_off")
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank", spread: int = 64, spread_key: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), ranked 1..k.

    Two rounds keep a large group from sorting in one task: rows are first
    spread over ``spread`` sub-groups (by a hash of ``spread_key``, default
    all columns) and cut to their own top ``k``; the final ranking then sees
    at most ``spread * k`` rows per group.
    """
    key = spread_key if spread_key is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    staged = df.withColumn("_spread", F.pmod(key, F.lit(spread)))
    first = Window.partitionBy(*group, "_spread").orderBy(*order)
    kept = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_spread")
    final = Window.partitionBy(*group).orderBy(*order)
    return kept.withColumn(rank, F.row_number().over(final).cast("int")).where(F.col(rank) <= k)


def ordered_chunks(df: DataFrame, key: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_chunk``: rows range-partitioned on (key, order), so each key's rows,
    in order, lie in consecutive chunks and a hot key is spread over several.

    The result is checkpointed so every later use sees the same chunks.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, F.col(key), *order).withColumn("_chunk", F.spark_partition_id()).checkpoint()


def chunk_windows(key: str, order: list[Column]):
    """(window within a key's chunk in order, window over a key's chunk summaries by chunk).

    ``order`` lists ascending sort columns; it must be a total order within a key.
    """
    return (Window.partitionBy(key, "_chunk").orderBy(*order),
            Window.partitionBy(key).orderBy("_chunk"))


def previous_in_order(chunked: DataFrame, key: str, order: list[Column], cols: list[str],
                      prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` (the previous row's value in ``order`` within ``key``) to a
    chunked frame, and ``_first`` (true on a key's first row in its chunk)."""
    local, across = chunk_windows(key, order)
    last = chunked.groupBy(key, "_chunk").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    carried = last.select(key, "_chunk", F.lag("_last").over(across).alias("_carry"))
    staged = chunked.withColumn("_rn", F.row_number().over(local))
    for c in cols:
        staged = staged.withColumn(f"{prefix}{c}", F.lag(c).over(local))
    joined = staged.join(carried, [key, "_chunk"], "left")
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}{c}")))
    return joined.drop("_carry")


def next_in_order(chunked: DataFrame, key: str, order: list[Column], col: str, out: str) -> DataFrame:
    """Add ``out``: the next row's ``col`` in ``order`` within ``key`` (chunked frame)."""
    local, across = chunk_windows(key, order)
    first = chunked.groupBy(key, "_chunk").agg(F.min_by(F.col(col), F.struct(*order)).alias("_first"))
    carried = first.select(key, "_chunk", F.lead("_first").over(across).alias("_next_first"))
    staged = chunked.withColumn("_lead", F.lead(col).over(local)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(local).isNull())
    joined = staged.join(carried, [key, "_chunk"], "left")
    return joined.withColumn(out, F.when(F.col("_is_last"), F.col("_next_first")).otherwise(F.col("_lead"))).drop(
        "_lead", "_is_last", "_next_first")


def running_sums(df: DataFrame, key: str, order: list[Column], sums: dict[str, str],
                 count: str | None = None) -> DataFrame:
    """Per ``key``, running sums in ``order`` (ascending columns, ending in a
    tie-breaker): ``sums`` maps output name to input column; ``count`` names an
    optional 1-based running row number."""
    staged = df.withColumn("_one", F.lit(1)) if count else df
    sums = {**sums, count: "_one"} if count else dict(sums)
    chunked = ordered_chunks(staged, key, order)
    local, across = chunk_windows(key, order)
    frame = local.rowsBetween(Window.unboundedPreceding, 0)
    per_chunk = chunked.groupBy(key, "_chunk").agg(*[F.sum(v).alias(f"_c_{o}") for o, v in sums.items()])
    offsets = per_chunk.select(key, "_chunk", *[
        F.coalesce(F.sum(f"_c_{o}").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_o_{o}")
        for o in sums])
    result = chunked
    for o, v in sums.items():
        result = result.withColumn(f"_r_{o}", F.sum(v).over(frame))
    result = result.join(offsets, [key, "_chunk"], "left")
    for o in sums:
        result = result.withColumn(o, F.col(f"_o_{o}") + F.col(f"_r_{o}"))
    if count:
        result = result.withColumn(count, F.col(count).cast("int"))
    return result.drop("_chunk", "_one", *[f"_r_{o}" for o in sums], *[f"_o_{o}" for o in sums])
