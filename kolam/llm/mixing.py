"""Mixing document sources to target weights.

Each source's documents are dealt into blocks by hash.  A source's target is met
by taking all its blocks as often as they fit and a random choice of them again,
blocks that are large against the target first.  A splitting tree divides each source's blocks among the output shards:
at every node a multivariate hypergeometric draw says how many of each source
go left, so every shard gets a random mix of exactly the right total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kolam.llm.frames import column, given_back, set_aside, shuffle_partitions, spare_names, without

#: Blocks of a source; more make finer shards.
BLOCKS = 4096
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size) with ``target``: a share of all sizes by weight, at most three
    times the source's size; what is cut off goes to the others by weight.

    Weights repeat along the sources in code point order, null last.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1))
    most = F.col("source_size") * MOST_REPEATS
    # Sources that reach their limit first come first; one of them is cut if an even share of the rest exceeds its limit.
    by_limit = everything.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levelled = ranked.withColumn("level", F.when(level * F.col("weight") <= most, level))
    return levelled.select("source", "source_size", F.least(most.cast("double"), F.coalesce(F.max("level").over(everything), F.lit(0.0)) * F.col("weight")).alias("target"))


def choose_blocks(blocks: pd.DataFrame, seed: int) -> pd.DataFrame:
    """How often each block of one source is taken: all as often as they fit, then whatever still fits.

    Blocks of over a tenth of the room left come first, largest first, as others
    would shut them out; the rest follow in random order.  What room then remains
    goes to further copies.  The largest blocks are put last only where that comes
    closer to the target by over a hundredth of the room.
    """
    order = blocks.sort_values("block").sample(frac=1, random_state=seed)
    sizes, target = order["size"].to_numpy(), order["target"].iloc[0]
    total = sizes.sum()
    full = min(int(target // total), MOST_REPEATS) if total else 0
    room = target - full * total
    large = np.flatnonzero(10 * sizes > room)
    large = large[np.argsort(-sizes[large], kind="stable")]
    large = large[sizes[large] <= room]
    small = np.setdiff1d(np.arange(len(sizes)), large)
    tries = []
    for last in range(min(len(large), 10) + 1):
        copies, left = np.full(len(sizes), full), room
        for i in np.tile(np.concatenate([large[last:], small, large[:last]]), MOST_REPEATS - full):
            if 0 < sizes[i] <= left:
                copies[i] += 1
                left -= sizes[i]
        tries.append((left, copies))
        if left * 100 <= room:
            break
    copies = min(tries, key=lambda t: t[0] * 100 // max(room, 1))[1]
    return order.assign(copies=copies)[["source", "block", "copies"]]


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """(shards, sources): a random division of the sources' block counts into shards of even size."""
    if shards == 1:
        return quotas[None]
    half = shards // 2
    left = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals") if quotas.sum() else quotas
    return np.concatenate([split_quotas(left, half, random), split_quotas(quotas - left, shards - half, random)])


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7, shards: int | None = None) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Adds ``size`` (words: runs without ASCII white space), ``source_size``,
    ``target`` (words the source should give) and ``shards``: the output shards
    that get a copy, none if the document is left out.  A null text has size 0
    and is never taken; a null source is a source of its own; rows that repeat
    an id and text are taken alike.  The same rows and seed give the same mix.
    """
    docs = without(docs, ["size", "source_size", "target", "shards"])
    named, block, name, nth = spare_names(docs, "source_key", "block", "name", "nth")
    size: Column = F.coalesce(F.regexp_count(column(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    dealt = docs.select(*map(column, docs.columns), size.alias("size"), F.pmod(F.xxhash64(F.lit(seed), column(doc_id).cast("string"), column(text)), F.lit(BLOCKS)).cast("int").alias(block),
                        F.coalesce(F.concat(F.lit("="), column(source).cast("string")), F.lit("")).alias(named))
    blocks = dealt.groupBy(column(named).alias("source"), column(block).alias("block")).agg(F.sum("size").alias("size")).checkpoint()
    sizes = blocks.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes.withColumn("source", F.nullif("source", F.lit("")))).withColumn("source", F.coalesce("source", F.lit(""))).checkpoint()
    taken = blocks.join(targets, "source").groupBy("source").applyInPandas(lambda part: choose_blocks(part, seed), "source STRING, block INT, copies INT").checkpoint()

    shards = shards or shuffle_partitions(docs.sparkSession)
    quotas = taken.groupBy("source").agg(F.sum("copies").alias("blocks")).orderBy("source").toPandas()
    ends = np.cumsum(split_quotas(quotas["blocks"].to_numpy(np.int64), shards, np.random.default_rng(seed)), axis=0) if len(quotas) else np.zeros((shards, 0))
    place = {s: i for i, s in enumerate(quotas["source"])}

    def to_shards(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("block").sample(frac=1, random_state=seed + 1)
        drawn = np.repeat(np.arange(len(part)), part["copies"])
        random = np.random.default_rng(seed)
        shard = np.searchsorted(ends[:, place[part["source"].iloc[0]]], random.permutation(len(drawn)), side="right")
        lists = np.split(shard[np.argsort(drawn, kind="stable")], np.cumsum(part["copies"])[:-1])
        return pd.DataFrame({"source": part["source"], "block": part["block"], "shards": lists})

    dealt_out = taken.groupBy("source").applyInPandas(to_shards, "source STRING, block INT, shards ARRAY<INT>")
    plan = dealt_out.join(targets, "source").select(F.col("source").alias(name), F.col("block").alias(nth), "source_size", "target", "shards")
    joined = dealt.join(plan, (column(named) == column(name)) & (column(block) == column(nth)))
    return joined.select(*map(column, docs.columns), "size", "source_size", "target", F.when(F.col("size") > 0, F.col("shards")).otherwise(F.array().cast("array<int>")).alias("shards"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7, shards: int | None = None) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its ``shard``, shuffled within it.

    All columns of ``docs`` stay as they are; if one is called ``shard``, the mix's own
    is the last, with underscores added to its name.
    """
    given, names = set_aside(docs, "size", "source_size", "target", "shards")
    shard, copy = spare_names(docs, "shard", "copy")
    copies = plan_mix(given, doc_id, text, source, seed, shards).select(*given_back(given, names), F.posexplode("shards").alias(copy, shard))
    return copies.repartition(shard).sortWithinPartitions(shard, F.xxhash64(F.lit(seed), column(doc_id), F.col(copy))).drop(copy)
