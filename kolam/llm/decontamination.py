"""Training documents that hold passages of an evaluation set.

A passage is ``window`` neighbouring words of one item.  Texts are winnowed:
each passage is filed under the lowest hash of its ``gram``-word runs, so two
equal passages always meet, whatever surrounds them.  A document passage goes
on only if its hash may occur in the evaluation set, by a bit map of fixed size;
then it is joined by hash and compared word by word, so no chance match stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kolam.llm.frames import column
from kolam.llm.repeats import spaced
from kolam.llm.text_arrays import (
    ascii_lower,
    binary_array,
    byte_table,
    row_slices,
    run_hashes,
    sliding,
    text_buffer,
    word_hashes,
    word_spans,
)

NOT_IN_WORDS = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
#: Bits of the map of evaluation hashes; it never grows beyond these 8 MB.
MAP_BITS = 1 << 26

PASSAGES = "id STRING, text_hash BIGINT, n_words BIGINT, passages ARRAY<STRUCT<start: BIGINT, size: INT, lowest: BIGINT, words: BINARY>>"


def _passages(batches: Iterator[pa.RecordBatch], window: int, gram: int, known: tuple[np.ndarray, list[int]] | None) -> Iterator[pa.RecordBatch]:
    """Each text's word count and passages; with ``known``, only passages that may be in the evaluation set."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        words, counts, found = [], [], []
        for first, last in row_slices(offsets):
            cuts = offsets[first:last + 1]
            part = ascii_lower(data[cuts[0]:cuts[-1]])
            starts, ends, rows = word_spans(part, cuts - cuts[0], NOT_IN_WORDS)
            hashes, length = word_hashes(part, starts, ends), np.diff(rows)
            words.append(length)
            picked = []
            for size in range(1, window + 1) if known is None else known[1]:
                lowest = sliding(run_hashes(hashes, 1, gram), window - gram + 1, np.minimum) if size == window and len(hashes) >= window else run_hashes(hashes, 1, size)
                if known is None and size < window:
                    at = rows[:-1][length == size]
                else:
                    at = np.arange(len(lowest)) if known is None else np.flatnonzero(known[0][lowest >> np.uint64(6) & np.uint64(MAP_BITS // 64 - 1)] >> (lowest & np.uint64(63)) & np.uint64(1))
                row = np.searchsorted(rows, at, side="right") - 1
                fits = at + size <= rows[row + 1]
                picked.append((row[fits], at[fits], np.full(fits.sum(), size), lowest[at[fits]]))
            row, at, size, lowest = (np.concatenate(x) for x in zip(*picked, strict=True)) if picked else [np.empty(0, np.int64)] * 4
            order = np.lexsort((at, row))
            row, at, size, lowest = row[order], at[order], size[order], lowest[order]
            each = np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())
            text, sizes = spaced(part, starts[each], ends[each], size)
            counts.append(np.bincount(row, minlength=last - first))
            found.append((at - rows[row], size, lowest, text, sizes))
        if not found:
            continue
        at, size, lowest, text, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
        passages = pa.StructArray.from_arrays(
            [pa.array(at, pa.int64()), pa.array(size, pa.int32()), pa.array(lowest.astype(np.uint64).view(np.int64)),
             binary_array(text, np.concatenate([[0], np.cumsum(sizes)])).cast(pa.binary())], names=["start", "size", "lowest", "words"])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]), pa.int32()), passages)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(np.concatenate(words), pa.int64()), lists],
                                         names=["id", "text_hash", "n_words", "passages"])


def evaluation_passages(in_documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
                        window: int = 10, gram: int = 5) -> DataFrame:
    """One row per document: which evaluation items it shares a passage with.

    Words are ASCII letters and digits and everything beyond ASCII, A-Z in lower
    case.  An item of fewer than ``window`` words is one passage; a text without
    words, or null, has none; items without an id are left out.  Returns the
    document's id, ``text_hash``, ``n_words``, ``n_hit`` (words inside shared
    passages) and ``items`` (sorted ids as strings).  Documents that repeat an
    id are judged each by its own text; an empty table on either side is fine.
    """
    def narrow(df: DataFrame, key: str) -> DataFrame:
        return df.select(column(key).cast("string").alias("id"), F.xxhash64(column(text)).alias("text_hash"), column(text).alias("text"))

    items = narrow(benchmark, item_id).where("id is not null").mapInArrow(lambda batches: _passages(batches, window, gram, None), PASSAGES)
    filed = items.select("id", F.inline("passages")).groupBy("lowest", "words").agg(F.collect_set("id").alias("items"), F.first("size").alias("size"))
    filed = filed.checkpoint()
    bits = filed.select((F.shiftrightunsigned("lowest", 6) % (MAP_BITS // 64)).alias("word"), F.expr("shiftleft(1L, cast(lowest & 63 as int))").alias("bit"))
    bits = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bit_map = np.zeros(MAP_BITS // 64, np.uint64)
    bit_map[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    sizes = sorted(r[0] for r in filed.select("size").distinct().collect())
    known = in_documents.sparkSession.sparkContext.broadcast((bit_map, sizes))

    found = narrow(in_documents, doc_id).mapInArrow(lambda batches: _passages(batches, window, gram, known.value), PASSAGES)
    each = found.select("id", "text_hash", "n_words", F.posexplode_outer("passages").alias("nth", "passage")).select(
        "id", "text_hash", "n_words", "nth", "passage.start", "passage.size", "passage.words", F.coalesce("passage.lowest", "text_hash").alias("lowest"))
    joined = each.join(filed.drop("size"), ["lowest", "words"], "left")
    per_text = joined.groupBy("id", "text_hash").agg(
        F.first("n_words").alias("n_words"),
        F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.array_sort(F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("size")).alias("end"))))).alias("spans"),
    )
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")), lambda have, span: F.struct(
        (have["n"] + F.greatest(span["end"] - F.greatest(span["start"], have["upto"]), F.lit(0))).alias("n"),
        F.greatest(have["upto"], span["end"]).alias("upto")))["n"]
    id_type = in_documents.select(column(doc_id)).schema[0].dataType
    return per_text.select(F.col("id").cast(id_type).alias(doc_id), "text_hash", "n_words", covered.alias("n_hit"), "items",
                           F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_row")).drop("_row")
