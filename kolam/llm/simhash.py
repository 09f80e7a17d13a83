"""Near copies by fingerprint: texts whose 64-bit SimHash differs in few bits.

A fingerprint is mapped to the number of one bits in each of its 16 segments.
Changing one bit changes one count by one, so the Manhattan distance between
two count vectors is at most the number of differing bits.  Fingerprints within
two bits therefore share a grid point at most one step from either: each is
filed under the 33 points around it, meets its neighbours there, and the pairs
are checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kolam.llm.frames import column, spare_names
from kolam.llm.graph import smallest_reachable

MAX_BITS = 2
FINGERPRINTS = "id BIGINT, text_hash BIGINT, fingerprint BIGINT"


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The bits that are set in over half the hashes of the text's word shingles; 0 without words."""
    words = text.lower().split()
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    if not len(ends):
        return 0
    last = ends[min(shingle, len(ends)) - 1:].tolist()
    first = [0, *(ends + 1).tolist()][:len(last)]
    digest, ones, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(last)
    for at in range(0, total, 1 << 16):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first[at:at + (1 << 16)], last[at:at + (1 << 16)], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(prints, pa.int64())], names=["id", "text_hash", "fingerprint"])


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values that differ in one or two bits."""
    ones = [F.bit_count(F.shiftrightunsigned("fingerprint", 4 * i).bitwiseAND(15)).cast("long") for i in range(16)]
    # Four bits for each count; each is raised by one so that a step down stays in its place.
    centre = sum((F.shiftleft(n + 1, 4 * i) for i, n in enumerate(ones)), F.lit(0).cast("long"))
    steps = [0, *(s for i in range(16) for s in (1 << 4 * i, -(1 << 4 * i)))]
    filed = prints.select("fingerprint", centre.alias("centre")).select("fingerprint", F.explode(F.array(*[F.col("centre") + F.lit(s).cast("long") for s in steps])).alias("point"))
    a, b = filed.select("point", F.col("fingerprint").alias("a")), filed.select("point", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    # Spark takes the filed rows for as few as the fingerprints and would send small tables of them whole to every task.
    return a.join(b.hint("merge"), "point").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """(id, text_hash, fingerprint, root, component_id) of each document; ``root`` is the smallest fingerprint of its group."""
    narrow = docs.select(column(doc_id).cast("long").alias("id"), F.xxhash64(column(text)).alias("text_hash"), column(text).alias("text"))
    prints = narrow.mapInArrow(lambda batches: _fingerprints(batches, shingle), FINGERPRINTS).checkpoint()
    owners = prints.groupBy("fingerprint").agg(F.min("id").alias("owner"))
    roots = smallest_reachable(links(owners)).withColumnRenamed("node", "fingerprint")
    # All these tables grow with the documents; merge joins keep them out of the driver, which would collect any it broadcasts.
    rooted = owners.join(roots.hint("merge"), "fingerprint", "left").select("fingerprint", "owner", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("owner").alias("component_id"))
    named = rooted.join(smallest.hint("merge"), "root").select("fingerprint", "root", "component_id")
    return prints.join(named.hint("merge"), "fingerprint")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: its fingerprint and the group of near copies it belongs to.

    Words are runs without ASCII white space, A-Z in lower case; a shingle is
    ``shingle`` of them joined by a space, repeats included.  A shorter text is
    one shingle; a text without words, or null, has fingerprint 0 and is linked
    like any other.  Groups follow chains of links of at most two bits.  Returns
    the id, ``text_hash``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id in the group; rows without an id never name a group.
    """
    return _grouped(docs, doc_id, text, shingle).select(
        F.col("id").alias(doc_id), "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near copies.

    Groups are told apart by their fingerprints: ids can be missing or name several texts.
    """
    found = _grouped(docs, doc_id, text, shingle)
    of, hashed = spare_names(docs, "of", "hashed")
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("kept")).select(
        F.col("kept.id").alias(of), F.col("kept.text_hash").alias(hashed))
    own = column(doc_id).cast("long").eqNullSafe(F.col(of)) & (F.xxhash64(column(text)) == F.col(hashed))
    return docs.join(kept, own, "left_semi").dropDuplicates([doc_id, text])
