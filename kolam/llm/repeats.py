"""Passages that a document with a smaller id already holds.

A passage is ``length`` neighbouring letters: bytes, or words.  Comparing every
passage of a corpus with every other would shuffle many times its size, so the
search goes in two rounds, and no round sends more than it must:

1. *Samples.*  Each text keeps the positions whose ``gram`` next letters hash
   lowest within some run of ``length - gram + 1`` neighbours.  Every passage
   holds such a position, and equal passages hold the same one.  Samples meet by
   hash; those that a single document has are dropped.
2. *Contexts.*  Around each remaining sample the text of all passages that can
   hold it travels to the sample's part, where the passages are compared.

Exact copies of a whole text are set aside first.  Equal contexts within a task
are settled there, and only one of them travels.  A context
is keyed by well over half a passage, not by the sample alone, so that a phrase
which many documents share spreads over the parts by what surrounds it.  Around
a sample that too many share for one task, the key is made as long as a passage:
each passage travels by itself, as a hash, once for each batch of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kolam.llm.frames import column, shuffle_partitions, spare_names, with_fields, without
from kolam.llm.text_arrays import (
    binary_array,
    gather_ranges,
    in_pieces,
    lanes,
    mix,
    pack,
    row_slices,
    run_hashes,
    text_buffer,
    unpack,
    sliding,
    window_minima,
    word_hashes,
    word_spans,
)

#: Instead of a run of passages: all of them.
COPY = -1
#: A run of passages is stored as its first letter times this, plus its length.
RUN = 1 << 24
#: How many contexts may share a key, and for how many bytes of text there is one part at least.
MOST_CONTEXTS = 1 << 16
PART_BYTES = 8 << 20
#: Samples are counted in one of so many documents.
COUNTED = 16
RESULT = "n_letters BIGINT, n_removed BIGINT, n_spans BIGINT, kept BINARY"


@dataclass(frozen=True)
class RepeatSearch:
    """How passages are cut and compared.

    ``separator`` is a table of the bytes between words; None counts bytes.
    ``compare(hashes, docs)`` gets, for each passage met in one part, hashes of
    its first ``depths`` letters and its document id, and says which passages a
    smaller id has too.
    """

    compare: Callable[[list[np.ndarray], np.ndarray], np.ndarray]
    depths: tuple[int, ...]
    gram: int
    separator: np.ndarray | None = None

    @property
    def length(self) -> int:
        return self.depths[-1]

    @property
    def reach(self) -> int:
        """Of how many passages a sample can be the lowest."""
        return self.length - self.gram + 1

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
        """(letter starts, letter ends, row offsets in letters, hashes, letters per hash)."""
        if self.separator is None:
            at = np.arange(len(data))
            return at, at + 1, offsets, lanes(data), 8
        starts, ends, rows = word_spans(data, offsets, self.separator)
        return starts, ends, rows, word_hashes(data, starts, ends), 1

    def slices(self, batch: pa.RecordBatch, text: str) -> Iterator[tuple]:
        data, offsets = text_buffer(batch.column(text))
        for first, last in row_slices(offsets):
            cuts = offsets[first:last + 1]
            yield first, last, self.cut(data[cuts[0]:cuts[-1]], cuts - cuts[0]), data[cuts[0]:cuts[-1]]

    def sampled(self, batch: pa.RecordBatch) -> list[tuple[np.ndarray, ...]]:
        """(hash, row, place in the row) of the samples, slice by slice."""
        found = []
        for first, _, (_, _, rows, base, covers), _ in self.slices(batch, "text"):
            grams = run_hashes(base, covers, self.gram)
            at = window_minima(grams, self.reach)
            row = np.searchsorted(rows, at, side="right") - 1
            fits = (at + self.gram <= rows[row + 1]) & (rows[row + 1] - rows[row] >= self.length)
            at, row = at[fits], row[fits]
            found.append((grams[at] >> np.uint64(16), row + first, at - rows[row]))
        return found

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each sample occurs that a batch has more than once; without a sample, the bytes of text."""
        for batch in in_pieces(batches, "text"):
            key, count = np.unique(np.concatenate([np.empty(0, np.uint64), *(f[0] for f in self.sampled(batch))]), return_counts=True)
            size = int(np.diff(text_buffer(batch.column("text"))[1]).sum())
            yield pa.RecordBatch.from_arrays([pa.array([None, *key[count > 1].tolist()], pa.int64()), pa.array([size, *count[count > 1].tolist()], pa.int64())], names=["sample", "n"])

    def samples(self, batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
        """Round 1, per task: sample hashes with their places, one block for each part."""
        for batch in in_pieces(batches, "text"):
            if found := self.sampled(batch):
                key, row, at = map(np.concatenate, zip(*found, strict=True))
                docs = batch.column("id").to_numpy()[row]
                lead, many = first_of_groups(key, docs)
                part = np.where(many & ~lead, mix(docs.view(np.uint64) + at.astype(np.uint64)), key) % np.uint64(parts)
                yield from blocks(part, key_high=(key >> np.uint64(32)).astype(np.uint16), key_low=key.astype(np.uint32), id=docs,
                                  text_hash=batch.column("text_hash").to_numpy()[row], at=at.astype(np.uint32), known=many)

    def shared(self, table: pa.Table) -> pa.Table:
        """Round 1, per part: the places of samples that several documents have."""
        got = unpack(table.column("block").to_pylist())
        key = (got["key_high"].to_numpy().astype(np.uint64) << np.uint64(32)) | got["key_low"].to_numpy()
        docs = got["id"].to_numpy()
        order = np.argsort(key)
        starts, sizes = groups(key[order])
        several = np.minimum.reduceat(docs[order], starts) != np.maximum.reduceat(docs[order], starts)
        keep = np.empty(len(key), bool)
        keep[order] = np.repeat(several, sizes)
        keep |= got["known"].to_numpy()
        return pa.table({"id": docs[keep], "text_hash": got["text_hash"].to_numpy()[keep],
                         "place": got["at"].to_numpy()[keep].astype(np.int64)})

    def contexts(self, batches: Iterator[pa.RecordBatch], parts: int, names: tuple[str, ...], common: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Round 2, per task: the text around each shared sample, or the hashes of the passages
        around a ``common`` one, one block for each part."""
        text, doc_id, text_hash, places = names
        for batch in in_pieces(batches, text):
            lists = batch.column(places)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            if not len(ends) or not ends[-1]:
                continue
            values, row_of = lists.flatten().to_numpy(), np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            data, offsets = text_buffer(batch.column(text))
            ids = batch.column(doc_id).cast(pa.int64()).fill_null(0).to_numpy()
            found: list[tuple[np.ndarray, ...]] = []
            for first, last, (starts, stops, rows, base, covers), _ in self.slices(batch, text):
                mine = slice(*np.searchsorted(row_of, [first, last]))
                if mine.start == mine.stop:
                    continue
                row, grams = row_of[mine] - first, run_hashes(base, covers, self.gram)
                row, low, high, key, sample = self.around(base, covers, grams, rows, row, values[mine] + rows[row])
                whole = mix(grams[low] + (high - low).astype(np.uint64))
                for step in range(self.gram, self.reach - 1 + self.length, self.gram):
                    whole = mix(whole * np.uint64(31) + grams[np.minimum(low + step, high - self.gram)])
                passages, split = high - low - self.length + 1, np.isin(grams[sample] >> np.uint64(16), common)
                # Of equal contexts only the first is split; the others are settled by it as they are.
                lead = np.flatnonzero(split)
                lead = lead[ids[row[lead] + first] == smallest_of_groups(whole[lead], ids[row[lead] + first])]
                of, many = np.repeat(lead, passages[lead]), passages[lead]
                begin = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)
                passage = run_hashes(base, covers, self.length)[begin] if len(of) else np.empty(0, np.uint64)
                none = np.zeros(len(of), np.int64)
                found += [(row + first, low - rows[row], passages, key, whole, np.zeros(len(row), np.uint64), starts[low] + offsets[first], stops[high - 1] + offsets[first], split),
                          (row[of] + first, begin - rows[row[of]], none + 1, passage, passage, passage, none, none, none > 0)]
            columns = list(map(np.concatenate, zip(*found, strict=True)))
            known = ids[columns[0]] > smallest_of_groups(columns[4], ids[columns[0]])
            stays = known | ~columns[-1]
            known, (row, first, passages, key, _, passage, start, stop, _) = known[stays], [c[stays] for c in columns]
            docs = ids[row]
            around, ends = gather_ranges(data, start, np.where(known, start, stop))
            part = np.where(known, mix(docs.view(np.uint64) + first.astype(np.uint64)), mix(key)) % np.uint64(parts)
            yield from blocks(part, id=docs, text_hash=batch.column(text_hash).to_numpy()[row], first=first.astype(np.uint32),
                              passages=np.where(known, passages, 0).astype(np.uint32), passage=np.where(known, np.uint64(0), passage), around=binary_array(around, ends))

    def around(self, base: np.ndarray, covers: int, grams: np.ndarray, rows: np.ndarray, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """(row, first letter, end, key, sample) of each sample's contexts: one for the passages that
        begin near it, keyed by what follows it in all of them, and one for the others,
        keyed by what comes before it in all of them.  Only passages whose lowest hash is
        the sample's count."""
        half = self.reach // 2
        lowest = sliding(grams, self.reach, np.minimum)
        begin = at[:, None] - np.arange(self.reach)
        own = (begin >= rows[row][:, None]) & (begin + self.length <= rows[row + 1][:, None])
        own &= lowest[np.clip(begin, 0, len(lowest) - 1)] == grams[at][:, None]
        after, before = run_hashes(base, covers, self.length - half), run_hashes(base, covers, self.gram + half + 1)
        near, far = own[:, :half + 1], own[:, half + 1:]
        out = []
        for some, back, keys, key_back in ((near, 0, after, 0), (far, half + 1, before, half + 1)):
            has = np.flatnonzero(some.any(axis=1))
            newest, oldest = some[has].argmax(axis=1), some.shape[1] - 1 - some[has][:, ::-1].argmax(axis=1)
            out.append((row[has], at[has] - back - oldest, at[has] - back - newest + self.length, keys[at[has] - key_back], at[has]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    def repeated(self, table: pa.Table) -> pa.Table:
        """Round 2, per part: runs of passages that a smaller id has too."""
        got = unpack(table.column("block").to_pylist())
        ids, text_hash, first, settled = (got[c].to_numpy() for c in ("id", "text_hash", "first", "passages"))
        data, offsets = text_buffer(got["around"].combine_chunks() if got["around"].num_chunks != 1 else got["around"].chunk(0))
        hashes, contexts, places = [[] for _ in self.depths], [], []
        for start, end in row_slices(offsets):
            cuts = offsets[start:end + 1]
            _, _, rows, base, covers = self.cut(data[cuts[0]:cuts[-1]], cuts - cuts[0])
            count = np.maximum(np.diff(rows) - self.length + 1, 0)
            context = np.repeat(np.arange(end - start), count)
            place = np.arange(len(context)) - np.repeat(np.cumsum(count) - count, count)
            for depth, into in zip(self.depths, hashes, strict=True):
                into.append(run_hashes(base, covers, depth)[rows[context] + place])
            contexts.append((context + start).astype(np.int32))
            places.append(place.astype(np.int32))
        alone = np.flatnonzero((settled == 0) & (np.diff(offsets) == 0))
        for into in hashes:
            into.append(got["passage"].to_numpy()[alone])
        context, place = np.concatenate([*contexts, alone.astype(np.int32)]), np.concatenate([*places, np.zeros(len(alone), np.int32)])
        hit = np.flatnonzero(self.compare([np.concatenate(h) for h in hashes], ids[context]))
        context, place = context[hit], place[hit]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(context) != 0) | (np.diff(place) != 1)])) if len(hit) else np.empty(0, np.int64)
        run = np.diff(np.append(new, len(hit)))
        known = np.flatnonzero(settled)
        row = np.concatenate([context[new], known])
        begin = np.concatenate([first[context[new]].astype(np.int64) + place[new], first[known].astype(np.int64)])
        return pa.table({"id": ids[row], "text_hash": text_hash[row], "run": begin * RUN + np.concatenate([run, settled[known]])})

    def remove(self, batches: Iterator[pa.RecordBatch], text: str, runs: str, schema: pa.Schema, keep_words: bool) -> Iterator[pa.RecordBatch]:
        """The texts without the letters of repeated passages."""
        for batch in in_pieces(batches, text):
            lists = batch.column(runs)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            values, row_of = lists.flatten().to_numpy(), np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            out: list[tuple[np.ndarray, ...]] = []
            for first, last, (starts, stops, rows, _, _), data in self.slices(batch, text):
                mine = slice(*np.searchsorted(row_of, [first, last]))
                row, value = row_of[mine] - first, values[mine]
                begin = np.where(value == COPY, rows[row], rows[row] + value // RUN)
                end = np.where(value == COPY, rows[row + 1], begin + value % RUN - 1 + self.length)
                begin = np.where((value == COPY) & (end - begin < self.length), end, begin)
                edge = np.zeros(rows[-1] + 1, np.int32)
                np.add.at(edge, begin, 1)
                np.add.at(edge, end, -1)
                gone = np.cumsum(edge[:-1]) > 0
                if keep_words and self.separator is None:
                    gone = whole_words(data, rows, gone)
                total = lambda mask, rows=rows: np.diff(np.concatenate([[0], np.cumsum(mask)])[rows])
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                opens[rows[:-1][rows[:-1] < len(gone)]] = gone[rows[:-1][rows[:-1] < len(gone)]]
                kept = ~gone
                if self.separator is None:
                    left, sizes = data[kept], total(kept)
                else:
                    left, sizes = spaced(data, starts[kept], stops[kept], total(kept))
                out.append((np.diff(rows), total(gone), total(opens), sizes, left))
            letters, removed, spans, sizes, left = (np.concatenate(x) for x in zip(*out, strict=True)) if out else [np.empty(0, np.int64)] * 4 + [np.empty(0, np.uint8)]
            kept = binary_array(left, np.concatenate([[0], np.cumsum(sizes)])).cast(pa.binary())
            carried = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n in schema.names]
            yield pa.RecordBatch.from_arrays([*carried, *(pa.array(x, pa.int64()) for x in (letters, removed, spans)), kept], names=schema.names)


def groups(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, sizes) of the runs of equal values."""
    starts = np.flatnonzero(np.concatenate([[len(ordered) > 0], ordered[1:] != ordered[:-1]]))
    return starts, np.diff(np.append(starts, len(ordered)))


def first_of_groups(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: whether it is its key's one representative (of the smallest id), and
    whether several ids have the key."""
    lead, many = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys):
        order = np.lexsort((docs, keys))
        starts, sizes = groups(keys[order])
        lead[order[starts]] = True
        many[order] = np.repeat(docs[order][starts] != docs[order][starts + sizes - 1], sizes)
    return lead, many


def smallest_of_groups(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row the smallest id that has its key."""
    out = docs.copy()
    if len(keys):
        order = np.argsort(keys)
        starts, sizes = groups(keys[order])
        out[order] = np.repeat(np.minimum.reduceat(docs[order], starts), sizes)
    return out


def blocks(part: np.ndarray, **columns: np.ndarray | pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows of each part as one packed block."""
    order = np.argsort(part.astype(np.uint32), kind="stable")
    starts, sizes = groups(part[order])
    table = pa.table(columns).take(pa.array(order)).combine_chunks()
    packed = [pack(**{n: c.chunk(0) for n, c in zip(table.column_names, table.slice(s, k).columns, strict=True)}) for s, k in zip(starts, sizes, strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array(part[order][starts].astype(np.int32)), pa.array(packed, pa.binary())], names=["part", "block"])


def whole_words(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """The removed bytes without those of words that are not removed whole.

    A word that stays keeps the white space before it.  Characters of three bytes or
    more, as in scripts without spaces, count as a word each.
    """
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    wide, space = data[heads] >= 0xE0, (data[heads] == 32) | (data[heads] - np.uint8(9) < 5)
    first = np.isin(heads, offsets)
    begins = wide | space | first
    begins[1:] |= wide[:-1] | space[:-1]
    unit = np.repeat(np.cumsum(begins) - 1, np.diff(np.append(heads, len(data))))
    space, first = space[begins], first[begins]
    stays = np.bincount(unit, ~gone, len(space)) > 0
    stays[:-1] |= space[:-1] & stays[1:] & ~space[1:] & ~first[1:]
    return gone & ~stays[unit]


def spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, bytes per row) of words joined by one space within each row."""
    joined, offsets = gather_ranges(np.append(data, np.uint8(32)), starts, ends + 1)
    joined[offsets[1:] - 1] = 32
    last = np.cumsum(counts)[counts > 0]
    keep = np.ones(len(joined), bool)
    keep[offsets[last] - 1] = False
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return joined[keep], np.diff(offsets[bounds]) - (counts > 0)


def remove_repeats(docs: DataFrame, search: RepeatSearch, doc_id: str, text: str, keep_words: bool = False) -> DataFrame:
    """``docs`` with what is left of each text (see RESULT); rows without an id stay as they are."""
    spark = docs.sparkSession
    docs = without(docs, ["n_letters", "n_removed", "n_spans", "kept"])
    text_hash, places, of, hashed, value, found_ = spare_names(docs, "text_hash", "places", "of", "hashed", "value", "found")
    rows = docs.withColumn(text_hash, F.xxhash64(column(text)))
    keys = [column(doc_id).cast("long").alias("id"), column(text_hash).alias("text_hash")]

    some = docs.where(F.pmod(F.xxhash64(column(doc_id)), F.lit(COUNTED)) == 0).select(column(text).alias("text"))
    counts = some.mapInArrow(search.counts, "sample BIGINT, n BIGINT").groupBy("sample").agg(F.sum("n").alias("n"))
    counts = counts.where(F.col("sample").isNull() | (F.col("n") * COUNTED > MOST_CONTEXTS)).toArrow()
    size = pc.sum(counts.filter(pc.is_null(counts["sample"]))["n"]).as_py() or 0
    parts = max(shuffle_partitions(spark), -(-size * COUNTED // PART_BYTES))
    common = spark.sparkContext.broadcast(counts["sample"].drop_null().to_numpy().astype(np.uint64))

    def per_part(blocks: DataFrame, function: Callable, name: str) -> DataFrame:
        return blocks.groupBy("part").applyInArrow(lambda table: function(table), f"id BIGINT, text_hash BIGINT, {name} BIGINT")

    def joined(found: DataFrame) -> DataFrame:
        found = found.toDF(of, hashed, value).groupBy(of, hashed).agg(F.collect_list(value).alias(found_))
        both = rows.join(found, (column(doc_id).cast("long") == F.col(of)) & (column(text_hash) == F.col(hashed)), "left")
        return both.select(*map(column, rows.columns), F.col(found_).alias(places))

    texts = rows.where(column(doc_id).isNotNull()).select(*keys, F.xxhash64(F.lit(1), column(text)).alias("second_hash"))
    firsts = texts.groupBy("text_hash", "second_hash").agg(F.min("id").alias("first"))
    copies = texts.join(firsts, ["text_hash", "second_hash"]).where("id > first").select("id", "text_hash", F.lit(COPY).cast("long").alias("run")).distinct()
    def originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, content = batch.column(doc_id).cast(pa.int64()), batch.column(text)
            free = pc.and_(batch.column(places).is_null(), ids.is_valid())
            yield pa.RecordBatch.from_arrays([ids.fill_null(0), batch.column(text_hash), pc.if_else(free, content, pa.scalar(None, content.type))],
                                             names=["id", "text_hash", "text"])

    # Rows are neither filtered nor cut to some columns here, so that all three joins read one shuffle of the texts.
    samples = joined(copies).mapInArrow(lambda batches: search.samples(originals(batches), parts), "part INT, block BINARY")
    with_places = joined(per_part(samples, search.shared, "place"))
    contexts = with_places.mapInArrow(lambda batches: search.contexts(batches, parts, (text, doc_id, text_hash, places), common.value), "part INT, block BINARY")
    with_runs = joined(per_part(contexts, search.repeated, "run").union(copies))
    schema = with_fields(docs, RESULT)
    names = pa.schema([(f.name, pa.null()) for f in schema.fields])
    return with_runs.mapInArrow(lambda batches: search.remove(batches, text, places, names, keep_words), schema)
