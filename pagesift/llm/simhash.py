"""Near-duplicate documents by SimHash fingerprints and covering anchors.

A document's fingerprint has a bit set when more than half of its word shingles'
64-bit hashes have it set, so similar texts get fingerprints that differ in few
bits. To find all pairs within ``max_bits`` without comparing all fingerprints,
their 64 bits are cut into ``max_bits // 2 + 1`` segments; two fingerprints in
reach of each other then differ by at most one bit in some segment. The anchors
of a segment are a covering code: a Hamming code on the first 15 bits, every value
on the rest, so that each segment value has one home anchor at most one bit away.
A fingerprint is copied to the home of every segment value within one bit of its
own. Any linked pair meets at an anchor, and only there are fingerprints compared.

Texts that are null or hold no words have fingerprint zero and link like any
other. Rows that repeat count as documents of their own with equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from pagesift.llm.tables import connected_components, join_counted, written
from pagesift.session import read_table

HASH_SEED = 42
CODE_BITS = 15
#: Parity checks of the Hamming code: bit positions (from 1) whose binary form has the k-th bit set.
CHECKS = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> k & 1) for k in range(4)]
#: Anchors with more fingerprints than this are compared in blocks by several tasks.
BLOCK_ROWS = 20_000
#: Groups up to this size are compared by shifting the whole batch against itself.
SHIFT_ROWS = 32


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text, A-Z in lower case, over shingles of ASCII-space separated words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text, shingle_words: int):
    """Column of fingerprints, as signed 64-bit integers."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        out = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(out.view(np.int64))

    return of(text.cast("binary"))


def home_anchor(value: np.ndarray) -> np.ndarray:
    """The anchor that covers a segment value: its first 15 bits moved to the nearest code word."""
    wrong = sum((np.bitwise_count(value & np.uint64(c)).astype(np.uint64) & np.uint64(1)) << np.uint64(k)
                for k, c in enumerate(CHECKS))
    return np.where(wrong > 0, value ^ (np.uint64(1) << (np.maximum(wrong, 1) - np.uint64(1)).astype(np.uint64)), value)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment of a fingerprint."""
    n = max_bits // 2 + 1
    if not 0 <= max_bits or 64 // n < CODE_BITS:
        raise ValueError("fingerprints can be linked at 0 to 6 differing bits")
    cuts = [round(64 * k / n) for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def at_anchors(fingerprint_rows: DataFrame, max_bits: int) -> DataFrame:
    """Copies of every fingerprint: (anchor, fp), where the anchor also tells the segment."""
    parts = segments(max_bits)

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy().view(np.uint64)
            for k, (first, width) in enumerate(parts):
                own = fp >> np.uint64(first) & np.uint64((1 << width) - 1)
                flips = np.array([0] + [1 << i for i in range(width)], np.uint64)
                anchors = np.sort(home_anchor(own[:, None] ^ flips), axis=1)
                new = np.ones(anchors.shape, bool)
                new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
                rows = np.nonzero(new)[0]
                key = anchors[new].astype(np.int64) * len(parts) + k if width < 60 else anchors[new].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fp[rows].view(np.int64))], ["anchor", "fp"])

    return fingerprint_rows.select("fp").mapInArrow(copies, "anchor long, fp long")


def spanning_links(fp: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that connect what is in reach within one group, one per newly reached fingerprint."""
    a, b = [], []
    rest = fp
    while rest.size:
        open_ends, rest = [rest[0]], rest[1:]
        while open_ends and rest.size:
            x = open_ends.pop()
            near = np.bitwise_count(rest ^ x) <= max_bits
            if near.any():
                found = rest[near]
                a.append(np.full(found.size, x))
                b.append(found)
                open_ends.extend(found)
                rest = rest[~near]
    return a, b


def links_in_groups(group: np.ndarray, fp: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within groups of equal, adjacent ``group`` values."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, group.size])
    few = np.repeat(sizes <= SHIFT_ROWS, sizes)
    small, small_fp = group[few], fp[few]
    a, b = [], []
    for shift in range(1, int(sizes[sizes <= SHIFT_ROWS].max(initial=1))):
        near = (small[shift:] == small[:-shift]) & (np.bitwise_count(small_fp[shift:] ^ small_fp[:-shift]) <= max_bits)
        a.append(small_fp[:-shift][near])
        b.append(small_fp[shift:][near])
    for start, size in zip(starts[sizes > SHIFT_ROWS], sizes[sizes > SHIFT_ROWS]):
        more_a, more_b = spanning_links(fp[start:start + size], max_bits)
        a += more_a
        b += more_b
    a = np.concatenate([np.empty(0, np.uint64), *a]).astype(np.uint64)
    b = np.concatenate([np.empty(0, np.uint64), *b]).astype(np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def link_fingerprints(fingerprint_rows: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other."""
    copies = at_anchors(fingerprint_rows, max_bits)
    # The code has a fixed number of anchors, so the crowded ones are a small table at any input size.
    crowded = (copies.groupBy("anchor").count().filter(F.col("count") > BLOCK_ROWS)
               .select("anchor", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    shared = (copies.join(F.broadcast(crowded), "anchor", "left")
              .withColumn("part", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pair))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # Two fields make one group value; both are needed to tell groups apart.
            rows = np.rec.fromarrays([c.to_numpy() for c in batch.columns], names="anchor,part,fp")
            last = np.flatnonzero((rows.anchor != rows.anchor[-1]) | (rows.part != rows.part[-1]))
            cut = last[-1] + 1 if last.size else 0
            if cut or (waiting and (waiting[-1][-1].anchor, waiting[-1][-1].part) != (rows[0].anchor, rows[0].part)):
                yield groups(np.concatenate([*waiting, rows[:cut]]))
                waiting = []
            waiting.append(rows[cut:])
        if waiting:
            yield groups(np.concatenate(waiting))

    def groups(rows: np.ndarray) -> pa.RecordBatch:
        new = np.r_[False, (rows["anchor"][1:] != rows["anchor"][:-1]) | (rows["part"][1:] != rows["part"][:-1])]
        return links_in_groups(np.cumsum(new), np.ascontiguousarray(rows["fp"]).view(np.uint64), max_bits)

    return (shared.select("anchor", "part", "fp").repartition("anchor", "part")
            .sortWithinPartitions("anchor", "part").mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """Group fingerprints: (fp, n_docs, root, component_id), one row per distinct fingerprint.

    ``marked`` is a written table with ``doc_id`` and ``fp``. ``component_id`` is the
    smallest document id in the group; it is null only if no member has an id. ``root``
    tells the group in any case.
    """
    distinct = written(marked.groupBy("fp").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc")),
                       "fingerprints")
    roots = connected_components(link_fingerprints(distinct, max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    grouped = written(grouped, "grouped-fingerprints")
    first = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"), F.count("*").alias("n_fp"))
    return join_counted(grouped, first, "root", "n_fp", grouped.count()).select("fp", "n_docs", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``."""
    marked = written(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")), "marked-documents")
    found = join_counted(marked, near_duplicate_groups(marked, max_bits), "fp", "n_docs", marked.count())
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    Columns and values of the kept rows are unchanged. Of rows that share the
    smallest id (or have none), exactly one stays.
    """
    whole = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                                fingerprints(F.col("text"), shingle_words).alias("fp")), "fingerprinted-documents")
    marked = whole.select(F.col("doc.doc_id").alias("doc_id"), "row", "fp")
    groups = near_duplicate_groups(marked, max_bits)
    found = join_counted(marked, groups, "fp", "n_docs", marked.count())
    first = (found.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("root").agg(F.min("row").alias("row")))
    return whole.join(first.select("row"), "row", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
