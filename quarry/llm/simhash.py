"""Near-duplicates by SimHash fingerprints, searched with BK-trees.

A document's fingerprint has a bit for each bit that most of its word shingles'
hashes have. Fingerprints that differ in few bits are linked. Equal fingerprints
are merged first; the others are searched in shards: the 64 bits are cut into
``max_bits + 2`` bands, and two fingerprints within ``max_bits`` agree in at least
two bands, so a shard for each pair of bands and their values brings every link
together. Each shard grows a BK-tree, whose children are keyed by their Hamming
distance to the parent, and a search follows only edges within the radius.

A shard reports its groups as links to one member, never as pairs. The trees are
not broadcast, because all shards together grow with the corpus; fingerprints
are sent to the task that holds their shard's tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.operators.lookup import broadcast_if_small
from quarry.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of ``text``; 0 without words. Only A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(b" ".join(shingle), HASH_SEED) for shingle in zip(*(words[i:] for i in range(n)))]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    common = bits.sum(axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int(np.packbits(common, bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints by Hamming distance to their parent, joined into groups while they are added."""

    def __init__(self, radius: int):
        self.radius = radius
        self.items: list[int] = []
        self.children: list[dict[int, int]] = []
        self.group: list[int] = []

    def root(self, i: int) -> int:
        """The first-added member of the group of item ``i``."""
        while self.group[i] != i:
            self.group[i] = self.group[self.group[i]]
            i = self.group[i]
        return i

    def add(self, item: int) -> None:
        """Insert ``item`` and join it with every group that has a member within the radius."""
        new, radius, items, children = len(self.items), self.radius, self.items, self.children
        own, near = new, []
        self.group.append(new)
        parent, todo = 0 if items else None, [0] if items else []
        while todo:
            i = todo.pop()
            distance = (items[i] ^ item).bit_count()
            if distance <= radius:
                near.append(i)
            below = children[i]
            if len(below) <= 2 * radius:
                todo += [child for edge, child in below.items() if abs(edge - distance) <= radius]
            else:
                todo += [below[edge] for edge in range(distance - radius, distance + radius + 1) if edge in below]
        for i in near:
            other = self.root(i)
            own, last = min(own, other), max(own, other)
            self.group[last] = own
        while parent is not None:
            distance = (items[parent] ^ item).bit_count()
            if distance not in children[parent]:
                children[parent][distance] = new
                break
            parent = children[parent][distance]
        items.append(item)
        children.append({})


def _shard_keys(fp: Column, max_bits: int) -> Column:
    """(table, value) for every pair of bands of ``fp``."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    keys = []
    for table, (one, two) in enumerate(combinations(masks, 2)):
        mask = int(np.uint64(one | two).astype(np.int64))
        keys.append(F.struct(F.lit(table).alias("table"), fp.bitwiseAND(F.lit(mask)).alias("value")))
    return F.array(*keys)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has distinct, non-NULL values ``fp``. Linked groups are the
    same as if every pair were listed, with at most one link per fingerprint and shard.
    """
    shards = fingerprints.select("fp", F.explode(_shard_keys(F.col("fp"), max_bits)).alias("key")).select(
        F.col("key.table").alias("table"), F.col("key.value").alias("value"), "fp"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)  # the last shard so far, which the next batch may go on with
        for batch in batches:
            rows = np.vstack([np.asarray(column, np.int64) for column in batch.columns])
            held = np.hstack([held, rows])
            starts = np.flatnonzero(np.append(True, (held[:2, 1:] != held[:2, :-1]).any(axis=0)))
            yield linked(held[2], starts, starts[-1])
            held = held[:, starts[-1]:]
        yield linked(held[2], np.zeros(1, int), held.shape[1])

    def linked(fps: np.ndarray, starts: np.ndarray, end: int) -> pa.RecordBatch:
        left, right = [], []
        ends = np.append(starts[1:], end)
        for k in np.flatnonzero(ends - starts > 1):
            tree = BKTree(max_bits)
            members = fps[starts[k]:ends[k]].tolist()
            for fp in members:
                tree.add(fp & 0xFFFFFFFFFFFFFFFF)
            for i, fp in enumerate(members):
                if (root := tree.root(i)) != i:
                    left.append(members[root])
                    right.append(fp)
        return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return shards.repartition("table", "value").sortWithinPartitions("table", "value").mapInArrow(search, "a long, b long")


def fingerprints_of(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row, fp) for every document: its fingerprint as a signed long and a hash that tells the row apart."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(fps.view(np.int64))], ["doc_id", "row", "fp"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    return rows.mapInArrow(add, "doc_id long, row long, fp long")


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, row, fp, component_id, keep_row) for every document.

    ``component_id`` is the smallest doc_id that links of at most ``max_bits``
    bits reach and ``keep_row`` the row hash of that document. Documents without
    words have fingerprint 0 and are linked like any other. A NULL doc_id is
    chosen only if a group has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints_of(docs, shingle_words).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    distinct = marked.groupBy("fp").agg(F.min(order).alias("first"))
    components = connected_components(near_links(distinct.select("fp"), max_bits))
    grouped = distinct.join(components, distinct["fp"] == components["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    firsts = grouped.groupBy("component").agg(F.min("first").alias("keep"))
    kept = grouped.join(firsts, "component").select("fp", "keep")
    return marked.join(kept, "fp").select(
        "doc_id", "row", "fp", F.col("keep.doc_id").alias("component_id"), F.col("keep.row").alias("keep_row")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows that repeat both doc_id and text are one document and stay together.
    """
    groups = near_copy_groups(docs, shingle_words, max_bits)
    dropped = groups.filter("row <> keep_row").select(F.col("row").alias("_dropped")).distinct().checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    return rows.join(broadcast_if_small(dropped), F.col("row") == F.col("_dropped"), "left_anti").select("doc.*")


def simhash_report(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint as 16 hexadecimal digits, component_id) for every document."""
    return near_copy_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
