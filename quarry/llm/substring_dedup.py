"""Removal of word passages that occur earlier in the corpus, found by difference-cover anchors.

Every run of WINDOW words that also starts earlier is removed. To find such runs
without hashing and comparing every one, short windows are hashed only at word
positions that are in COVER modulo PERIOD. COVER is a difference cover: for any
two positions there is a shift below PERIOD that brings both onto it. So two equal
runs always share an anchor at the same place inside them, and only runs around
anchors that occur again are hashed in full (128 bits) and compared.

1. Anchors are sent to the partition of their hash, which reports those found twice.
2. Runs around reported anchors are sent to the partition of their full hash,
   which reports the first place of each.
3. Runs that are not first places are removed from their documents.

What a partition reports goes back packed by the partition of the document.

Both times a task first combines what it has seen, so a passage that a third of
all documents share costs one record per batch. Records travel packed by
partition, about ten bytes each; ``spark.sql.shuffle.partitions`` sets how many
partitions share them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

PLACES = "doc long, tie int, starts binary"
SENT_PLACES = "part int, docs binary, ties binary, sizes binary, at binary"
PACKED = "part int, keys binary, more_keys binary, docs array<long>, ties array<int>, doc_of binary, at binary, known binary"
PACKED_KINDS = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n-1 of ``base`` and of its inverse modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(1 << max(n - 1, 4095).bit_length(), b, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers[base] = tuple(both)
    up, down = _powers[base]
    return up[:n], down[:n]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int, base: int = MULTIPLIERS[0]) -> np.ndarray:
    """Hash of every run of ``size`` words, from the words' hashes."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    up, down = _powers_of(base, len(hashes))
    sums = np.append(np.uint64(0), np.cumsum(hashes * up))
    return (sums[size:] - sums[:-size]) * down[: len(hashes) - size + 1]


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    if not len(sorted_keys[0]):
        return np.empty(0, int)
    new = np.zeros(len(sorted_keys[0]) - 1, bool)
    for keys in sorted_keys:
        new |= keys[1:] != keys[:-1]
    return np.flatnonzero(np.append(True, new))


def _packed(numbers: np.ndarray) -> bytes:
    """``numbers`` (from 0) in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // max(count, 1) or 1}").astype(np.int64)


def _by_byte(keys: np.ndarray) -> bytes:
    """First bytes of all ``keys``, then their second bytes and so on: ascending keys compress better like this."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


class Records:
    """Hashed places: keys (two hashes), document (an index into docs, ties; -1: none), word position, known."""

    def __init__(self, keys, more, docs, ties, doc_of, at, known):
        self.keys, self.more, self.docs, self.ties = keys, more, docs, ties
        self.doc_of, self.at, self.known = doc_of, at, known

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Records:
        """All packed records of a partition."""
        rows = [row for batch in batches for row in batch.to_pylist()]
        first = np.cumsum([0] + [len(row["docs"]) for row in rows])
        counts = [len(row["keys"]) // 8 for row in rows]
        doc_of = [_unpacked(row["doc_of"], n) - 1 for row, n in zip(rows, counts)]

        def joined(parts, kind):
            return np.concatenate([np.empty(0, kind), *parts])

        return cls(
            joined([_from_bytes(row["keys"]) for row in rows], np.uint64),
            joined([_from_bytes(row["more_keys"]) for row in rows], np.uint64),
            joined([np.array(row["docs"], np.int64) for row in rows], np.int64),
            joined([np.array(row["ties"], np.int64) for row in rows], np.int64),
            joined([np.where(x >= 0, x + start, -1) for x, start in zip(doc_of, first)], np.int64),
            joined([_unpacked(row["at"], n).astype(np.int32) for row, n in zip(rows, counts)], np.int32),
            joined([np.unpackbits(np.frombuffer(row["known"], np.uint8), count=n) for row, n in zip(rows, counts)], np.uint8).astype(bool),
        )

    def packed(self, part: np.ndarray) -> pa.RecordBatch:
        """The records as one row for each value of ``part``."""
        order = np.argsort(part, kind="stable")
        rows = []
        for some in np.split(order, _runs(part[order])[1:]) if len(order) else []:
            docs, doc_of = np.unique(self.doc_of[some], return_inverse=True)
            none = int(len(docs) > 0 and docs[0] < 0)
            rows.append((
                int(part[some[0]]), _by_byte(self.keys[some]), _by_byte(self.more[some]) if len(self.more) else b"",
                self.docs[docs[none:]], self.ties[docs[none:]], _packed(doc_of.reshape(-1) + 1 - none),
                _packed(self.at[some]), np.packbits(self.known[some]).tobytes(),
            ))
        columns = zip(*rows) if rows else [[]] * len(PACKED_KINDS)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, PACKED_KINDS)], [c.split()[0] for c in PACKED.split(", ")]
        )

    def places(self, chosen: np.ndarray, parts: int) -> pa.RecordBatch:
        """The ``chosen`` records' positions, packed as one row for each partition of documents."""
        docs, ties, at = self.docs[self.doc_of[chosen]], self.ties[self.doc_of[chosen]], self.at[chosen]
        part = (docs.view(np.uint64) * np.uint64(MULTIPLIERS[0]) >> np.uint64(33)).astype(np.int64) % parts
        order = np.lexsort((ties, docs, part))
        docs, ties, at, part = docs[order], ties[order], at[order], part[order]
        starts = _runs(part, docs, ties)
        sizes = np.diff(np.append(starts, len(docs)))
        rows = []
        for some in np.split(np.arange(len(starts)), _runs(part[starts])[1:]) if len(starts) else []:
            places = at[starts[some[0]] : starts[some[-1]] + sizes[some[-1]]]
            rows.append((
                int(part[starts[some[0]]]), docs[starts[some]].tobytes(), ties[starts[some]].tobytes(), sizes[some].tobytes(), places.astype(np.int32).tobytes(),
            ))
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.int32()] + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], [c.split()[0] for c in SENT_PLACES.split(", ")])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a partition, with all its positions."""
    rows = [row for batch in batches for row in batch.to_pylist()]

    def joined(column: str, kind: type) -> np.ndarray:
        return np.concatenate([np.empty(0, kind), *(np.frombuffer(row[column], kind) for row in rows)])

    sizes = joined("sizes", np.int64)
    docs, ties, at = np.repeat(joined("docs", np.int64), sizes), np.repeat(joined("ties", np.int64), sizes), joined("at", np.int32)
    order = np.lexsort((ties, docs))
    docs, ties, at = docs[order], ties[order], at[order]
    starts = _runs(docs, ties)
    positions = [x.tobytes() for x in np.split(at, starts[1:])] if len(starts) else []
    yield pa.RecordBatch.from_arrays(
        [pa.array(docs[starts]), pa.array(ties[starts], pa.int32()), pa.array(positions, pa.binary())], ["doc", "tie", "starts"]
    )


def anchors(words: np.ndarray) -> np.ndarray:
    """Positions of the anchors of a document with these word hashes."""
    at = np.arange(max(0, len(words) - ANCHOR + 1) if len(words) >= WINDOW else 0)
    return at[np.isin(at % PERIOD, COVER)]


def _send_anchors(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, doc_of, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, text in enumerate(batch["text"]):
            hashes = word_hashes(text.as_py().encode().split())
            found = anchors(hashes)
            keys.append(run_hashes(hashes, ANCHOR)[found])
            doc_of.append(np.full(len(found), i))
            at.append(found)
        keys, doc_of, at = map(np.concatenate, (keys, doc_of, at))
        order = np.argsort(keys, kind="stable")
        keys, doc_of, at = keys[order], doc_of[order], at[order]
        starts = _runs(keys)
        size = np.diff(np.append(starts, len(keys)))
        known = np.repeat(size > 1, size)
        # What occurs twice here needs no partner elsewhere: its places go to any partition, and
        # one record without a place tells the hash's own partition.
        told = keys[starts[size > 1]]
        part = np.where(known, doc_of + at, keys % np.uint64(parts)).astype(np.int64) % parts
        records = Records(
            np.concatenate([np.where(known, np.uint64(0), keys), told]), np.empty(0, np.uint64), np.asarray(batch["doc"]),
            np.asarray(batch["tie"]), np.append(doc_of, np.full(len(told), -1)), np.append(at, np.zeros(len(told), np.int64)),
            np.append(known, np.ones(len(told), bool)),
        )
        yield records.packed(np.append(part, (told % np.uint64(parts)).astype(np.int64)))


def _repeated_anchors(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    records = Records.read(batches)
    place, told = records.doc_of >= 0, records.known
    asked = np.flatnonzero(~(place & told))
    asked = asked[np.argsort(records.keys[asked], kind="stable")]
    starts = _runs(records.keys[asked])
    size = np.diff(np.append(starts, len(asked)))
    again = np.repeat((size > 1) | np.logical_or.reduceat(told[asked], starts) if len(starts) else np.empty(0, bool), size)
    yield records.places(np.concatenate([np.flatnonzero(place & told), asked[again & place[asked]]]), parts)


def _candidates(n_words: int, found: bytes | None) -> np.ndarray:
    """Whether each run of the document has to be compared: it holds a repeated anchor in its first PERIOD places."""
    marks = np.zeros(max(0, n_words - WINDOW + 1) + PERIOD + 1, np.int64)
    at = np.frombuffer(found or b"", np.int32)
    np.add.at(marks, np.maximum(at - PERIOD + 1, 0), 1)
    inside = at + 1 < len(marks)
    np.add.at(marks, at[inside] + 1, -1)
    return np.cumsum(marks)[: max(0, n_words - WINDOW + 1)] > 0


def _send_runs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, more, doc_of, at = ([np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)])
        for i, (text, found) in enumerate(zip(batch["text"], batch["anchors"].to_pylist())):
            if found:
                hashes = word_hashes(text.as_py().encode().split())
                runs = np.flatnonzero(_candidates(len(hashes), found))
                keys.append(run_hashes(hashes, WINDOW)[runs])
                more.append(run_hashes(hashes, WINDOW, MULTIPLIERS[1])[runs])
                doc_of.append(np.full(len(runs), i))
                at.append(runs)
        keys, more, doc_of, at = map(np.concatenate, (keys, more, doc_of, at))
        records = Records(keys, more, np.asarray(batch["doc"]), np.asarray(batch["tie"]), doc_of, at, np.zeros(len(at), bool))
        first = _first_places(records)
        records = Records(keys[first], more[first], records.docs, records.ties, doc_of[first], at[first], records.known[first])
        yield records.packed((records.keys % np.uint64(parts)).astype(np.int64))


def _first_places(records: Records) -> np.ndarray:
    """The record of the first place of each different run."""
    order = np.lexsort((records.at, records.ties[records.doc_of], records.docs[records.doc_of], records.more, records.keys))
    return order[_runs(records.keys[order], records.more[order])]


def _first_runs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    records = Records.read(batches)
    yield records.places(_first_places(records), parts)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, removed = [], [], []
        for text, found, first in zip(batch["text"], batch["anchors"].to_pylist(), batch["firsts"].to_pylist()):
            words = text.as_py().encode().split()
            again = _candidates(len(words), found)
            again[np.frombuffer(first or b"", np.int32)] = False
            ends = np.zeros(len(words) + 1, np.int64)
            starts = np.flatnonzero(again)
            ends[starts] += 1
            ends[starts + WINDOW] -= 1
            gone = np.cumsum(ends)[: len(words)] > 0
            texts.append(b" ".join([word for word, out in zip(words, gone.tolist()) if not out] if len(starts) else words).decode())
            sizes.append(len(words))
            removed.append(int(gone.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages: (doc_id, text, n_words, n_removed).

    A word is removed if a run of 20 words around it also starts earlier: in a
    document with a smaller doc_id, or further up in the same one. All runs are
    judged on the input. Kept words are joined by one blank. NULL text has no
    words, a NULL doc_id is smaller than all others, rows with equal doc_id are
    ordered by a hash of their text, and rows that repeat both are one document.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc"),
        F.xxhash64(text).bitwiseAND(0x7FFFFFFF).cast("int").alias("tie"), text.alias("text"),
    )

    def by_document(send: Callable, source: DataFrame, receive: Callable, name: str) -> DataFrame:
        sent = source.mapInArrow(lambda batches: send(batches, parts), PACKED)
        found = sent.repartitionById(parts, F.col("part")).mapInArrow(lambda batches: receive(batches, parts), SENT_PLACES)
        return found.repartitionById(parts, F.col("part")).mapInArrow(_by_document, PLACES).withColumnRenamed("starts", name)

    repeated = by_document(_send_anchors, rows.select("doc", "tie", "text"), _repeated_anchors, "anchors")
    marked = rows.join(repeated, ["doc", "tie"], "left")
    # With the same columns as the last step, both share one shuffle of the texts.
    firsts = by_document(_send_runs, marked, _first_runs, "firsts")
    return marked.join(firsts, ["doc", "tie"], "left").select("doc_id", "text", "anchors", "firsts").mapInArrow(
        _remove, "doc_id long, text string, n_words long, n_removed long"
    )


def repeated_passages_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every document."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
