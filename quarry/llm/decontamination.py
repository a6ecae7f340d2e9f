"""Removal of training documents that repeat passages of a benchmark, by suffix arrays.

Each task builds a suffix array over the words of its documents, shard by shard:
the places where a passage could start, in the order of the words that follow. Every
window of WINDOW words of the benchmark is looked up in it by binary search, which
gives all places where it occurs word for word. Places in a row make longer
passages; the longest passage that a document shares with one item is found by
binary search in the benchmark's own suffix array.

A benchmark is small beside its corpus. It goes to the tasks in blocks of bounded
size, one after the other, and documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Benchmark text sent to the tasks at once, and words of documents in one suffix array.
BLOCK_BYTES = 4_000_000
SHARD_WORDS = 1_000_000

# Words are runs of letters, digits and everything beyond ASCII, with A-Z lower-cased.
PARTED = bytes.maketrans(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), b" " * (0x30 + 0x27 + 5))
OPENINGS = 1 << 22  # size of the table of two-word openings

PASSAGE = "struct<item:string,start:int,words:int>"
OVERLAP = f"struct<n_words:bigint,passages:array<struct<start:int,end:int>>,items:array<string>,longest:{PASSAGE}>"
OVERLAP_KIND = pa.struct([
    ("n_words", pa.int64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string())),
    ("longest", pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32())])),
])


def words_of_text(text: str) -> list[bytes]:
    return text.encode().lower().translate(PARTED).split()


def _opening(words: np.ndarray) -> np.ndarray:
    """Where the first two words of each row stand in the table of openings."""
    return (words[..., 0].astype(np.int64) * 0x9E3779B1 + words[..., 1]) % OPENINGS


def _as_text(rows: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings of the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").reshape(-1)


@dataclass
class Benchmark:
    """A block of benchmark items as word codes (from 1; each item ends with 0), with its windows and suffix array."""

    codes: dict[bytes, int]
    names: list[str]
    text: np.ndarray
    item_of: np.ndarray
    order: np.ndarray
    # Different windows in order; those of shorter items are filled up with 0. ``owners[first[i] : first[i + 1]]`` have window i.
    windows: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    openings: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[str, str]]) -> Benchmark:
        codes: dict[bytes, int] = {}
        text, item_of, windows, owners = [], [], [], []
        for number, (_, words) in enumerate(items):
            item = [codes.setdefault(word, len(codes) + 1) for word in words_of_text(words)]
            text += [*item, 0]
            item_of += [number] * (len(item) + 1)
            if item:
                padded = np.array(item + [0] * (WINDOW - len(item)), np.int64)
                windows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW))
                owners += [number] * len(windows[-1])
        every = np.vstack([np.zeros((0, WINDOW), np.int64), *windows])
        owned = np.array(owners, np.int64)
        _, one, same = np.unique(_as_text(every), return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([same.reshape(-1), owned], axis=1), axis=0) if len(every) else np.zeros((0, 2), np.int64)
        openings = np.zeros(OPENINGS, bool)
        windows = every[one]
        openings[_opening(windows)] = True
        return cls(
            codes, [name for name, _ in items], np.array(text, np.int64), np.array(item_of, np.int64), _suffix_order(np.array(text, np.int64)),
            windows, (windows > 0).sum(axis=1), np.searchsorted(pairs[:, 0], np.arange(len(one) + 1)), pairs[:, 1], openings,
        )

    def longest_match(self, words: np.ndarray) -> tuple[int, int]:
        """(length, item) of the longest start of ``words`` that an item holds."""
        wanted = words.tolist()
        low, high = 0, len(self.order)
        while low < high:
            middle = (low + high) // 2
            at = self.order[middle]
            if self.text[at : at + len(wanted)].tolist() < wanted:
                low = middle + 1
            else:
                high = middle
        best = (0, 0)
        for near in self.order[max(0, low - 1) : low + 1]:
            there = self.text[near : near + len(words)]
            differ = np.flatnonzero((there != words[: len(there)]) | (there == 0))
            size = int(differ[0]) if len(differ) else len(there)
            if size > best[0]:
                best = (size, int(self.item_of[near]))
        return best


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order, by doubling the number of words that are in order."""
    if not len(text):
        return np.zeros(0, np.int64)
    rank, done = np.unique(text, return_inverse=True)[1].reshape(-1).astype(np.int64), 1
    while done < len(text) and rank.max() < len(text) - 1:
        later = np.append(rank[done:] + 1, np.zeros(done, np.int64))
        rank = np.unique(rank * (len(text) + 1) + later, return_inverse=True)[1].reshape(-1)
        done *= 2
    return np.argsort(rank, kind="stable")


def _places(text: np.ndarray, tests: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """(window, start) of every occurrence of a benchmark window in ``text``, a shard's word codes."""
    padded = np.append(text, np.zeros(WINDOW, np.int64))
    # One-word items open with their word and whatever follows, so all places of known words are kept for them.
    opens = tests.openings[_opening(np.stack([padded[:-WINDOW], padded[1 : 1 - WINDOW]], axis=1))]
    single = tests.windows[tests.sizes == 1, 0]
    starts = np.flatnonzero((text > 0) & (opens | np.isin(text, single)))
    suffixes = _as_text(padded[starts[:, None] + np.arange(WINDOW)])
    order = np.argsort(suffixes, kind="stable")
    suffixes, starts = suffixes[order], starts[order]
    beyond = np.where(np.arange(WINDOW) < tests.sizes[:, None], tests.windows, 0xFFFFFFFF)
    low = np.searchsorted(suffixes, _as_text(tests.windows), "left")
    found = np.searchsorted(suffixes, _as_text(beyond), "right") - low
    window = np.repeat(np.arange(len(found)), found)
    return window, starts[np.repeat(low - (np.cumsum(found) - found), found) + np.arange(len(window))]


def _shard_overlaps(words: list[list[bytes]], tests: Benchmark) -> list[tuple[list[tuple[int, int]], list[str], tuple | None]]:
    """(passages, items, longest) of each document of a shard."""
    sizes = np.array([len(some) for some in words], np.int64)
    ends = np.cumsum(sizes + 1)
    code = tests.codes.get
    text = np.fromiter((c for some in words for c in (*map(code, some, repeat(0)), 0)), np.int64, int(ends[-1]) if len(ends) else 0)
    window, start = _places(text, tests)
    order = np.lexsort((window, start))
    window, start = window[order], start[order]
    doc = np.searchsorted(ends, start, "right")
    found = [([], [], None)] * len(words)
    cuts = np.flatnonzero(np.diff(doc)) + 1
    for some in np.split(np.arange(len(doc)), cuts) if len(doc) else []:
        number = int(doc[some[0]])
        begin = int(ends[number] - sizes[number] - 1)
        at, until = start[some], np.maximum.accumulate(start[some] + tests.sizes[window[some]])
        new = np.flatnonzero(np.append(True, at[1:] > until[:-1]))
        passages = [(int(a), int(b)) for a, b in zip(at[new], until[np.append(new[1:], len(at)) - 1])]
        used = np.unique(window[some])
        items = sorted({tests.names[i] for w in used for i in tests.owners[tests.first[w] : tests.first[w + 1]]})
        longest = (0, 0, 0)
        for a, b in passages:
            for place in range(a, b):
                if b - place <= longest[0]:
                    break
                size, item = tests.longest_match(text[place:b])
                if size > longest[0]:
                    longest = (size, item, place - begin)
        size, item, place = longest
        found[number] = ([(a - begin, b - begin) for a, b in passages], items, (tests.names[item], place, size))
    return found


def _merged(passages: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(passages):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def overlap_with(tests: Benchmark, text: Column, earlier: Column) -> Column:
    """What each whole ``text`` shares with a block of the benchmark, added to what ``earlier`` blocks gave."""

    @F.arrow_udf(OVERLAP)
    def overlap(texts: pa.Array, before: pa.Array) -> pa.Array:
        results, waiting, held = [], [], 0

        def search() -> None:
            for words, (passages, items, longest) in zip(waiting, _shard_overlaps(waiting, tests)):
                results.append({"n_words": len(words), "passages": passages, "items": items, "longest": longest})
            waiting.clear()

        for value in texts:
            waiting.append(words_of_text(value.as_py() or ""))
            held += len(waiting[-1])
            if held >= SHARD_WORDS:
                search()
                held = 0
        search()
        for result, old in zip(results, before.to_pylist()):
            if old is not None and old["items"]:
                result["passages"] = _merged([*result["passages"], *((p["start"], p["end"]) for p in old["passages"])])
                result["items"] = sorted({*result["items"], *old["items"]})
                if result["longest"] is None or old["longest"]["words"] >= result["longest"][2]:
                    result["longest"] = tuple(old["longest"].values())
            result["passages"] = [{"start": a, "end": b} for a, b in result["passages"]]
            if result["longest"] is not None:
                result["longest"] = dict(zip(("item", "start", "words"), result["longest"]))
        return pa.array(results, OVERLAP_KIND)

    return overlap(text, earlier)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's (item_id, text) in blocks of about BLOCK_BYTES."""
    block, size = [], 0
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").filter("text is not null")
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_overlap(docs: DataFrame, benchmark: DataFrame, name: str = "overlap") -> DataFrame:
    """``docs`` with what each document shares with the texts of ``benchmark`` (item_id, text).

    The new column ``name`` holds ``n_words``, the ``passages`` (first word and word after the last) that occurrences of
    10-word windows cover, the ids of the ``items`` that have these windows, and the ``longest`` passage that one item
    has word for word. An item of fewer words is one window. NULL and empty texts, of documents and items, have no words
    and share nothing; items with the same id are one item, and a NULL item_id is an empty one. Repeated documents each
    get their result, and without benchmark rows no document shares anything.
    """
    overlap = F.lit(None).cast(OVERLAP)
    for block in [*_blocks(benchmark)] or [[]]:
        overlap = overlap_with(Benchmark.build(block), F.col("text"), overlap)
    return docs.withColumn(name, overlap)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    return with_overlap(docs, benchmark, "_overlap").filter(F.size("_overlap.items") == 0).drop("_overlap")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: (doc_id, n_words, n_hit, n_items, items_sha256, contaminated, longest)."""
    hit = F.aggregate("overlap.passages", F.lit(0).cast("bigint"), lambda total, p: total + p["end"] - p["start"])
    return with_overlap(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), hit.alias("n_hit"), F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), F.col("overlap.longest").alias("longest"),
    )
