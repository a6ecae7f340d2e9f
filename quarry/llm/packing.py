"""Packing token sequences of one length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. The
lengths of all pieces, rounded up to ``UNIT`` tokens, make a histogram of at most
capacity / UNIT classes, and the cutting-stock linear program says which classes
share a sequence and how often. Short pieces, which would lose much by rounding, are
first put together by ``UNIT`` of one length, which need none. Pieces are then ranked inside their class, and a
piece's rank tells its sequence: the program sees only the histogram, the pieces
never leave Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.cutting_stock import plan_patterns
from quarry.llm.running import running_totals
from quarry.llm.tokens import text_encoder, tokenizer_file
from quarry.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
UNIT = 8


def token_pieces(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = True, special_as_text: bool = False) -> DataFrame:
    """Documents as token pieces: (doc_id, start, length, ids_crc32, doc_tokens[, ids]).

    Each whole text (NULL: empty) is encoded and closed by ``end_id``, then cut
    every ``capacity`` ids. Repeated rows give repeated pieces. ``special_as_text``: see :class:`TextEncoder`.
    """
    path = tokenizer or tokenizer_file()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path, special_as_text)
        for batch in batches:
            found, lengths = encoder.encode(batch["text"])
            rows, at = [], 0
            for doc_id, n in zip(batch["doc_id"].to_pylist(), lengths.tolist()):
                ids = np.append(found[at : at + n], found.dtype.type(end_id)).astype("<u4")
                at += n
                for start in range(0, n + 1, capacity):
                    piece = ids[start : start + capacity]
                    row = (doc_id, start, len(piece), zlib.crc32(piece), n + 1)
                    rows.append(row + (piece,) if with_ids else row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names
            )

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _places(patterns: np.ndarray, copies: np.ndarray) -> dict[int, tuple[list[int], list[int], list[int]]]:
    """Per class, where its ranks go: (first rank, pieces in each sequence, first sequence) of each pattern that uses it."""
    first_sequence = np.cumsum(copies) - copies
    places = {}
    for i in range(patterns.shape[1]):
        using = np.flatnonzero(patterns[:, i])
        taken = patterns[using, i] * copies[using]
        places[i] = ((np.cumsum(taken) - taken).tolist(), patterns[using, i].tolist(), first_sequence[using].tolist())
    return places


def _stacks(histogram: dict[int, int], capacity: int, unit: int) -> tuple[list[tuple[int, int, int, int, int]], dict[int, int]]:
    """How pieces of each length are stacked, and the number of stacks of each size in units.

    Each row is (length, first rank, pieces in each stack, size, stacks of that size before). Short pieces are stacked by
    ``unit``; the few left over and all others stay alone, rounded up.
    """
    rows, stacks = [], {}
    for length, n in sorted(histogram.items()):
        each = unit if length % unit and 4 * length * unit <= capacity else 1
        for first, height, number in ((0, each, n // each), (n - n % each, 1, n % each)):
            if number:
                size = -(-height * length // unit)
                rows.append((length, first, height, size, stacks.get(size, 0)))
                stacks[size] = stacks.get(size, 0) + number
    return rows, stacks


def _by_key(spark: SparkSession, rows: list[tuple], key: str, values: list[str], out: str) -> DataFrame:
    """For each ``key`` its rows as one array in order of the first value. Few rows: at most some for each length or pattern."""
    schema = ", ".join(f"{name} long" for name in [key, *values])
    return F.broadcast(spark.createDataFrame(rows, schema).groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*values))).alias(out)))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, unit: int = UNIT) -> DataFrame:
    """``pieces`` with their place: ``sequence_id`` and ``offset`` in that sequence, gapless from 0.

    ``pieces`` needs doc_id, start and length (1 to ``capacity``); other columns
    go along, unless their names begin with ``_``. No sequence holds more than ``capacity`` tokens. Pieces of one
    length may be most of the table: they are ranked in two levels, never in one task.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    sized = pieces.withColumn("_length", F.col("length").cast("long")).withColumn("_order", F.xxhash64("doc_id", "start", "length")).checkpoint()
    histogram = {row["_length"]: row["n"] for row in sized.groupBy("_length").agg(F.count(F.lit(1)).alias("n")).collect()}
    stacked, stacks = _stacks(histogram, capacity, unit)
    sizes = np.array(sorted(stacks), np.int64)
    patterns, copies = plan_patterns(sizes, np.array([stacks[size] for size in sizes.tolist()], np.int64), capacity // unit)
    planned = [
        (int(sizes[i]), rank, each, sequence)
        for i, places in _places(patterns, copies).items() for rank, each, sequence in zip(*places)
    ]
    ranked = running_totals(sized.withColumn("_one", F.lit(1)), "_length", "_order", "_one", sum(histogram.values()), "_rank")

    def last_from(rows: str, rank: str) -> Column:
        return F.element_at(F.filter(rows, lambda row: row["_from"] <= F.col(rank)), -1)

    def number(row: str, rank: str) -> Column:
        return F.col(f"{row}._before") + F.floor((F.col(rank) - F.col(f"{row}._from")) / F.col(f"{row}._each"))

    in_stacks = ranked.join(_by_key(spark, stacked, "_length", ["_from", "_each", "_size", "_before"], "_stacks"), "_length").withColumn(
        "_stack", last_from("_stacks", "_rank")).withColumns({"_size": F.col("_stack._size"), "_number": number("_stack", "_rank")})
    placed = in_stacks.join(_by_key(spark, planned, "_size", ["_from", "_each", "_before"], "_places"), "_size").withColumn(
        "_place", last_from("_places", "_number")).withColumn("sequence_id", number("_place", "_number"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_order").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).cast("bigint")
    return placed.select(*pieces.columns, "sequence_id", offset.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of ``docs`` lies in the packed sequences, with the checksum of its ids.

    ``token_pieces(...)`` with ids, through :func:`pack_pieces`, gives the ids as well.
    """
    return pack_pieces(token_pieces(docs, tokenizer, with_ids=False))
