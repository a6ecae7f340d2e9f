"""Token files: a corpus as rANS-coded id blocks, written and read with Spark.

A token file is a folder with two Parquet tables:

* ``frequencies``: (id, frequency), the table shared by all blocks;
* ``blocks``, in folders ``part=0, 1, ...`` in ascending order of doc_id: one row
  per block of whole documents with the position ``start`` of its first id in
  the corpus, the doc_ids and id counts of its documents, the coded ``words``,
  the checkpoints (``states``, ``positions``) and the checksum ``ids_crc32``.

Blocks are independent, so any number of tasks can decode them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rans import Coder, scaled_frequencies
from quarry.llm.tokens import text_encoder, tokenizer_file
from quarry.session import work_dir

# A block is closed once it has this many ids; a longer document makes a longer block.
BLOCK_IDS = 1 << 20
MEMBERS = "part int, block int, start long, doc_ids array<long>, sizes array<int>"
CODED = "n_ids int, lanes int, words binary, states binary, positions array<long>, ids_crc32 long"


def id_blocks(docs: DataFrame, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """The ids of ``docs`` in ascending order of doc_id, each document closed by ``end_id``.

    One row per block: MEMBERS and the packed ``ids``; ``start`` counts from the
    start of the part. Texts are put in order before they are encoded.
    """
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        part, block, start = 0, 0, 0
        doc_ids, sizes, ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            packed = np.concatenate(ids).astype("<u4").tobytes() if encoder.dtype.itemsize == 4 else b"".join(map(bytes, ids))
            return pa.RecordBatch.from_pydict(
                {"part": [part], "block": [block], "start": [start], "doc_ids": [doc_ids], "sizes": [sizes],
                 "ids": [packed], "id_bytes": [encoder.dtype.itemsize]},
                schema=schema)

        for batch in batches:
            found, lengths = encoder.encode(batch["text"])
            part = batch["part"][0].as_py() if len(batch) else part
            at = 0
            for doc_id, n in zip(batch["doc_id"].to_pylist(), lengths.tolist()):
                doc_ids.append(doc_id)
                sizes.append(n + 1)
                ids += [found[at : at + n], np.array([end_id], found.dtype)]
                at += n
                held += n + 1
                if held >= block_ids:
                    yield close()
                    block, start = block + 1, start + held
                    doc_ids, sizes, ids, held = [], [], [], 0
        if doc_ids:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("ids", pa.binary()),
                        ("id_bytes", pa.int32())])
    return ordered.mapInArrow(encode, f"{MEMBERS}, ids binary, id_bytes int")


def _ids_of(row: dict) -> np.ndarray:
    return np.frombuffer(row["ids"], f"<u{row['id_bytes']}")


def id_counts(blocks: DataFrame) -> np.ndarray:
    """Occurrences of every id over all blocks; one row per id and task is added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                found = np.bincount(_ids_of(row), minlength=len(total))
                found[: len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    rows = blocks.select("ids", "id_bytes").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((row["id"] for row in rows), default=-1) + 1, np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write the ids of every whole text of ``docs`` as a token file at ``path`` (which must not exist).

    Each document is closed by ``end_id``; a NULL text is empty. Documents come
    in ascending order of doc_id, NULL first, equal doc_ids in order of a hash of
    their texts. An empty table gives a token file without blocks.
    """
    spark = docs.sparkSession
    encoded = work_dir(spark, "token-ids")
    id_blocks(docs, tokenizer or tokenizer_file(), end_id).write.option("compression", "zstd").parquet(encoded)
    blocks = spark.read.parquet(encoded)
    frequencies = scaled_frequencies(id_counts(blocks))
    table = [(i, int(f)) for i, f in enumerate(frequencies)]
    spark.createDataFrame(table, "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")

    # One number per part gives each part's place in the corpus.
    ends = blocks.select("part", (F.col("start") + F.aggregate("sizes", F.lit(0).cast("bigint"), lambda n, x: n + x)).alias("end"))
    totals = ends.groupBy("part").agg(F.max("end").alias("end")).orderBy("part").collect()
    offsets = dict(zip([row["part"] for row in totals], accumulate([0] + [row["end"] for row in totals])))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                members = {name: row[name] for name in ("part", "block", "doc_ids", "sizes")}
                members["start"] = row["start"] + offsets[row["part"]]
                yield pa.RecordBatch.from_pylist([members | coder.encode(_ids_of(row))], schema=schema)

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("n_ids", pa.int32()),
                        ("lanes", pa.int32()), ("words", pa.binary()), ("states", pa.binary()),
                        ("positions", pa.list_(pa.int64())), ("ids_crc32", pa.int64())])
    coded = blocks.mapInArrow(encode, f"{MEMBERS}, {CODED}")
    coded.sortWithinPartitions("part", "block").write.partitionBy("part").option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token file: (doc_id, start, n_tokens, ids_crc32[, ids]).

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()
    frequencies = np.array([row["frequency"] for row in table], np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for block in batch.to_pylist():
                ids = coder.decode_checked(block).astype("<u4")
                ends = list(accumulate(block["sizes"]))
                spans = [ids[end - n : end] for n, end in zip(block["sizes"], ends)]
                columns = [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array([block["start"] + end - n for n, end in zip(block["sizes"], ends)], pa.int64()),
                    pa.array(block["sizes"], pa.int64()),
                    pa.array([zlib.crc32(span) for span in spans], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    schema = f"{MEMBERS}, {CODED}"
    return spark.read.schema(schema).parquet(f"{path}/blocks").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    )


def token_file_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as a token file in the shared working folder and report its documents as read back."""
    path = work_dir(docs.sparkSession, "token-file")
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path, with_ids=False)
