"""Token files, packing and the source mix: exact round trips and exact sums."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import odd_documents
from tokenizers import Tokenizer

from quarry.llm import tokens
from quarry.llm.cutting_stock import plan_patterns
from quarry.llm.mixing import mix_report, mix_sources
from quarry.llm.packing import SEQUENCE_TOKENS, pack_documents, pack_pieces
from quarry.llm.rans import CHECKPOINT, Coder, scaled_frequencies
from quarry.llm.token_files import read_token_files, token_file_report, write_token_files
from quarry.llm.tokens import TextEncoder, tokenizer_file
from quarry.session import work_dir


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def _ids(tokenizer, text, end_id):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")


def test_special_tokens_in_texts_are_ids_or_text(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "ENCODED_BYTES", 60)
    texts = ["a <|endoftext|> b", "plain  text", "", None, "x<|endoftext|><|endoftext|>", "  <|endoftext|>  y", "more plain text " * 20]
    single = tokenizer.encode("<|endoftext|>", add_special_tokens=False).ids
    assert len(single) == 1
    for as_text in (False, True):
        plain = Tokenizer.from_file(tokenizer_file())
        plain.encode_special_tokens = as_text
        ids, lengths = TextEncoder(tokenizer_file(), as_text).encode(pa.array(texts, pa.string()))
        want = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert lengths.tolist() == [len(some) for some in want]
        assert ids.tolist() == [i for some in want for i in some]
        assert (single[0] in ids.tolist()) != as_text


def test_pieces_split_together_keep_their_own_ids(tokenizer, monkeypatch):
    parts = ["a", "don", "'s", "'re", "42", "_", "-", "!", "\n", "\t", " ", "  ", "é", "日", "я", "\r", "\0", "\xa0", " the", " and"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(parts, rng.integers(14))) for _ in range(2000)]
    encoder = TextEncoder(tokenizer_file())
    found = []
    # Made-up texts of Latin letters alone are split by one call, whatever their number of words.
    monkeypatch.setattr(encoder, "_encode_piece", lambda piece, encode=encoder._encode_piece: found.append(piece) or encode(piece))
    encoder.encode(pa.array(["one two, three.\nFour five's 6"]))
    assert found == ["one"]
    ids, lengths = encoder.encode(pa.array(texts))
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert lengths.tolist() == [len(some) for some in want]
    assert ids.tolist() == [i for some in want for i in some]


def test_token_file_gives_back_every_id(spark, tokenizer):
    docs = odd_documents(spark)
    path = work_dir(spark, "test-token-file")
    write_token_files(docs, path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row["start"])
    assert [row["doc_id"] for row in rows] == sorted((row["doc_id"] for row in docs.collect()), key=lambda i: -1 if i is None else i)
    expected = Counter((row["doc_id"], _ids(tokenizer, row["text"], 0).tobytes()) for row in docs.collect())
    assert Counter((row["doc_id"], np.array(row["ids"], "<u4").tobytes()) for row in rows) == expected
    at = 0
    for row in rows:
        assert (row["start"], row["n_tokens"]) == (at, len(row["ids"]))
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4"))
        at += row["n_tokens"]


def test_blocks_decode_from_any_checkpoint_and_show_damage():
    rng = np.random.default_rng(1)
    ids = rng.zipf(1.3, 400_000) % 5000
    coder = Coder(scaled_frequencies(np.bincount(ids)))
    block = coder.encode(ids)
    assert (coder.decode_checked(block) == ids).all()
    stretch = CHECKPOINT * block["lanes"]
    for i in range(len(block["positions"])):
        assert (coder.decode(block, i, 1) == ids[i * stretch : (i + 1) * stretch]).all()
    words = bytearray(block["words"])
    words[len(words) // 2] ^= 1
    with pytest.raises(ValueError):
        coder.decode_checked(block | {"words": bytes(words)})


def test_packing_places_every_id_once_with_little_padding(spark, tokenizer):
    docs = odd_documents(spark)
    given = Counter((row["doc_id"], row["text"]) for row in docs.collect())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs).collect():
        pieces[row["doc_id"], row["doc_tokens"]].append((row["start"], row["length"], row["ids_crc32"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    expected = defaultdict(list)
    for (doc_id, text), n in given.items():
        ids = _ids(tokenizer, text, 1)
        for start in range(0, len(ids), SEQUENCE_TOKENS):
            piece = ids[start : start + SEQUENCE_TOKENS]
            expected[doc_id, len(ids)] += [(start, len(piece), zlib.crc32(piece))] * n
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in expected.items()}
    total = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= SEQUENCE_TOKENS
        total += at
    assert len(sequences) <= 1.03 * total / SEQUENCE_TOKENS + 2


@pytest.mark.parametrize("lengths", [[3] * 3000, [1] * 5000 + [2048], [10] * 700 + [63] * 90 + [700] * 30 + [64, 65]])
def test_short_pieces_leave_little_padding(spark, lengths):
    # "size" is no column of the packing itself.
    pieces = spark.createDataFrame([(i, 0, n, "x") for i, n in enumerate(lengths)], "doc_id long, start long, length long, size string")
    packed = pack_pieces(pieces)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    rows = packed.collect()
    assert sorted((row["doc_id"], row["length"]) for row in rows) == list(enumerate(lengths))
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= SEQUENCE_TOKENS
    assert len(filled) <= -(-sum(lengths) // SEQUENCE_TOKENS) + 1


def test_patterns_cover_the_demand_near_the_lower_bound():
    rng = np.random.default_rng(4)
    sizes = np.arange(1, 257)
    demand = rng.integers(0, 400, 256)
    demand[9] = 50_000  # one size makes up most of the pieces
    sizes, demand = sizes[demand > 0], demand[demand > 0]
    patterns, copies = plan_patterns(sizes, demand, 256)
    assert (copies @ patterns == demand).all()
    assert (patterns @ sizes <= 256).all()
    assert copies.sum() <= 1.03 * (demand @ sizes) / 256 + 2


def test_mix_reaches_its_targets(spark):
    docs = odd_documents(spark)
    rows = mix_report(docs).collect()
    size_of, target_of, taken = {}, {}, Counter()
    source_of = {row["doc_id"]: row["source"] for row in docs.collect()}
    largest = Counter()
    for row in rows:
        source = source_of[row["doc_id"]]
        size_of[source], target_of[source] = row["source_size"], row["target"]
        taken[source] += row["taken"]
        largest[source] = max(largest[source], row["size"])
        assert row["taken"] in (0, row["size"], 2 * row["size"], 3 * row["size"])
    weights = {"a": 5, "b": 2, None: 1}
    total, free, expected = sum(size_of.values()), dict(weights), {}
    while free:
        unit = (total - sum(expected.values())) / sum(free.values())
        capped = [s for s in free if unit * free[s] > 3 * size_of[s]]
        if not capped:
            expected |= {s: unit * w for s, w in free.items()}
            break
        for s in capped:
            expected[s] = 3 * size_of[s]
            del free[s]
    for source, target in target_of.items():
        assert target == pytest.approx(expected[source])
        assert abs(taken[source] - target) <= largest[source]
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mix_report(docs.repartition(3)).collect()))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len((row["text"] or "").encode().split()) for row in mixed.collect()) == sum(taken.values())


def test_empty_tables(spark):
    docs = odd_documents(spark, [])
    for job in (token_file_report, pack_documents, mix_report, mix_sources):
        assert job(docs).collect() == []
