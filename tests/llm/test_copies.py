"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash
from corpus_rows import SCHEMA, odd_documents, prose

from quarry.operators.components import connected_components
from quarry.llm.exact_dedup import copy_groups, drop_copies
from quarry.llm.simhash import drop_near_copies, fingerprint, near_links, simhash_report
from quarry.llm.substring_dedup import WINDOW, remove_repeated_passages, repeated_passages_report


def _id_order(doc_id):
    return -1 if doc_id is None else doc_id


def test_copy_groups_keep_the_largest_id_of_equal_texts(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row["text"] or ""].append(row["doc_id"])
    expected = Counter()
    for text, ids in groups.items():
        keep = max(ids, key=_id_order)
        for i in ids:
            expected[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, copy_groups(docs).collect())) == expected


def test_drop_copies_leaves_one_whole_row_for_each_text(spark):
    docs = odd_documents(spark)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    rows, given = kept.collect(), set(docs.collect())
    assert len(rows) == len({row["text"] or "" for row in given})
    assert set(rows) <= given


def _shingle_fingerprint(text):
    """The fingerprint counted bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, near):
    """Smallest member of each node's group, by repeated search over all pairs."""
    left, found = set(nodes), {}
    for start in sorted(nodes):
        if start in found:
            continue
        group, todo = {start}, [start]
        left.discard(start)
        while todo:
            one = todo.pop()
            more = {other for other in left if near(one, other)}
            left -= more
            group |= more
            todo += more
        found |= dict.fromkeys(group, min(group))
    return found


def test_near_copies_match_all_pairs(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    prints = {row["text"]: _shingle_fingerprint(row["text"]) for row in rows}
    assert all(fingerprint(text) == fp for text, fp in prints.items())
    groups = _components(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {}
    for row in rows:
        if row["doc_id"] is not None:
            group = groups[prints[row["text"]]]
            smallest[group] = min(smallest.get(group, row["doc_id"]), row["doc_id"])
    expected = Counter(
        (row["doc_id"], f"{prints[row['text']]:016x}", smallest.get(groups[prints[row["text"]]])) for row in rows
    )
    assert Counter(map(tuple, simhash_report(docs).collect())) == expected


def test_fingerprint_links_lose_no_pair(spark):
    rng = random.Random(2)
    fps = set()
    for _ in range(60):  # chains of fingerprints that each differ in 1 to 3 bits from the one before
        fp = rng.getrandbits(64)
        for _ in range(6):
            fps.add(fp)
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                fp ^= 1 << bit
    signed = np.array(sorted(fps), np.uint64).view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(fp,) for fp in signed], "fp long"))
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    expected = _components(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert {fp: found.get(fp, fp) for fp in signed} == expected


def test_drop_near_copies_leaves_one_document_for_each_group(spark):
    docs = odd_documents(spark)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    groups = {row["component_id"] for row in simhash_report(docs).collect()}
    assert {row["doc_id"] for row in kept.collect()} == groups


def _without_repeats(rows):
    """(id, text) -> kept words, comparing every window with all earlier ones."""
    seen, kept = set(), {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        kept[doc_id] = (len(words), len(gone), hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest())
    return kept


def test_repeated_passages_match_all_windows(spark):
    rng = random.Random(3)
    many = [f"w{i}" for i in range(3000)]
    shared = [prose(rng, n, many) for n in (19, 20, 21, 33, 70)]
    texts = [None, "", " \n", "a " * 100, prose(rng, 20_000, many)]
    for _ in range(150):
        parts = [prose(rng, rng.randint(0, 30), many) for _ in range(3)]
        texts.append("\n".join([parts[0], rng.choice(shared), parts[1], rng.choice(shared), parts[2]]))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, None, None, "k", 1, 2, "d", 3) for i, t in rows], SCHEMA).repartition(5)
    found = {row[0]: tuple(row[1:]) for row in repeated_passages_report(docs).collect()}
    assert found == _without_repeats(rows)


def test_repeated_passages_take_odd_rows(spark):
    docs = odd_documents(spark)
    assert remove_repeated_passages(docs).count() == docs.count()


def test_empty_tables(spark):
    docs = odd_documents(spark, [])
    for job in (copy_groups, drop_copies, simhash_report, drop_near_copies, repeated_passages_report):
        assert job(docs).collect() == []
