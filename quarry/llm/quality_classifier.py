"""Quality classifier by compression.

Two Zstandard dictionaries are made of passages of good and of bad labelled
texts. A text that resembles the good ones compresses better with the good
dictionary. The difference of the two compressed sizes per byte, calibrated by
logistic regression together with the text's own compressibility and length,
gives a score from 0 to 1.

Learning takes a bounded sample of labelled documents (LEARNED_ROWS, chosen by a
hash of their doc_id); scoring reads every whole text, in blocks that each start
from the dictionary alone, so the end of a long text counts as much as its start.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.folds import held_out, learnable

LEARNED_ROWS = 20_000
PASSAGES = 120
PASSAGE_CHARS = 1000
LEVEL = 3
BLOCK_BYTES = 8192
KEEP_SCORE = 0.7


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=data, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _compressed_size(data: bytes, dictionary: bytes) -> int:
    """Total size of the blocks of ``data``, each compressed by itself."""
    compress = _compressor(dictionary).compress
    return sum(len(compress(data[at : at + BLOCK_BYTES])) for at in range(0, max(1, len(data)), BLOCK_BYTES))


def compression_features(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """One row per text: 1, size difference per byte, size with the good dictionary per byte, log length."""
    rows = np.zeros((len(texts), 4))
    for row, text in zip(rows, texts):
        data = (text or "").encode()
        size = max(1, len(data))
        with_good = _compressed_size(data, good)
        row[:] = 1, 100 * (_compressed_size(data, bad) - with_good) / size, with_good / size, np.log(size)
    return rows


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a lightly penalised logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    penalty = 1e-2 * np.eye(len(weights))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + penalty
        step = np.linalg.solve(curve, features.T @ (labels - chance) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and calibration; ``score`` is a Column function."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    @property
    def learned(self) -> bool:
        """Whether the labels taught anything; if not, every text scores 0.5."""
        return any(self.weights)

    def score(self, text: Column) -> Column:
        """Score of every whole text, higher for better text; NULL counts as empty."""
        good, bad, weights = self.good, self.bad, np.array(self.weights)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            features = compression_features(texts.to_pylist(), good, bad)
            return pa.array(1 / (1 + np.exp(-np.clip(features @ weights, -30, 30))), pa.float64())

        return score(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame, learned_rows: int = LEARNED_ROWS) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad), leaving out the held-out fold.

    Rows without a label, or with a NULL one, teach nothing. Without labels of
    both kinds every text scores 0.5.
    """
    usable = labels.filter(learnable(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    # Half as many labels again as are needed lie below this hash, so that few are sorted, however many there are.
    share = min(1.0, 1.5 * (learned_rows + 100) / max(1, usable.count()))
    low = usable.filter(F.xxhash64("doc_id") <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63)))
    sample = low.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(learned_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").filter("text is not null")
    for_passages = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(2)) == 0  # the others calibrate, also in small samples
    shown, passages = [], {}
    for quality in (1, 0):
        start = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))).cast("int") + 1
        passage = F.substring(F.col("text"), start, F.lit(PASSAGE_CHARS))
        rows = known.filter(for_passages & (F.col("quality") == quality)).orderBy(F.xxhash64("doc_id"), "doc_id", "text").select(
            "doc_id", passage.alias("passage")).limit(PASSAGES).collect()
        shown += [row["doc_id"] for row in rows]
        passages[quality] = "\n".join(row["passage"] for row in rows).encode()
    good, bad = passages[1], passages[0]
    if min(len(good), len(bad)) < 8:
        return QualityModel(b"\n" * 8, b"\n" * 8, (0.0, 0.0, 0.0, 0.0))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(compression_features(texts.to_pylist(), good, bad).tolist(), pa.list_(pa.float64()))

    # At most learned_rows rows of four numbers; texts in the dictionaries would look too good.
    rest = known.filter(~F.col("doc_id").isin(shown)).select(features("text").alias("x"), "quality").collect()
    if len({row["quality"] for row in rest}) < 2:
        return QualityModel(good, bad, (0.0, 1.0, 0.0, 0.0))
    weights = fit_logistic(np.array([row["x"] for row in rest]), np.array([row["quality"] for row in rest], float))
    return QualityModel(good, bad, tuple(weights.tolist()))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; predicted is 1 from a score of 0.7."""
    scored = docs.select("doc_id", fit_quality_model(docs, labels).score(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts; all of them if the labels teach no difference."""
    model = fit_quality_model(docs, labels)
    return docs.filter(model.score(docs["text"]) >= KEEP_SCORE) if model.learned else docs
