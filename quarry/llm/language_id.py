"""Language identification by cross-parsing entropy.

A suffix automaton holds every substring of a language's sample text. A document
is parsed greedily into the longest phrases that the automaton knows; in its own
language it needs the fewest phrases per letter. A letter that the sample text
lacks is a phrase of its own, so a text in another script needs one phrase for
each letter. All documents of a batch are
parsed side by side in stretches of equal length with NumPy, so every whole text
is read.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.folds import held_out, learnable

SAMPLE_CHARS = 20_000
SAMPLE_DOCS = 64
STRETCH = 256
TABLE_CELLS = 1 << 23  # steps are kept as a full table up to this size, as a sorted list beyond
BREAK, OTHER, PAD = 0, 1, 2
MIN_CODES = 3


class SuffixAutomaton:
    """All substrings of a sequence of codes: ``moves[state][code]`` is the next state; 1 is the start."""

    def __init__(self, codes: list[int]):
        moves, link, length = [{}, {}], [0, 0], [0, 0]
        last = 1
        for code in codes:
            new = len(moves)
            moves.append({})
            length.append(length[last] + 1)
            link.append(1)
            state = last
            while state and code not in moves[state]:
                moves[state][code] = new
                state = link[state]
            if state:
                target = moves[state][code]
                if length[target] == length[state] + 1:
                    link[new] = target
                else:
                    clone = len(moves)
                    moves.append(dict(moves[target]))
                    length.append(length[state] + 1)
                    link.append(link[target])
                    link[target] = link[new] = clone
                    while state and moves[state].get(code) == target:
                        moves[state][code] = clone
                        state = link[state]
            last = new
        self.moves = moves


class Steps:
    """Steps of one language's automaton for many texts at once.

    A state is the offset of its row of ``width`` codes; 0 stands for no step.
    The automaton has codes only for its own letters: ``own`` turns the codes of
    all languages into them, and every other letter into OTHER.
    """

    def __init__(self, codes: np.ndarray, alphabet: int, table_cells: int = TABLE_CELLS):
        letters = np.unique(codes[codes >= MIN_CODES])
        self.width = MIN_CODES + len(letters)
        self.own = np.full(alphabet, OTHER, np.int32)
        self.own[[BREAK, PAD]] = BREAK, PAD
        self.own[letters] = np.arange(MIN_CODES, self.width)
        moves = SuffixAutomaton(self.own[codes].tolist()).moves
        # An unknown letter leads to a state without steps, so that it is a phrase by itself.
        moves[1][OTHER] = len(moves)
        moves.append({})
        # A break that no sample has costs nothing.
        moves[1].setdefault(BREAK, 1)
        self.start = self.width
        rows = np.repeat(np.arange(len(moves), dtype=np.int64), [len(out) for out in moves]) * self.width
        keys = rows + np.fromiter((code for out in moves for code in out), np.int64, len(rows))
        targets = np.fromiter((target for out in moves for target in out.values()), np.int64, len(rows)) * self.width
        self.first = np.zeros(self.width, np.int64)
        self.first[list(moves[1])] = np.array(list(moves[1].values())) * self.width
        self.table = None
        if len(moves) * self.width <= table_cells:
            self.first = self.first.astype(np.int32)
            self.table = np.zeros(len(moves) * self.width, np.int32)
            self.table[keys] = targets
            # Padding stays where it is.
            self.table[PAD :: self.width] = np.arange(len(moves)) * self.width
        else:
            order = np.argsort(keys)
            self.keys, self.targets = keys[order], targets[order]

    def following(self, state: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The state after each state's step with its code, or 0."""
        if self.table is not None:
            return self.table[state + codes]
        wanted = state + codes
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(codes == PAD, state, np.where(self.keys[at] == wanted, self.targets[at], 0))


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letter_codes(text: str, code_of: np.ndarray) -> np.ndarray:
    """Codes of the lower-case letters of ``text``; all between two words is one BREAK."""
    codes = code_of[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    return codes[~((codes == BREAK) & np.append(False, codes[:-1] == BREAK))]


class LanguageModel:
    """Automata of sample texts per language."""

    def __init__(self, samples: tuple[tuple[str, str], ...], table_cells: int = TABLE_CELLS):
        self.languages = [language for language, _ in samples]
        letters = _is_letter()
        seen = np.concatenate([np.frombuffer(text.lower().encode("utf-32-le"), np.uint32) for _, text in samples])
        kinds = np.unique(seen[letters[seen]])
        alphabet = MIN_CODES + len(kinds)
        self.code_of = np.where(letters, OTHER, BREAK).astype(np.min_scalar_type(alphabet))
        self.code_of[kinds] = np.arange(MIN_CODES, alphabet)
        self.steps = [Steps(letter_codes(text, self.code_of), alphabet, table_cells) for _, text in samples]

    def phrases(self, columns: np.ndarray) -> np.ndarray:
        """Phrases that each language needs for each column of codes: (languages, columns)."""
        counts = np.zeros((len(self.steps), columns.shape[1]), np.int32)
        for count, steps in zip(counts, self.steps):
            state = np.full(columns.shape[1], steps.start, steps.first.dtype)
            for codes in columns:
                codes = steps.own[codes]
                following = steps.following(state, codes)
                ended = following == 0
                count += ended
                state = np.where(ended, steps.first[codes], following)
            count += state != steps.start
        return counts

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 without any letter."""
        stretches, owner = [], []
        for i, text in enumerate(texts):
            codes = letter_codes(text or "", self.code_of)
            if (codes != BREAK).any():
                padded = np.full(-(-len(codes) // STRETCH) * STRETCH, PAD, self.code_of.dtype)
                padded[: len(codes)] = codes
                stretches.append(padded.reshape(-1, STRETCH))
                owner.append(np.full(len(stretches[-1]), i))
        total = np.zeros((len(self.languages), len(texts)))
        if stretches and self.languages:
            counts = self.phrases(np.ascontiguousarray(np.concatenate(stretches).T))
            for sums, count in zip(total, counts):
                np.add.at(sums, np.concatenate(owner), count)
        known = total.any(axis=0)
        if not known.any():
            return ["und"] * len(texts), np.zeros(len(texts))
        least = np.sort(total, axis=0)
        second = least[1] if len(least) > 1 else 2 * least[0]
        best = total.argmin(axis=0)
        return [self.languages[b] if k else "und" for b, k in zip(best, known)], np.where(known, 1 - least[0] / np.maximum(second, 1), 0)


@lru_cache(maxsize=2)
def language_model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    """One model for each set of samples and worker process."""
    return LanguageModel(samples)


def language_samples(docs: DataFrame, sample_chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """(language, text) for every ``lang`` outside the held-out fold: up to ``sample_chars`` characters.

    Each language's documents are dealt to SAMPLE_DOCS slots by a hash of their
    doc_id, and the one with the smallest hash of each slot gives an equal part.
    """
    usable = docs.filter(learnable(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = F.xxhash64("doc_id")
    firsts = usable.groupBy("lang", F.pmod(order, F.lit(SAMPLE_DOCS)).alias("slot")).agg(F.min(order).alias("order"))
    # At most SAMPLE_DOCS rows for each language, so both the join and the result are small.
    rows = usable.select("lang", order.alias("order"), "text").join(F.broadcast(firsts), ["lang", "order"]).select(
        "lang", "order", F.substring("text", 1, sample_chars).alias("text")
    ).orderBy("lang", "order", "text").collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    samples = []
    for language, parts in texts.items():
        each = sample_chars // len(parts)
        short = sum(len(part) for part in parts if len(part) < each)
        each = max(each, (sample_chars - short) // max(1, sum(len(part) >= each for part in parts)))
        samples.append((language, "\n".join(part[:each] for part in parts)[:sample_chars]))
    return tuple(samples)


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every document.

    Learns from the text and lang of documents outside the held-out fold.
    ``score`` is how many fewer phrases the best language needs than the next.
    Texts that are NULL or have no letter are ``und`` with score 0, and so is
    every text if no language can be learned. A text whose letters no language
    has gets the first language, with score 0.
    """
    samples = language_samples(docs)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not samples:
            languages, scores = ["und"] * len(texts), np.zeros(len(texts))
        else:
            languages, scores = language_model(samples).predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = docs.select("doc_id", predict("text").alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
