"""Token ids of texts, encoding each different piece between blanks once.

A byte-level tokenizer never merges across the start of " word", so a text's ids
are the joined ids of its blank-separated pieces. Text repeats its words: a batch
is cut into pieces, each different piece is encoded once, and the ids are gathered
with NumPy, many times faster than encoding whole texts. Tokenizers of other
kinds encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
# Words cached in each worker process; later ones are encoded but not kept.
CACHED_WORDS = 400_000
# Bytes of text encoded at once.
ENCODED_BYTES = 8_000_000
# Pieces whose ids are gathered at once.
GATHERED = 1_000_000
# A cut that holds for any white space: before a blank that follows no white space.
SAFE_CUT = re.compile(r"(?<=\S)(?= )")
# The byte-level split rule for texts of Latin letters, ASCII digits and signs, and blanks.
BYTE_LEVEL_SPLIT = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
LATIN_ONLY = re.compile(r"[\n !-~\xa1\xbf-\xd6\xd8-\xf6\xf8-ƺ]+")
# The same rule for many such texts at once, each closed by END, which splits them as the end of a text does.
END = "\0"
CLOSED_SPLIT = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w\0]|_)+|\s+(?![^\s\0])|\s+|\0")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others for the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def tokenizer_file(folder: str | None = None, name: str = BYTE_LEVEL_FILE) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Words(dict):
    """word -> packed ids, encoded when missing."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``; ids come as ``dtype``.

    A special token written out in a text gets its own id, as the tokenizer does it, or with
    ``special_as_text`` the ids of its letters, so that no text can pose as a document's end.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content for token in added if not (special_as_text and token.special)]
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        splitter = self.tokenizer.pre_tokenizer
        split = json.loads(splitter.__getstate__()) if splitter else {}
        self.in_pieces = (
            self.tokenizer.normalizer is None and split.get("type") == "ByteLevel"
            and split.get("use_regex") and not split.get("add_prefix_space")
        )
        self.words = _Words(self._encode_word)
        self.words[END] = b""

    def _encode_whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word of the split rule, without the cost of splitting and aligning it."""
        letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array(self.code, [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        if LATIN_ONLY.fullmatch(piece):
            return b"".join(map(self.words.__getitem__, BYTE_LEVEL_SPLIT.findall(piece)))
        return self._encode_whole(piece)

    def _encode_after_blanks(self, pieces: list[str]) -> list[bytes]:
        """Ids of each of ``pieces`` with a blank before it; they are split together, which is faster than one by one."""
        if not pieces:
            return []
        others = []
        if not LATIN_ONLY.fullmatch(" ".join(["", *pieces])):
            others = [(i, piece) for i, piece in enumerate(pieces) if piece and not LATIN_ONLY.fullmatch(piece)]
            pieces = pieces.copy()
            for i, _ in others:
                pieces[i] = ""
        packed = list(map(self.words.__getitem__, CLOSED_SPLIT.findall(f" {f'{END} '.join(pieces)}{END}")))
        # Only END has no ids.
        size = np.fromiter(map(len, packed), np.int64, len(packed))
        ends = np.cumsum(size)[size == 0].tolist()
        ids = b"".join(packed)
        table = [ids[start:end] for start, end in zip([0, *ends], ends)]
        for i, piece in others:
            table[i] = self._encode_whole(" " + piece)
        return table

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text), as the tokenizer gives them."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        filled = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // ENCODED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
        parts = [self._encode_some(texts[a:b]) for a, b in zip(cuts, cuts[1:])]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([lengths for _, lengths in parts])

    def _encode_some(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.in_pieces:
            packed = [self._encode_whole(text) for text in texts.to_pylist()]
            return np.frombuffer(b"".join(packed), self.dtype), np.array([len(x) for x in packed], int) // self.dtype.itemsize
        cut = pc.split_pattern(texts, " ")
        first = np.asarray(cut.offsets)[:-1] - cut.offsets[0].as_py()
        pieces = cut.flatten().dictionary_encode()
        code = np.array(pieces.indices)
        known = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        table = self._encode_after_blanks(known)
        # The first piece follows no blank, so it gets an entry of its own. A text with runs of blanks is
        # encoded as that entry, and its other pieces stand for nothing.
        runs = np.flatnonzero(pc.match_substring(texts, "  ").to_numpy(zero_copy_only=False))
        own = [self._encode_piece(known[piece]) for piece in code[first]]
        ends = np.append(first[1:], len(code))
        for i in runs:
            own[i] = b"".join(map(self._encode_piece, SAFE_CUT.split(texts[i].as_py())))
            code[first[i]:ends[i]] = len(table)
        for token in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                own[i] = self._encode_whole(texts[i].as_py())
                code[first[i]:ends[i]] = len(table)
        code[first] = len(table) + 1 + np.arange(len(first))
        table += [b"", *own]
        return self._gather(table, code, first)

    def _gather(self, table: list[bytes], code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.array([len(x) for x in table], np.int64) // self.dtype.itemsize
        at = np.cumsum(size) - size
        ids = np.frombuffer(b"".join(table), self.dtype)
        parts = [np.empty(0, self.dtype)]
        for i in range(0, len(code), GATHERED):
            some = code[i:i + GATHERED]
            n = size[some]
            source = np.repeat(at[some] - (np.cumsum(n) - n), n)
            source += np.arange(len(source))
            parts.append(ids[source])
        lengths = np.add.reduceat(size[code], first) if len(first) else np.empty(0, np.int64)
        return np.concatenate(parts), lengths


@lru_cache(maxsize=2)
def text_encoder(path: str, special_as_text: bool = False) -> TextEncoder:
    """One encoder for each tokenizer file and worker process."""
    return TextEncoder(path, special_as_text)
