"""Exact byte-pair encoding of words by dynamic programming over their prefixes.

Every prefix of a word has one encoding, hence one last token. That token is a
vocabulary entry that ends the prefix (an automaton lists them all) and that
stays apart from the last token of the prefix before it when merges run over
the two. Following the last tokens back from the end gives the ids.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import regex

# The white space that separates words, as Unicode's White_Space property lists it.
SPACES = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Python's str.split() also cuts at these four, which are ordinary characters here.
ONLY_PYTHON_SPACES = "\x1c\x1d\x1e\x1f"
WORDS = regex.compile(rf"[^{SPACES}]+")
# English endings, runs of letters, single digits, runs of anything else.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+")
WORD_END = "</w>"
LAST = 256  # added to the byte that ends a word
NEVER = 1 << 60
# Entries that a task remembers before it starts anew; about 200 bytes each.
REMEMBERED = 1_000_000


def byte_letters() -> list[str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Vocabulary:
    """Merges of a byte-pair vocabulary with word ends, ready to encode words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.text = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        symbols = {}
        for byte, letter in enumerate(byte_letters()):
            symbols[ids[letter]] = chr(byte)
            symbols[ids[letter + WORD_END]] = chr(byte + LAST)
        for i in symbols:
            self.made[i] = -1
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = ids[left], ids[right], ids[left + right]
            self.rank[a, b] = rank
            self.made[whole], self.parts[whole] = rank, (a, b)
            symbols[whole] = symbols[a] + symbols[b]
        self.automaton = ahocorasick.Automaton()
        for i, s in symbols.items():
            # A token that merging its own text would not produce never ends a prefix.
            if i not in self.parts or self.stay_apart(*self.parts[i], until=self.made[i]):
                self.automaton.add_word(s, (i, len(s)))
        self.automaton.make_automaton()
        self.known_pairs: dict[tuple[int, int], bool] = {}

    def stay_apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether merges leave the border between two neighbouring tokens alone.

        Goes back in time: the token made last is taken apart first, so that the
        two symbols at the border are always ones that stood there together.
        They would have merged if their merge came before each was used up
        inside its own token; of equal merges the leftmost comes first.
        """
        left_used = right_used = until
        while True:
            rank = self.rank.get((left, right), NEVER)
            if rank < left_used and rank <= right_used:
                return False
            if self.made[left] > self.made[right]:
                left_used = self.made[left]
                left = self.parts[left][1]
            elif self.made[right] >= 0:
                right_used = self.made[right]
                right = self.parts[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one pre-split, lower-case piece."""
        symbols = piece.encode("utf-8", "replace").decode("latin-1")
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + LAST)
        last: list[tuple[int, int] | None] = [None] * (len(symbols) + 1)
        pairs = self.known_pairs
        for end, (token, length) in self.automaton.iter(symbols):
            start = end + 1 - length
            if start:
                pair = (last[start][0], token)
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.stay_apart(*pair)
                if not fits:
                    continue
            last[end + 1] = (token, start)
        ids, at = [], len(symbols)
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]


class LibraryVocabulary:
    """The same vocabulary with the tokenizers library's own merge loop, for jobs that only need ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path).model
        with open(path, encoding="utf-8") as file:
            self.special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        self.letters = dict(enumerate(byte_letters()))
        self.known_pairs: dict = {}

    def encode_piece(self, piece: str) -> list[int]:
        letters = piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(letters)]


class Encoder(dict):
    """Maps each word, as cut by white space, to its packed ids; fills itself."""

    def __init__(self, vocabulary: Vocabulary | LibraryVocabulary):
        self.vocabulary = vocabulary
        special = self.vocabulary.special
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")

    def __missing__(self, word: str) -> bytes:
        head = word[:-1]
        if head.isalpha() and word[-1] in ".,;:!?":
            found = self[head] + self[word[-1]]
        else:
            ids = [i for piece in PIECES.findall(word) for i in self.vocabulary.encode_piece(piece)]
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            if len(self.vocabulary.known_pairs) >= REMEMBERED:
                self.vocabulary.known_pairs.clear()
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole document as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if "<|" not in text:
            return self._plain(text)
        special = self.vocabulary.special
        return b"".join(
            struct.pack("<I", special[part]) if part in special else self._plain(part)
            for part in self.marks.split(text)
        )

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # A final capital sigma is lower-cased like any other.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        text = text.lower()
        words = WORDS.findall(text) if any(c in text for c in ONLY_PYTHON_SPACES) else text.split()
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The tokens' own text, parted by blanks, as this vocabulary has no rule that joins them."""
        return " ".join(map(self.vocabulary.text.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def prefix_encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that words stay known."""
    return Encoder(Vocabulary(path))


@lru_cache(maxsize=1)
def library_encoder(path: str) -> Encoder:
    return Encoder(LibraryVocabulary(path))
