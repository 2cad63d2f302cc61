"""Token ids of whole texts, packed as little-endian unsigned 32-bit integers.

Byte-level BPE never merges across a single space between two words, so a
text is cut there and each word is encoded once and remembered. The ids are
those that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache, partial

# A space that stands alone between two non-space characters: a safe place to cut.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Marks that close a word; after a letter or digit they are always cut from it.
CLOSING_MARKS = ".,;:!?"
# Letters beyond ASCII that need no look at the tokenizer's own cutting rule.
LATIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
LATIN_LETTERS = "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Words that one worker remembers after their second use, in each of two generations, and after their first.
REMEMBERED_WORDS = 200_000
NEW_WORDS = 100_000
# The longest word it remembers.
REMEMBERED_LENGTH = 64

END_OF_DOCUMENT = 0


def tokenizer_path(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class _SpaceRun(Exception):
    """A piece borders on further white space, so the cut before or after it is not safe."""


class _Words(dict):
    """Packed ids by word; an unknown word is encoded when first asked for.

    Most words of a corpus occur once. They wait in a small table of new words,
    which is emptied when full, and only those met again there are kept. A full
    table becomes the older generation, from which words in use come back.
    """

    def __init__(self, encoder: Encoder, prefix: str):
        super().__init__()
        self.encoder, self.prefix, self.older, self.new = encoder, prefix, {}, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.new.pop(word, None) or self.older.get(word)
        if ids is not None:
            self._keep(word, ids)
            return ids
        ids = self._encode(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.new) >= NEW_WORDS:
                self.new.clear()
            self.new[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _SpaceRun
        stem = word.rstrip(CLOSING_MARKS)
        if self.encoder.added.search(word):
            return self.encoder.whole(self.prefix + word)
        if stem != word and stem[-1:].isalnum():
            return self[stem] + self.encoder.marks(word[len(stem) :])
        # A letter that begins a line is always cut from what stands before it.
        before, line_end, after = word.rpartition("\n")
        stem = before.rstrip(CLOSING_MARKS)
        if line_end and after[0].isalpha() and stem[-1:].isalnum():
            return self[stem] + self.encoder.marks(before[len(stem) :] + line_end) + self.encoder.first[after]
        return self.encoder.pieces(self.prefix, word)

    def _keep(self, word: str, ids: bytes) -> None:
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids


class Encoder:
    """Encodes texts with one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cut, self.merge = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        # How the tokenizer spells the bytes of a space and of the letters beyond ASCII.
        self.spelling = str.maketrans({c: self.cut(c)[0][0] for c in " " + LATIN_LETTERS})
        self.spelled_space = self.cut(" ")[0][0]
        self.first, self.spaced = _Words(self, ""), _Words(self, " ")
        self.marks = lru_cache(1024)(partial(self.pieces, ""))

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def pieces(self, prefix: str, word: str) -> bytes:
        """As :meth:`whole` for a word without added tokens, but building ids alone."""
        if word.isascii() and word.isalpha():
            return array("I", [t.id for t in self.merge(self.spelled_space + word if prefix else word)]).tobytes()
        if LATIN_WORD.fullmatch(word):
            return array("I", [t.id for t in self.merge((prefix + word).translate(self.spelling))]).tobytes()
        return array("I", [t.id for piece, _ in self.cut(prefix + word) for t in self.merge(piece)]).tobytes()

    def packed(self, text: str | None) -> bytes:
        """The ids of ``text`` as packed integers; a null text has none."""
        if not text:
            return b""
        words = text.split(" ")
        try:
            return self.first[words[0]] + b"".join(map(self.spaced.__getitem__, words[1:]))
        except _SpaceRun:
            pieces = LONE_SPACE.split(text)
            return b"".join([self.whole(pieces[0]), *(self.whole(" " + piece) for piece in pieces[1:])])


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
