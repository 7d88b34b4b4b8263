"""Encoding whole texts to token ids, with the ids of recent words kept.

Byte-level BPE never merges across a space that begins a word, nor from a word
into the marks or the line end after it, so a text may be cut there and its
pieces encoded one by one: the ids are those of the whole text. Corpora repeat
their words, so an encoder keeps the ids of the pieces it has met and hands
only new ones to the tokenizer. The store of pieces is emptied when it reaches
its limit, which bounds a worker's memory.

A tokenizer spends most of its time on looking for words, marks and special
tokens, not on merging. New pieces that are words already therefore go
straight to its BPE model, many at a time.

Ids are held as little-endian unsigned 32-bit integers in ``bytes``.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

#: A space between white space (or at the end after white space) belongs to one run with its neighbours.
_INSIDE_RUN = re.compile(r" (?<=\s )(?!\S)")
_WORD_START = re.compile(r" (?=\S)")
#: The first mark or line end after a word or number, and a single line end before something else.
_WORD_END = re.compile(r"[\n!-/:-@\[-`{-~](?<=[^\W_].)", re.DOTALL)
_LINE_END = re.compile(r"\n(?<=\S\n)(?=\S)")
#: Begins a piece that no space precedes.
_JOINED = "\0"
#: Longer pieces are encoded each time, so that kept pieces stay small.
_LONGEST_KEPT = 48

#: How byte-level vocabularies spell each byte: printable ones as themselves, the others by letters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPELLING = "".join(chr(b if b in _PRINTABLE else 0x100 + sum(c not in _PRINTABLE for c in range(b))) for b in range(256))
#: The byte 0xFF, which stands in no UTF-8 text, so that nothing merges with it.
_BETWEEN = "\udcff"
_WORDS_AT_ONCE = 64


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer's JSON text; the default file lies in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer given as JSON text.

    Strings of special tokens within a text become these tokens, as in a plain
    call of the library; ``plain_specials`` makes them ordinary text.
    """

    def __init__(self, spec: str, kept_pieces: int = 900_000, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = plain_specials
        self.kept_pieces = kept_pieces
        self.kept: dict[str, bytes] = {}

        self.merges = Tokenizer(self.tokenizer.model)  # looks for no words and no special tokens
        self.between = self.merges.token_to_id("\xff")
        settings = json.loads(spec)
        self.added = [token["content"] for token in settings.get("added_tokens") or []]
        words, model = settings.get("pre_tokenizer") or {}, settings["model"]
        #: Whether words end where this module takes them to end; other tokenizers' texts are cut at spaces alone.
        self.plain_words = (self.between is not None and not settings.get("normalizer")
                            and words.get("type") == "ByteLevel" and words.get("use_regex", True)
                            and not words.get("add_prefix_space")
                            and not any(model.get(k) for k in ("ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")))

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text, without the space before them; those that have none begin with ``_JOINED``."""
        if _JOINED in text or any(token in text for token in self.added):
            return [_JOINED + text]
        runs = _INSIDE_RUN.search(text)
        if self.plain_words:
            text = _LINE_END.sub("\n " + _JOINED, _WORD_END.sub(rf" {_JOINED}\g<0>", text))
        text = _JOINED + text
        return _WORD_START.split(text) if runs else text.split(" ")

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _ids_of_words(self, words: Sequence[str]) -> list[bytes]:
        """The ids of each word, with or without a space before it."""
        joined = (_BETWEEN.join([*words[at:at + _WORDS_AT_ONCE], ""]) for at in range(0, len(words), _WORDS_AT_ONCE))
        spelled = [charmap_decode(x.encode("utf-8", "surrogateescape"), "strict", _SPELLING)[0] for x in joined]
        found = self.merges.encode_batch_fast(spelled, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), dtype="<u4")
        ends, held = (4 * np.flatnonzero(ids == self.between)).tolist(), ids.tobytes()
        return [held[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        cut = [self._cut(text or "") for text in texts]
        if len(self.kept) > self.kept_pieces:
            self.kept.clear()
        new = set(chain.from_iterable(cut)).difference(self.kept)
        words, others = {}, {}
        for piece in new:
            whole = piece[1:] if piece[:1] == _JOINED else " " + piece
            (words if self.plain_words and whole.lstrip(" ").isalpha() else others)[piece] = whole
        self.kept.update(zip(words, self._ids_of_words(list(words.values()))))
        self.kept.update(zip(others, self._ids(list(others.values()))))
        out = [b"".join(map(self.kept.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > _LONGEST_KEPT:
                del self.kept[piece]
        return out


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(spec)
