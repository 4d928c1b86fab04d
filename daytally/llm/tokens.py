"""Token ids of whole texts by a byte-level BPE tokenizer, with a memory of words.

The tokenizer splits before every space and around every line break that stands between
two other characters, so a text's ids are those of the pieces between them in a row.
Each task keeps the ids of pieces it has met and sends only new ones to the tokenizer.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

_WIDE_GAP = re.compile(r"\s\s")
#: The word a piece starts with.  The tokenizer ends a word where a letter meets an ASCII
#: character that is none.
_LEADING_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?![^\x00-@\[-`{-\x7F])")
#: Pieces in each of the two memories of a Python worker (about 200 bytes each).
MEMORY = 500_000

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Little-endian unsigned 32-bit ids of texts, with ``path``'s tokenizer."""

    def __init__(self, path: str, memory: int = MEMORY):
        self.tokenizer = Tokenizer.from_file(path)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        # The same model without the search for words, which takes longer than the model.
        self.word_tokenizer = Tokenizer(self.tokenizer.model)
        self.word_tokenizer.pre_tokenizer = Sequence(
            [Split("\n", "isolated"), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.memory = memory
        self.fixed = {"": b"", "\n": self._ids("\n")}
        self.known: dict[str, bytes] = dict(self.fixed)
        self.older: dict[str, bytes] = {}

    @staticmethod
    def load(path: str) -> WordEncoder:
        """One encoder per worker process and tokenizer."""
        if path not in _encoders:
            _encoders[path] = WordEncoder(path)
        return _encoders[path]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _recall(self, pieces: set[str]) -> None:
        """Makes all pieces known.  Pieces used since the last change of memory stay in
        reach, so frequent words are learnt once."""
        if len(self.known) > self.memory:
            self.known, self.older = dict(self.fixed), self.known
        known, older = self.known, self.older
        words, rests, joined = set(), set(), []
        for piece in pieces.difference(known):
            if piece in older:
                known[piece] = older[piece]
                continue
            word = _LEADING_WORD.match(piece)
            end = word.end() if word else 0
            words.add(piece[:end])
            if end < len(piece):
                rests.add(piece[end:])
                joined.append((piece, end))
        self._learn(words, self.word_tokenizer)
        self._learn(rests, self.tokenizer)
        for piece, end in joined:
            known[piece] = known[piece[:end]] + known[piece[end:]]

    def _learn(self, pieces: set[str], tokenizer: Tokenizer) -> None:
        """Encodes the pieces not yet known as one text, a line break after each."""
        unseen = []
        for piece in pieces.difference(self.known):
            if piece in self.older:
                self.known[piece] = self.older[piece]
            else:
                unseen.append(piece)
        if not unseen:
            return
        encoded = tokenizer.encode_batch_fast(["\n".join(unseen) + "\n"], add_special_tokens=False)[0]
        ids = np.array(encoded.ids, dtype="<u4")
        ends = np.flatnonzero(ids == np.frombuffer(self.fixed["\n"], "<u4")[0])
        starts = np.concatenate([[0], ends[:-1] + 1])
        raw = ids.tobytes()
        for piece, start, end in zip(unseen, (starts * 4).tolist(), (ends * 4).tolist(), strict=True):
            self.known[piece] = raw[start:end]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null is empty."""
        split = []
        plain = []
        for text in texts:
            text = text or ""
            # Breaks at the edges or in a row belong to wider white space, and an added
            # token's string is one token: such texts go to the tokenizer whole.
            if (_WIDE_GAP.search(text) or text[:1].isspace() or text[-1:].isspace() or "\0" in text or not text
                    or self.added.search(text)):
                split.append([])
                plain.append(text)
            else:
                pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
                split.append(pieces)
                plain.append("")
        self._recall(set(chain.from_iterable(split)))
        known = self.known
        return [
            b"".join(map(known.__getitem__, pieces)) if pieces
            else self._ids(text)
            for pieces, text in zip(split, plain, strict=True)
        ]
