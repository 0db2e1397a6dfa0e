"""Texts cut into marked words: a blank, or a run of them, and what follows up to the next one.

Subword tokenizers whose tokens hold blanks only in front treat each marked word alike wherever it
stands. So a task keeps a table of the words it has met, works on each distinct one once, and joins
the results by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
import sentencepiece

MARKER = "▁"
MARKED = re.compile(f"[ {MARKER}]++[^ {MARKER}]*+")
#: A text is taken in parts of about so many characters, so that its words never exist all at once.
PART = 1 << 18
#: A table is emptied at this many words, and longer words than this many characters aren't kept.
KEPT_WORDS, KEPT_LENGTH = 200_000, 64
#: Characters that a normaliser for compatible forms, case or blanks would change.
CHANGEABLE = "½ﬁＡA　\t"


class WordTable(dict):
    """Results by marked word. Words that aren't there yet are worked out together by `solve`."""

    def of_texts(self, texts: pa.Array, start: re.Pattern, words: re.Pattern) -> Iterator[list[tuple[int, list]]]:
        """Runs of (row, results of its words in order), one for each part of each text; null and empty texts have none.

        Parts begin where `start` matches; `words` finds the words in them. A blank is put before each text.
        """
        waiting, size = [], 0
        for row, text in enumerate(texts):
            text = text.as_py()
            for part in parts(" " + text, start) if text else ():
                waiting.append((row, words.findall(part)))
                size += len(part)
                if size >= PART:
                    yield self.looked_up(waiting)
                    waiting, size = [], 0
        if waiting:
            yield self.looked_up(waiting)

    def looked_up(self, rows: list[tuple[int, list[str]]]) -> list[tuple[int, list]]:
        wanted = set().union(*(words for _, words in rows))
        new = list(wanted.difference(self))
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            new = list(wanted)
        self.update(zip(new, self.solve(new)))
        found = [(row, list(map(self.__getitem__, words))) for row, words in rows]
        for word in new:
            if len(word) > KEPT_LENGTH:
                del self[word]
        return found

    def solve(self, words: list[str]) -> Iterable[Any]:
        raise NotImplementedError


def parts(text: str, start: re.Pattern) -> Iterator[str]:
    """The text in parts, each of which but the first begins where `start` matches."""
    at = 0
    while len(text) - at > PART:
        found = start.search(text, at + PART)
        if not found:
            break
        yield text[at : found.start()]
        at = found.start()
    yield text[at:] if at else text


class PieceModel:
    """A SentencePiece model that segments marked words one by one.

    Raises ValueError for a model to which a word's surroundings matter: one with pieces that go on
    over a blank, or that drops or changes characters beforehand.
    """

    def __init__(self, file: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=file)
        self.end_id = self.model.eos_id()
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = any(MARKER in name.lstrip(MARKER) for name in names)
        if crossing or self.model.normalize(f" {CHANGEABLE}  a ") != f"{MARKER * 2}{CHANGEABLE}{MARKER * 2}a{MARKER}":
            raise ValueError(f"{file}: words can't be segmented one by one")
        alone = self.model.encode("a ")
        self.blank = alone[len(self.model.encode("a")) :]

    def ids(self, words: list[str]) -> list[list[int]]:
        """Ids of marked words; the model itself puts their first blank in front."""
        found = self.model.encode([word[1:] for word in words], num_threads=1)
        return [ids or self.blank for ids in found]
