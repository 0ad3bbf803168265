"""Cutting texts into short chunks that a tokenizer treats independently, and remembering their results.

Words repeat, so most of a corpus is tokenized by looking its chunks up. The
results are exactly those of tokenizing the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACES = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def cut(text: str) -> list[str]:
    """Cut a text before each space or line break that stands alone between other characters.

    ``PATTERN`` has a boundary there in any text. ``whole`` gives the text of a chunk: they come
    without their leading space, for speed, and the first is marked, as it has none.
    """
    if _SPACES.search(text):
        first, *rest = _CUT.split(text)
        parts = [first, *(x[1:] if x[0] == " " else x for x in rest)]
    else:
        parts = text.replace("\n", " \n").split(" ")
    parts[0] = "\r" + parts[0]
    return parts


def whole(chunk: str) -> str:
    return chunk[1:] if chunk[:1] == "\r" else chunk if chunk[:1] == "\n" else " " + chunk


class Memo:
    """Results by chunk. ``make`` computes those of a list of new chunks at once.

    At ``size`` entries it starts afresh, which bounds its memory and changes no result.
    """

    def __init__(self, make: Callable[[list[str]], Iterable], size: int = 700_000):
        self.make, self.size, self.known = make, size, {}

    def results(self, texts: list[list[str]]) -> Iterable[Iterable]:
        """For each text's chunks, their results."""
        here = set().union(*texts)
        new = list(here.difference(self.known))
        if len(self.known) + len(new) > self.size:
            self.known, new = {}, list(here)
        self.known.update(zip(new, self.make(new)))
        return (map(self.known.__getitem__, chunks) for chunks in texts)
