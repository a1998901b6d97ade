"""A table of recently computed values with a bound on its size."""

from __future__ import annotations

import gc
from collections.abc import Callable

_SEEN_MARKS = 1 << 22


class Recent(dict):
    """Maps words to ``compute(word)`` and keeps what was used lately.

    When it is full, it starts anew and takes over older entries as they are used
    again. At most twice ``size`` entries are held; words over 64 characters never are.
    With ``repeated``, a word is kept only when it comes a second time, so that the many
    words that occur once do not drive out the others.
    """

    def __init__(self, compute: Callable[[str], bytes], size: int, repeated: bool = False):
        super().__init__()
        self.compute, self.size = compute, size
        self.older: dict[str, bytes] = {}
        self.seen = bytearray(_SEEN_MARKS) if repeated else None

    def __missing__(self, word: str) -> bytes:
        if (found := self.older.get(word)) is None:
            found = self.compute(word)
            if self.seen is not None and not self.seen[mark := hash(word) % _SEEN_MARKS]:
                self.seen[mark] = 1
                return found
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
            if self.seen is not None:
                self.seen = bytearray(_SEEN_MARKS)
        if len(word) <= 64:
            self[word] = found
        return found


def relax_collector() -> None:
    """Look for reference cycles less often: large tables of words hold none but slow the search."""
    gc.set_threshold(200_000, 20, 100)
