"""Token ids of words, remembered between texts in bounded memory."""

from __future__ import annotations

from collections.abc import Callable


class WordCache(dict):
    """Maps a word to what ``compute`` returns for it, and keeps the words used lately.

    When ``limit`` words are held, they become the older generation; words found there move back,
    and the rest is forgotten at the next change. Results never depend on what is remembered.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int = 150_000):
        super().__init__()
        self._compute, self._limit, self._older = compute, limit, {}

    def __missing__(self, word: str) -> bytes:
        value = self._older.get(word)
        if value is None:
            value = self._compute(word)
        if len(word) <= 64:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            self[word] = value
        return value
