"""Subword tokens of texts, looked up word by word.

A tokenizer that drops white space splits a text at every space first, so the
tokens of a text are those of its words in a row.  Words repeat far more often
than texts do: a worker keeps what each word came to and runs the subword
merges for new words only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from tokenizers import Tokenizer

KEPT_WORDS = 600_000
#: Lower-case Latin letters; in this range Python and the tokenizer agree on case and composition.
LAST_LATIN = "ɏ"


def byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in a byte-level vocabulary: itself
    if it prints, else the next free code point from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordPieces(dict):
    """``pieces[word]``: what ``pack`` makes of the word's token ids.

    ``known`` holds values known beforehand, for frequent words.  Beyond
    ``KEPT_WORDS`` entries the rest is forgotten and found again when needed,
    so memory stays bounded and results don't depend on what is kept."""

    def __init__(self, path: str, pack: Callable[[list[int]], Any], known: Mapping[str, Any] | None = None):
        super().__init__(known or {})
        self.known, self.pack = known or {}, pack
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self.letters = byte_letters()
        if self.ids("ab Cd\n") != self.ids("ab") + self.ids("Cd") or self.ids(" "):
            raise ValueError(f"{path} keeps white space in its tokens; its texts can't be looked up by word")
        # The shorter way for plain words holds only if it gives what the tokenizer gives.
        self.plain = all(self.ids(w) == self._merged(w) for w in ("The", "naïve", "Ñandú", "straße"))

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _merged(self, word: str) -> list[int]:
        letters = word.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.merges.tokenize(letters)]

    def _word_ids(self, word: str) -> list[int]:
        core = word.rstrip(".,;:!?")
        if not self.plain or not core.isalpha() or max(core) > LAST_LATIN or "İ" in core:
            return self.ids(word)
        return self._merged(core) + (self.ids(word[len(core):]) if len(core) < len(word) else [])

    def __missing__(self, word: str) -> Any:
        if len(self) >= KEPT_WORDS + len(self.known):
            self.clear()
            self.update(self.known)
        value = self[word] = self.pack(self._word_ids(word))
        return value


def split_words(text: str) -> list[str]:
    """Parts of a text between spaces, tabs and line ends; rarer white space
    stays inside a part, where the tokenizer drops it."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
