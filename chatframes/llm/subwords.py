"""What the subword operators share: the vocabulary, the split into words, and the trie walk."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import regex

#: The split of byte-level vocabularies: contractions, letters, digits and other signs, each with
#: at most one space before it, and white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes take the code
    points from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary with its merges, read from the `tokenizers` library's JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        letters = byte_letters()

        def as_bytes(piece: str) -> bytes:
            return bytes(letters[c] for c in piece)

        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.ids = {as_bytes(piece): i for piece, i in stored["model"]["vocab"].items()}
        self.merges = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.longest = max(map(len, self.ids))

    @cached_property
    def _specials(self) -> regex.Pattern:
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")

    def words(self, text: str) -> list[str]:
        """The text cut into words; a special token's string is a word of its own."""
        if not any(s in text for s in self.special):
            return WORDS.findall(text)
        parts = self._specials.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORDS.findall(part))]


def default_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def walk_trie(words: Iterable[bytes], root, step: Callable) -> Iterator[tuple[bytes, list]]:
    """Visit the trie of these words depth-first, computing one state for each node.

    Sorted words are the trie's words in depth-first order, and a stack holds the states
    on the path to the current node. `step(word, path)` gives the state behind
    word[:len(path)] from the states of all shorter prefixes; a prefix that several words
    share is computed once. Yields each word with its path.
    """
    path, before = [root], b""
    for word in sorted(words):
        shared, most = 0, min(len(before), len(word))
        while shared < most and before[shared] == word[shared]:
            shared += 1
        del path[shared + 1:]
        for _ in range(len(word) - shared):
            path.append(step(word, path))
        before = word
        yield word, path


class WordMemo:
    """Results by word. Those of words that occur more than once at a time are kept for later texts."""

    def __init__(self, compute: Callable[[Iterable[str]], dict], most: int = 300_000):
        self._compute, self._most, self._kept = compute, most, {}

    def __call__(self, words: Iterable[str]) -> dict:
        """The results of at least these words."""
        counts, kept = Counter(words), self._kept
        found = self._compute({w for w in counts if w not in kept})
        again = {w: x for w, x in found.items() if counts[w] > 1}
        found.update((w, kept[w]) for w in counts if w in kept)
        if len(kept) + len(again) > self._most:
            kept.clear()  # it only saves time
        kept.update(again)
        return found
