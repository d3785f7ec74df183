"""Token counts without tokenising most of the text.

A byte-pair tokeniser that cuts text into words first gives one token for
every word that its vocabulary holds whole. :func:`load_vocabulary` proves once,
by running the merges over each vocabulary string, which of them encode alone
as one token. Counting then only looks words up; the merges run for the words
that are not proven, and each of those is remembered.

White space ends a word and is dropped, so a text's count is the sum over its
pieces between white space. Null and empty texts have no tokens; special token
strings inside a text count as one token each.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass, field

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from whalewatch.llm.merges import merge
from whalewatch.llm.workers import collection_paused, kept_in_worker

# What one worker remembers of words that need merges.
MAX_REMEMBERED = 300_000
# str.split() also splits at these four, which the tokeniser keeps as text.
SEPARATORS = regex.compile("[\x1c-\x1f]")
CHUNK = regex.compile(r"[^\p{White_Space}]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in shown}
    hidden = (b for b in range(256) if b not in letters)
    letters.update({b: chr(256 + i) for i, b in enumerate(hidden)})
    return [letters[b] for b in range(256)]


@dataclass(frozen=True)
class WordVocabulary:
    """What counting needs of a tokeniser file."""

    name: str
    ranks: dict[tuple[str, str], int] = field(repr=False)
    whole: frozenset[str] = field(repr=False)
    special: tuple[str, ...] = ()
    split: str = ""
    word_end: str = ""


def load_vocabulary(path: str) -> WordVocabulary:
    """Read a ``tokenizers`` JSON file with word ends, and prove its whole tokens.

    Runs once on the driver; tasks get the result, not the path.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
    end = model["end_of_word_suffix"]
    to_byte = {letter: b for b, letter in enumerate(byte_letters())}
    whole = set()
    for entry in model["vocab"]:
        letters = entry.removesuffix(end)
        if letters == entry or not letters:
            continue
        if len(merge([*letters[:-1], letters[-1] + end], lambda a, b: ranks.get((a, b)))) == 1:
            word = bytes(to_byte[x] for x in letters)
            try:
                whole.add(word.decode())
            except UnicodeDecodeError:
                continue  # part of a character: never a word of its own
    pattern = next(
        p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
    )
    special = tuple(t["content"] for t in spec["added_tokens"])
    return WordVocabulary(path, ranks, frozenset(whole), special, pattern, end)


class ChunkCounts(dict):
    """Tokens of each piece of text between white space, filled on first use."""

    def __init__(self, vocabulary: WordVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.letters = byte_letters()
        self.words: dict[str, int] = {}
        self.split = regex.compile(vocabulary.split)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")

    def __missing__(self, chunk: str) -> int:
        parts = self.special.split(chunk)
        count = len(parts) - 1
        for part in parts:
            # capital sigma has one lower case here, wherever it stands in a word
            text = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            count += sum(map(self.word, self.split.findall(text)))
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = count
        return count

    def word(self, word: str) -> int:
        if word in self.vocabulary.whole:
            return 1
        count = self.words.get(word)
        if count is None:
            letters = [self.letters[b] for b in word.encode()]
            letters[-1] += self.vocabulary.word_end
            ranks = self.vocabulary.ranks
            count = len(merge(letters, lambda a, b: ranks.get((a, b))))
            if len(self.words) >= MAX_REMEMBERED:
                self.words.clear()
            if len(word) <= 64:
                self.words[word] = count
        return count

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        chunks = CHUNK.findall(text) if SEPARATORS.search(text) else text.split()
        return sum(map(self.__getitem__, chunks))


def n_tokens(text: Column | str, vocabulary: WordVocabulary) -> Column:
    """The number of tokens of each whole text, as a long; 0 for null."""

    def counts(texts: pa.Array) -> pa.Array:
        known = kept_in_worker(("tokencount", vocabulary.name), lambda: ChunkCounts(vocabulary))
        with collection_paused():
            return pa.array([known.text(t.as_py()) for t in texts], pa.int64())

    return F.arrow_udf(counts, "long")(text)
