"""Encoding and decoding with SentencePiece byte-pair models.

A text's tokens are found in one pass from left to right. Every prefix of a text
has exactly one encoding, so it is enough to store the last token of each
prefix: of the vocabulary pieces that end there (found by an automaton over the
whole vocabulary), the one that may follow the last token of the prefix before
it. Two tokens may stand side by side if merging their joined text gives the
same two tokens again. The ids are then recovered backwards from the end.

No piece continues over a space after another character, so a text is encoded
word by word and each worker remembers the words it has met. Characters that no
piece holds become their UTF-8 bytes. Null counts as the empty text, which has
no ids.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from whalewatch.llm.merges import merge
from whalewatch.llm.workers import collection_paused, kept_in_worker

SPACE = "▁"  # stands for a space inside pieces
# Spaces before a word belong to it; line breaks are in no piece and stand alone.
WORD = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
MARKS = re.compile(rf"(?<=\w)[^\w{SPACE}]+$")  # punctuation at a word's end
MAX_REMEMBERED = 500_000
ENCODED = "struct<ids: array<int>, text: string>"


@dataclass(frozen=True)
class PieceVocabulary:
    """The pieces of a model: text, id and merge priority, and the ids of single bytes."""

    name: str
    ids: dict[str, int] = field(repr=False)
    scores: dict[str, float] = field(repr=False)
    byte_ids: tuple[int, ...] = field(repr=False, default=())


def load_vocabulary(path: str) -> PieceVocabulary:
    """Read a model file on the driver; tasks get the pieces, not the path.

    The model must be of the byte-pair type with byte fallback, and take texts
    as they are but for one space put before them.
    """
    model = SentencePieceProcessor(model_file=path)
    ids, scores, byte_ids = {}, {}, {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            ids[piece], scores[piece] = i, model.get_score(i)
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no piece for every byte")
    if any("\n" in p or SPACE in p.lstrip(SPACE) for p in ids):
        raise ValueError(f"{path} has pieces that reach over spaces or lines")
    return PieceVocabulary(path, ids, scores, tuple(byte_ids[b] for b in range(256)))


class Codec:
    """Encodes words to ids and ids back to text, for one vocabulary."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.scores = vocabulary.scores
        self.packed = {p: i.to_bytes(4, "little") for p, i in vocabulary.ids.items()}
        self.packed_bytes = [i.to_bytes(4, "little") for i in vocabulary.byte_ids]
        self.surface = {i: p.replace(SPACE, " ").encode() for p, i in vocabulary.ids.items()}
        self.surface.update({i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)})
        self.adjacent = {pair for p in vocabulary.ids for pair in zip(p, p[1:])}
        self.automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            # runs of spaces share one priority and are merged apart, see word()
            if piece == SPACE or piece.strip(SPACE):
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known = Words(self)

    def merged(self, text: str) -> list[str]:
        def rank(a: str, b: str) -> float | None:
            score = self.scores.get(a + b)
            return None if score is None else -score

        return merge(list(text), rank)

    def may_follow(self, before: str, token: str) -> bool:
        """Whether the two stand side by side; with nothing before, whether the token forms at all."""
        known = self.compatible.get((before, token))
        if known is None:
            known = self.merged(before + token) == ([before, token] if before else [token])
            if len(self.compatible) >= MAX_REMEMBERED:
                self.compatible.clear()
            self.compatible[before, token] = known
        return known

    def tokens(self, word: str) -> list[str]:
        """The pieces and unknown characters of a word with at most one space before it."""
        last: list[str | None] = [None] * (len(word) + 1)
        compatible = self.compatible
        for at, (piece, size) in self.automaton.iter(word):
            if last[at + 1] is None:
                # nothing merges with an unknown character, which leaves None
                before = last[at + 1 - size] or ""
                fits = compatible.get((before, piece))
                if fits or fits is None and self.may_follow(before, piece):
                    last[at + 1] = piece
        found, at = [], len(word)
        while at:
            token = last[at] or word[at - 1]
            found.append(token)
            at -= len(token)
        found.reverse()
        return found

    def ids_of(self, token: str) -> bytes:
        """A token's packed id, or those of an unknown character's bytes."""
        return self.packed.get(token) or b"".join([self.packed_bytes[b] for b in token.encode()])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, without the space that encoding puts before it."""
        ids = np.frombuffer(packed, np.int32).tolist()
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text."""
        if not text:
            return b""
        words = WORD.findall(SPACE + text.replace(" ", SPACE))
        return b"".join(map(self.known.__getitem__, words))


class Words(dict):
    """Packed ids of each word, filled on first use."""

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        codec = self.codec
        marks = MARKS.search(word)
        if marks and (cut := marks.start()) and (word[cut - 1], word[cut]) not in codec.adjacent:
            # no piece joins these two characters, so both sides stand alone
            packed = self[word[:cut]] + self[word[cut:]]
        else:
            body = word.lstrip(SPACE)
            spaces = len(word) - len(body)
            tokens = codec.tokens(SPACE + body if spaces else body) if body else []
            if spaces > 1 or not body:
                # a space that joined no letter is free to join the run before it
                free = bool(body) and tokens[0] == SPACE
                run = word[: spaces if free or not body else spaces - 1]
                tokens = codec.merged(run) + tokens[free:]
            packed = b"".join(map(codec.ids_of, tokens))
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        if len(word) <= 64:
            self[word] = packed
        return packed


def encoded(text: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Each whole text's ``ids``, and ``text``, what these ids decode to."""

    def encode(texts: pa.Array) -> pa.Array:
        codec = kept_in_worker(("pieces", vocabulary.name), lambda: Codec(vocabulary))
        with collection_paused():
            packed = [codec.encode(t.as_py()) for t in texts]
            decoded = list(map(codec.decode, packed))
        ends = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "text"])

    return F.arrow_udf(encode, ENCODED)(text)
