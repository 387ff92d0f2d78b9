"""Splits text into the pieces of a SentencePiece vocabulary, counts them and joins them again.

A text is cut into marked words: a word with the space before it. Pieces never reach over a
word's end, so each distinct word is segmented once. Words are visited in sorted order,
which is a depth-first walk through their trie: what is known of the prefix that a word shares
with the one before it stays on the stack and is not computed again.

The vocabulary was made by merging pairs, so its scores are an order of merges and their sum means nothing. What
the walk keeps for each prefix is therefore its last piece, and a piece may follow only if merging
it together with the piece before it leaves both whole. Exactly one segmentation passes this
everywhere: the one that merging the whole word gives. So the pieces are the model's own.

Characters outside the vocabulary become byte pieces, so joining returns every text exactly.

Defined cases: NULL texts give NULL pieces and a count of 0, empty texts no pieces; the mark "▁" itself is
spelled in bytes, where the model would take it for a space; texts are used whole, in groups of bounded
size; repeated rows are kept; an empty table gives an empty result; extra
columns are ignored or, where ``docs`` is returned, kept.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from dimforge.llm.textbytes import id_and_text

# Segmented words, and pairs of pieces that were tested, are kept for later texts of the same task, up to so many.
# An executor holds them once for each of its cores: about 200 bytes a word, 250 a pair.
MOST_KEPT = 400_000
MOST_PAIRS = 400_000
# So many texts are joined from their pieces at a time.
JOINED_AT_ONCE = 500
# A marked word, or a run of spaces, starts with its spaces; one that starts a line has the line break instead.
UNIT = re.compile(r"\n[^ \n]*| +[^ \n]*")


@dataclass
class Pieces:
    """A vocabulary with spaces for marks.

    ``trie`` has the place of every piece in the order of merges (-1 for single characters), and None
    for proper prefixes of pieces; ``halves`` are the two pieces that each was last merged
    from; ``bytes`` are the ids of the 256 byte pieces; ``run`` is the longest run of spaces that is one piece.
    """

    ids: dict[str, int]
    trie: dict[str, int | None]
    bytes: list[int]
    run: int
    halves: dict[str, tuple[str, str]] = field(default_factory=dict)
    pairs: dict[tuple[str, str], bool] = field(default_factory=dict)

    def stay_apart(self, left: str, right: str, before: int) -> bool:
        """Whether merging ``left + right`` leaves the two whole, looking only at merges earlier than ``before``.

        Undoes the later merge of the two again and again. At each step the facing parts must not have
        had a merge of their own that came first.
        """
        order = self.trie
        while True:
            joined = order.get(left + right)
            if joined is not None and joined < before:
                return False
            if order[left] > order[right]:
                before, left = order[left], self.halves[left][1]
            elif order[right] < 0:
                return True
            else:  # of equal merges the left one comes first
                before, right = order[right] + 1, self.halves[right][0]

    def may_follow(self, left: str | None, right: str) -> bool:
        """Whether ``right`` may stand after the piece ``left``; anything may follow bytes or nothing."""
        if left is None:
            return True
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.stay_apart(left, right, len(self.trie))
        return known

    def spaces(self, n: int) -> tuple[int, ...]:
        """Ids of a run of spaces."""
        full, rest = divmod(n, self.run)
        return (self.ids[" " * self.run],) * full + ((self.ids[" " * rest],) if rest else ())


def read_pieces(model_file: str) -> Pieces:
    """Read the vocabulary of a SentencePiece model made by merging pairs; it must have byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ids = {model.id_to_piece(i).replace("▁", " "): i for i in ordinary}
    run = 1
    while " " * (run + 1) in ids:
        run += 1
    # Runs of spaces merge last of all, so they are left to ``spaces``.
    merged = sorted((p for p in ids if len(p) > 1 and p.strip(" ")), key=lambda p: -model.get_score(ids[p]))
    trie: dict[str, int | None] = {p: -1 for p in ids if len(p) == 1}
    pieces = Pieces(ids, trie, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], run)
    for place, p in enumerate(merged):
        for k in range(1, len(p)):
            if trie.get(p[:k]) is not None and trie.get(p[k:]) is not None and pieces.stay_apart(p[:k], p[k:], place):
                trie[p], pieces.halves[p] = place, (p[:k], p[k:])
                break
    for p in merged:
        for k in range(1, len(p)):
            trie.setdefault(p[:k], None)
    return pieces


def shared_prefix(a: str, b: str) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    for k in range(n):
        if a[k] != b[k]:
            return k
    return n


def walk(words: list[str], pieces: Pieces) -> Iterator[tuple[str, list[int], list[str | None], list[int]]]:
    """Visit sorted words; for each, where the last piece of every prefix starts, that piece (None for bytes), and how many pieces the prefix has."""
    trie, may_follow, missing = pieces.trie.get, pieces.may_follow, object()
    # ``begun`` has, for every depth of the walk, where unfinished pieces start.
    start, piece, count, begun, last = [0], [None], [0], [()], ""
    for word in words:
        kept = shared_prefix(last, word)
        del start[kept + 1 :], piece[kept + 1 :], count[kept + 1 :], begun[kept + 1 :]
        for end in range(kept + 1, len(word) + 1):
            found, still = None, []
            for a in (*begun[-1], end - 1):
                text = word[a:end]
                order = trie(text, missing)
                if order is missing:
                    continue
                still.append(a)
                if found is None and order is not None and may_follow(piece[a], text):
                    found = text
                    start.append(a)
                    count.append(count[a] + 1)
            if found is None:
                start.append(end - 1)
                count.append(count[-1] + len(word[end - 1].encode("utf-8", "replace")))
            piece.append(found)
            begun.append(still)
        yield word, start, piece, count
        last = word


def segment(words: list[str], pieces: Pieces) -> Iterator[tuple[int, ...]]:
    """Ids of the pieces of every word; ``words`` are sorted."""
    for word, start, piece, _ in walk(words, pieces):
        out, end = [], len(word)
        while end:
            if piece[end] is not None:
                out.append(pieces.ids[piece[end]])
            else:
                out += [pieces.bytes[b] for b in reversed(word[end - 1].encode("utf-8", "replace"))]
            end = start[end]
        yield tuple(reversed(out))


def count_pieces(words: list[str], pieces: Pieces) -> Iterator[int]:
    """Number of pieces of every word; ``words`` are sorted. No segmentation is traced back."""
    for *_, count in walk(words, pieces):
        yield count[-1]


def marked_words(text: str | None) -> list[str]:
    """The words of a text without the space before each; a word that starts a line has the line break, and further spaces stay."""
    if not text:
        return []
    if text[0] != " " and "  " not in text and "\n " not in text and " \n" not in text and text[-1] != " ":
        return text.replace("\n", " \n").split(" ")
    return [u if u[0] == "\n" else u[1:] for u in UNIT.findall(" " + text)]


class WordTable(dict):
    """What ``solve`` gives for each marked word seen so far in a task; ``value`` gives the same from a list of ids."""

    def __init__(self, pieces: Pieces, solve, value):
        super().__init__()
        self.pieces, self.solve, self.value = pieces, solve, value

    def learn(self, texts: list[list[str]]) -> None:
        new = set(chain.from_iterable(texts)).difference(self)
        if len(self) + len(new) > MOST_KEPT:
            self.clear()
            new = set(chain.from_iterable(texts))
        spaced = {w for w in new if w[:1] in ("", " ")}
        words = sorted(new - spaced)
        self.update(zip(words, self.solve([w if w[0] == "\n" else " " + w for w in words], self.pieces)))
        self.update((w, self.value(self.with_spaces(w))) for w in spaced)

    def with_spaces(self, word: str) -> tuple[int, ...]:
        """Ids of a word with more than one space before it, or of spaces alone."""
        bare = word.lstrip(" ")
        extra = len(word) - len(bare)
        if not bare:
            return self.pieces.spaces(extra + 1)
        ids = next(segment([" " + bare], self.pieces))
        # A space that no merge tied to the word joins the others.
        return self.pieces.spaces(extra + 1) + ids[1:] if ids[0] == self.pieces.ids[" "] else self.pieces.spaces(extra) + ids


def pack(ids: tuple[int, ...]) -> bytes:
    """Ids as 32-bit numbers: smaller than a tuple, and texts are put together by joining them."""
    return array("i", ids).tobytes()


def packed(words: list[str], pieces: Pieces) -> Iterator[bytes]:
    """``segment`` with packed ids."""
    return map(pack, segment(words, pieces))


def text_groups(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """The texts in groups of about so many characters; Arrow strings are turned into Python's group by group."""
    group, size = [], 0
    for text in texts:
        text = text.as_py() if isinstance(text, pa.Scalar) else text
        group.append(text)
        size += len(text or "")
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(docs: DataFrame, pieces: Pieces, out: str = "pieces") -> DataFrame:
    """``docs`` with the ids of each text's pieces as a list in column ``out``."""
    rest = [c for c in docs.columns if c != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(pieces, packed, pack)
        for batch in batches:
            at = 0
            for group in text_groups(batch.column(batch.schema.get_field_index("text"))):
                words = [marked_words(t) for t in group]
                table.learn(words)
                lists = [b"".join(map(table.__getitem__, w)) for w in words]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in lists)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(
                    pa.array(ends, mask=np.array([*(t is None for t in group), False])), pa.array(np.frombuffer(b"".join(lists), np.int32))
                )
                part = batch.slice(at, len(group))
                at += len(group)
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*rest, out])

    schema = docs.select(rest).schema.add(out, ArrayType(IntegerType()))
    return docs.select(rest).mapInArrow(run, schema)


def decode(docs: DataFrame, pieces: Pieces, column: str = "pieces", out: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``column`` stand for in column ``out``."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = pieces
        spelled = {i: p.encode() for p, i in own.ids.items()} | {i: bytes([b]) for b, i in enumerate(own.bytes)}
        for batch in batches:
            for at in range(0, len(batch), JOINED_AT_ONCE):
                part = batch.iloc[at : at + JOINED_AT_ONCE]
                yield part.map(lambda ids: None if ids is None else b"".join(map(spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:])

    return docs.withColumn(out, F.pandas_udf(run, "string")(column))


def piece_counts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``(doc_id, n_tokens)``: how many pieces each whole text has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(pieces, count_pieces, len)
        for batch in batches:
            counts = []
            for group in text_groups(batch.column(1)):
                words = [marked_words(t) for t in group]
                table.learn(words)
                counts += [sum(map(table.__getitem__, w)) for w in words]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, n_tokens bigint")
