"""Finds credentials in documents, by fixed patterns and by the formats they are seen to have.

Three patterns mark certain credentials: a secret's name with an assigned value, access key
ids and long hexadecimal strings. Their values are labelled examples from which a
probabilistic automaton is inferred for each kind. Every long token of letters and digits
is then scored by the automata, which finds credentials of those formats in other places.

Defined cases: NULL and empty texts have no spans; positions count code points; without
labelled examples only the patterns are used; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.automaton import Automaton
from dimforge.llm.textbytes import id_and_text

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Any access key id or long hexadecimal string lies within such a token.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "format")

# Automata are inferred from at most this many labelled credentials of each kind.
MOST_LABELLED = 400

Span = tuple[int, int, int]  # start, index of the kind, end


class Scanner:
    """Compiled patterns with the inferred formats, each an automaton and the least likelihood it accepts."""

    def __init__(self, formats: list[tuple[Automaton, float]] = ()):
        self.assign = re.compile(ASSIGN, re.IGNORECASE | re.ASCII)
        self.token, self.access, self.hex = re.compile(TOKEN), re.compile(ACCESS), re.compile(HEX)
        self.formats = formats

    def spans(self, text: str) -> list[Span]:
        found: list[Span] = []
        lower = text.lower()
        if any(name in lower for name in NAMES):
            found += [(m.start(), 0, m.end()) for m in self.assign.finditer(text) if m.end(2) - m.start(2) >= 6]
        others = []
        for m in self.token.finditer(text):
            token, at = m[0], m.start()
            sure = [(at + x.start(), k, at + x.end()) for k, pattern in ((1, self.access), (2, self.hex)) for x in pattern.finditer(token)]
            found += sure
            # Letters alone are words, digits alone accounts or amounts.
            if not sure and any(c.isdigit() for c in token) and any(c.isalpha() for c in token):
                others.append((at, 3, m.end(), token))
        for a, k, b, token in others if self.formats else ():
            if any(x < b and a < y for x, _, y in found):
                continue
            if any(f.likelihood(token) >= least for f, least in self.formats):
                found.append((a, k, b))
        return sorted(found)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


@dataclass
class Formats:
    """Inferred automata with the least likelihood each accepts."""

    known: list[tuple[Automaton, float]]


def infer_formats(docs: DataFrame) -> Formats:
    """Infer one automaton per kind from the values that the fixed patterns label in ``docs``."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if text:
                    for a, k, b in scanner.spans(text):
                        value = scanner.assign.match(text, a)[2] if k == 0 else text[a:b]
                        if 16 <= len(value) <= 200:
                            rows.append((KINDS[k], value))
            yield pd.DataFrame(rows, columns=["kind", "value"])

    values = docs.select("text").mapInPandas(label, "kind string, value string").distinct()
    # Spark cuts each kind to this many before the shuffle, so no task holds more.
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    sample = values.withColumn("place", place).where(F.col("place") <= MOST_LABELLED).orderBy("kind", "place")
    by_kind: dict[str, list[str]] = {}
    for kind, value, _ in sample.collect():  # at most three times MOST_LABELLED
        by_kind.setdefault(kind, []).append(value)
    known = []
    for _, examples in sorted(by_kind.items()):
        if len(examples) < 10:
            continue
        # Every fourth example is kept apart to set what the automaton accepts.
        automaton = Automaton([x for i, x in enumerate(examples) if i % 4])
        scores = sorted(automaton.likelihood(x) for x in examples[::4])
        known.append((automaton, scores[len(scores) // 20]))
    return Formats(known)


def scan_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_spans, spans)`` for every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(formats.known)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = scanner.spans(text) if text else []
                counts = [sum(k == kind for _, k, _ in spans) for kind in range(3)]
                rows.append((*counts, written([s for s in spans if s[1] < 3]), written(spans)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_spans", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return id_and_text(docs).mapInPandas(
        run, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_spans string, spans string"
    )


def redact_secrets(docs: DataFrame, formats: Formats, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found credential in ``text`` replaced by ``mark``; other columns stay."""

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(formats.known)
        for batch in texts:
            yield batch.map(lambda text: cut(text, scanner.spans(text)) if text else text)

    def cut(text: str, spans: list[Span]) -> str:
        out, done = [], 0
        for a, _, b in spans:
            if a >= done:
                out += [text[done:a], mark]
            done = max(done, b)
        return "".join([*out, text[done:]])

    return docs.withColumn("text", F.pandas_udf(run, "string")("text"))
