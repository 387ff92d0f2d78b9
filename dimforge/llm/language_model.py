"""Scores texts with a hierarchical Pitman-Yor language model of words.

What word comes next depends on how the word before it ends. Each ending of two bytes is a context
with a restaurant of its own: its customers are the words seen there, its dishes the distinct
ones. Endings with the same last byte share a parent restaurant, and all parents share one root. A
customer who opens a new table sends a customer to the parent, so rare contexts borrow from more
general ones. The root serves a word that was never seen with the chance that its next table is new,
which makes the probabilities of all known words and "unknown" add up to one.

Seatings are sampled by Gibbs sweeps. All restaurants' customers for one word lie in one bucket of words, and what
a word's tables need to know of the restaurants are only their total numbers of customers and
tables. So buckets are sampled side by side while the totals stay fixed, and the totals are summed after
every sweep. There are at most 65,536 contexts, however large the corpus; words and
(context, word) counts grow with it and stay distributed. Probabilities are averaged over several samples.

Documents are dealt into chunks of some megabytes. A chunk asks each bucket of words once for its
distinct (context, word) pairs, and its texts are then scored from the answers.

Defined cases: NULL and empty texts are one end token; words are runs of bytes other than space and control characters 9 to 13, with
A-Z lower-cased, told apart by 64-bit hashes; repeated rows are scored, and learned, as often as they
occur; texts are used whole, however long; without training texts every token is unknown with
probability one; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.textbytes import WordHasher, groups, utf8
from dimforge.plans.runtime import materialize, scratch_root

# Text in a chunk, in bytes: some millions of tokens.
CHUNK_BYTES = 16 << 20
# Endings are numbered by their last byte, then the one before it, so that siblings are neighbours.
CONTEXTS, PARENTS = 1 << 16, 1 << 8
END = np.uint64(0x5851F42D4C957F2D)
STRENGTH = 1.0

# Pairs of one chunk, whose counts are small, and of the whole corpus.
CHUNK_PAIRS = "chunk int, bucket int, words array<bigint>, sizes array<int>, contexts array<int>, counts array<int>"
PAIRS = "bucket int, words array<bigint>, sizes array<int>, contexts array<int>, counts array<bigint>"


@dataclass
class Tokens:
    """The tokens of a chunk as indexes of its distinct (word, context) pairs, which are sorted by word, then context."""

    ids: pa.Array
    first: np.ndarray  # index of each document's first token, one more than documents
    words: np.ndarray  # distinct word hashes
    word: np.ndarray  # index of each pair's word
    context: np.ndarray  # context of each pair
    pair: np.ndarray  # index of each token's pair


def read_tokens(table: pa.Table) -> Tokens:
    """Tokens of every text of the table: its words and one end."""
    hasher = WordHasher()
    data, offsets = utf8(table["text"].combine_chunks())
    hashes, endings, first = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [0]
    for a, b in groups(offsets):
        part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        starts, ends = hasher.spans(part, at)
        own, index = hasher.hash_spans(part, at, starts, ends) if len(part) else (np.zeros(0, np.uint64), np.zeros(b - a + 1, np.int64))
        letters = hasher.lower(part)
        last = letters[ends - 1].astype(np.int64)
        before = np.where(ends - starts > 1, letters[np.maximum(ends - 2, 0)], 0)
        own = np.insert(own, index[1:], END)
        # Every word passes its ending on to the next token; the first token of a text has context 0.
        seen = np.insert(last * PARENTS + before, index[:-1], 0)
        hashes.append(own)
        endings.append(seen)
        first += (first[-1] + index[1:] + np.arange(1, b - a + 1)).tolist()
    token, context = np.concatenate(hashes), np.concatenate(endings)
    words, word = np.unique(token, return_inverse=True)
    pairs, pair = np.unique(word * CONTEXTS + context, return_inverse=True)
    return Tokens(table["doc_id"], np.array(first), words, pairs // CONTEXTS, pairs % CONTEXTS, pair)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _chunk_pairs(buckets: int):
    """The distinct pairs of a chunk with their numbers in training texts, one row for each bucket of words."""

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        t = read_tokens(table)
        learned = np.repeat(table["learn"].to_numpy(), np.diff(t.first))
        counts = np.bincount(t.pair[learned], minlength=len(t.word))
        bucket = bucket_of(t.words, buckets)
        present, start = np.unique(bucket, return_index=True)
        word_ends = np.r_[start, len(t.words)]
        pair_ends = np.searchsorted(t.word, word_ends)
        sizes = np.bincount(t.word, minlength=len(t.words)).astype(np.int32)
        return pa.table(
            [
                pa.array(np.full(len(present), key[0].as_py()), pa.int32()),
                pa.array(present, pa.int32()),
                _lists(t.words.view(np.int64), word_ends),
                _lists(sizes, word_ends),
                _lists(t.context.astype(np.int32), pair_ends),
                _lists(counts.astype(np.int32), pair_ends),
            ],
            names=["chunk", "bucket", "words", "sizes", "contexts", "counts"],
        )

    return run


def bucket_of(words: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of hashes, so sorted words have sorted buckets."""
    return ((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


@dataclass
class Dishes:
    """The training counts of a bucket: pairs sorted by word and context, grouped by word and parent context."""

    words: np.ndarray
    word: np.ndarray
    context: np.ndarray
    count: np.ndarray

    @classmethod
    def stored(cls, table: pa.Table) -> Dishes:
        """From the one row that holds a merged bucket."""
        words, sizes = flat(table, "words").view(np.uint64), flat(table, "sizes")
        return cls(words, np.repeat(np.arange(len(words)), sizes), flat(table, "contexts").astype(np.int64), flat(table, "counts"))

    def __post_init__(self):
        key = self.word * PARENTS + self.context // PARENTS
        self.groups, self.group = np.unique(key, return_inverse=True)
        self.group_word, self.parent = self.groups // PARENTS, self.groups % PARENTS


def flat(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def add_up(table: pa.Table) -> Dishes:
    """Add up the pairs that were seen in training texts."""
    sizes, contexts, counts = flat(table, "sizes"), flat(table, "contexts"), flat(table, "counts")
    learned = counts > 0
    token = np.repeat(flat(table, "words").view(np.uint64), sizes)[learned]
    words, word = np.unique(token, return_inverse=True)
    pairs, pair = np.unique(word * CONTEXTS + contexts[learned], return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, pair, counts[learned])
    return Dishes(words, pairs // CONTEXTS, pairs % CONTEXTS, total)


def _merge_pairs(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
    d = add_up(table)
    sizes = np.bincount(d.word, minlength=len(d.words)).astype(np.int32)
    columns = [d.words.view(np.int64), sizes, d.context.astype(np.int32), d.count]
    return pa.table([pa.array([key[0].as_py()], pa.int32()), *(_lists(c, np.array([0, len(c)])) for c in columns)], names=["bucket", "words", "sizes", "contexts", "counts"])


@dataclass
class Totals:
    """What a bucket must know of the restaurants: discounts, and customers and tables of each, by level."""

    discount: tuple[float, float, float]
    customers: tuple[np.ndarray, np.ndarray, float]
    tables: tuple[np.ndarray, np.ndarray, float]

    def open(self, level: int) -> np.ndarray | float:
        """Weight of a new table in every restaurant of a level; level 2 is the root."""
        return STRENGTH + self.discount[level] * self.tables[level]


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables taken by so many customers of one dish, seated one after the other.

    The chance of a new table is ``weight / (weight + seated - discount * tables)``. How many customers
    come until one opens the next table is a geometric number whose parameter is a
    beta variable, so each table takes one step, however many customers it has.
    """
    tables = np.minimum(customers, 1)
    busy = np.nonzero(customers > 1)[0]
    seated = np.ones(len(busy), np.int64)
    while len(busy):
        chance = random.beta(weight[busy], seated - discount * tables[busy])
        wait = random.geometric(np.clip(chance, 1e-15, 1.0))
        more = wait <= customers[busy] - seated
        busy, seated = busy[more], (seated + np.where(more, wait, 0))[more]
        tables[busy] += 1
        left = seated < customers[busy]
        busy, seated = busy[left], seated[left]
    return tables


class Seating:
    """Tables of all dishes of a bucket, while the totals of the restaurants stay fixed."""

    def __init__(self, dishes: Dishes, totals: Totals, random: np.random.Generator):
        self.dishes, self.totals, self.random = dishes, totals, random
        self.tables = np.ones(len(dishes.word), np.int64)
        self._pass_on(np.ones(len(dishes.groups), np.int64))

    def _pass_on(self, group_tables: np.ndarray | None = None) -> None:
        """Tables of a restaurant are the customers of its parent."""
        d, t = self.dishes, self.totals
        self.group_customers = np.bincount(d.group, self.tables, len(d.groups)).astype(np.int64)
        if group_tables is None:
            weight = t.open(1)[d.parent] * self.root()[d.group_word]
            group_tables = seat(self.group_customers, weight, t.discount[1], self.random)
        self.group_tables = group_tables
        self.root_customers = np.bincount(d.group_word, group_tables, len(d.words))

    def root(self) -> np.ndarray:
        """Probability of each word at the root."""
        t = self.totals
        return (self.root_customers - t.discount[2]) / (STRENGTH + t.customers[2])

    def middle(self, known: np.ndarray, parent: np.ndarray, root: np.ndarray) -> np.ndarray:
        """Probability under parent contexts; ``known`` are indexes of groups, or -1."""
        t = self.totals
        own = np.where(known >= 0, self.group_customers[known] - t.discount[1] * self.group_tables[known], 0) if len(self.group_tables) else 0
        return (own + t.open(1)[parent] * root) / (STRENGTH + t.customers[1][parent])

    def sweep(self) -> None:
        d, t = self.dishes, self.totals
        middle = self.middle(np.arange(len(d.groups)), d.parent, self.root()[d.group_word])
        self.tables = seat(d.count, t.open(0)[d.context] * middle[d.group], t.discount[0], self.random)
        self._pass_on()


def _each_bucket(work: Callable[[pa.Table], pa.Table]):
    """Apply ``work`` to every stored bucket, which is one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from work(pa.Table.from_batches([batch.slice(k, 1)])).to_batches()

    return run


def _sampled_tables(totals: Totals, sweep: int, inner: int):
    """Tables of every restaurant after some sweeps over each bucket."""

    def run(table: pa.Table) -> pa.Table:
        d = Dishes.stored(table)
        s = Seating(d, totals, np.random.default_rng([sweep, table["bucket"][0].as_py()]))
        for _ in range(inner):
            s.sweep()
        low = np.bincount(d.context, s.tables, CONTEXTS).astype(np.int64)
        high = np.bincount(d.parent, s.group_tables, PARENTS).astype(np.int64)
        a, b = np.nonzero(low)[0], np.nonzero(high)[0]
        return pa.table([np.r_[np.zeros(len(a), np.int32), np.ones(len(b), np.int32)], np.r_[a, b].astype(np.int32), np.r_[low[a], high[b]]], names=["level", "place", "total"])

    return run


def _summary(table: pa.Table) -> pa.Table:
    """Customers and dishes of every context, and how many counts of each level are one (level 3 to 5) or two (6 to 8)."""
    d = Dishes.stored(table)
    below = np.bincount(d.group, minlength=len(d.groups))
    above = np.bincount(d.group_word, minlength=len(d.words))
    rows = [(0, c, n) for c, n in enumerate(np.bincount(d.context, d.count, CONTEXTS).astype(np.int64)) if n]
    rows += [(1, c, n) for c, n in enumerate(np.bincount(d.context, minlength=CONTEXTS)) if n]
    rows += [(2, c, n) for c, n in enumerate(np.bincount(d.parent, minlength=PARENTS)) if n]
    for level, counts in enumerate((d.count, below, above)):
        rows += [(3 + level, 0, (counts == 1).sum()), (6 + level, 0, (counts == 2).sum())]
    rows.append((9, 0, len(d.words)))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64()))], names=["level", "place", "total"])


TOTALS = "level int, place int, total bigint"


def _collect_totals(rows: DataFrame, levels: int) -> np.ndarray:
    """Sums by level and context: at most some ten thousand numbers."""
    out = np.zeros((levels, CONTEXTS), np.int64)
    for r in rows.groupBy("level", "place").agg(F.sum("total").alias("total")).collect():
        out[r.level, r.place] = r.total
    return out


def _answers(totals: Totals, seed: int, burn_in: int, samples: int):
    """For the pairs that each chunk asks a bucket for: the log probability, averaged over samples, and the training count of each word."""

    def run(asked: pa.Table, learned: pa.Table) -> pa.Table:
        d = Dishes.stored(learned)
        key = asked["bucket"][0].as_py() if len(asked) else 0
        s = Seating(d, totals, np.random.default_rng([seed, key]))
        for _ in range(burn_in):
            s.sweep()
        words, sizes, context = flat(asked, "words").view(np.uint64), flat(asked, "sizes"), flat(asked, "contexts")

        def find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            """Index of each wanted value, or -1."""
            if not len(values):
                return np.full(len(wanted), -1)
            at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
            return np.where(values[at] == wanted, at, -1)

        known = find(d.words, words)
        word = np.repeat(known, sizes)
        pair = np.where(word >= 0, find(d.word * CONTEXTS + d.context, word * CONTEXTS + context), -1)
        group = np.where(word >= 0, find(d.groups, word * PARENTS + context // PARENTS), -1)
        t, total = totals, np.zeros(len(context))
        unknown = t.open(2) / (STRENGTH + t.customers[2])
        for _ in range(samples):
            s.sweep()
            root = np.where(word >= 0, s.root()[word], unknown) if len(d.words) else unknown
            middle = s.middle(group, context // PARENTS, root)
            own = np.where(pair >= 0, d.count[pair] - t.discount[0] * s.tables[pair], 0) if len(d.words) else 0
            total += (own + t.open(0)[context] * middle) / (STRENGTH + t.customers[0][context])
        seen = np.where(known >= 0, np.bincount(d.word, d.count, len(d.words)).astype(np.int64)[known], 0) if len(d.words) else np.zeros(len(words), np.int64)
        word_ends = np.r_[0, np.cumsum(asked["words"].combine_chunks().value_lengths().to_numpy())]
        pair_ends = np.r_[0, np.cumsum(asked["contexts"].combine_chunks().value_lengths().to_numpy())]
        logs = np.log10(total / samples).astype(np.float32)
        return pa.table([asked["chunk"], asked["bucket"], _lists(seen, word_ends), _lists(logs, pair_ends)], names=["chunk", "bucket", "seen", "logs"])

    return run


def _scores(tokens: int, words: int):
    """Sums over the tokens of each text of a chunk, from the answers of all buckets."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        t, answers = read_tokens(docs), answers.sort_by("bucket")
        logs = flat(answers, "logs").astype(np.float64)
        seen = flat(answers, "seen")[t.word]
        base = np.log10((seen + 1) / (tokens + words + 1))

        def add(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[t.pair], t.first[:-1])

        columns = [t.ids, docs["learn"], np.diff(t.first), add((seen > 0).astype(np.int64)), add(base), add(logs)]
        return pa.table(columns, names=["doc_id", "learn", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, learn: Column, sweeps: int = 2, inner: int = 2, samples: int = 3) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows for which ``learn`` is true.

    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (single words with one added to each count) and ``score``.
    ``inner`` passes over each bucket make a sweep; probabilities are averaged over ``samples`` seatings.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(-(-size // CHUNK_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    chunked = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(chunks)).cast("int")).groupBy("chunk")
    folder = scratch_root(docs.sparkSession, "word-pairs")
    # Written as Parquet, which packs contexts and counts into a fraction of their size.
    chunked.applyInArrow(_chunk_pairs(chunks), CHUNK_PAIRS).write.parquet(folder)
    asked = docs.sparkSession.read.schema(CHUNK_PAIRS).parquet(folder)
    learned = materialize(asked.drop("chunk").groupBy("bucket").applyInArrow(_merge_pairs, PAIRS))

    seen = _collect_totals(learned.mapInArrow(_each_bucket(_summary), TOTALS), 10)
    tokens, words = int(seen[0].sum()), int(seen[9, 0])
    once, twice = seen[3:6, 0].astype(float), seen[6:9, 0]
    discount = tuple(np.clip(once / np.maximum(once + 2 * twice, 1), 0.05, 0.95))
    low, high = seen[1], seen[2, :PARENTS]
    for sweep in range(sweeps + 1):
        totals = Totals(discount, (seen[0], low.reshape(PARENTS, -1).sum(axis=1), float(high.sum())), (low, high, float(words)))
        if sweep < sweeps:
            low, high = _collect_totals(learned.mapInArrow(_each_bucket(_sampled_tables(totals, sweep, inner)), TOTALS), 2)
            high = high[:PARENTS]
    answers = asked.groupBy("bucket").cogroup(learned.groupBy("bucket")).applyInArrow(_answers(totals, sweeps, inner, samples), "chunk int, bucket int, seen array<bigint>, logs array<float>")
    schema = "doc_id bigint, learn boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    scored = chunked.cogroup(answers.groupBy("chunk")).applyInArrow(_scores(tokens, words), schema)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("bigint"))
