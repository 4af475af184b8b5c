"""A hierarchical Pitman-Yor language model, trained and applied as Spark jobs.

The context of a word is the whole word before it, in a fixed number of slots that
hashes fill evenly, so every new word teaches something about what follows it.
Each context is a restaurant; contexts of words with the same ending share a parent
restaurant, and all parents share the root.  A word's occurrences are customers; each table in a
restaurant sends one customer to its parent.  The root's own base is open: a
table there is a new word, so the model has a probability for words it never saw.

Training counts (word, context) pairs over all documents and spreads them by
word, so a word's seats in every restaurant are in one task and only the totals
of the restaurants (a fixed number) are shared.  Gibbs sampling works word by
word: its customers in a restaurant stand up and sit down again one after
another, and the new seating replaces the old with the probability that makes
up for their order.  The totals are added up between rounds.  Probabilities are
averages over several seatings.

Documents are scored where the words' seats are.  Words that make up more than
1/HOT of the corpus (so fewer than HOT words) are scored where the text is read.

A null or empty text is its end alone.  Without training documents nothing is
known and every score is 0.  Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import stored
from bidlens.llm.words import WordTable, segment_ids, text_chunks

CONTEXTS, PARENTS = 1 << 14, 1 << 8
PER_PARENT = CONTEXTS // PARENTS
HOT = 512
CHUNK_BYTES = 8 << 20
# Text whose words one task seats or scores, on average.
BUCKET_BYTES = 24 << 20
END = np.uint64(0x5EED0F7E97E4D000)
STRENGTH = 1.0
BURN_IN, SAMPLES = 2, 3


@dataclass(frozen=True)
class Totals:
    """What all restaurants hold: customers and tables per context and parent, and the corpus's size."""

    tokens: int
    words: int
    customers: np.ndarray
    tables: np.ndarray
    parent_tables: np.ndarray
    discounts: tuple[float, float, float] = (0.8, 0.8, 0.8)

    def back_off(self) -> tuple[np.ndarray, np.ndarray, float]:
        """The chance of a new table in each context and parent, and that of a new word at the root."""
        root, parent, own = self.discounts
        parent_customers = self.tables.reshape(PARENTS, PER_PARENT).sum(1)
        at_root = self.parent_tables.sum()
        return (
            (STRENGTH + own * self.tables) / (STRENGTH + self.customers),
            (STRENGTH + parent * self.parent_tables) / (STRENGTH + parent_customers),
            (STRENGTH + root * self.words) / (STRENGTH + at_root),
        )


def _describe(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash, and the context it is for the next word: a slot for the word among those for its last two bytes."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    endings = np.array([xxhash.xxh32_intdigest(w[-2:]) % PARENTS for w in words], np.uint64)
    return hashes, (endings * np.uint64(PER_PARENT) + hashes % np.uint64(PER_PARENT)).astype(np.uint16)


def _tokens(texts: list[bytes], table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, context, text number) of each token, with an end after each text."""
    documents = [t.lower().split() for t in texts]
    codes, (hashes, contexts) = table.look_up(documents)
    sizes = np.fromiter(map(len, documents), np.int64, len(texts))
    ends = np.cumsum(sizes + 1) - 1
    word, context = np.full(len(codes) + len(texts), END), np.zeros(len(codes) + len(texts), np.uint16)
    inside = np.ones(len(word), bool)
    inside[ends] = False
    word[inside] = hashes[codes]
    context[1:][inside[:-1]] = contexts[codes]  # context 0 stands before a text
    return word, context, segment_ids(sizes + 1)


def _bucket(words: np.ndarray, buckets: int) -> np.ndarray:
    return ((words >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def _binary(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([a.tobytes()], pa.binary()) for a in arrays]


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _pairs(word: np.ndarray, context: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct (word, context) pairs in order: words, pairs per word, contexts, counts."""
    words, code = np.unique(word, return_inverse=True)
    key = code.astype(np.int64) * CONTEXTS + context
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    counts = np.add.reduceat(n[order], first) if n is not None and len(first) else np.diff(np.append(first, len(key)))
    key = key[first]
    return words, np.bincount(key // CONTEXTS, minlength=len(words)).astype("<u4"), (key % CONTEXTS).astype("<u2"), counts.astype("<u4")


COUNTS = "bucket int, words binary, per_word binary, contexts binary, counts binary"
COUNT_NAMES = ["bucket", "words", "per_word", "contexts", "counts"]


def count_pairs(docs: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket of words with the counts of all their contexts in ``docs`` (text)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_describe)
        for part, texts in text_chunks(batches, limit=CHUNK_BYTES):
            word, context, _ = _tokens(texts, table)
            bucket = _bucket(word, buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[b] : cuts[b + 1]]
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *_binary(*_pairs(word[own], context[own]))], names=COUNT_NAMES)

    def merge(rows: pa.Table) -> pa.Table:
        words, per_word = _joined(rows["words"], "<u8"), _joined(rows["per_word"], "<u4")
        merged = _pairs(np.repeat(words, per_word), _joined(rows["contexts"], "<u2"), _joined(rows["counts"], "<u4").astype(np.int64))
        return pa.Table.from_arrays([rows["bucket"].slice(0, 1).combine_chunks(), *_binary(*merged)], names=COUNT_NAMES)

    return docs.select("text").mapInArrow(count, COUNTS).groupBy("bucket").applyInArrow(merge, COUNTS)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, chance: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat each dish's customers one after another: (tables, log of the correction for the order).

    ``opening`` is the weight of a new table.  Customers beyond the 32nd come in groups of a
    sixteenth of those seated, as the weights hardly change meanwhile.
    """
    tables, correction = np.ones(len(customers), np.int64), np.zeros(len(customers))
    several = np.flatnonzero(customers > 1)
    order = several[np.argsort(-customers[several], kind="stable")]
    size, weight = customers[order], opening[order]
    held, log = np.ones(len(order), np.int64), np.zeros(len(order))
    seated = 1
    while active := int(np.searchsorted(-size, -seated, side="left")):
        group = max(1, seated // 16) if seated >= 32 else 1
        whole = weight[:active] + seated - discount * held[:active]
        share = weight[:active] / whole
        coming = np.minimum(group, size[:active] - seated)
        log[:active] += coming * np.log(whole)
        held[:active] += chance.random(active) < share if group == 1 else chance.binomial(coming, share)
        seated += group
    tables[order], correction[order] = held, log
    return tables, correction


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else np.zeros(0, np.int64)


class Seats:
    """All restaurants' tables that serve the words of one bucket."""

    def __init__(self, words: np.ndarray, per_word: np.ndarray, contexts: np.ndarray, counts: np.ndarray, totals: Totals, seed: int):
        self.words, self.totals, self.chance = words, totals, np.random.default_rng(seed)
        self.word, self.context, self.count = segment_ids(per_word), contexts.astype(np.int64), counts.astype(np.int64)
        self.key = self.word * CONTEXTS + self.context
        parent_key = self.word * PARENTS + self.context // PER_PARENT
        self.first = np.flatnonzero(np.append(True, parent_key[1:] != parent_key[:-1])) if len(parent_key) else np.zeros(0, np.int64)
        self.parent_key = parent_key[self.first]
        self.parent = segment_ids(np.diff(np.append(self.first, len(parent_key))))
        parent_word = self.parent_key // PARENTS
        self.first_parent = np.searchsorted(parent_word, np.arange(len(words)))
        self.word_of_parent, self.at_parent = parent_word, self.parent_key % PARENTS
        self.count_of_word = _sums(self.count, np.searchsorted(self.word, np.arange(len(words))))

    def run(self, burn_in: int = BURN_IN, samples: int = SAMPLES) -> Seats:
        """Sample seatings against the totals; ``kept`` has those after ``burn_in``.  The seed makes a repeated run give the same."""
        t = self.totals
        _, d_parent, d = t.discounts
        new, new_parent, _ = t.back_off()
        size, parent_size, root_size = self._sizes(t)
        tables, correction = np.ones(len(self.count), np.int64), np.full(len(self.count), -np.inf)
        state = self._state(tables, np.ones(len(self.first), np.int64))
        self.kept = []
        for sweep in range(burn_in + samples):
            _, parent_tables, customers, at_root = state
            lower = new_parent[self.at_parent] * ((at_root - t.discounts[0]) / root_size)[self.word_of_parent]
            upper = new[self.context] * ((customers - d_parent * parent_tables) / parent_size + lower)[self.parent]
            proposed, log = seat(self.count, upper * size, d, self.chance)
            taken = np.log(self.chance.random(len(log))) < log - correction
            tables, correction = np.where(taken, proposed, tables), np.where(taken, log, correction)
            customers = _sums(tables, self.first)
            state = self._state(tables, seat(customers, lower * parent_size, d_parent, self.chance)[0])
            if sweep >= burn_in:
                self.kept.append(state)
        return self

    def _state(self, tables: np.ndarray, parent_tables: np.ndarray) -> tuple[np.ndarray, ...]:
        """(tables, parents' tables, parents' customers, the root's customers)."""
        return tables, parent_tables, _sums(tables, self.first), _sums(parent_tables, self.first_parent)

    def _sizes(self, t: Totals) -> tuple[np.ndarray, np.ndarray, float]:
        parents = t.tables.reshape(PARENTS, PER_PARENT).sum(1)
        return STRENGTH + t.customers[self.context], STRENGTH + parents[self.at_parent], STRENGTH + t.parent_tables.sum()

    def average(self, totals: list[Totals]) -> Seats:
        """Average the kept seatings' probabilities, each with the totals that all buckets' seatings add up to."""
        self.p, self.p_parent, self.p_root = np.zeros(len(self.count)), np.zeros(len(self.first)), np.zeros(len(self.words))
        self.new, self.new_parent, self.unseen = (np.mean(x, axis=0) for x in zip(*(t.back_off() for t in totals)))
        for t, (tables, parent_tables, customers, at_root) in zip(totals, self.kept):
            new, new_parent, _ = t.back_off()
            size, parent_size, root_size = self._sizes(t)
            p_root = (at_root - t.discounts[0]) / root_size
            p_parent = (customers - t.discounts[1] * parent_tables) / parent_size + new_parent[self.at_parent] * p_root[self.word_of_parent]
            self.p += ((self.count - t.discounts[2] * tables) / size + new[self.context] * p_parent[self.parent]) / len(totals)
            self.p_parent += p_parent / len(totals)
            self.p_root += p_root / len(totals)
        return self

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of each word, whether it is known)."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words

    def probability(self, at: np.ndarray, known: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Of word number ``at`` in each context; of any new word where not ``known``."""
        context = context.astype(np.int64)
        parent = context // PER_PARENT
        p = self.new_parent[parent] * np.where(known, self.p_root[at] if len(self.words) else 0, self.unseen)
        for keys, key, value, above in (
            (self.parent_key, at * PARENTS + parent, self.p_parent, None), (self.key, at * CONTEXTS + context, self.p, self.new[context]),
        ):
            p = p if above is None else above * p
            if len(keys):
                place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                p = np.where(known & (keys[place] == key), value[place], p)
        return p


def _seats(row: dict, totals: Totals) -> Seats:
    arrays = (np.frombuffer(row[c], k) for c, k in zip(COUNT_NAMES[1:], ("<u8", "<u4", "<u2", "<u4")))
    return Seats(*arrays, totals, seed=row["bucket"])


# Places in the vector of sums that a round adds up.
_TABLES, _PARENT_TABLES, _CUSTOMERS = 0, CONTEXTS, CONTEXTS + PARENTS
_WORDS = CONTEXTS * 2 + PARENTS
_ONCE = _WORDS + 1  # numbers of seats with one and with two customers, for each level
_SUMS = _ONCE + 6


def _round(counts: DataFrame, totals: Totals | None) -> list[Totals]:
    """Seat all words against ``totals`` and add up each kept seating; the first time every pair has one table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((SAMPLES, _SUMS), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                seats = _seats(row, totals)
                kept = seats.run().kept if totals else [seats._state(np.ones(len(seats.count), np.int64), np.ones(len(seats.first), np.int64))]
                for own, (tables, parent_tables, customers, at_root) in zip(sums, kept):
                    own[:CONTEXTS] += np.bincount(seats.context, tables, CONTEXTS).astype(np.int64)
                    own[_PARENT_TABLES:_CUSTOMERS] += np.bincount(seats.at_parent, parent_tables, PARENTS).astype(np.int64)
                    own[_CUSTOMERS:_WORDS] += np.bincount(seats.context, seats.count, CONTEXTS).astype(np.int64)
                    own[_WORDS] += len(seats.words)
                    for level, held in enumerate((at_root, customers, seats.count)):
                        own[_ONCE + 2 * level : _ONCE + 2 * level + 2] += [(held == 1).sum(), (held == 2).sum()]
        sample, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(sample), pa.array(place), pa.array(sums[sample, place])], names=["sample", "place", "n"])

    sums = np.zeros((SAMPLES if totals else 1, _SUMS), np.int64)
    for r in counts.mapInArrow(run, "sample long, place long, n long").groupBy("sample", "place").agg(F.sum("n").alias("n")).collect():
        sums[r["sample"], r["place"]] = r["n"]
    out = []
    for own in sums:
        once = own[_ONCE:].reshape(3, 2).astype(float)
        discounts = tuple(np.clip((once[:, 0] + 1) / (once[:, 0] + 2 * once[:, 1] + 2), 0.05, 0.95).tolist())
        customers = own[_CUSTOMERS:_WORDS]
        out.append(Totals(int(customers.sum()), int(own[_WORDS]), customers, own[:CONTEXTS], own[_PARENT_TABLES:_CUSTOMERS], discounts))
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Pair counts, the totals to sample seatings against, and what the sampled seatings add up to."""

    counts: DataFrame
    totals: Totals
    samples: list[Totals]
    buckets: int


def _hot_words(model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, counts, log10 probabilities by context) of the fewer than HOT words that fill over 1/HOT of the corpus each."""

    totals, samples = model.totals, model.samples

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(CONTEXTS)
        for batch in batches:
            for row in batch.to_pylist():
                seats = _seats(row, totals)
                hot = np.flatnonzero(seats.count_of_word * HOT > totals.tokens)
                if len(hot):
                    seats.run().average(samples)
                for at in hot:
                    p = np.log10(seats.probability(np.full(CONTEXTS, at), np.ones(CONTEXTS, bool), every)).astype("<f4")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([seats.words[at].astype(np.int64)]), pa.array([seats.count_of_word[at]]), *_binary(p)], names=["word", "n", "p"]
                    )

    rows = model.counts.mapInArrow(run, "word long, n long, p binary").collect()
    rows.sort(key=lambda r: r["word"] % (1 << 64))
    table = np.array([np.frombuffer(r["p"], "<f4") for r in rows]).reshape(len(rows), CONTEXTS)
    return np.array([r["word"] for r in rows], np.int64).view(np.uint64), np.array([r["n"] for r in rows], np.int64), table


def train(docs: DataFrame, rounds: int = 2) -> LanguageModel:
    """Count all of ``docs`` (text) and sample the restaurants' totals in ``rounds`` rounds."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 6
    counts = stored(count_pairs(docs, buckets), "word-counts")
    totals = _round(counts, None)[-1]
    for _ in range(rounds - 1):
        totals = _round(counts, totals)[-1]
    # Scoring repeats this last round's seatings, so their sums keep its discounts.
    samples = [replace(t, discounts=totals.discounts) for t in _round(counts, totals)]
    return LanguageModel(counts, totals, samples, buckets)


# Tokens of a block of documents that belong to one bucket of words: the distinct words, tokens per word, and each
# token's context and document.  One row of each block has no words but doc_ids, sizes and the sums so far.
TOKENS = ("bucket int, block long, words binary, per_word binary, contexts binary, documents binary, "
          "sums binary, doc_ids array<long>, sizes binary")
TOKEN_NAMES = ["bucket", "block", "words", "per_word", "contexts", "documents", "sums", "doc_ids", "sizes"]
SUMS = "block long, documents binary, sums binary, doc_ids array<long>, sizes binary"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _by_document(document: np.ndarray, count: int, *values: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(document, v, count) for v in values])


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    Scores are log10 probabilities: ``score`` the model's, ``base_score`` that of single words with one
    added to each count.
    """
    totals, samples, buckets = model.totals, model.samples, model.buckets
    hot, hot_counts, hot_scores = _hot_words(model)
    whole = totals.tokens + totals.words + 1

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score the most frequent words and send the others to where their seats are."""
        table, part = WordTable(_describe), TaskContext.get().partitionId() << 32
        for chunk, (rows, texts) in enumerate(text_chunks(batches, limit=CHUNK_BYTES)):
            word, context, document = _tokens(texts, table)
            common, sums = np.zeros(len(word), bool), np.zeros((3, len(texts)))
            if len(hot):
                place = np.minimum(np.searchsorted(hot, word), len(hot) - 1)
                common = hot[place] == word
                place = place[common]
                sums = _by_document(document[common], len(texts), np.ones(len(place)), np.log10((hot_counts[place] + 1) / whole),
                                    hot_scores[place, context[common]])
            sizes = np.bincount(document, minlength=len(texts)).astype("<i8")
            head = [pa.array([chunk % buckets], pa.int32()), pa.array([part + chunk]), *[pa.nulls(1, pa.binary())] * 4]
            head += [*_binary(sums), pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())), *_binary(sizes)]
            yield pa.RecordBatch.from_arrays(head, names=TOKEN_NAMES)
            rare = np.flatnonzero(~common)
            bucket = _bucket(word[rare], buckets)
            order = np.lexsort((word[rare], bucket))
            rare, cuts = rare[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                own = rare[cuts[b] : cuts[b + 1]]
                words, per_word = np.unique(word[own], return_counts=True)
                data = _binary(words, per_word.astype("<u4"), context[own], document[own].astype("<u4"))
                nothing = [pa.nulls(1, pa.binary()), pa.nulls(1, pa.list_(pa.int64())), pa.nulls(1, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([part + chunk]), *data, *nothing], names=TOKEN_NAMES)

    def score_bucket(counts: pa.Table, tokens: pa.Table) -> pa.Table:
        none = {"bucket": 0, **{c: b"" for c in COUNT_NAMES[1:]}}
        seats = _seats((counts.to_pylist() or [none])[0], totals).run().average(samples)
        documents, sums = [], []
        for words, per_word, context, document, done in zip(*(tokens[c].to_pylist() for c in TOKEN_NAMES[2:7])):
            if words is None:
                documents.append(None)
                sums.append(done)
                continue
            at, known = (np.repeat(x, np.frombuffer(per_word, "<u4")) for x in seats.find(np.frombuffer(words, "<u8")))
            p = seats.probability(at, known, np.frombuffer(context, "<u2"))
            count = np.where(known, seats.count_of_word[at], 0) if len(seats.words) else np.zeros(len(at))
            there, document = np.unique(np.frombuffer(document, "<u4"), return_inverse=True)
            documents.append(there.tobytes())
            sums.append(_by_document(document, len(there), known, np.log10((count + 1) / whole), np.log10(p)).tobytes())
        columns = [tokens["block"], pa.array(documents, pa.binary()), pa.array(sums, pa.binary()), tokens["doc_ids"], tokens["sizes"]]
        return pa.Table.from_arrays(columns, names=["block", "documents", "sums", "doc_ids", "sizes"])

    def add_up(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        head = next(r for r in rows if r["doc_ids"] is not None)
        total = np.frombuffer(head["sums"]).reshape(3, -1).copy()
        for r in rows:
            if r["documents"] is not None:
                total[:, np.frombuffer(r["documents"], "<u4")] += np.frombuffer(r["sums"]).reshape(3, -1)
        known = np.rint(total[0]).astype(np.int64)
        columns = [pa.array(head["doc_ids"], pa.int64()), np.frombuffer(head["sizes"], "<i8"), known, np.full(len(known), totals.tokens), total[1], total[2]]
        return pa.Table.from_arrays(list(map(pa.array, columns)), names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    tokens = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(read, TOKENS)
    sums = model.counts.groupBy("bucket").cogroup(tokens.groupBy("bucket")).applyInArrow(score_bucket, SUMS)
    return sums.groupBy("block").applyInArrow(add_up, SCORES)


def score_with_held_out(docs: DataFrame, held_out: str) -> DataFrame:
    """Train on the documents for which the SQL condition ``held_out`` (of doc_id) fails; score all, with that flag."""
    model = train(docs.where(f"not coalesce({held_out}, false)"))
    return score(docs, model).selectExpr("doc_id", f"coalesce({held_out}, false) held_out", "* except (doc_id)")
