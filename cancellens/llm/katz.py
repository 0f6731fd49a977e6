"""Katz backoff language model over word n-grams.

Every n-gram of every word is counted, rare ones included.  Words carry their counts
to the blocks of documents that hold them.  All n-grams before a word share the word
just ahead of it, so the occurrences are worked off in rounds, one share of these
words at a time: each round deals its occurrences by context, turns the probabilities
of short n-grams into those of longer ones and adds them up per document.  Only one
round's occurrences are on disk at once, and nothing that grows with the vocabulary is
collected or broadcast.  Contexts and n-grams that occur very often are summed first, so
that their occurrences can be spread over tasks.

Seen n-grams keep a Good-Turing share of their count.  What a context has left goes to
all other words, in proportion to their probability after the context without its
first word.  Words that training lacks count as one unknown word.

Words and n-grams are compared by 64-bit hashes.  Each text ends in an end token and
begins after end tokens; a NULL or empty text has only the one at its end.  Repeated
rows train and are scored as often as they occur, but rows with equal ids share one
result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.llm.storage import small_scans, stored, stored_meanwhile
from cancellens.llm.textbuf import Words, mix, slices, words

ORDER = 3
#: Counts above this are taken as they are.
RELIABLE = 5

#: Contexts and n-grams with more occurrences in training are summed beforehand.
FREQUENT = 1_000_000
#: Slices of text in a block of documents.
_BLOCK_SLICES = 4
#: Most rounds, and the least tokens that are worth one.
_ROUNDS = 12
_ROUND_TOKENS = 1 << 21
#: Occurrences that a group holds in large corpora, and at least in small ones.
_GROUP_TOKENS = 1 << 19
_LEAST_TOKENS = 1 << 16
#: Documents are numbered within blocks by so many bits.
_DOC_BITS = 20

_END = np.uint64(0x5EED0FE2D)
#: What a context that leaves nothing to other words gives up for them.
_GIVEN_UP = 0.01
_NOTHING = 1e-9


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training: one in seven, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 7 == 2


def _tokens(found: Words) -> np.ndarray:
    """Word hashes with an end token after each document."""
    return np.insert(found.hash, np.cumsum(found.per_doc), _END)


def _key(sequence: list[np.ndarray]) -> np.ndarray:
    """Keys of word sequences, given as one array for each place."""
    key = np.zeros_like(sequence[0])
    for word in sequence:
        key = mix(key * np.uint64(3) + word)
    return key


def discounts(occurring: dict[int, int]) -> np.ndarray:
    """Good-Turing discounts of the counts 0 to RELIABLE, from how many types have each count.

    Where the estimate fails (counts too few or uneven), a count r keeps (r - 1/2) / r
    of itself.
    """
    n = [occurring.get(r, 0) for r in range(RELIABLE + 2)]
    found = np.zeros(RELIABLE + 1)
    excess = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    for r in range(1, RELIABLE + 1):
        adjusted = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        ratio = (adjusted - excess) / (1 - excess) if excess < 1 else 0.0
        found[r] = ratio if 0 < ratio < 1 else (r - 0.5) / r
    return found


def discounted(count: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Counts after discounting."""
    return count * np.append(kept, 1.0)[np.minimum(count, RELIABLE + 1)]


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary rows, the i-th with the values from ``edges[i]`` to the next edge."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The values of all binary rows of a column, one after another."""
    return np.frombuffer(b"".join(value.as_buffer() for value in table.column(name)), kind)


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])


def _distinct(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key occurs, in ascending order, and the number of each key among them."""
    order = np.argsort(key)
    ordered = key[order]
    first = _runs(ordered)
    place = np.empty(len(key), np.int64)
    place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))
    return order[first], place


def _dealt(group: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """One row for each distinct ``group``, with its values packed."""
    order = np.argsort(group)
    group = group[order]
    first = _runs(group)
    edges = np.append(first, len(group))
    return pa.RecordBatch.from_pydict(
        {"group": group[first].astype(np.int64)} | {name: _packed(value[order], edges) for name, value in values.items()}
    )


@dataclass
class Sums:
    """Sorted keys with one array of sums each."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    values: np.ndarray = field(default_factory=lambda: np.zeros((0, 3)))

    @classmethod
    def of(cls, rows: list, *names: str) -> Sums:
        keys = np.array([row.key for row in rows], np.int64).view(np.uint64)
        values = np.array([[row[name] for name in names] for row in rows]).reshape(len(rows), len(names))
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are known, and their places."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[place] == keys, place


@dataclass
class Level:
    """What is known of all n-grams of one length before their occurrences are weighed."""

    kept: np.ndarray
    #: Counts of frequent n-grams.
    frequent: Sums
    #: Of frequent contexts: their count, its discounted part, and the shorter probability of what follows them.
    contexts: Sums = field(default_factory=Sums)


def numbered_texts(docs: DataFrame) -> DataFrame:
    """Blocks of ``docs`` (doc_id, text, training) as places in lists of their distinct words.

    ``own`` are the counts of the words in the block's training texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << _DOC_BITS
        for batch in batches:
            training = batch.column(2).to_numpy(zero_copy_only=False)
            parts = list(slices(batch.column(1)))
            for at in range(0, len(parts), _BLOCK_SLICES):
                together = parts[at : at + _BLOCK_SLICES]
                found, rows = [words(part) for part in together], np.concatenate([part.rows for part in together])
                size, own = np.concatenate([part.per_doc for part in found]) + 1, training[rows]
                word, place = np.unique(np.concatenate([_tokens(part) for part in found]), return_inverse=True)
                counts = np.bincount(place, np.repeat(own, size), len(word)).astype(np.int64)
                one = lambda values: _packed(values, np.array([0, len(values)]))
                yield pa.RecordBatch.from_pydict({
                    "block": [block], "tokens": [len(place)], "trained": [int(counts.sum())],
                    "doc_ids": pa.ListArray.from_arrays(np.array([0, len(size)], np.int32), batch.column(0).take(pa.array(rows))),
                    "sizes": one(size), "training": one(own), "words": one(word), "own": one(counts),
                    # Equal bytes of the places lie together, since the higher ones are mostly zero.
                    "places": one(place.astype("<u4").view(np.uint8).reshape(-1, 4).T.ravel()),
                })
                block += 1

    return docs.select("doc_id", "text", "training").mapInArrow(
        run, "block long, tokens long, trained long, doc_ids array<long>, sizes binary, training binary, words binary, own binary, places binary"
    )


def with_counts(texts: DataFrame, groups: int) -> DataFrame:
    """``texts`` with the ``counts`` of each block's words in all training texts."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            word, own = _unpacked(row, "words", np.uint64), _unpacked(row, "own", np.int64)
            group = (word >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)  # ascends with the words
            first = _runs(group)
            edges = np.append(first, len(group))
            yield pa.RecordBatch.from_pydict({
                "group": group[first].astype(np.int64), "block": np.full(len(first), row.column("block")[0].as_py()),
                "words": _packed(word, edges), "own": _packed(own, edges),
            })

    def summed(table: pa.Table) -> pa.Table:
        word = _unpacked(table, "words", np.uint64)
        _, place = _distinct(word)
        count = np.bincount(place, _unpacked(table, "own", np.int64)).astype(np.int64)[place]
        edges = np.cumsum([0, *(len(value.as_buffer()) // 8 for value in table.column("words"))])
        return pa.table({"block": table.column("block"), "group": table.column("group"), "counts": _packed(count, edges)})

    def joined(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        return pa.table({"block": table.column("block")[:1], "counts": [_unpacked(table, "counts", np.int64).tobytes()]})

    dealt = texts.select("block", "words", "own").mapInArrow(sent, "group long, block long, words binary, own binary")
    found = dealt.groupBy("group").applyInArrow(summed, "block long, group long, counts binary")
    counts = stored(found.groupBy("block").applyInArrow(joined, "block long, counts binary"), "word-counts")
    return texts.drop("own").join(counts, "block")


@dataclass
class Block:
    """One row of :func:`with_counts`: its words, their counts, the word of each token, and where documents begin."""

    word: np.ndarray
    count: np.ndarray
    place: np.ndarray
    first: np.ndarray
    doc: np.ndarray
    training: np.ndarray

    def after(self, chosen: np.ndarray) -> np.ndarray:
        """The tokens after ``chosen`` words; a block ends, and each text begins, after an end token."""
        return np.flatnonzero(np.roll(chosen[self.place], 1))

    def window(self, at: np.ndarray, size: int) -> list[np.ndarray]:
        """The last ``size`` words up to the tokens ``at``, one array for each place."""
        before = self.first[self.doc[at]] - 1  # an end token
        return [self.word[self.place[np.maximum(at - back, before)]] for back in range(size - 1, -1, -1)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for i in range(len(batch)):
            yield pa.Table.from_batches([batch.slice(i, 1)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    """Blocks and the numbers of their first documents."""
    for row in _rows(batches):
        place = np.ascontiguousarray(_unpacked(row, "places", np.uint8).reshape(4, -1).T).view("<u4").ravel()
        size = _unpacked(row, "sizes", np.int64)
        doc = np.repeat(np.arange(len(size), dtype=np.int32), size)
        yield row.column("block")[0].as_py() << _DOC_BITS, Block(
            _unpacked(row, "words", np.uint64), _unpacked(row, "counts", np.int64), place, np.cumsum(size) - size, doc,
            _unpacked(row, "training", bool),
        )


def ngram_counts(texts: DataFrame, n: int, rounds: int, groups: int) -> tuple[dict[int, int], Sums]:
    """How many n-grams training has with each low count, and at 0 with any; and the counts of frequent ones."""
    least = FREQUENT

    def sent(turn: int) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, block in _blocks(batches):
                key = _key(block.window(np.flatnonzero(block.training[block.doc]), n))
                key = np.sort(key[key % np.uint64(rounds) == turn])
                first = _runs(key)
                key, count = key[first], np.diff(np.append(first, len(key)))
                yield _dealt((key >> np.uint64(32)) % np.uint64(groups), key=key, count=count.astype(np.int32))

        return run

    def summed(table: pa.Table) -> pa.Table:
        key, count = _unpacked(table, "key", np.uint64), _unpacked(table, "count", np.int32)
        order = np.argsort(key)
        key = key[order]
        first = _runs(key)
        count = np.add.reduceat(count[order].astype(np.int64), first)
        often = count > least
        types = np.bincount(count[count <= RELIABLE + 1], minlength=RELIABLE + 2)
        types[0] = len(first)
        return pa.table({
            "key": np.r_[np.zeros(len(types), np.int64), key[first][often].view(np.int64)],
            "count": np.r_[np.arange(len(types)), count[often]], "types": np.r_[types, np.zeros(often.sum(), np.int64)],
        })

    occurring, frequent = dict.fromkeys(range(RELIABLE + 2), 0), []
    for turn in range(rounds):
        dealt = texts.mapInArrow(sent(turn), "group long, key binary, count binary")
        found = dealt.groupBy("group").applyInArrow(summed, "key long, count long, types long")
        for row in stored(found.groupBy("key", "count").agg(F.sum("types").alias("types")).where("types > 0 or key != 0"), f"{n}-gram-counts").collect():
            if row.types:
                occurring[row["count"]] += row.types
            else:
                frequent.append(row)
    return occurring, Sums.of(frequent, "count")


def _weighed(window: list[np.ndarray], p: np.ndarray, trains: np.ndarray, level: Level) -> tuple[np.ndarray, ...]:
    """Distinct n-grams of ``window``: context, count, discounted count and shorter probability; and each one's place."""
    key = _key(window)
    first, place = _distinct(key)
    count = np.bincount(place, trains).astype(np.int64)
    known, at = level.frequent.find(key[first])
    count[known] = level.frequent.values[at[known], 0]
    return _key([word[first] for word in window[:-1]]), count, discounted(count, level.kept), p[first], place


def _context_sums(place: np.ndarray, count: np.ndarray, used: np.ndarray, p: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(place, x) for x in (count, used, np.where(count > 0, p, 0.0))], axis=1)


def backed_off(window: list[np.ndarray], p: np.ndarray, trains: np.ndarray, level: Level) -> np.ndarray:
    """Probabilities of the last words of ``window`` after the others, from those after all but the first.

    After each context, the probabilities of all words add up to one.
    """
    context, count, used, p, place = _weighed(window, p, trains, level)
    first, own = _distinct(context)
    sums = _context_sums(own, count, used, p)
    known, at = level.contexts.find(context[first])
    sums[known] = level.contexts.values[at[known]]
    seen, spent, covered = sums[own].T
    with np.errstate(divide="ignore", invalid="ignore"):
        free, beyond = 1 - spent / seen, 1 - covered
        # A context that leaves nothing free, or nothing to back off to, is mixed with the shorter one.
        mixed = (1 - _GIVEN_UP) * used / spent + _GIVEN_UP * p
        open_ended = np.where(count > 0, used / seen, p * free / beyond)
        found = np.where(seen == 0, p, np.where((free <= _NOTHING) | (beyond <= _NOTHING), mixed, open_ended))
    return found[place]


@dataclass
class Model:
    """Deals occurrences to the steps that lengthen their n-grams."""

    order: int
    groups: int
    word_kept: np.ndarray
    scale: float
    unknown: float
    frequent: Sums
    levels: dict[int, Level] = field(default_factory=dict)

    def schema(self, n: int) -> str:
        """That of :meth:`deal`."""
        if n > self.order:
            return "group long, doc binary, score binary"
        return "group long, " + "".join(f"word{i} binary, " for i in range(self.order)) + "p binary, trains binary, doc binary"

    def word_probability(self, count: np.ndarray) -> np.ndarray:
        return np.where(count > 0, discounted(count, self.word_kept) * self.scale, self.unknown)

    def deal(self, n: int, window: list[np.ndarray], p: np.ndarray, trains: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
        """Occurrences by the context of their n-grams; scores by block when no longer n-gram is left to weigh."""
        if n > self.order:
            order = np.argsort(doc)
            doc, first = doc[order], _runs(doc[order])
            score = np.add.reduceat(np.log10(p[order]), first) if len(first) else p
            return _dealt(doc[first] >> _DOC_BITS, doc=doc[first], score=score)
        level, by = self.levels[n], _key(window[-n:-1])
        hot = np.flatnonzero(level.contexts.find(by)[0])
        if len(hot):  # these need no company but their own n-gram, and frequent n-grams not even that
            key = _key([word[hot] for word in window[-n:]])
            by[hot] = np.where(level.frequent.find(key)[0], mix(key + doc[hot].astype(np.uint64)), key)
        group = (by >> np.uint64(32)) % np.uint64(self.groups)
        return _dealt(group, **{f"word{i}": word for i, word in enumerate(window)}, p=p, trains=trains, doc=doc)

    def occurrences(self, texts: DataFrame, n: int, rounds: int, turn: int, after_frequent: bool = False) -> DataFrame:
        """One round's occurrences, with the probabilities of their (n - 1)-grams, dealt for n-grams.

        With ``after_frequent``, only those that follow a frequent word, as all after frequent contexts do.
        """

        def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, block in _blocks(batches):
                chosen = mix(block.word) % np.uint64(rounds) == turn
                if after_frequent:
                    chosen &= self.frequent.find(_key([block.word]))[0]
                mine = block.after(chosen)
                p, doc = self.word_probability(block.count)[block.place[mine]], block.doc[mine]
                yield self.deal(2, block.window(mine, self.order), p, block.training[doc], number + doc.astype(np.int64))

        def step(n: int) -> Callable:
            def run(table: pa.Table) -> pa.Table:
                window, p, trains, doc = self.read(table)
                p = backed_off(window[-n:], p, trains, self.levels[n])
                return pa.Table.from_batches([self.deal(n + 1, window, p, trains, doc)])

            return run

        found = texts.mapInArrow(start, self.schema(2))
        for shorter in range(2, n):
            found = found.groupBy("group").applyInArrow(step(shorter), self.schema(shorter + 1))
        return found

    def read(self, table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        window = [_unpacked(table, f"word{i}", np.uint64) for i in range(self.order)]
        return window, _unpacked(table, "p", float), _unpacked(table, "trains", bool), _unpacked(table, "doc", np.int64)

    def context_sums(self, texts: DataFrame, n: int, contexts: np.ndarray, rounds: int) -> Sums:
        """Sums of frequent ``contexts`` over the distinct n-grams that begin with them."""
        wanted, level = Sums(np.sort(contexts)), self.levels[n]

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                window, p, trains, _ = self.read(pa.Table.from_batches([batch]))
                mine = np.flatnonzero(wanted.find(_key(window[-n:-1]))[0] & trains)
                window = [word[mine] for word in window[-n:]]
                key = _key(window)
                first, place = _distinct(key)
                key, count, context = key[first], np.bincount(place), _key([word[first] for word in window[:-1]])
                yield _dealt((key >> np.uint64(32)) % np.uint64(self.groups), key=key, context=context, count=count, p=p[mine[first]])

        def summed(table: pa.Table) -> pa.Table:
            first, place = _distinct(_unpacked(table, "key", np.uint64))
            count = np.bincount(place, _unpacked(table, "count", np.int64)).astype(np.int64)
            context, own = np.unique(_unpacked(table, "context", np.uint64)[first], return_inverse=True)
            sums = _context_sums(own, count, discounted(count, level.kept), _unpacked(table, "p", float)[first])
            return pa.table({"key": context.view(np.int64), "seen": sums[:, 0], "used": sums[:, 1], "covered": sums[:, 2]})

        found = []
        for turn in range(rounds):
            dealt = self.occurrences(texts, n, rounds, turn, after_frequent=True).mapInArrow(sent, "group long, key binary, context binary, count binary, p binary")
            sums = dealt.groupBy("group").applyInArrow(summed, "key long, seen double, used double, covered double")
            found += stored(sums.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("seen", "used", "covered"))), "context-sums").collect()
        return Sums.of(found, "seen", "used", "covered")

    def scores(self, texts: DataFrame, rounds: int, turn: int) -> DataFrame:
        """(doc, score) of one round's occurrences, stored."""

        def summed(table: pa.Table) -> pa.Table:
            doc, place = np.unique(_unpacked(table, "doc", np.int64), return_inverse=True)
            return pa.table({"doc": doc, "score": np.bincount(place, _unpacked(table, "score", float))})

        found = self.occurrences(texts, self.order + 1, rounds, turn)
        return stored(found.groupBy("group").applyInArrow(summed, "doc long, score double"), "ngram-scores")


def known_words(texts: DataFrame) -> DataFrame:
    """(doc, n_tokens, n_known, base) of every document; ``base`` adds up log10(count + 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _blocks(batches):
            count = block.count[block.place]
            yield pa.RecordBatch.from_pydict({
                "doc": number + np.arange(len(block.first)), "n_tokens": np.diff(np.append(block.first, len(count))),
                "n_known": np.add.reduceat((count > 0).astype(np.int64), block.first),
                "base": np.add.reduceat(np.log10(block.count + 1.0)[block.place], block.first),
            })

    return texts.mapInArrow(run, "doc long, n_tokens long, n_known long, base double")


def language_model(texts: DataFrame, total: int, order: int, rounds: int, groups: int) -> tuple[Model, int]:
    """The model of the ``total`` training tokens of ``texts``, and the number of their distinct words."""
    fewer = -(-rounds // 6)  # counting sends less than scoring
    occurring, often = ngram_counts(texts, 1, 1, groups)
    kept = discounts(occurring)
    # What discounting frees goes to the one unknown word; at least one token's share.
    freed = sum(occurring[r] * r * (1 - kept[r]) for r in range(1, RELIABLE + 1))
    unknown = min(max(freed, 1.0) / total, 0.5) if total else 0.5
    model = Model(order, groups, kept, (1 - unknown) / (total - freed) if total else 0.0, unknown, often)
    for n in range(2, order + 1):
        counts, frequent = ngram_counts(texts, n, fewer, groups)
        model.levels[n] = Level(discounts(counts), frequent)
        if len(often.keys):
            model.levels[n].contexts = model.context_sums(texts, n, often.keys, -(-rounds // 3))
        often = frequent
    return model, occurring[0]


def score_texts(docs: DataFrame, training: Column, order: int = ORDER) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text) by a model of those that ``training`` picks.

    Returns doc_id, n_tokens, n_known (tokens that training has), train_tokens,
    base_score (unigrams with one added to every count) and score, both log10.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    with small_scans(docs.sparkSession):
        with stored_meanwhile(numbered_texts(docs), "numbered-texts", wide=True) as texts:
            size, tokens = texts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "trained"))).first()
            rounds = min(_ROUNDS, size // _ROUND_TOKENS + 1)
            groups = max(size // rounds // _GROUP_TOKENS, min(size // rounds // _LEAST_TOKENS, 64)) + 1
            texts = stored(with_counts(texts, groups), "counted-texts", wide=True)
        model, types = language_model(texts, tokens, order, rounds, groups)
        parts = reduce(DataFrame.unionByName, [model.scores(texts, rounds, turn) for turn in range(rounds)])
        known = stored(known_words(texts), "known-words")
    named = texts.select("block", F.posexplode("doc_ids").alias("place", "doc_id")).select(
        (F.shiftleft("block", _DOC_BITS) + F.col("place")).alias("doc"), "doc_id"
    )
    unit = float(np.log10(tokens + types + 1))
    scored = named.join(known, "doc").join(parts.groupBy("doc").agg(F.sum("score").alias("score")), "doc")
    return scored.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.sum("base") - F.sum("n_tokens") * unit).alias("base_score"), F.sum("score").alias("score"),
    )


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under ``root``, by a model of those not held out."""
    found = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out("doc_id"))
    return found.withColumn("held_out", held_out("doc_id"))
