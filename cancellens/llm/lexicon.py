"""Encoding with a memory-mapped lexicon of frequent words, and decoding.

Frequent words are compiled into a minimal acyclic transducer: words share prefixes
and suffixes, and the outputs along a word's arcs add up to its number, under which
its token ids are stored.  The automaton is one file of integers that Spark ships to
every executor once and workers map into memory.  Words it lacks are merged exactly.

NULL texts count as empty and have no ids.  Repeated rows are encoded as often as
they occur.  Which words are in the lexicon never changes the ids.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.llm.pieces import SLICE_BYTES, WORD_TOKENIZER, encoder, tokenizer_text, word_ids
from cancellens.llm.storage import stored
from cancellens.llm.textbuf import slices, words

LEXICON_WORDS = 50_000
LEVELS_PER_DOUBLING = 16


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0), SLICE_BYTES):
            found = words(part, fold=False)
            _, first, count = np.unique(found.hash, return_index=True, return_counts=True)
            raw = part.data.tobytes()
            values = [raw[b:e] for b, e in zip(found.begin[first], found.end[first], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary()), pa.array(count)], ["word", "count"])


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[bytes]:
    """The ``limit`` most frequent words of all texts, sorted.

    Words are first tallied by the level of their count, so that only those near or
    above the least count needed are ranked and reach the driver.
    """
    counts = docs.select("text").mapInArrow(_counted, "word binary, count long")
    level = F.floor(F.log2("count") * LEVELS_PER_DOUBLING).alias("level")
    leveled = stored(counts.groupBy("word").agg(F.sum("count").alias("count")).select("*", level), "word-counts")
    least, above = 0, 0
    for row in leveled.groupBy("level").agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        least, above = row.level, above + row.words
        if above >= limit:
            break
    top = leveled.where(F.col("level") >= least).orderBy(F.desc("count"), "word").limit(limit)
    return sorted(bytes(row.word) for row in top.collect())


class Transducer:
    """A minimal acyclic automaton from words to numbers, and the ids of each number.

    An arc is found by its state and byte; ``output`` counts the words that sort
    before those behind the arc.
    """

    def __init__(self, table: np.ndarray) -> None:
        bounds = np.cumsum(np.r_[6, table[:6]])
        self.arcs, self.target, self.output, self.final, self.size, ids = np.split(table, bounds)[1:7]
        self.start = np.cumsum(self.size) - self.size
        self.ids = ids.astype(np.uint32)
        # One more entry, so that number -1 (no word) is a valid index.
        self.start, self.size = np.append(self.start, 0), np.append(self.size, 0)

    @staticmethod
    def compile(entries: list[tuple[bytes, np.ndarray]]) -> np.ndarray:
        """The table of sorted distinct words with their ids.

        States are made final from the end of each word backwards as soon as no later
        word can change them; equal ones are shared.
        """
        states: dict[tuple, int] = {}
        below: list[int] = []  # words accepted from each state

        def settle(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in states:
                states[key] = len(below)
                below.append(node[0] + sum(below[target] for _, target in node[1]))
            return states[key]

        path: list[list] = [[0, []]]
        previous = b""
        for word, _ in [*entries, (b"", None)]:
            shared = len(os.path.commonprefix([previous, word]))
            while len(path) > shared + 1:
                node = path.pop()
                path[-1][1].append((previous[len(path) - 1], settle(node)))
            path += [[0, []] for _ in word[shared:]]
            if word:
                path[-1][0] = 1
            previous = word
        root = settle(path[0])
        arcs = []
        for (final, edges), state in states.items():
            passed = final
            for byte, target in edges:
                arcs.append((state << 8 | byte, target, passed))
                passed += below[target]
        table = np.array(sorted(arcs), np.int64).reshape(-1, 3)
        final = np.zeros(len(below) + 1, np.int64)
        for (accepts, _), state in states.items():
            final[state] = accepts
        final[-1] = root
        size = [len(ids) for _, ids in entries]
        parts = [*table.T, final, size, np.concatenate([np.zeros(0, np.int64), *(ids for _, ids in entries)])]
        return np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64)

    def find(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each byte span, or -1; all spans walk the automaton together."""
        number = np.full(len(begin), -1)
        if not len(self.arcs):
            return number
        walking, at = np.arange(len(begin)), begin.copy()
        state, passed = np.full(len(begin), self.final[-1]), np.zeros(len(begin), np.int64)
        while len(walking):
            done = at == end[walking]
            accepted = done & (self.final[state] == 1)
            number[walking[accepted]] = passed[accepted]
            walking, at, state, passed = (x[~done] for x in (walking, at, state, passed))
            key = state << 8 | data[at]
            place = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            goes = self.arcs[place] == key
            place = place[goes]
            walking, at = walking[goes], at[goes] + 1
            state, passed = self.target[place], passed[goes] + self.output[place]
        return number


def ship(spark: SparkSession, table: np.ndarray) -> str:
    """Send a compiled table to all executors; returns the name of its file there."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, table)
    spark.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=2)
def _mapped(name: str) -> Transducer:
    return Transducer(np.load(SparkFiles.get(name), mmap_mode="r"))


@lru_cache(maxsize=2)
def _token_texts(definition: str) -> list[str]:
    tokenizer = encoder(definition).tokenizer
    return [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]


def encode_and_decode(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the definition (JSON) of a tokenizer that drops white space and has
    no decoder; its decoded text is its tokens joined by spaces.
    """
    return _encoded(docs, tokenizer, lexicon_words, digests=False)


def encoding_digests(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of :func:`encode_and_decode`."""
    return _encoded(docs, tokenizer, lexicon_words, digests=True)


def _encoded(docs: DataFrame, tokenizer: str, lexicon_words: int, digests: bool) -> DataFrame:
    spark = docs.sparkSession
    coder = encoder(tokenizer)
    name = ship(spark, Transducer.compile([(w, coder.whole(w.decode())) for w in frequent_words(docs, lexicon_words)]))
    definition = spark.sparkContext.broadcast(tokenizer)
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, lexicon, texts = encoder(definition.value), _mapped(name), _token_texts(definition.value)
        for batch in batches:
            for part in slices(batch.column(1), SLICE_BYTES):
                ids, size = word_ids(part, coder, lexicon=lexicon)
                each = [x.tolist() for x in np.split(ids, np.cumsum(size)[:-1])]
                decoded = [" ".join(map(texts.__getitem__, x)) for x in each]
                columns = {"doc_id": batch.column(0).take(pa.array(part.rows))}
                if digests:
                    columns["n_tokens"] = pa.array(size)
                    columns["ids_sha256"] = pa.array([sha256(" ".join(map(str, x))) for x in each])
                    columns["decoded_sha256"] = pa.array([sha256(x) for x in decoded])
                else:
                    columns |= {"ids": pa.array(each, pa.list_(pa.int32())), "decoded": pa.array(decoded)}
                yield pa.RecordBatch.from_pydict(columns)

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, {schema}")


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the ids and decoded texts of all documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return encoding_digests(docs, tokenizer_text(WORD_TOKENIZER, tokenizers))
