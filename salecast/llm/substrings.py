"""Substring dedup: find passages that an earlier document already holds.

Suffix automata of reference texts give, for every word of a document streamed
through them, the length of the longest passage ending there that the reference
holds too (its matching statistics).  Passages of at least ``min_words`` are
repeats.

The corpus is its own reference, so its automaton is kept in shards, and a
document only visits the shards that can match it.  Every window of
``min_words`` words has an anchor: the five words in it with the smallest hash.
Equal windows have equal anchors.  Stretches of windows whose anchors occur in
several documents go to the shard of the first document with that anchor, and
all other text goes nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salecast.llm.common import (
    broadcast_if_small, checkpointed, hash_words, mix, read_table, split_words, text_slices,
)

MIN_WORDS = 13
ANCHOR_WORDS = 5


def anchors(texts: pa.Array, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Anchor hash of every window, window bounds per text, word bounds per text, and the words."""
    bounds, words = split_words(texts)
    hashes = hash_words(words)
    span = min(ANCHOR_WORDS, min_words)
    counts = np.maximum(np.diff(bounds) - min_words + 1, 0)
    ends = np.concatenate(([0], np.cumsum(counts)))
    if not ends[-1]:
        return np.empty(0, np.int64), ends, bounds, words
    grams = np.zeros(len(hashes) - span + 1, np.uint64)
    for k in range(span):
        grams = mix(grams + hashes[k:len(hashes) - span + 1 + k])
    smallest = grams[:len(hashes) - min_words + 1].copy()
    for k in range(1, min_words - span + 1):
        np.minimum(smallest, grams[k:len(smallest) + k], out=smallest)
    starts = np.repeat(bounds[:-1] - ends[:-1], counts) + np.arange(ends[-1])
    return smallest[starts].view(np.int64), ends, bounds, words


def document_anchors(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(anchor, id): each anchor of each document of (id, text) once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found, ends, _, _ = anchors(part.column("text"), min_words)
                new = np.ones(len(found), bool)
                new[1:] = found[1:] != found[:-1]
                new[ends[:-1][ends[:-1] < len(found)]] = True
                owner = np.repeat(np.arange(part.num_rows), np.diff(ends))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[new]), part.column("id").take(pa.array(owner[new]))],
                    names=["anchor", "id"])
    return documents.select("id", "text").mapInArrow(run, "anchor long, id long")


def shared_stretches(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(shard, id, start, words) for the parts of texts that another document may hold.

    ``words`` are joined by one space and begin at word ``start``.
    """
    found = document_anchors(documents, min_words)
    first = checkpointed(found.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                         .filter("first < last").select("anchor", "first"))
    known = (found.join(first, "anchor").groupBy("id")
             .agg(F.collect_list(F.struct("anchor", "first")).alias("known")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                windows, ends, bounds, words = anchors(part.column("text"), min_words)
                rows: list[tuple] = []
                lists = part.column("known")
                pairs, cuts = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
                keys, firsts = (pairs.field(i).to_numpy() for i in (0, 1))
                words = words.to_pylist()
                for i, number in enumerate(part.column("id").to_pylist()):
                    own = windows[ends[i]:ends[i + 1]]
                    order = np.argsort(keys[cuts[i]:cuts[i + 1]])
                    sorted_keys = keys[cuts[i]:cuts[i + 1]][order]
                    at = np.minimum(np.searchsorted(sorted_keys, own), len(order) - 1)
                    held = sorted_keys[at] == own
                    shard = np.where(held, firsts[cuts[i]:cuts[i + 1]][order][at], -1)
                    edge = np.flatnonzero(np.concatenate(([True], (shard[1:] != shard[:-1])
                                                          | (held[1:] != held[:-1]), [True])))
                    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
                        if held[a]:
                            rows.append((int(shard[a]), number, a, " ".join(
                                words[bounds[i] + a:bounds[i] + b + min_words - 1])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (
                        pa.int64(), pa.int64(), pa.int32(), pa.string()))],
                    names=["shard", "id", "start", "words"])
    return (documents.join(known, "id").select("id", "text", "known")
            .mapInArrow(run, "shard long, id long, start int, words string"))


class SuffixAutomaton:
    """All passages of the texts added so far; grows word by word."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, following: dict[str, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: str, target: int) -> int:
        """The state for the longest passage at ``state`` followed by ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[str]) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                last = self._split(last, word, target)
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[str]) -> list[int]:
        """Per word, the length of the longest known passage that ends with it."""
        state = length = 0
        found = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            found.append(length)
        return found


def match_shards(batches: Iterator[pa.RecordBatch], min_words: int = MIN_WORDS) -> Iterator[pa.RecordBatch]:
    """(id, start, end) of repeated passages, from stretches sorted by shard and id.

    A document is matched against all documents before it in its shard, then
    adds what was new in it.  Memory therefore grows with the distinct text of a
    shard, not with its copies.
    """
    shard = document = None
    automaton, waiting = SuffixAutomaton(), []
    for batch in batches:
        rows: list[tuple] = []
        for key, number, start, text in zip(*(batch.column(c).to_pylist() for c in
                                              ("shard", "id", "start", "words"))):
            if (key, number) != (shard, document):
                if key != shard:
                    automaton = SuffixAutomaton()
                else:
                    for piece in waiting:
                        automaton.add(piece)
                shard, document, waiting = key, number, []
            words = text.split(" ")
            lengths = automaton.matches(words)
            new = None  # first word of the windows that are new here
            for end in range(min_words, len(words) + 1):
                if lengths[end - 1] >= min_words:
                    if rows and rows[-1][0] == number and start + end - min_words <= rows[-1][2] <= start + end:
                        rows[-1] = (number, rows[-1][1], start + end)
                    else:
                        rows.append((number, start + end - min_words, start + end))
                    if new is not None:
                        waiting.append(words[new:end - 1])
                        new = None
                elif new is None:
                    new = end - min_words
            if new is not None:
                waiting.append(words[new:])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (
                pa.int64(), pa.int32(), pa.int32()))], names=["id", "start", "end"])


def repeated_spans(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(id, spans) for documents of (id, text) with passages that a smaller id holds.

    Spans are (start, end) in words, end excluded, and may overlap.  Together
    they cover exactly the words in windows of ``min_words`` that also occur in a
    document with a smaller id.
    """
    return (shared_stretches(documents, min_words)
            .repartition("shard").sortWithinPartitions("shard", "id", "start")
            .mapInArrow(lambda batches: match_shards(batches, min_words), "id long, start int, end int")
            .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


@F.arrow_udf(StructType().add("n_words", "long").add("n_removed", "long").add("text", "string"))
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Words, removed words, and the words left of each text joined by one space."""
    bounds, words = split_words(texts)
    words, rows = words.to_pylist(), []
    for a, b, own in zip(bounds, bounds[1:], spans.to_pylist()):
        left = words[a:b]
        if own:
            keep = np.ones(b - a, bool)
            for span in own:
                keep[span["start"]:span["end"]] = False
            left = [left[i] for i in np.flatnonzero(keep)]
        rows.append((b - a, b - a - len(left), " ".join(left)))
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (
            pa.int64(), pa.int64(), pa.string()))], names=["n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """(id, n_words, n_removed, text) of every document, text being the words left.

    Every word in a passage of at least ``min_words`` words that a document with
    a smaller id holds too is removed, judged on the input.  Null and empty texts
    have no words and give an empty text.  Ids must be unique integers.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("id"),
                                 F.col(text_column).cast("string").alias("text"))
    spans = checkpointed(repeated_spans(documents, min_words))
    return (documents.join(broadcast_if_small(spans), "id", "left")
            .select("id", cut_spans("text", "spans").alias("cut"))
            .select(F.col("id").alias(id_column), "cut.n_words", "cut.n_removed", "cut.text"))


def documents_without_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words, removed words and a digest of the words left for every document."""
    left = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
