"""Best-fit packing of tokenised documents into sequences of a fixed length.

There are only as many lengths as a sequence has tokens, so the packing is
planned on the histogram of lengths, whose size doesn't depend on the corpus:

1. Large lengths are put into groups of equal cardinality and rounded up to the
   largest of their group, which leaves few sizes.
2. Configurations of those sizes that fill a sequence are chosen.
3. Documents take the places of the rounded sizes.
4. Small documents go into the tightest gap that holds them.

Spark then ranks the documents of each length and reads their places from the
plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salecast.llm.common import checkpointed, read_table, text_slices
from salecast.llm.tokens import WordTokenizer, tokenizer_json

CAPACITY = 2048
# Plans are tried for these group counts and shares of a sequence below which a length is small.
GROUPS = (50, 200, 800)
SMALL_SHARES = (1 / 16, 1 / 8)
# Documents of one length that are ranked together.
RANKED_TOGETHER = 100_000
# Text tokenised at once, which bounds what a task holds beside the words it remembers.
SLICE_BYTES = 2_000_000

PIECES = "id long, piece int, start long, length long, ids_crc32 long"

_tokenizers: dict[int, WordTokenizer] = {}


def token_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document of (id, text).

    A document's ids end with id 0.  Longer documents are cut into full pieces,
    of which the first may be shorter.  A null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(shared.value.encode())  # one tokenizer per worker process
        tokenizer = _tokenizers.get(key) or _tokenizers.setdefault(key, WordTokenizer(shared.value))
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                ids, bounds = tokenizer.encode_all(part.column("text"))
                rows = []
                for number, a, b in zip(part.column("id").to_pylist(), bounds, bounds[1:]):
                    own = np.append(ids[a:b], 0).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own), capacity), len(own)]
                    rows += [(number, i, x, y - x, zlib.crc32(own[x:y])) for i, (x, y) in
                             enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32()] + [pa.int64()] * 3)],
                    names=["id", "piece", "start", "length", "ids_crc32"])
    return documents.select("id", "text").mapInArrow(run, PIECES)


def round_up(counts: np.ndarray, groups: int, smallest: int) -> dict[int, list[list[int]]]:
    """Linear grouping: lengths of at least ``smallest`` by the size they are rounded up to.

    ``counts[n]`` documents have length n.  Going down from the longest, each
    group takes an equal number of documents and is named by its longest; a
    value lists (length, documents) of the group.
    """
    share = -(-int(counts[smallest:].sum()) // groups)
    rounded: dict[int, list[list[int]]] = {}
    size, room = 0, 0
    for length in range(len(counts) - 1, smallest - 1, -1):
        left = int(counts[length])
        while left:
            if not room:
                size, room = length, share
            taken = min(left, room)
            members = rounded.setdefault(size, [])
            if members and members[-1][0] == length:
                members[-1][1] += taken
            else:
                members.append([length, taken])
            left, room = left - taken, room - taken
    return rounded


def configurations(amounts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(sequences, sizes in each) that together use up ``amounts`` of each size.

    The largest size left is completed to the fullest sum that the other sizes
    can reach, and that configuration is repeated while their amounts last.
    """
    left, chosen = dict(amounts), []
    order = sorted(left, reverse=True)
    while order:
        first = order[0]
        room = capacity - first
        reach, steps = 1, []  # bit n of reach: sizes so far can sum up to n
        limit = (1 << (room + 1)) - 1
        for size in order:
            copies = min(left[size] - (size == first), room // size)
            for _ in range(copies):
                wider = (reach | reach << size) & limit
                if wider == reach:
                    break
                steps.append((size, reach))
                reach = wider
            if reach >> room & 1:
                break
        total, sizes = reach.bit_length() - 1, [first]
        for size, before in reversed(steps):
            if not before >> total & 1:
                sizes.append(size)
                total -= size
        used = {size: sizes.count(size) for size in set(sizes)}
        times = min(left[size] // n for size, n in used.items())
        chosen.append((times, sizes))
        for size, n in used.items():
            left[size] -= n * times
        order = [size for size in order if left[size]]
    return chosen


def substitute(chosen: list[tuple[int, list[int]]], rounded: dict[int, list[list[int]]]
               ) -> list[tuple[int, list[int]]]:
    """(sequences, actual lengths in each): documents instead of the sizes they were rounded to."""
    members = {size: [list(m) for m in reversed(group)] for size, group in rounded.items()}
    out = []
    for times, sizes in chosen:
        runs = []  # per place in the configuration, the lengths that its sequences get
        for size in sizes:
            need, run = times, []
            while need:
                length, amount = members[size][-1]
                taken = min(need, amount)
                run.append((length, taken))
                need -= taken
                members[size][-1][1] -= taken
                if not members[size][-1][1]:
                    members[size].pop()
            runs.append(run)
        cuts = sorted({0, *(int(x) for run in runs for x in np.cumsum([n for _, n in run]))})
        lengths = [np.repeat([x for x, _ in run], np.diff([0, *np.searchsorted(
            cuts, np.cumsum([n for _, n in run]))])) for run in runs]
        out += [(b - a, [int(x[i]) for x in lengths]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return out


def fill_gaps(filled: list[tuple[int, list[int]]], counts: np.ndarray, smallest: int, capacity: int
              ) -> list[tuple[int, list[int]]]:
    """Put lengths below ``smallest`` into the tightest gaps that hold them, longest first."""
    gaps: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for times, lengths in filled:
        gaps[capacity - sum(lengths)].append((times, lengths))
    for length in range(smallest - 1, 0, -1):
        left = int(counts[length])
        for gap in sorted(g for g in gaps if g >= length) if left else ():
            fit, waiting = gap // length, gaps.pop(gap)
            while waiting and left:
                times, lengths = waiting.pop()
                full = min(times, left // fit)
                if full:
                    gaps[gap - fit * length].append((full, lengths + [length] * fit))
                    left -= full * fit
                if full < times and left:  # the last ones of this length
                    gaps[gap - left * length].append((1, lengths + [length] * left))
                    full, left = full + 1, 0
                if full < times:
                    waiting.append((times - full, lengths))
            if waiting:
                gaps[gap] += waiting
            if not left:
                break
        if left:
            fit = capacity // length
            if left >= fit:
                gaps[capacity - fit * length].append((left // fit, [length] * fit))
            if left % fit:
                gaps[capacity - left % fit * length].append((1, [length] * (left % fit)))
    return [x for group in gaps.values() for x in group]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """(sequences, lengths in each) that hold ``counts[n]`` documents of each length n.

    The best of the plans for :data:`GROUPS` and :data:`SMALL_SHARES`.
    """
    best: list[tuple[int, list[int]]] = []
    fewest = None
    for share in SMALL_SHARES:
        smallest = max(2, int(capacity * share))
        for groups in GROUPS:
            rounded = round_up(counts, groups, smallest)
            chosen = configurations({s: sum(n for _, n in m) for s, m in rounded.items()}, capacity)
            plan = fill_gaps(substitute(chosen, rounded), counts, smallest, capacity)
            sequences = sum(times for times, _ in plan)
            if fewest is None or sequences < fewest:
                best, fewest = plan, sequences
    return best


def places(plan: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) for runs of equal places.

    The document of that length and rank r goes to sequence ``first sequence +
    r - first rank``, at ``offset``.
    """
    rows, ranks, sequence = [], defaultdict(int), 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], ranks[length] + times, sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (id, piece, length, ...).

    Lengths lie between 1 and ``capacity``.  Sequences hold at most ``capacity``
    tokens without gaps.  No pieces give no rows.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # capacity rows at most
        counts[row["length"]] = row["count"]
    plan = spark.createDataFrame(
        places(plan_sequences(counts, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long")
    # A length may hold most of the pieces: rank them in parts, then add the parts before.
    parts = 1 + int(counts.max()) // RANKED_TOGETHER
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    before = (pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
              .withColumn("before", F.sum("pieces").over(
                  Window.partitionBy("length").orderBy("part")) - F.col("pieces")).drop("pieces"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")) - 1
    ranked = (pieces.withColumn("within", within).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("within")))
    return (ranked.join(F.broadcast(plan), "length")
            .filter("rank >= first_rank AND rank < end_rank")
            .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
            .drop("part", "within", "before", "rank", "first_rank", "end_rank", "first_sequence"))


def pack_documents(documents: DataFrame, definition: str, id_column: str = "doc_id",
                   text_column: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies: one row per piece.

    Columns: id, piece, start (tokens before it in the document), length,
    ids_crc32, sequence_id and offset.  Null and empty texts are one piece that
    holds the end token.  Ids must be unique integers.
    """
    pieces = checkpointed(token_pieces(documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")),
        definition, capacity))
    return pack(pieces, capacity).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_json())
