"""Pack documents into training sequences of a fixed length, with as few sequences as possible.

Pieces of the same length are interchangeable, so which lengths go together is settled on their histogram
alone, which has one entry per length however many documents there are.  The search completes one sequence at a
time around the longest piece left.  Of the fillings for the rest of it, those that another one dominates are
left out, and so are those that waste more than a better solution could afford.  Best fit packs what is left
after each choice, and the best such solution is kept.

The pieces are then put in order of length, and a piece's place in that order says which sequence it goes to.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.ordering import with_positions
from snapledger.llm.text_batches import groups_by_bytes

SEQUENCE_TOKENS = 4096
#: Fillings that the search looks at before it settles for the best solution so far.
SEARCH_STEPS = 100_000
#: Texts are encoded in groups of about this many bytes.
_GROUP_BYTES = 16 << 20
#: Bytes of remembered words and their tokens from which a task keeps only those of the latest texts.
_REMEMBERED_BYTES = 160 << 20

#: Lengths in a sequence, longest first, and the number of sequences filled like that.
Filling = tuple[tuple[int, ...], int]


# -- which lengths go together ------------------------------------------------------------------------


def best_fit(counts: Counter, capacity: int) -> list[Filling]:
    """Put each length, longest first, where it leaves the least room; sequences filled alike are handled together."""
    by_room: dict[int, list[Filling]] = {}
    rooms: list[int] = []

    def keep(filling: tuple[int, ...], n: int, room: int) -> None:
        if n:
            if room not in by_room:
                by_room[room] = []
                rooms.insert(bisect_left(rooms, room), room)
            by_room[room].append((filling, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                filling, n = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            else:
                room, filling, n = capacity, (), -(-left // (capacity // length))
            each = room // length  # the sequence just added to has the least room, so the next one goes there, too
            full, rest = divmod(min(left, n * each), each)
            keep(filling + (length,) * each, full, room - each * length)
            if rest:
                keep(filling + (length,) * rest, 1, room - rest * length)
            keep(filling, n - full - (rest > 0), room)
            left -= full * each + rest
    return [filling for fillings in by_room.values() for filling in fillings]


def _size(fillings: list[Filling]) -> int:
    return sum(n for _, n in fillings)


def least_sequences(counts: Counter, capacity: int) -> int:
    """No solution has fewer sequences than this.

    For each ``small``, pieces that leave less room than that are alone, and those above half a sequence are
    apart; what the others down to ``small`` need beyond the room next to these takes further sequences.
    Of pieces longer than a part of a sequence, a sequence holds fewer than there are such parts.
    """
    n = np.zeros(capacity + 1, np.int64)
    n[list(counts)] = list(counts.values())
    number, tokens = np.cumsum(n), np.cumsum(n * np.arange(capacity + 1))
    half, small = capacity // 2, np.arange(capacity // 2 + 1)
    alone, apart = number[-1] - number[capacity - small], number[capacity - small] - number[half]
    room = apart * capacity - (tokens[capacity - small] - tokens[half])
    others = tokens[half] - np.where(small, tokens[small - 1], 0)
    few = max(-(-(number[-1] - number[capacity // parts]) // (parts - 1)) for parts in range(2, 12))
    return int(max(few, (alone + apart + np.maximum(0, -((room - others) // capacity))).max()))


def completions(counts: Counter, room: int, waste: int, steps: Iterator) -> Iterator[tuple[Counter, int]]:
    """Fillings of ``room`` that waste at most ``waste`` and that no other one dominates, each with its waste.

    A filling is dominated if a length left over would still fit, or would fit in the place of a shorter one.
    Longer lengths come first.  The search takes one of ``steps`` for each filling it looks at.
    """
    lengths = sorted(length for length in counts if length <= room)
    most = list(accumulate(length * counts[length] for length in lengths))  # that these and all shorter ones fill
    chosen: Counter = Counter()

    def dominated(room: int) -> bool:
        for used in (0, *chosen):
            fitting = lengths[bisect_right(lengths, used) : bisect_right(lengths, used + room)]
            if any(counts[length] > chosen[length] for length in fitting):
                return True
        return False

    def fill(room: int, below: int) -> Iterator[tuple[Counter, int]]:
        if next(steps, None) is None:
            return
        for at in range(min(below, bisect_right(lengths, room)) - 1, -1, -1):
            if most[at] < room - waste:
                break
            for n in range(min(counts[lengths[at]], room // lengths[at]), 0, -1):
                chosen[lengths[at]] = n
                yield from fill(room - n * lengths[at], at)
                del chosen[lengths[at]]
        if room <= waste and not dominated(room):
            yield Counter(chosen), room

    yield from fill(room, len(lengths))


def plan_sequences(counts: Counter, capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS) -> list[Filling]:
    """Fillings that hold all pieces (``counts`` by length, from 1 to ``capacity``) in as few sequences as found.

    The search ends when no solution can be better, when all choices are tried, or after ``steps`` looks at
    fillings.  A choice is taken for as many sequences as it lasts, or for one.
    """
    total = sum(length * n for length, n in counts.items())
    least = least_sequences(counts, capacity)
    best = best_fit(counts, capacity)
    ticks = iter(range(steps))

    def affordable(lost: int) -> int:
        """Room that a better solution could still waste."""
        return (_size(best) - 1) * capacity - total - lost

    def choices(left: Counter, lost: int) -> Iterator[tuple[Counter, int, int]]:
        longest = max(left)
        for others, waste in completions(left - Counter([longest]), capacity - longest, affordable(lost), ticks):
            filling = others + Counter([longest])
            lasts = min(left[length] // n for length, n in filling.items())
            for n in sorted({lasts, 1}, reverse=True):
                yield filling, n, lost + n * waste

    nodes = [(+counts, choices(+counts, 0))] if counts else []
    path: list[Filling] = []
    while nodes and _size(best) > least:
        left, options = nodes[-1]
        del path[len(nodes) - 1 :]
        if (choice := next(options, None)) is None:
            nodes.pop()
            continue
        filling, n, lost = choice
        if affordable(lost) < 0:
            continue
        left = left - Counter({length: each * n for length, each in filling.items()})
        path.append((tuple(filling.elements()), n))
        rest = best_fit(left, capacity)
        deque(islice(ticks, len(left)), 0)  # best fit looks at each length
        if _size(path) + _size(rest) < _size(best):
            best = [*path, *rest]
        if left:
            nodes.append((left, choices(left, lost)))
    return best


# -- where each piece goes ----------------------------------------------------------------------------


def _slots(fillings: list[Filling]) -> np.ndarray:
    """Runs of pieces in order of length: first place, pieces per sequence, first sequence, offset, length."""
    runs, sequence = [], 0
    for filling, n in fillings:
        offset = 0
        for length, each in sorted(Counter(filling).items(), reverse=True):
            runs.append((length, each, sequence, offset, each * n))
            offset += length * each
        sequence += n
    runs.sort()
    length, each, first_sequence, offset, n = np.array(runs, np.int64).reshape(-1, 5).T
    return np.stack([np.cumsum(n) - n, each, first_sequence, offset, length])


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps.  All other columns are kept; equal rows are packed
    one by one.
    """
    order = [F.col(f"`{name}`") for name in pieces.columns if name in ("doc_id", "piece")]
    placed = with_positions(spark, pieces, F.col("length"), *order, name="_at")
    lengths = placed.groupBy("length").count().collect()  # at most one row per token of a sequence
    slots = _slots(plan_sequences(Counter(dict(map(tuple, lengths))), capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def slot(at: pd.Series) -> pd.DataFrame:
        firsts, each, sequence, offset, length = slots
        run = np.searchsorted(firsts, at.to_numpy(), side="right") - 1
        row, column = np.divmod(at.to_numpy() - firsts[run], each[run])
        return pd.DataFrame({"sequence_id": sequence[run] + row, "offset": offset[run] + column * length[run]})

    return placed.withColumn("_slot", slot("_at")).select(*(f"`{name}`" for name in pieces.columns), "_slot.sequence_id", "_slot.offset")


# -- tokens of documents ------------------------------------------------------------------------------


class WordTokens:
    """Token ids of texts, by a tokenizer that drops white space and lets no token cross it.

    Each distinct word of a group of texts is looked up once; the library encodes those that aren't remembered.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_str(tokenizer_json).encode_batch_fast
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    @staticmethod
    def _bytes_of(word: bytes, tokens: bytes) -> int:
        return len(word) + len(tokens) + 150  # and what Python adds to both

    def _learn(self, words: list[bytes]) -> None:
        for start, stop in groups_by_bytes(words):
            for at in range(start, stop, 10_000):
                batch = words[at : min(stop, at + 10_000)]
                for word, found in zip(batch, self.encode([word.decode("utf-8", "replace") for word in batch], add_special_tokens=False), strict=True):
                    tokens = self.known[word] = np.array(found.ids, np.uint32).tobytes()
                    self.size += self._bytes_of(word, tokens)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in a row, and the number of tokens of each."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        self._learn([word for word in distinct if word not in self.known])
        tokens = list(map(self.known.__getitem__, distinct))
        if self.size > _REMEMBERED_BYTES:
            self.known = dict(zip(distinct, tokens, strict=True))
            self.size = sum(map(self._bytes_of, distinct, tokens))
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        which = words.indices.to_numpy(zero_copy_only=False)
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
        borders = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return np.frombuffer(b"".join(tokens), np.uint32)[places], np.diff(borders)


@lru_cache(maxsize=1)
def tokens_of(tokenizer_json: str) -> WordTokens:
    return WordTokens(tokenizer_json)


def cut_documents(documents: DataFrame, tokenizer_json: str, end_token: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length`` and ``tokens``.

    A document's tokens are those of its text and ``end_token``; a null text has only that.  ``tokens`` holds
    them as unsigned little-endian 32-bit numbers, as training jobs map them into memory.  Each row is cut by
    itself, so repeated ids don't matter; of its columns only ``doc_id`` is kept.
    """
    schema = documents.select("doc_id", *(F.lit(0).cast("bigint").alias(name) for name in ("piece", "start", "length")), F.lit(b"").alias("tokens")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens_of(tokenizer_json)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // _GROUP_BYTES
            borders = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)] if len(texts) else []
            for first, last in pairwise(borders):
                tokens, counts = encode(texts.slice(first, last - first))
                ends = np.cumsum(counts)
                tokens = np.insert(tokens, ends, end_token).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // capacity)
                owner = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(counts[owner] - start, capacity)
                cuts = np.append(0, np.cumsum(length)) * 4
                data = tokens.tobytes()
                cut = pa.array([data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(owner)), *map(pa.array, (piece, start, length)), cut],
                    names=schema.names,
                )

    return documents.select("doc_id", "text").mapInArrow(run, schema)
