"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one BPE encoding, and so one last token.  The last token of
a prefix is the only vocabulary entry that ends there and fits behind the last token of the prefix before
it.  Storing one token per byte is therefore enough to read off the encoding of any prefix, to append
bytes exactly, and to re-encode only the surroundings of an edit.

Texts are first cut by a split pattern, and each match is encoded by itself.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from snapledger.llm.text_batches import Memo, map_texts

#: Contractions, words, numbers, other signs and white space, each with the space before it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a task remembers before it starts anew, and places for pairs of tokens.
_REMEMBERED, _PAIR_PLACES = 400_000, 1 << 21
#: Pieces of up to this many bytes are encoded side by side, as many as fill a block; longer ones one by one.
_SHORT_PIECE, _BLOCK_BYTES = 200, 1 << 20
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class BytePairCodec:
    """Encodes and decodes by a table of token ranks, which are also the token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._size = max(ranks.values()) + 1
        self._starts = {token[:end]: -1 for token in ranks for end in range(1, len(token))} | ranks
        self.pieces = regex.compile(pattern).findall
        self._fits = Memo(self._stays_apart)
        self._plant()
        self._checked = np.full(_PAIR_PLACES, -1)
        self._forget()

    def _plant(self) -> None:
        """Lay out the vocabulary as a tree of bytes: sorted (node, byte) keys, and the token of the node behind each."""
        nodes = {b"": 0} | {start: node for node, start in enumerate(self._starts, 1)}
        edges = sorted((nodes[start[:-1]] << 8 | start[-1], nodes[start], token) for start, token in self._starts.items())
        self._edges, self._behind, self._token_behind = np.array(edges).T.copy()
        self._lengths = np.zeros(self._size, np.int64)
        self._lengths[list(self.token_bytes)] = list(map(len, self.token_bytes.values()))
        self._bytes = np.frombuffer(b"".join(self.token_bytes[token] for token in sorted(self.token_bytes)), np.uint8)
        self._byte_begins = np.cumsum(self._lengths) - self._lengths

    def _forget(self) -> None:
        """Start the memory of words anew: the number of each word, and where its tokens begin in one long list."""
        self._words: dict[str, int] = {}
        self._tokens, self._begins = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _stays_apart(self, pair: int) -> bool:
        """Would BPE keep these two neighbours as they are?  The first may be nothing."""
        before, token = divmod(pair, self._size)
        left = self.token_bytes[before - 1] if before else b""
        joined = left + self.token_bytes[token]
        cuts, none = list(range(len(joined) + 1)), self._size
        while len(cuts) > 2:
            ranks = [self.ranks.get(joined[a:b], none) for a, b in zip(cuts, cuts[2:], strict=False)]
            if (lowest := min(ranks)) == none:
                break
            del cuts[ranks.index(lowest) + 1]
        return cuts == ([0, len(left), len(joined)] if left else [0, len(joined)])

    def extend(self, piece: bytes, last: list[int], stop: int) -> None:
        """Append the last tokens of the prefixes of ``piece`` up to ``stop`` bytes long."""
        known = len(last)
        last += [-1] * (stop - known)
        starts, fits, size = self._starts.get, self._fits, self._size
        for start in range(max(0, known + 1 - self.longest), stop):
            before = (last[start - 1] + 1) * size if start else 0
            for end in range(max(start, known) + 1, stop + 1):
                token = starts(piece[start:end])
                if token is None:
                    break
                if token >= 0 and last[end - 1] < 0 and fits[before + token]:
                    last[end - 1] = token
        if -1 in last:
            raise ValueError(f"the vocabulary has no token for the byte {piece[last.index(-1)]}")

    def _all_fit(self, pairs: np.ndarray) -> np.ndarray:
        """``_stays_apart`` of many pairs; verdicts are kept in a table of fixed size, where newer ones replace older."""
        places = (pairs * 0x9E3779B97F4A7C1 >> 24) & (_PAIR_PLACES - 1)
        found = self._checked[places]
        new = found >> 1 != pairs
        if new.any():
            distinct, which = np.unique(pairs[new], return_inverse=True)
            verdicts = distinct << 1 | np.fromiter(map(self._stays_apart, distinct.tolist()), np.int64, len(distinct))
            found[new] = verdicts[which]
            self._checked[places[new]] = found[new]
        return (found & 1).astype(bool)

    def _entries_in(self, text: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and token of every vocabulary entry in ``text``; one that starts at i ends by ``stops[i]``."""
        at, node, found = np.arange(len(text)), np.zeros(len(text), np.int64), []
        for depth in range(self.longest):
            inside = at + depth < stops[at]
            at, node = at[inside], node[inside]
            keys = node << 8 | text[at + depth]
            edge = np.minimum(np.searchsorted(self._edges, keys), len(self._edges) - 1)
            known = self._edges[edge] == keys
            at, edge = at[known], edge[known]
            if not len(at):
                break
            node, token = self._behind[edge], self._token_behind[edge]
            found.append((at[token >= 0], token[token >= 0]))
        starts, tokens = zip(*found, strict=True)
        return np.concatenate(starts), np.concatenate(tokens)

    def _encode_short(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in a row, and the number of tokens of each.

        The last tokens of prefixes are found for all pieces at once, in the order of the entries' starts.
        """
        text = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        stops = np.cumsum(sizes)
        starts = stops - sizes
        at, token = self._entries_in(text, np.repeat(stops, sizes))
        offset = (at - np.repeat(starts, sizes)[at]).astype(np.uint8)
        order = np.argsort(offset, kind="stable")
        at, token = at[order], token[order]
        end = at + self._lengths[token] - 1
        last = np.full(len(text) + 1, -1)
        steps = np.cumsum(np.bincount(offset))
        for step, (low, high) in enumerate(zip([0, *steps], steps, strict=False)):
            open_ = np.flatnonzero(last[end[low:high]] < 0) + low
            before = last[at[open_] - 1] + 1 if step else 0
            open_ = open_[self._all_fit(before * self._size + token[open_])]
            last[end[open_]] = token[open_]
        if (last[:-1] < 0).any():
            raise ValueError(f"the vocabulary has no token for the byte {text[last[:-1] < 0][0]}")
        used, stop = np.zeros(len(text), bool), stops
        while len(stop):
            used[stop - 1] = True
            stop = stop - self._lengths[last[stop - 1]]
            going = stop > starts
            stop, starts = stop[going], starts[going]
        return last[:-1][used], np.diff(np.cumsum(used)[stops - 1], prepend=0)

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens and their numbers for consecutive blocks of pieces."""
        block, size = [], 0
        for piece in pieces:
            if block and (len(piece) > _SHORT_PIECE or size > _BLOCK_BYTES):
                yield self._encode_short(block)
                block, size = [], 0
            if len(piece) > _SHORT_PIECE:
                ids = PrefixTokens(self, piece).ids()
                yield np.array(ids), np.array([len(ids)])
            else:
                block.append(piece)
                size += len(piece)
        if block:
            yield self._encode_short(block)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        cut = list(map(self.pieces, words))
        numbers: dict[str, int] = {}
        which = np.array([numbers.setdefault(piece, len(numbers)) for piece in chain.from_iterable(cut)], np.int64)
        if not len(which):
            tokens, ends = self._tokens[:0], np.zeros(len(words), np.int64)
        else:
            tokens, counts = map(np.concatenate, zip(*self._encode_pieces([piece.encode() for piece in numbers]), strict=True))
            tokens, counts = _runs(tokens, np.cumsum(counts) - counts, counts, which)
            ends = np.append(0, np.cumsum(counts))[np.cumsum(list(map(len, cut)))]
        self._words.update(zip(words, range(len(self._words), len(self._words) + len(words)), strict=True))
        self._begins = np.append(self._begins, ends + len(self._tokens))
        self._tokens = np.append(self._tokens, tokens.astype(np.int32))

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text.

        A space between two other signs always begins a match of the split pattern, so texts are looked up
        word by word there.  Words that aren't remembered are cut by the pattern.
        """
        if len(self._words) > _REMEMBERED:
            self._forget()
        if len(self._fits) > _REMEMBERED:
            self._fits.clear()
        words = [[first, *(" " + word for word in rest)] for first, *rest in map(_SINGLE_SPACE.split, texts)]
        if new := list(set(chain.from_iterable(words)).difference(self._words)):
            self._learn(new)
        counts = np.diff(self._begins)
        for text in words:
            which = np.fromiter(map(self._words.__getitem__, text), np.int64, len(text))
            yield _runs(self._tokens, self._begins, counts, which)[0]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, ids) -> bytes:
        return _runs(self._bytes, self._byte_begins, self._lengths, np.asarray(ids, np.int64))[0].tobytes()


def _runs(values: np.ndarray, begins: np.ndarray, counts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values`` in a row, and their lengths; run i has ``counts[i]`` values from ``begins[i]``."""
    counts = counts[which]
    shift = begins[which] - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(counts.sum())], counts


class PrefixTokens:
    """The last token of every prefix of one piece of text, kept up to date while the piece changes."""

    def __init__(self, codec: BytePairCodec, piece: bytes = b""):
        self.codec, self.piece, self.last = codec, b"", []
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; no stored token changes."""
        self.piece += more
        self.codec.extend(self.piece, self.last, len(self.piece))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``piece[start:stop]``.

        Tokens before the edit stay.  Behind it, a token depends on the ``longest`` bytes before it only;
        once that many tokens in a row come out as before, the rest is taken over.
        """
        old, shift = self.last, start + len(new) - stop
        self.piece = self.piece[:start] + new + self.piece[stop:]
        self.last, same = old[:start], 0
        for end in range(start + 1, len(self.piece) + 1):
            self.codec.extend(self.piece, self.last, end)
            before = end - 1 - shift
            same = same + 1 if before >= stop and old[before] == self.last[-1] else 0
            if same >= self.codec.longest:
                self.last += old[before + 1 :]
                break

    def ids(self) -> list[int]:
        """Encoding of the whole piece, read backwards from its last token."""
        out, end = [], len(self.piece)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.codec.token_bytes[out[-1]])
        return out[::-1]


def read_vocabulary(path: str | None = None) -> bytes:
    """A file of base64 tokens and ranks; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def codec_of(vocabulary: bytes) -> BytePairCodec:
    """One codec per Python worker, reused by its tasks."""
    return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())})


def _encoder(vocabulary: bytes):
    codec = codec_of(vocabulary)
    return lambda texts: ((ids,) for ids in codec.encode_all([text.decode("utf-8", "replace") for text in texts]))


def encode_documents(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text.

    A null or empty text has no tokens.  Rows are encoded one by one, so repeated rows, null ids and other
    columns make no difference; only ``doc_id`` is carried over.
    """
    return map_texts(documents, "token_ids array<int>", partial(_encoder, vocabulary))


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to the rows of ``encode_documents``."""
    encoded = encoded.select("doc_id", "token_ids")
    schema = encoded.withColumn("decoded", F.lit(b"")).schema
    arrow = to_arrow_schema(schema)

    def run(batches):
        codec = codec_of(vocabulary)
        for batch in batches:
            ids = batch.column(1)
            for start in range(0, batch.num_rows, 256):
                rows = ids.slice(start, 256)
                decoded = pa.array([codec.decode(row.values if row.is_valid else ()) for row in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, 256), rows, decoded], schema=arrow)

    return encoded.mapInArrow(run, schema)
