"""Pack tokenized documents into training sequences with a fixed source mix.

Every source is a queue of tokens.  A deficit round robin serves the queues:
in each round a source earns its share of one sequence, sends the whole
tokens it has earned and carries the rest of a token into the next round.
The served tokens, one after another, are cut into sequences of ``length``
tokens, so each sequence holds the target proportions.  When a queue runs
dry, the others fill its place.

What a source has sent after ``r`` rounds depends on ``r`` alone:
``min(total, floor(share * r))``.  So no task has to walk through the rounds
before its own.  A task needs the totals of all sources and where its
documents start in their queues, and works out its rounds, with all carried
deficits, by itself.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.folders import written
from tidepool.llm.wordhash import map_texts, portions, text_bytes

LENGTH = 2048
END = 1
_BITS = 14  # fraction bits of a source's share, in tokens a round
_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORD = re.compile(r" ?\S+")
_CACHED = 4_000_000  # characters of the pieces whose ids are remembered
_PRINTED, _BLANK, _BREAK = 1, 2, 3
_KIND = np.zeros(256, np.uint8)  # of ASCII characters; 0 for control characters
_KIND[0x21:0x7F], _KIND[0x20], _KIND[0x09:0x0E] = _PRINTED, _BLANK, _BREAK


def piece_edges(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions that no token reaches over, in the UTF-8 bytes of texts with these ``bounds``.

    They are the ends of texts and words, and the end of a single line break
    or tab between words.  Longer runs of white space stay with the word
    after them, since their tokens depend on it.
    """
    edge = np.zeros(len(data) + 1, bool)
    kind = _KIND[data]
    edge[1:-1] = ((kind[:-1] == _PRINTED) | (data[:-1] >= 0x80)) & (kind[1:] >= _BLANK)
    # a character beyond ASCII may be white space itself: U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000
    wide = np.flatnonzero(edge[1:-1] & (data[:-1] >= 0x80)) + 1
    first, second = data[wide - 3], data[wide - 2]
    white = (second == 0xC2) | (np.isin(first, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x80, 0x81, 0x9A)))
    edge[wide[white]] = False
    edge[2:-1] |= edge[1:-2] & (kind[1:-1] == _BREAK) & (kind[2:] == _PRINTED)
    edge[bounds] = True
    return np.flatnonzero(edge)


class TokenIds:
    """Token ids (16-bit, little-endian) of texts in a byte-level BPE vocabulary.

    ``folder`` holds the vocabulary as ``byte_bpe_50k.json`` and as the rank
    file ``byte_bpe_50k.tiktoken``.  Texts are cut where no token reaches
    over, and every distinct piece is encoded once and remembered.  Cutting,
    finding the distinct pieces and joining their ids work on whole columns.
    Special tokens, which have no white space, count where a text spells them.
    """

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encode = tiktoken.Encoding("byte-bpe", pat_str=_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.special = re.compile("|".join(re.escape(token.content) for token in
                                           self.exact.get_added_tokens_decoder().values()))
        self.line, = self.encode("\n")
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces."""
        if self.held > _CACHED:
            self.known, self.held = {}, 0
        words = []
        for piece in pieces:
            if piece in self.known:
                continue
            self.held += len(piece)
            if self.special.search(piece):
                self.known[piece] = np.array(self.exact.encode(piece, add_special_tokens=False).ids, "<u2").tobytes()
            elif _WORD.fullmatch(piece):
                words.append(piece)
            else:
                self.known[piece] = np.array(self.encode(piece), "<u2").tobytes()
        # one call for all words: a line break between them is a token of its own
        ids = np.array(self.encode("\n".join(words)), "<u2")
        ends = [*(2 * np.flatnonzero(ids == self.line)).tolist(), 2 * len(ids)]
        ids = ids.tobytes()
        start = 0
        for word, end in zip(words, ends):
            self.known[word] = ids[start:end]
            start = end + 2

    def ids(self, text: str) -> bytes:
        return self.column(pa.array([text], pa.string()))[0]

    def column(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text in a string column; a null text has none."""
        data, bounds = text_bytes(texts)
        data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        if not len(data):
            return [b""] * len(texts)
        edges = piece_edges(data, bounds)
        pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1,
                                       [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        known = pa.array([self.known[piece] for piece in distinct], pa.large_binary())
        _, ends, joined = known.take(pieces.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(edges, bounds)].tolist()
        return [joined[start:end].to_pybytes() for start, end in zip(ends, ends[1:])]


def tokenized(docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id",
              text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``doc_id, source, ids, tokens, part, before``, written to the shared folder.

    ``ids`` holds 16-bit token ids with the end id last; a null text is
    empty.  ``part`` numbers the writing task and ``before`` counts the
    tokens that the task's earlier documents add to the same source.
    """
    def encode(batches):
        tokens = TokenIds(tokenizer_dir)
        end = np.array([END], "<u2").tobytes()
        part = TaskContext.get().partitionId()
        sent: dict[str | None, int] = {}
        for batch in portions(batches, 5000):
            ids = [own + end for own in tokens.column(batch["text"])]
            before = []
            for source, own in zip(batch["source"].to_pylist(), ids):
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + len(own) // 2
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array(ids, pa.binary()),
                 pa.array([len(own) // 2 for own in ids], pa.int64()),
                 pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64())],
                names=["doc_id", "source", "ids", "tokens", "part", "before"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(source_column).cast("string").alias("source"), F.col(text_column).alias("text"))
    return written(map_texts(texts, encode, "doc_id long, source string, ids binary, tokens long, "
                                    "part int, before long"), "token-ids")


class Rounds:
    """The deficit round robin over all sources, in closed form."""

    def __init__(self, totals: list[int], weights: list[float], length: int):
        self.totals = np.array(totals, np.int64)
        self.length = length
        share = np.array(weights, float) / sum(weights) * length * (1 << _BITS)
        self.shares = np.maximum(1, np.round(share)).astype(np.int64)
        self.total = int(self.totals.sum())

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens each source has sent after so many rounds: a row per round."""
        return np.minimum(self.totals, (self.shares * rounds[:, None]) >> _BITS)

    def pieces(self, source: int, start: int, count: int) -> list[tuple[int, int, int, int]]:
        """Where ``count`` tokens of a source's queue go: offset, length, sequence, place there."""
        share = int(self.shares[source])
        first = -(-((start + 1) << _BITS) // share)  # the round that sends token ``start``
        last = -(-((start + count) << _BITS) // share)
        sent = self.sent(np.arange(first - 1, last + 1))
        own = sent[:, source]
        # the served tokens before this source's turn in each round
        turns = sent[:-1].sum(axis=1) + np.diff(sent[:, :source], axis=0).sum(axis=1)
        out = []
        for turn, low, high in zip(turns.tolist(), own[:-1].tolist(), own[1:].tolist()):
            low_own, high_own = max(low, start), min(high, start + count)
            place = turn + low_own - low
            while low_own < high_own:
                sequence, offset, room = self.cut(place)
                size = min(room, high_own - low_own)
                if out and out[-1][2] == sequence and out[-1][3] + out[-1][1] == offset:
                    out[-1] = (out[-1][0], out[-1][1] + size, sequence, out[-1][3])
                else:
                    out.append((low_own - start, size, sequence, offset))
                low_own += size
                place += size
        return out

    def cut(self, place: int) -> tuple[int, int, int]:
        """Sequence, offset in it and room left there, for a place among all served tokens.

        The tokens after the last full sequence form sequences whose lengths
        are powers of two, which need no padding.
        """
        sequence, offset = divmod(place, self.length)
        rest = self.total - sequence * self.length
        if rest >= self.length:
            return sequence, offset, self.length - offset
        while True:
            size = 1 << (rest.bit_length() - 1)
            if offset < size:
                return sequence, offset, size - offset
            sequence, offset, rest = sequence + 1, offset - size, rest - size


def packed(docs: DataFrame, tokenizer_dir: str, length: int = LENGTH,
           weights: dict[str | None, float] | None = None, id_column: str = "doc_id",
           text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Cut all documents into pieces and place them in sequences.

    ``weights`` are the target proportions by source; without them sources
    keep the proportions of their token counts, and sources missing from
    ``weights`` are served as if they had the smallest weight given.  Every
    token goes into exactly one piece, and nothing is repeated.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (binary, 32-bit little-endian),
    ``doc_tokens`` (the end id included), ``sequence_id`` and ``offset``.
    All sequences are full but for the last few, whose lengths are powers of
    two.  A null text counts as empty and still gets its end id; a null
    source is a source of its own.
    """
    tokens = tokenized(docs, tokenizer_dir, id_column, text_column, source_column)
    parts = tokens.groupBy("source", "part").agg(F.sum("tokens").alias("sum"))
    totals = sorted(((row.source, row.total) for row in
                     parts.groupBy("source").agg(F.sum("sum").alias("total")).collect()),
                    key=lambda pair: (pair[0] is not None, pair[0]))
    if not totals:
        return tokens.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("tokens").alias("length"),
                             "ids", F.col("tokens").alias("doc_tokens"),
                             F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    places = {source: place for place, (source, _) in enumerate(totals)}
    least = min(weights.values()) if weights else 0
    rounds = Rounds([total for _, total in totals],
                    [weights.get(source, least) if weights else total for source, total in totals], length)
    order = Window.partitionBy("source").orderBy("part")
    starts = parts.select(F.col("source").alias("of"), F.col("part").alias("at"),
                          (F.sum("sum").over(order) - F.col("sum")).alias("base"))

    def place(batches):
        for batch in portions(batches):
            rows = []
            for doc, source, ids, count, start in zip(*(batch[name].to_pylist() for name in
                                                        ("doc_id", "source", "ids", "tokens", "start"))):
                wide = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
                for offset, size, sequence, position in rounds.pieces(places[source], start, count):
                    rows.append((doc, offset, size, wide[4 * offset:4 * (offset + size)], count,
                                 sequence, position))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), _KINDS)], names=_NAMES)

    return (tokens.join(starts, tokens["source"].eqNullSafe(starts["of"]) & (tokens["part"] == starts["at"]))
            .select("doc_id", "source", "ids", "tokens", (F.col("base") + F.col("before")).alias("start"))
            .mapInArrow(place, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                               "sequence_id long, offset long"))


_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
