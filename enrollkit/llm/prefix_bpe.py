"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can come last in its encoding.
Storing that token per prefix gives the encoding by walking back from the end, lets
text be appended without touching what is there, and confines an edit's work to its
surroundings.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.shared import cut_batches

#: Pieces that are encoded separately. Java's ``\s`` is ASCII only, hence the named property.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
          r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
#: Encoded pieces, and checked pairs of tokens, that are kept; beyond that it starts afresh. Pieces that are handled at a time.
CACHED_PIECES = CACHED_PAIRS = 250_000
BATCH_PIECES = 300_000


NEVER = 1 << 40


class PrefixEncoder:
    """Encodes one piece at a time by the ranks of its vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self._tails: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                self._tails.setdefault(token[-3:], set()).add(len(token))
        self._ending: dict[bytes, tuple[int, ...]] = {}
        self._known: dict[tuple[int, int], bool] = {}
        self._ends: dict[int, list[tuple[bytes, int]] | None] = {}
        self._starts: dict[int, list[tuple[bytes, int]] | None] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes the token; None if merging its bytes never does."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]] | None:
        """What lies at the token's first (0) or last (1) byte while it is merged: from that
        byte to the whole token, each part with the rank of the merge that ends it."""
        out, part, end = [], self.tokens[token], NEVER
        while True:
            out.append((part, end))
            if len(part) == 1:
                return out[::-1]
            halves = self._halves(part)
            if halves is None:
                return None
            end, part = self.ranks[part], halves[side]

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` stays a token of its own after ``before`` (-1: at the start).

        Side by side, the two only change if a merge joins parts across their border
        before both parts are used up by merges inside. Of equal merges the left one
        comes first.
        """
        if token not in self._starts:
            self._starts[token] = self._edge(token, 0)
        right = self._starts[token]
        if before < 0 or right is None:
            return right is not None
        if before not in self._ends:
            self._ends[before] = self._edge(before, 1)
        left, i, j = self._ends[before], 0, 0
        while True:
            (a, a_end), (b, b_end) = left[i], right[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_end and across <= b_end and across != NEVER:
                return False
            if a_end == b_end == NEVER:
                return True
            if a_end <= b_end:
                i += 1
            else:
                j += 1

    def _lengths(self, tail: bytes) -> tuple[int, ...]:
        """Lengths that a token ending in ``tail`` (three bytes, or all there are) can have, long ones first."""
        return tuple(sorted({1, *([2] if tail[-2:] in self.ranks else []), *self._tails.get(tail, ())}, reverse=True))

    def _last(self, data: bytes, last: list[int], end: int) -> int:
        ranks, known = self.ranks, self._known
        tail = data[end - 3:end] if end > 2 else data[:end]
        lengths = self._ending.get(tail)
        if lengths is None:
            if len(self._ending) > CACHED_PAIRS:
                self._ending.clear()
            lengths = self._ending[tail] = self._lengths(tail)
        for n in lengths:
            token = ranks.get(data[end - n:end]) if n <= end else None
            if token is not None:
                pair = last[end - n], token
                fits = known.get(pair)
                if fits is None:
                    if len(known) > CACHED_PAIRS:
                        known.clear()
                    fits = known[pair] = self._follows(*pair)
                if fits:
                    return token
        raise ValueError("the vocabulary lacks a byte")

    def prefixes(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix, the empty one (-1) included. ``known``: the
        table of a string that ``data`` begins with; its entries are taken over."""
        last = list(known or [-1])
        for end in range(len(last), len(data) + 1):
            last.append(self._last(data, last, end))
        return last

    def edit(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """``data`` with [start, stop) replaced by ``new``, and its table.

        Once as many entries in a row as the longest token has bytes agree with the
        old ones, all later ones do, and are copied.
        """
        changed = data[:start] + new + data[stop:]
        table, shift, same = last[:start + 1], len(new) - (stop - start), 0
        for end in range(start + 1, len(changed) + 1):
            table.append(self._last(changed, table, end))
            same = same + 1 if end > start + len(new) and table[end] == last[end - shift] else 0
            if same > self.longest:
                return changed, table + last[end - shift + 1:]
        return changed, table

    def ids(self, last: list[int]) -> list[int]:
        """The encoding that a table of prefixes describes."""
        out, end = [], len(last) - 1
        while end:
            out.append(last[end])
            end -= len(self.tokens[last[end]])
        return out[::-1]

    def encode_all(self, pieces: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each piece with its encoding, in byte order, where neighbours share most of their table."""
        before, last = b"", [-1]
        for piece in sorted(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                yield piece, [whole]
                continue
            same = 0
            for x, y in zip(before, piece):
                if x != y:
                    break
                same += 1
            before, last = piece, self.prefixes(piece, last[:same + 1])
            yield piece, self.ids(last)

    def encode(self, piece: bytes) -> list[int]:
        return next(self.encode_all([piece]))[1]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(1)
def encoder(ranks_file: bytes) -> PrefixEncoder:
    """The encoder for the content of a rank file: lines of a base64 token and its rank."""
    pairs = map(bytes.split, ranks_file.splitlines())
    return PrefixEncoder({base64.b64decode(t): int(i) for t, i in pairs})


def _joined(parts: pa.Array, offsets: pa.Array, by: bytes) -> list[memoryview]:
    """Per document, its parts joined."""
    whole = pc.binary_join(pa.LargeListArray.from_arrays(offsets, parts), pa.scalar(by, parts.type))
    _, ends, data = whole.buffers()
    ends = np.frombuffer(ends, np.int64 if pa.types.is_large_binary(whole.type) else np.int32)
    view = memoryview(data) if data else memoryview(b"")
    return [view[a:b] for a, b in zip(ends[whole.offset:].tolist(), ends[whole.offset + 1:whole.offset + len(whole) + 1].tolist())]


def _encoded(ranks_file: bytes):
    def run(batches):
        bpe = encoder(ranks_file)
        cache: dict[bytes, tuple[bytes, bytes, bytes]] = {}  # of pieces that the task has met: ids as 32-bit integers and as text, decoded bytes
        for batch in cut_batches(batches, "pieces", BATCH_PIECES):
            pieces = batch.column("pieces")
            offsets = pieces.offsets.cast(pa.int64())
            offsets = pc.subtract(offsets, offsets[0])
            coded = pieces.flatten().dictionary_encode()
            if len(cache) > CACHED_PIECES:
                cache.clear()
            distinct = coded.dictionary.cast(pa.binary()).to_pylist()
            for piece, ids in bpe.encode_all([p for p in distinct if p not in cache]):
                cache[piece] = np.array(ids, np.int32).tobytes(), ",".join(map(str, ids)).encode(), bpe.decode(ids)
            known = [cache[p] for p in distinct]
            raw, texts, decoded = zip(*known) if known else ((), (), ())
            counts = np.array([len(x) // 4 for x in raw], np.int64)
            total = np.r_[0, np.cumsum(counts[coded.indices.to_numpy()])]
            ends = offsets.to_numpy()
            by_piece = pa.LargeListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)]), pa.array(np.frombuffer(b"".join(raw), np.int32)))
            ids = pa.ListArray.from_arrays(pa.array(total[ends], pa.int32()), by_piece.take(coded.indices).flatten())
            sha = [[hashlib.sha256(x).hexdigest() for x in _joined(
                pa.array(values, pa.large_binary()).take(coded.indices), offsets, by)]
                for values, by in ((texts, b","), (decoded, b""))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total[ends[1:]] - total[ends[:-1]]), *map(pa.array, sha), ids],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    return run


def token_ids(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, ids) for every row of ``docs`` (doc_id, text).

    ``ranks``: path of a rank file, by default byte_bpe_multi_50k.tiktoken in the
    folder that TOKENIZER_DIR names. The hashes are SHA-256 in lowercase hex, of the
    decimal ids joined by commas and of the bytes that the ids decode to. A null
    text counts as empty: no tokens, hashes of nothing.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        content = f.read()
    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PIECES), F.lit(0))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), pieces.alias("pieces")).mapInArrow(
        _encoded(content), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>")


def encode_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """The counts and hashes of ``token_ids`` alone."""
    return token_ids(docs, ranks).drop("ids")
