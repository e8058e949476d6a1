"""Token ids in compressed files: a range asymmetric numeral system with shared tables.

A segment holds the ids of consecutive documents. Its frequency table is shared by
blocks of equal length, which are coded side by side and independently, so each can
be decoded alone from its checkpoint (final state and place of its words) and is
verified by a checksum. Segments are rows of Parquet files, so Spark writes them with
its usual guarantees and reads them from any storage.
"""

from __future__ import annotations

import os
import struct
import sys
import unicodedata
import zlib
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.shared import stored_path

MAGIC = b"IDS1"
#: Bits of the frequency scale, ids per block, and ids after which a segment ends.
SCALE, BLOCK, SEGMENT = 20, 1024, 2_000_000
#: Letters that end in a mark once normalised and in lower case; the mark then belongs to the signs behind them.
MARKED = "".join(c for c in map(chr, range(0xC0, sys.maxunicode + 1)) if unicodedata.category(c)[0] == "L"
                 and unicodedata.category(unicodedata.normalize("NFC", c).lower()[-1])[0] == "M")
#: What can be encoded by itself: a run of letters that no apostrophe or mark follows, or else all up to white space.
PIECES = r"\p{L}++(?!['\p{M}])|[^ \n\r\t]+"
#: The same for texts that may have marked letters: a run that ends in one isn't encoded by itself.
MARKED_PIECES = rf"\p{{L}}++(?<![{MARKED}])(?!['\p{{M}}])|[^ \n\r\t]+"
MAY_BE_MARKED = r"[\u0130\x{900}-\x{10FFFF}]"
#: Stands behind each of the pieces that are encoded together.
SIGN = "0"
LOW, WORD = np.uint64(1 << 31), np.uint64(32)


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts of the present ids scaled to 2**SCALE in total, each at least 1."""
    if len(counts) > 1 << SCALE:
        raise ValueError("more distinct ids than the frequency scale has steps")
    out = 1 + counts * ((1 << SCALE) - len(counts)) // max(counts.sum(), 1)
    out[counts.argmax()] += (1 << SCALE) - out.sum()
    return out.astype(np.uint64)


def pack(ids: np.ndarray) -> bytes:
    """A segment of ``ids``, which should be those of a vocabulary: tables up to the largest id are made."""
    if not len(ids):
        return MAGIC + struct.pack("<III", 0, 0, 0)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int64)
    place[symbols] = np.arange(len(symbols))
    place, counts = place[ids], counts[symbols]
    freq = _frequencies(counts)
    start = np.cumsum(freq) - freq
    blocks = -(-len(ids) // BLOCK)
    table = np.zeros((blocks, BLOCK), np.int64)
    table.ravel()[:len(ids)] = place
    table = np.ascontiguousarray(table.T)
    state, used = np.full(blocks, LOW), np.zeros(blocks, np.int64)
    words = np.zeros((BLOCK, blocks), np.uint32)
    full, scale = np.uint64(63 - SCALE), np.uint64(SCALE)
    last = len(ids) - (blocks - 1) * BLOCK
    for t in range(BLOCK - 1, -1, -1):
        n = blocks if t < last else blocks - 1  # only the last block can be shorter
        s, x = table[t, :n], state[:n]
        f = freq[s]
        out = np.flatnonzero(x >= f << full)
        words[used[out], out] = x[out].astype(np.uint32)
        used[out] += 1
        x[out] >>= WORD
        whole = x // f
        state[:n] = (whole << scale) + (x - whole * f) + start[s]
    body = words.T[np.arange(BLOCK) < used[:, None]]
    raw = ids.astype("<u4").tobytes()
    sums = np.array([zlib.crc32(raw[i:i + 4 * BLOCK]) for i in range(0, len(raw), 4 * BLOCK)], "<u4")
    return b"".join([MAGIC, struct.pack("<III", len(ids), len(symbols), blocks), symbols.astype("<u4").tobytes(), freq.astype("<u4").tobytes(),
                     state.astype("<u8").tobytes(), used.astype("<u4").tobytes(), sums.tobytes(), body.astype("<u4").tobytes()])


def unpack(segment: bytes, first: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``stop`` (exclusive; by default all), after checking their checksums."""
    if segment[:4] != MAGIC:
        raise ValueError("not a segment of token ids")
    length, kinds, blocks = struct.unpack_from("<III", segment, 4)
    at = 16

    def read(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(segment, kind, n, at)
        at += out.nbytes
        return out

    symbols, freq = read("<u4", kinds), read("<u4", kinds).astype(np.uint64)
    state, used, sums = read("<u8", blocks).astype(np.uint64), read("<u4", blocks).astype(np.int64), read("<u4", blocks)
    words = np.append(read("<u4", int(used.sum())), np.uint32(0)).astype(np.uint64)
    chosen = slice(first, blocks if stop is None else min(stop, blocks))
    ends = np.cumsum(used)[chosen] - 1
    state = state[chosen].copy()
    n = len(state)
    if not n:
        return np.zeros(0, np.uint32)
    start = np.cumsum(freq) - freq
    symbol_of = np.repeat(np.arange(kinds), freq.astype(np.int64))
    out = np.zeros((BLOCK, n), np.uint32)
    mask, scale = np.uint64((1 << SCALE) - 1), np.uint64(SCALE)
    last = length - (blocks - 1) * BLOCK if chosen.stop == blocks else BLOCK
    for t in range(BLOCK):
        m = n if t < last else n - 1
        x = state[:m]
        low = x & mask
        s = symbol_of[low]
        out[t, :m] = symbols[s]
        x = freq[s] * (x >> scale) + low - start[s]
        more = np.flatnonzero(x < LOW)
        x[more] = (x[more] << WORD) | words[ends[more]]
        ends[more] -= 1
        state[:m] = x
    ids = np.ascontiguousarray(out.T).ravel()[:(n - 1) * BLOCK + last]
    raw = ids.astype("<u4").tobytes()
    if any(zlib.crc32(raw[4 * BLOCK * i:4 * BLOCK * (i + 1)]) != c for i, c in enumerate(sums[chosen].tolist())):
        raise ValueError("damaged block of token ids")
    return ids


@lru_cache(1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer, _Known()


class _Known:
    """Ids of the pieces encoded so far: ``numbers`` gives a piece's place in ``starts`` and ``sizes``, which give its ids in ``ids``."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def add(self, tokenizer, pieces: list[str]) -> None:
        ids, sizes = encode_pieces(tokenizer, pieces)
        self.numbers.update(zip(pieces, count(len(self.numbers))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)


def encode_pieces(tokenizer, pieces: list[str], joined: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``pieces`` in one array, and how many each piece has.

    A call costs the tokenizer more than a short piece, so ``joined`` pieces at a time are
    encoded as one text with ``SIGN`` after each. If its id is found more often, because
    a piece has it too, they are encoded one by one.
    """
    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    [sign] = encode([SIGN])
    groups = [pieces[i:i + joined] for i in range(0, len(pieces), joined)]
    ids, sizes = [], []
    for i in range(0, len(groups), 500):
        some = groups[i:i + 500]
        for group, found in zip(some, encode(["".join(f"{p} {SIGN} " for p in g) for g in some])):
            if len(sign) == 1 and np.count_nonzero(found == sign) == len(group):
                ends = np.flatnonzero(found == sign)
                ids.append(np.delete(found, ends))
                sizes.append(np.diff(ends, prepend=-1) - 1)
            else:
                single = encode(group)
                ids += single
                sizes.append([len(x) for x in single])
    return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([np.zeros(0, np.int64), *sizes])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts`` and have ``sizes`` numbers, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _segments(definition: str, end_id: int, cached: int = 600_000):
    """Encodes sorted documents and packs their ids. The tokenizer never joins letters with
    other signs or across white space, so pieces are encoded by themselves, and repeated ones only once."""

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, known = _tokenizer(definition)
        docs, sizes, parts, held = [], [], [], 0
        part, numbers = TaskContext.get().partitionId(), count()

        def segment():
            ids = np.concatenate(parts)
            return pa.RecordBatch.from_pydict({"part": [part], "number": [next(numbers)], "n_ids": [len(ids)], "doc_ids": [[d.as_py() for x in docs for d in x]],
                                               "sizes": [np.concatenate(sizes)], "segment": [pack(ids)]}, schema=SCHEMA)

        for batch in batches:
            pieces = batch.column("pieces")
            coded = pieces.flatten().dictionary_encode()
            distinct = pc.ascii_lower(coded.dictionary).to_numpy(zero_copy_only=False).tolist()  # the tokenizer ignores case
            if len(known.numbers) > cached:
                known.clear()
            known.add(tokenizer, [p for p in dict.fromkeys(distinct) if p not in known.numbers])
            place = np.array([known.numbers[p] for p in distinct], np.int64)
            length = known.sizes[place]
            flat = known.ids[_ranges(known.starts[place], length)]
            starts, piece = np.cumsum(length) - length, coded.indices.to_numpy()
            ends = np.r_[0, np.cumsum(length[piece])] if len(piece) else np.zeros(1, np.int64)
            bounds = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
            row = 0
            while row < len(batch):  # as many documents as the segment still takes, one at least
                stop = max(row + 1, int(np.searchsorted(ends[bounds[1:]], ends[bounds[row]] + SEGMENT - held, side="right")))
                own = piece[bounds[row]:bounds[stop]]
                ids = flat[_ranges(starts[own], length[own])]
                inner = ends[bounds[row + 1:stop + 1]] - ends[bounds[row]]
                parts.append(np.insert(ids, inner, end_id).astype(np.uint32))
                sizes.append(np.diff(inner, prepend=0) + 1)
                docs.append(batch.column("doc_id").slice(row, stop - row))
                held += len(parts[-1])
                row = stop
                if held >= SEGMENT:
                    yield segment()
                    docs, sizes, parts, held = [], [], [], 0
        if docs:
            yield segment()

    return run


SCHEMA = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("segment", pa.binary())])


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1) -> None:
    """Writes the ids of every row of ``docs`` (doc_id, text), in ascending doc_id order, each followed by ``end_id``.

    ``tokenizer``: path of a tokenizer file that drops white space and case, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names. A null text is empty.
    Rows without doc_id come first, repeated rows follow each other.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    pieces = F.when(F.col("text").rlike(MAY_BE_MARKED), F.regexp_extract_all("text", F.lit(MARKED_PIECES), F.lit(0))).otherwise(
        F.regexp_extract_all("text", F.lit(PIECES), F.lit(0)))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").select("doc_id", pieces.alias("pieces"))
     .mapInArrow(_segments(definition, end_id), "part long, number long, n_ids long, doc_ids array<long>, sizes array<long>, segment binary")
     .write.parquet(path))


def read_tokens(segments: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document of the written ``segments``.

    start counts the ids of all documents before it; ids_crc32 is over the decoded ids
    as little-endian unsigned 32-bit integers. Only the segments' sizes, one row for
    some two million ids, are added up in one place.
    """

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = unpack(row["segment"]).astype("<u4"), np.cumsum(row["sizes"])
                begins = ends - row["sizes"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({"part": np.full(len(ends), row["part"]), "number": np.full(len(ends), row["number"]), "doc_id": row["doc_ids"], "begin": begins,
                                                  "n_tokens": row["sizes"], "ids_crc32": pa.array(sums, pa.int64())})

    before = segments.selectExpr("part", "number", "sum(n_ids) OVER (ORDER BY part, number) - n_ids AS before")
    return (segments.mapInArrow(run, "part long, number long, doc_id long, begin long, n_tokens long, ids_crc32 long").join(before, ["part", "number"])
            .select("doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"))


def archived_tokens(docs: DataFrame) -> DataFrame:
    """What ``read_tokens`` finds in files written of ``docs``."""
    path = stored_path(docs.sparkSession, "tokens")
    write_tokens(docs, path)
    return read_tokens(docs.sparkSession.read.parquet(path))
