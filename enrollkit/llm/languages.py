"""The language of a text by unigram models over the pieces of a fixed vocabulary.

A word's probability in a language is the sum over all ways to cut it into pieces,
each the product of the language's piece probabilities; a forward pass adds them up
without listing them. The same passes, forward and backward, tell how often each piece
is expected, from which the probabilities are learned.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.shared import cut_batches, slices, stored

#: Letters that are scored together at most; longer runs are scored in stretches of this length.
STRETCH = 20
WORDS = rf"[\p{{L}}\p{{M}}]{{1,{STRETCH}}}"
#: Texts of each language, chosen by hash, that the models are learned from on average at most, and rounds of learning.
FIT_TEXTS, ROUNDS = 500, 4
#: Part of a language's counts that is spread evenly over all pieces.
UNSEEN = 0.003
#: Scores are kept in range by counting each byte this many times likelier.
LIFT = 2048.0
#: Bytes of distinct words, and words, that are scored at a time.
SLICE_BYTES, SLICE_WORDS = 400_000, 2_000_000


def held_out(key: Column) -> Column:
    """Rows whose language is only for evaluation: the crc32 of the key as text leaves 1 when divided by 3."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


class Lattice:
    """All pieces of the vocabulary in a list of words, in the order of where they end."""

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]):
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        self.first = np.cumsum(sizes + 1) - sizes - 1  # each word has one place more than bytes
        self.last = self.first + sizes
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
        place = np.arange(len(data)) + np.repeat(np.arange(len(words)), sizes)
        at, node, starts, ends, pieces = np.arange(len(data)), np.zeros(len(data), np.int64), [], [], []
        for length in range(vocabulary.longest):
            inside = left[at] > length
            at, node = at[inside], node[inside]
            node = vocabulary.step(node, data[at + length])
            at, node = at[node >= 0], node[node >= 0]
            piece = vocabulary.piece[node]
            starts.append(place[at][piece >= 0])
            ends.append(starts[-1] + length + 1)
            pieces.append(piece[piece >= 0])
        starts, ends, pieces = map(np.concatenate, (starts, ends, pieces))
        step = ends - np.repeat(self.first, sizes + 1)[ends] if len(ends) else ends
        order = np.lexsort((ends, step))
        self.start, self.end, self.piece = starts[order], ends[order], pieces[order]
        self.steps = np.searchsorted(step[order], np.arange(1, sizes.max(initial=0) + 2))
        self.places = int(sizes.sum()) + len(words)

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """By place and language: the summed chance of all ways to get there. ``chance``: by piece and language."""
        out = np.zeros((self.places, chance.shape[1]))
        out[self.first] = 1
        for a, b in zip(self.steps, self.steps[1:]):
            ends, heads = np.unique(self.end[a:b], return_index=True)
            if len(ends):
                out[ends] = np.add.reduceat(out[self.start[a:b]] * chance[self.piece[a:b]], heads)
        return out

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """By piece and language: how often the words, which occur ``counts`` times, are expected to use it."""
        ahead = self.forward(chance)
        behind, out = np.zeros_like(ahead), np.zeros_like(chance)
        behind[self.last] = counts / np.maximum(ahead[self.last], 1e-300)
        for a, b in reversed(list(zip(self.steps, self.steps[1:]))):
            onward = behind[self.end[a:b]] * chance[self.piece[a:b]]
            np.add.at(out, self.piece[a:b], onward * ahead[self.start[a:b]])
            np.add.at(behind, self.start[a:b], onward)
        return out


class Vocabulary:
    """The pieces as a sorted table of steps from one beginning to the next longer one."""

    def __init__(self, pieces: list[bytes]):
        nodes = {b"": 0}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        edges = sorted((nodes[p[:-1]] * 256 + p[-1], k) for p, k in nodes.items() if p)
        self.keys, self.next = (np.array(c, np.int64) for c in zip(*edges))
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))
        self.sizes = np.array([len(p) for p in pieces])
        self.longest = int(self.sizes.max())

    def step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The longer beginning, or -1 where no piece starts so."""
        key = node * 256 + byte
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.next[at], -1)


@lru_cache(maxsize=1)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary([base64.b64decode(line.split()[0]) for line in rank_file.splitlines() if line])


def _marked(words: pa.Array) -> list[bytes]:
    """Words as the vocabulary has them, with a space before."""
    return [b" " + w for w in words.cast(pa.binary()).to_pylist()]


def learn(texts: DataFrame, rank_file: bytes) -> tuple[list[str], np.ndarray]:
    """(languages, chance by piece and language) from ``texts`` (lang, words).

    Words are counted and cut into pieces in tasks; only the expected counts of the
    vocabulary's pieces come to the driver. Each piece also gets a small share of the counts, the
    same in every language, so that unknown words don't speak for the one with the fewest texts.
    """
    counted = stored(texts.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").count(), "language-words")
    languages = [r[0] for r in counted.select("lang").distinct().orderBy("lang").collect()]
    pieces = vocabulary(rank_file)
    chance = np.full((len(pieces.sizes), len(languages)), 1 / len(pieces.sizes))
    if not languages:
        return languages, chance
    names = F.array(*map(F.lit, languages))
    counted = counted.select("word", (F.array_position(names, F.col("lang")) - 1).alias("lang"), "count")

    def expect(batches):
        known, lifted = vocabulary(rank_file), chance * LIFT ** vocabulary(rank_file).sizes[:, None]
        total = np.zeros_like(chance)
        for batch in batches:
            coded = batch.column("word").dictionary_encode()
            words = _marked(coded.dictionary)
            counts = np.zeros((len(words), len(languages)))
            np.add.at(counts, (coded.indices.to_numpy(), batch.column("lang").to_numpy()), batch.column("count").to_numpy())
            for a, b in slices(np.array([len(w) for w in words]), SLICE_BYTES):
                total += Lattice(known, words[a:b]).expected(lifted, counts[a:b])
        piece, lang = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": piece, "lang": lang, "n": total[piece, lang]})

    for _ in range(ROUNDS):
        found = counted.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros_like(chance)
        total[found["piece"].to_numpy(), found["lang"].to_numpy()] += found["n"].to_numpy()
        total += UNSEEN * np.maximum(total.sum(0), 1) / len(total)
        chance = total / total.sum(0)
    return languages, chance


def predict_languages(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs`` (doc_id, text, lang).

    Learns from texts with a language that aren't held out, about FIT_TEXTS of each
    language at most; a prediction sees the text alone. score is the probability of lang_pred
    among the learned languages, all equally likely beforehand; equally likely ones go
    by name. A text that is null or has no letter, or any text if nothing could be
    learned, gets ``und`` and 0. ``vocabulary_file``: path of a rank file, by default
    byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        rank_file = f.read()
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORDS), F.lit(0)).alias("words")
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
    shares = known.groupBy(F.col("lang").alias("language")).agg((FIT_TEXTS / F.count("*")).alias("share"))
    texts = (known.join(F.broadcast(shares), F.col("lang") == F.col("language"))  # one row for each language
             .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < F.col("share")).select("lang", words))
    languages, chance = learn(texts, rank_file)

    def predict(batches):
        known = vocabulary(rank_file)
        lifted = chance * LIFT ** known.sizes[:, None]
        for batch in cut_batches(batches, "words", SLICE_WORDS):
            n = np.diff(batch.column("words").offsets.to_numpy())
            coded = batch.column("words").flatten().dictionary_encode()
            distinct = _marked(coded.dictionary)
            logs = np.zeros((len(distinct), len(languages)))
            for a, b in slices(np.array([len(w) for w in distinct]), SLICE_BYTES):
                lattice = Lattice(known, distinct[a:b])
                logs[a:b] = np.log(np.maximum(lattice.forward(lifted)[lattice.last], 1e-300))
            text, word = np.repeat(np.arange(len(n)), n), coded.indices.to_numpy()
            total = np.stack([np.bincount(text, logs[word, k], len(n)) for k in range(len(languages))], axis=1)
            best = total.argmax(1)
            score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            named = [languages[k] if m and l else "und" for k, m, l in zip(best.tolist(), n.tolist(), batch.column("letters").to_pylist())]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": named, "score": np.where(np.array(named) == "und", 0, score)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if languages:
        found = rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")
    else:
        found = rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
