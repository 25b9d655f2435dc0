"""Sampled SentencePiece segmentations without replacement, and decoding.

All ways to write a text in pieces form a lattice. Each way has a probability, and
giving every one Gumbel noise on its log probability and taking the k largest draws
k distinct ways without replacement. The ways are far too many to list, so a
best-first search finds the largest perturbed values: whole regions of the lattice
(all ways that leave a known one at some unit) get the maximum of their perturbed
values drawn at once, the best region is opened, and what it leaves goes back to
the queue with noise below the value just found.

Pieces never join a space to the word before it, so the lattice is a chain of small
lattices, one per word with its leading spaces. Those are built once for the distinct
units of a batch, with array operations. All randomness is a hash of the row's key
and the place in its text, so reruns and retried tasks agree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.sources.tables import table_path

SAMPLES = 2
MODEL_FILE = "piece_bpe_32k.model"

# A word with its leading spaces, spaces alone, or a line break; longer runs are cut, so that a unit has 128
# characters at most and its path weights fit a double.
_UNIT = re.compile(r" {0,64}[^ \n]{1,64}| {1,64}|\n")
_SCALE = 5.0  # nats a character by which path weights are lifted, so that products stay in range
_BATCH = 1 << 18  # characters segmented at a time
_CERTAIN = 1e-9  # what is left of a unit's probability when it has no other segmentation
_P = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Uniform numbers between 0 and 1, both excluded, that depend on the integers alone."""
    return ((_mixed(x) >> np.uint64(12)).astype(float) + 0.5) / float(1 << 52)


class _HashIndex:
    """Positions of 64-bit hashes in a sorted list, looked up from where their first bits begin."""

    def __init__(self, hashes: list[int]):
        self.hashes = np.array([*hashes, (1 << 64) - 1], np.uint64)
        self.starts = np.searchsorted(self.hashes, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48))
        self.most = int(np.bincount((self.hashes >> np.uint64(48)).astype(np.int64)).max())

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the codes are listed, and the positions of those."""
        place = self.starts[codes >> np.uint64(48)]
        below = np.flatnonzero(self.hashes[place] < codes)
        for _ in range(self.most):
            place[below] += 1
            below = below[self.hashes[place[below]] < codes[below]]
        listed = np.flatnonzero(self.hashes[place] == codes)
        return listed, place[listed]


class Vocabulary:
    """The pieces of a SentencePiece BPE model, with probabilities that fall with the piece's rank (Zipf's law)."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.bytes: list[bytes] = []
        by_length: dict[int, dict[int, tuple[int, float]]] = {}
        for i in range(self.size):
            piece = model.id_to_piece(i).replace("▁", " ")
            special = model.is_control(i) or model.is_unknown(i)
            self.bytes.append(b"" if special else bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.encode())
            if special or model.is_byte(i):
                continue
            if re.search("[^ ] ", piece) or "\n" in piece:
                raise ValueError(f"piece {i} spans two words, which units can't express")
            code = np.uint64(0)
            with np.errstate(over="ignore"):
                for n, c in enumerate(piece, 1):
                    code = (code + np.uint64(ord(c))) * _P
                    by_length.setdefault(n, {}).setdefault(int(code), (-1, 0.0))
            by_length[n][int(code)] = (i, -np.log(2.0 + i))
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        #: For each length: all beginnings of pieces by hash, and each one's piece (or -1) with its log probability.
        self.beginnings = [
            (_HashIndex(sorted(found)), *map(np.array, zip(*(found[h] for h in sorted(found)), strict=True)))
            for _, found in sorted(by_length.items())
        ]

    def ids(self, labels: np.ndarray) -> np.ndarray:
        """Piece ids of edge labels; a character that no piece has (size + code point) becomes its bytes' ids."""
        odd = np.flatnonzero(labels >= self.size)
        if not len(odd):
            return labels
        signs = [self.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in (labels[odd] - self.size).tolist()]
        parts = np.split(labels, odd)
        return np.concatenate([parts[0], *(x for sign, part in zip(signs, parts[1:], strict=True) for x in (sign, part[1:]))])

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids stand for."""
        return b"".join([self.bytes[i] for i in ids])[1:].decode("utf-8", "surrogatepass")


class Lattices:
    """The lattices of many units as one graph: a node per character, edges grouped by their first node."""

    def __init__(self, vocabulary: Vocabulary, units: list[str]):
        length = np.fromiter(map(len, units), np.int64, len(units))
        end = np.cumsum(length + 1) - 1  # each unit has a final node
        self.start = end - length
        codes = np.frombuffer("\n".join([*units, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        to_end = np.repeat(end, length + 1) - np.arange(len(codes))

        at, code, edges = np.flatnonzero(to_end), np.uint64(0), []
        single = np.zeros(len(codes), bool)
        for n, (beginnings, pieces, logs) in enumerate(vocabulary.beginnings, 1):
            code = (code + codes[at + n - 1]) * _P
            real, found = beginnings.find(code)
            at, code, piece = at[real], code[real], pieces[found]
            whole = np.flatnonzero(piece >= 0)
            edges.append((at[whole], n, piece[whole], np.exp(logs + _SCALE * n)[found[whole]]))
            if n == 1:
                single[at[whole]] = True
            longer = to_end[at] > n
            at, code = at[longer], code[longer]
        odd = np.flatnonzero(~single & (to_end > 0))
        label = np.where(codes[odd] < 128, vocabulary.byte_ids[np.minimum(codes[odd], 127).astype(int)], vocabulary.size + codes[odd].astype(np.int64))
        edges.append((odd, 1, label, np.exp(_SCALE) / (2.0 + vocabulary.size)))

        # Edges take their places by first node, without sorting.
        count = np.zeros(len(codes) + 1, np.int64)
        for at, *_ in edges:
            count[at + 1] += 1
        self.first = np.cumsum(count)
        fill, total = self.first[:-1].copy(), int(self.first[-1])
        source, self.target, self.label = (np.empty(total, np.int64) for _ in range(3))
        weight = np.empty(total)
        for at, n, labels, weights in edges:
            place = fill[at]
            fill[at] += 1
            source[place], self.target[place], self.label[place], weight[place] = at, at + n, labels, weights

        # The summed weight of all paths from each node to its unit's end, nearest nodes first.
        rest = np.ones(len(codes))
        far = to_end.astype(np.uint8)[source]
        order = np.argsort(far, kind="stable")
        bounds = np.cumsum(np.bincount(far, minlength=1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            e = order[a:b]
            nodes = source[e]
            new = np.flatnonzero(np.concatenate(([True], nodes[1:] != nodes[:-1])))
            rest[nodes[new]] = np.add.reduceat(weight[e] * rest[self.target[e]], new)
        self.chance = weight * rest[self.target] / rest[source]
        sums = np.concatenate(([0.0], np.cumsum(self.chance)))
        self.upto = sums[1:] - sums[self.first[source]]
        self.last = np.zeros(total, bool)
        self.last[self.first[1:][np.diff(self.first) > 0] - 1] = True

    def draw(self, unit: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A random path for each unit: all edges in order, and each path's length and log probability."""
        node, seed, who = self.start[unit], seed.copy(), np.arange(len(unit))
        steps, log, taken = np.zeros(len(unit), np.int64), np.zeros(len(unit)), []
        while len(who):
            seed += _P
            u, edge = _uniform(seed), self.first[node]
            on = np.flatnonzero((u >= self.upto[edge]) & ~self.last[edge])
            while len(on):
                edge[on] += 1
                on = on[(u[on] >= self.upto[edge[on]]) & ~self.last[edge[on]]]
            taken.append((who, edge))
            steps[who] += 1
            log[who] += np.log(self.chance[edge])
            node = self.target[edge]
            on = self.first[node] < self.first[node + 1]
            node, seed, who = node[on], seed[on], who[on]
        begin = np.cumsum(steps) - steps
        edges = np.empty(int(steps.sum()), np.int64)
        for n, (who, edge) in enumerate(taken):
            edges[begin[who] + n] = edge
        return edges, steps, log

    def draw_other(self, unit: int, known: list[list[int]], noise: np.ndarray) -> list[int]:
        """A random path of one unit that is none of the known ones: each edge weighs what they leave of it."""
        node, path, known = int(self.start[unit]), [], [(k, float(self.chance[k].prod())) for k in known]
        while self.first[node] < self.first[node + 1]:
            edges = range(self.first[node], self.first[node + 1])
            left = [float(self.chance[e]) for e in edges]
            for way, chance in known:
                left[way[len(path)] - edges[0]] -= chance
            left = [x if x > _CERTAIN / 10 else 0.0 for x in left] if known else left
            at = noise[len(path) % len(noise)] * sum(left)
            edge = next((e for e, x in zip(edges, np.cumsum(left), strict=True) if at < x), edges[int(np.argmax(left))])
            known = [(w, p / float(self.chance[edge])) for w, p in known if w[len(path)] == edge]
            path.append(edge)
            node = int(self.target[edge])
        return path


class _Way:
    """One segmentation of a text, and the regions of other ways that leave it at one of its units from ``since`` on.

    ``known`` are the segmentations of unit ``since`` that other ways have with the same beginning.
    """

    def __init__(self, edges: np.ndarray, steps: np.ndarray, log: np.ndarray, since: int, known: list[list[int]],
                 known_chance: float, value: float, noise: np.ndarray):
        self.edges, self.steps, self.log, self.since = edges, steps, log, since
        self.known, self.known_chance = known, known_chance
        used = np.exp(log[since:])
        used[0] += known_chance
        left = np.where(1 - used > _CERTAIN, 1 - used, 0.0)
        with np.errstate(divide="ignore"):
            place = np.cumsum(log)[since:] - log[since:] + np.log(left)
            # The region's largest perturbed value, given that it is below this way's own.
            self.regions = -np.logaddexp(-value, np.log(-np.log(noise[since:])) - place)

    def best(self) -> float:
        return float(self.regions.max())

    def leave(self, lattices: Lattices, units: np.ndarray, fresh: tuple[np.ndarray, np.ndarray, np.ndarray],
              noise: np.ndarray) -> _Way:
        """The best way of the best region: this one up to a unit, another segmentation there, ``fresh`` ones after it."""
        region = int(self.regions.argmax())
        value, self.regions[region] = self.regions[region], -np.inf
        at, edges, steps, log = self.since + region, *fresh
        begin = int(self.steps[:at].sum())
        known = [self.edges[begin : begin + self.steps[at]].tolist(), *(self.known if not region else [])]
        chance = float(np.exp(self.log[at])) + (self.known_chance if not region else 0.0)
        other = lattices.draw_other(units[at], known, noise)
        return _Way(
            np.concatenate((self.edges[:begin], other, edges[int(steps[: at + 1].sum()) :])),
            np.concatenate((self.steps[:at], [len(other)], steps[at + 1 :])),
            np.concatenate((self.log[:at], [np.log(lattices.chance[other]).sum()], log[at + 1 :])),
            at, known, chance, value, noise,
        )


def segment(vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text its sampled ways: piece ids, log probability and log inclusion probability."""
    index: dict[str, int] = {}
    found = [[index.setdefault(u, len(index)) for u in _UNIT.findall(" " + t)] if t else [] for t in texts]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(sizes)
    units = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
    lattices = Lattices(vocabulary, list(index))
    place = np.arange(len(units)) - np.repeat(ends - sizes, sizes)
    seeds = _mixed(np.repeat(_mixed(keys.view(np.uint64)), sizes) + place.astype(np.uint64))
    ways: list[list[_Way]] = [[] for _ in texts]
    for n in range(samples):
        stream = _mixed(seeds + np.uint64(n + 1))
        edges, steps, log = lattices.draw(units, stream)
        noise = _uniform(stream ^ _P)
        cuts = np.concatenate(([0], np.cumsum(steps)))
        for mine, a, b in zip(ways, (ends - sizes).tolist(), ends.tolist(), strict=True):
            if a == b:
                continue
            fresh = edges[cuts[a] : cuts[b]], steps[a:b], log[a:b]
            if not n:
                value = -np.log(-np.log(_uniform(stream[a : a + 1] + _P)[0]))
                mine.append(_Way(*fresh, 0, [], 0.0, value, noise[a:b]))
            elif (parent := max(mine, key=_Way.best)).best() > -np.inf:
                mine.append(parent.leave(lattices, units[a:b], fresh, noise[a:b]))
    return [_scored(vocabulary, lattices, mine) for mine in ways]


def _scored(vocabulary: Vocabulary, lattices: Lattices, ways: list[_Way]) -> list[tuple[np.ndarray, float, float]]:
    if not ways:
        return [(np.empty(0, np.int64), 0.0, 0.0)]
    # The best value not drawn is the bar that every drawn way has passed.
    bar = max(way.best() for way in ways)
    out = []
    for way in ways:
        log = float(way.log.sum())
        above = log - bar  # so far below 0 for long texts that the chance equals its exponential
        passed = above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 700.0)))))
        out.append((vocabulary.ids(lattices.label[way.edges]), log, passed))
    return out


def _portions(texts: list[str]) -> Iterator[slice]:
    """Slices of about _BATCH characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _BATCH:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    yield slice(start, len(texts))


def sample_segmentations(docs: DataFrame, vocabulary: Vocabulary, samples: int = SAMPLES) -> DataFrame:
    """Up to ``samples`` distinct segmentations of every whole text, drawn without replacement.

    Returns ``doc_id``, ``sample`` (from 1, in the order drawn), ``pieces`` (ids),
    ``log_probability`` (given the text) and ``log_inclusion`` (log of the chance to
    be among the samples, given the bar that they passed) and ``restored``, whether the
    pieces decode to the text unchanged. A text with fewer ways has
    fewer rows; a null or empty text has one row without pieces. Draws depend on
    ``doc_id`` and the text only. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType
    rows = docs.select("doc_id", F.xxhash64("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt = pa.array(vocabulary.bytes, pa.binary())
        for batch in batches:
            texts, keys = batch["text"].to_pylist(), batch["key"].to_numpy()
            for part in _portions(texts):
                found = segment(vocabulary, texts[part], keys[part], samples)
                n = [len(ways) for ways in found]
                flat = [way for ways in found for way in ways]
                ends = np.cumsum([0, *(len(w[0]) for w in flat)])
                pieces = np.concatenate([np.empty(0, np.int64), *(w[0] for w in flat)]).astype(np.int32)
                # Pieces spell a text with a space before it, as ``decode`` knows.
                wanted = pa.array([f" {t}".encode("utf-8", "surrogatepass") if t else b"" for t in texts[part]], pa.binary())
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(np.repeat(np.arange(len(texts))[part], n))),
                    pa.array([i + 1 for k in n for i in range(k)], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces)),
                    pa.array([w[1] for w in flat], pa.float64()), pa.array([w[2] for w in flat], pa.float64()),
                    pc.equal(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spelt.take(pa.array(pieces))), b""),
                             wanted.take(pa.array(np.repeat(np.arange(len(n)), n)))),
                ], ["doc_id", "sample", "pieces", "log_probability", "log_inclusion", "restored"])

    schema = f"doc_id {kind.simpleString()}, sample int, pieces array<int>, log_probability double, log_inclusion double, restored boolean"
    return rows.mapInArrow(run, schema)


def decode_pieces(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text of each list of piece ids; null stays null."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else vocabulary.decode(ids) for ids in lists], dtype=object)

    return decode(pieces)


def default_vocabulary() -> Vocabulary:
    """The vocabulary of MODEL_FILE in the folder that TOKENIZER_DIR names."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def segment_documents(spark: SparkSession, root: str) -> DataFrame:
    """SAMPLES sampled segmentations of every document."""
    return sample_segmentations(spark.read.parquet(table_path(root, "documents")), default_vocabulary())
