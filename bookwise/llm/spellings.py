"""Spelling variants of the words of a corpus, found in a trie of letter counts.

A word is described by how often it holds each letter, commonest letters first. A trie
arranges words by these successive counts. One inserted, deleted or replaced letter
leaves at most one letter in surplus and one in deficit, so the words one edit away from
a given one lie on few paths: a depth-first search follows them, spending a budget
of one surplus and one deficit. Words of the leaves it reaches are compared letter by letter.

The upper levels of the trie are cells of a Spark table. A cell with too many words for
one task is divided by the next letters; the levels below a cell are built inside its task.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwise.llm.texts import pieces
from bookwise.sources.store import cut

LETTERS = "etaoinsrhldcumfpgwybvkxjqz"  # commonest first, so that paths part early
LEVELS = 4  # letters that divide a cell
CELL = 10_000  # words, and searches, that one task holds
LEAF = 8  # words that aren't divided further
SHORTEST = 6  # letters of a word that takes part
RAREST = 5  # occurrences of a word that takes part
HOLD = 1 << 16  # distinct words that a task counts before it passes them on

_GAP = re.compile(r"[^A-Za-zÀ-ÿ]")
# What a search may spend on the letters of one division: (spent before, spent after, change of each count).
# The surplus goes first; a pair whose first difference is a deficit is found from its other word.
_MOVES = [(s, s, [0] * LEVELS) for s in (0, 1, 2)]
_MOVES += [(0, 1, [int(k == i) for k in range(LEVELS)]) for i in range(LEVELS)]
_MOVES += [(1, 2, [-int(k == i) for k in range(LEVELS)]) for i in range(LEVELS)]
_MOVES += [(0, 2, [int(k == i) - int(k == j) for k in range(LEVELS)]) for j in range(LEVELS) for i in range(j)]


def count_words(texts: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """``word`` and its occurrences ``n`` over all whole texts.

    Words are maximal runs of Latin letters, accented ones included, with A to Z in lower case.
    """
    run = re.compile(rf"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # bytes.lower() changes A to Z only
                for piece in pieces((text.as_py() or b"").lower().decode(errors="replace"), _GAP):
                    seen.update(run.findall(piece))
                if len(seen) > HOLD:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


# ------------------------------------------------------------ inside one cell

def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return a[i + (len(a) == len(b)):] == b[i + 1:]
    return len(b) - len(a) == 1


def leads_to(a: str, b: str) -> bool:
    """Whether a search from ``a`` reports the pair: ``b`` has more of the first letter whose counts differ."""
    for letter in LETTERS:
        if a.count(letter) != b.count(letter):
            return a.count(letter) < b.count(letter)
    return a < b


def build_trie(words: list[tuple[str, int]], level: int) -> list | dict:
    """Words by their count of letter ``level``, then of the next, until few are left."""
    if len(words) <= LEAF or level == len(LETTERS):
        return words
    parts = defaultdict(list)
    for word in words:
        parts[word[0].count(LETTERS[level])].append(word)
    return {count: build_trie(part, level + 1) for count, part in parts.items()}


def search_trie(trie: list | dict, level: int, word: str, spent: int) -> Iterator[tuple[str, int]]:
    """The words one edit away whose pair ``word`` reports; ``spent`` is 0, 1 (a surplus) or 2 (a deficit too)."""
    half = len(word) // 2
    head, tail = word[:half], word[half + len(word) % 2:]  # one of them survives any single edit
    paths = [(trie, level, spent)]
    while paths:
        node, level, spent = paths.pop()
        if isinstance(node, list):
            for other in node:
                if (other[0].startswith(head) or other[0].endswith(tail)) and one_edit_apart(word, other[0]) \
                        and (spent or leads_to(word, other[0])):
                    yield other
            continue
        own = word.count(LETTERS[level])
        if own in node:
            paths.append((node[own], level + 1, spent))
        if spent < 2 and (change := own + (1, -1)[spent]) in node:
            paths.append((node[change], level + 1, spent + 1))


def search_cell(searches: pa.Table, words: pa.Table) -> pa.Table:
    """For every word with a near one in this cell: how many it has here, and the commonest."""
    near: dict[str, tuple[int, int, str]] = {}

    def note(word: str, other: str, n: int) -> None:
        count, best, name = near.get(word, (0, 0, ""))
        if n > best or n == best and other < name:
            best, name = n, other
        near[word] = count + 1, best, name

    if len(words) and len(searches):
        level = len(words["cell"][0])
        trie = build_trie(list(zip(words["word"].to_pylist(), words["n"].to_pylist(), strict=True)), level)
        for word, n, spent in zip(*(searches[c].to_pylist() for c in ("word", "n", "spent")), strict=True):
            for other, times in search_trie(trie, level, word, spent):
                note(word, other, times)
                note(other, word, n)
    counts, best, names = zip(*near.values(), strict=True) if near else ((), (), ())
    return pa.table({"word": pa.array(near, pa.string()), "n_near": pa.array(counts, pa.int64()),
                     "form_n": pa.array(best, pa.int64()), "form": pa.array(names, pa.string())})


# ------------------------------------------------------------ over all cells

def _letter_counts(first: int) -> Column:
    """The word's counts of the ``LEVELS`` letters from ``first`` on; 0 past the last letter."""
    letters = LETTERS[first : first + LEVELS].ljust(LEVELS)
    return F.array(*[F.length("word") - F.length(F.replace("word", F.lit(x), F.lit(""))) for x in letters])


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near ones: their number ``n_near``, and the commonest as ``form`` with its ``form_n``.

    ``words`` holds distinct words and their ``n``; near words differ by one letter. Ties go
    to the first in code-point order.
    """
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moves = F.array(*[F.struct(F.lit(a).alias("before"), F.lit(b).alias("after"), F.array(*map(F.lit, c)).alias("change"))
                      for a, b, c in _MOVES])
    held = words.select("word", "n", F.array().cast("array<int>").alias("cell"))
    searches = held.withColumn("spent", F.lit(0))
    found = []
    for first in range(0, len(LETTERS), LEVELS):
        own = _letter_counts(first)
        held = held.withColumn("cell", F.concat("cell", own))
        searches = searches.withColumn("move", F.explode(F.filter(moves, lambda m: m["before"] == F.col("spent")))).select(
            "word", "n", F.concat("cell", F.zip_with(own, "move.change", lambda a, b: a + b)).alias("cell"),
            F.col("move.after").alias("spent"))
        last = first + LEVELS >= len(LETTERS)
        sizes = held.groupBy("cell").agg(F.count("*").alias("held")).join(
            searches.groupBy("cell").agg(F.count("*").alias("searches")), "cell")
        sizes = cut(sizes.select("cell", (F.lit(not last) & (F.col("held") > CELL)).alias("crowded"),
                                 F.ceil(F.col("searches") / CELL).alias("across"), F.ceil(F.col("held") / CELL).alias("down")))
        held, searches = held.join(sizes, "cell"), searches.join(sizes, "cell")
        # Many searches of one small cell, and many words of a cell that no letter divides, are dealt into blocks.
        one_of, each_of = "pmod(xxhash64(word), {0}) AS {0}", "explode(sequence(0L, {0} - 1L)) AS {0}"
        left, right = (
            t.where("NOT crowded").selectExpr(*columns, a.format("across"), "down")
            .selectExpr(*(f"{c} AS {c}" for c in columns), "across", d.format("down"))
            .repartition(tasks, "cell", "across", "down").groupBy("cell", "across", "down")
            for t, columns, a, d in ((searches, ("word", "n", "cell", "spent"), one_of, each_of),
                                     (held, ("word", "n", "cell"), each_of, one_of)))
        found.append(cut(left.cogroup(right).applyInArrow(search_cell, "word string, n_near long, form_n long, form string")))
        if last or sizes.where("crowded").isEmpty():
            break
        held = cut(held.where("crowded").select("word", "n", "cell"))
        searches = cut(searches.where("crowded").select("word", "n", "cell", "spent"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min_by("form", F.struct(-F.col("form_n"), F.col("form"))).alias("form"),
        F.max("form_n").alias("form_n"))


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``: from ``word`` along ``form`` to the last, the word itself if it has none.

    Every round doubles the steps that a root has taken. Forms never lead in a circle, since each is commoner.
    """
    words = cut(words.withColumn("root", F.coalesce("form", "word")))
    while True:
        ahead = words.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        step = cut(words.join(ahead, "root", "left"))
        words = step.withColumn("root", F.coalesce("ahead", "root")).drop("ahead")
        if step.where("ahead IS NOT NULL").isEmpty():
            return words


def group_spellings(texts: DataFrame, commoner: int = 5) -> DataFrame:
    """The words of all texts with the spelling that each is probably a variant of.

    Columns: ``word``; ``form``, its commonest near word if that is at least ``commoner``
    times as common, else null; ``root``, the last word that following forms leads to; the
    occurrences ``n`` of the word and ``form_n`` of its form; ``n_near``, its number of near words.
    Null and empty texts hold no words; repeated texts count as often as they stand there.
    """
    words = cut(count_words(texts))
    known = words.join(near_words(words), "word", "left")
    likely = F.col("form_n") >= commoner * F.col("n")
    known = known.select("word", F.when(likely, F.col("form")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("form_n")).alias("form_n"))
    return follow_forms(known).select("word", "form", "root", "n", "n_near", "form_n")
