"""Licence scans with a generalised suffix automaton over licence texts.

One automaton holds every run of words of every template. A document streams through
it word by word; at each word the automaton knows the longest run ending there that any
template contains (the matching statistics), without ever going back. Runs that are
long enough are chained in template order, small gaps allowed. A chain that covers most of a
template, or a passage of a long one, is a match with its first and last word. Whole licence texts
(``licence_texts``) and short notices are templates. So are short phrases, and each
place where one stands in full is counted.

Texts stay in their partition: scanning needs no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.sources.tables import table_path

# Phrases that name a licence, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Notices that licences ask for or that files usually carry, by licence identifier.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
                " the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("cc-by-4.0", "licensed under CC BY 4.0"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted"),
]

LONG = 3  # words a run needs to enter a chain
GAP = 5  # words between two runs of a chain, at most
PASSAGE = 50  # words that count as the whole of a longer template
FIRM = 6  # words a run of a longer template needs, since it holds many common short ones
COVERED = 0.8  # share of a template, or of a passage, that a chain must cover

_PIECE = 1 << 20  # bytes split into words at a time
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BREAK = re.compile(rb"[^0-9a-z\x80-\xff]")


def licence_texts() -> list[tuple[str, str]]:
    """Identifier and text of the licences that this package holds."""
    return [(path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]


def words_of(text: bytes | None) -> Iterator[bytes]:
    """The lower-case words of a text (letters, digits and everything beyond ASCII), a piece at a time."""
    text, start = (text or b"").lower(), 0  # bytes.lower() changes A to Z only
    while start < len(text):
        cut = _BREAK.search(text, min(start + _PIECE, len(text)))
        end = cut.start() if cut else len(text)
        yield from _WORD.findall(text, start, end)
        start = end


class Automaton:
    """Every run of words of the templates; a state stands for runs that end at the same places."""

    def __init__(self, phrases: dict[str, str], notices: Sequence[tuple[str, str]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [0], [0]
        self.labels = [label for label, _ in notices]
        self.sizes = [len(self._add(text)) for _, text in notices]
        for phrase in phrases:
            self._add(phrase)
        states = range(len(self.next))
        #: For each state: the template positions after its runs, and the phrases that end with it (size, label).
        self.ends: list[dict[int, list[int]]] = [defaultdict(list) for _ in states]
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in states]
        for template, (_, text) in enumerate(notices):
            for position, state in enumerate(self._states(text), 1):
                while state:
                    self.ends[state][template].append(position)
                    state = self.link[state]
        ending = {self._states(phrase)[-1]: (len(phrase.split()), label) for phrase, label in phrases.items()}
        for state in states:
            above = state
            while above:
                if above in ending:
                    self.phrases[state].append(ending[above])
                above = self.link[above]

    def _states(self, text: str) -> list[int]:
        state, out = 0, []
        for word in words_of(text.encode()):
            state = self.next[state][word]
            out.append(state)
        return out

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _add(self, text: str) -> list[bytes]:
        words, last = list(words_of(text.encode())), 0
        for word in words:
            last = self._follow(last, word)
        return words

    def _follow(self, last: int, word: bytes) -> int:
        """The state of the run that ``word`` prolongs, made if no template had it."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while word not in self.next[at]:
            self.next[at][word] = new
            if not at:
                return new
            at = self.link[at]
        known = self.next[at][word]
        self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: bytes, state: int) -> int:
        """Give the shorter runs of ``state`` a state of their own."""
        short = self._state(self.length[at] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = short
        while self.next[at].get(word) == state:
            self.next[at][word] = short
            if not at:
                break
            at = self.link[at]
        return short

    def scan(self, text: bytes | None) -> tuple[int, int, int | None, int | None, str, str, float]:
        """Words, phrase places, first and last of these, phrase labels, all labels, and the largest share covered."""
        return self.find(text)[:7]

    def find(self, text: bytes | None) -> tuple[int, int, int | None, int | None, str, str, float, list[dict[str, str | int]]]:
        """What ``scan`` gives, and every match: its label, first and last word."""
        root, state, run, n = self.next[0], 0, 0, -1
        starts, phrase_labels = [], set()
        chains = _Chains(self)
        for n, word in enumerate(words_of(text)):
            following = self.next[state].get(word)
            if following is None:
                if run >= LONG:
                    chains.add(n, run, state)
                while state and word not in self.next[state]:
                    state = self.link[state]
                run, following = self.length[state], self.next[state].get(word)
                if word not in root:
                    continue
            state, run = following, run + 1
            for size, label in self.phrases[state]:
                if size <= run:
                    starts.append(n + 1 - size)
                    phrase_labels.add(label)
        if run >= LONG:
            chains.add(n + 1, run, state)
        found = {match["label"] for match in chains.matches}
        return (n + 1, len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(phrase_labels)),
                ",".join(sorted(phrase_labels | found)), chains.best, chains.matches)


class _Chains:
    """The growing chain of each template, the largest share that one has covered, and the matches so far."""

    def __init__(self, automaton: Automaton):
        self.automaton, self.best, self.matches = automaton, 0.0, []
        #: Per template: end in the text, end in the template, words covered, first word, and the match once it is one.
        self.open: dict[int, tuple[int, int, int, int, dict[str, str | int] | None]] = {}

    def add(self, end: int, run: int, state: int) -> None:
        """Take in a run of words that ends before word ``end``."""
        for template, ends in self.automaton.ends[state].items():
            size = self.automaton.sizes[template]
            if size > PASSAGE and run < FIRM:
                continue
            text_end, template_end, covered, first, match = self.open.get(template, (-GAP - 1, 0, 0, 0, None))
            fresh = min(run, end - text_end)  # what no earlier run has covered
            at = bisect_left(ends, template_end + fresh)
            if end - run - text_end > GAP or at == len(ends):
                at, covered, fresh, first, match = 0, 0, run, end - run, None
            covered += fresh
            share = min(1.0, covered / min(size, PASSAGE))
            self.best = max(share, self.best)
            if match:
                match["last"] = end - 1
            elif share >= COVERED:
                match = {"label": self.automaton.labels[template], "first": first, "last": end - 1}
                self.matches.append(match)
            self.open[template] = end, ends[at], covered, first, match


def scan_licences(text: Column, automaton: Automaton) -> Column:
    """A struct with what ``Automaton.find`` finds in each whole text; a null text counts as empty."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"]
    kinds = ["long"] * 4 + ["string", "string", "double", "array<struct<label:string,first:long,last:long>>"]

    @F.pandas_udf(", ".join(map(" ".join, zip(names, kinds, strict=True))))
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([automaton.find(t) for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text.cast("binary"))


def find_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names or quotes.

    ``n_base``, ``first_word`` and ``last_word`` are the number of phrase places and
    the first and last word where one starts; ``base_labels`` the phrases' labels;
    ``labels`` also those of quoted notices and licence texts; ``score`` the largest covered share of one;
    ``matches`` says where each quotation begins and ends.
    """
    automaton = Automaton(PHRASES, [*NOTICES, *licence_texts()])
    docs = spark.read.parquet(table_path(root, "documents"))
    return docs.select("doc_id", scan_licences(F.col("text"), automaton).alias("found")).select("doc_id", "found.*")
