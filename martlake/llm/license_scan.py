"""Licence scans with a generalised suffix automaton over the words of licence texts.

A document's words are streamed through one automaton of all texts, which gives at every word the
longest stretch ending there that any licence holds. Long stretches are then chained, in the order
in which a text has them, into spans; a span that covers enough of a text carries its label.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martlake.llm.words import Words, slices, split_words

# Words that are looked for as they stand, with the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Characteristic sentences of common licences, by their usual short names.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                  "this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International "
                 "License.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under "
                  "the terms of the GNU General Public License as published by the Free Software "
                  "Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
           "without fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files, to deal in the Software without "
           "restriction",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
# Shortest stretch that is chained, and the share of a text that must be covered.
STRETCH_WORDS = 3
COVERED = 0.7


class SuffixAutomaton:
    """Generalised suffix automaton of token sequences."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        own: list[set[tuple[int, int]]] = [set()]
        for number, text in enumerate(texts):
            last = 0
            for end, token in enumerate(text, 1):
                last = self._extend(last, token)
                own += [set() for _ in range(len(self.next) - len(own))]
                own[last].add((number, end))
        # A state's strings also end wherever those of the states linked to it do.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            own[self.link[state]] |= own[state]
        self.ends = [sorted(x) for x in own]  # (text, words up to the end of the string)

    def _add(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, token: int) -> int:
        """The state reached by ``token``, made to hold no string longer than by that way."""
        target = self.next[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, token)
        return new

    def stream(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """After each token, the state and length of the longest match that ends there."""
        state = length = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state = self.next[state][token]
                length += 1
            yield state, length


class LicenceScanner:
    """Finds phrases and spans of licence texts in columns of texts."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str]) -> None:
        texts = split_words(pa.array([*phrases, *templates.values()], pa.string()))
        self.labels = [*phrases.values(), *templates]
        self.phrases = len(phrases)
        codes = [texts.codes[a:b].tolist() for a, b in zip(texts.first, texts.first[1:])]
        self.sizes = [len(c) for c in codes]
        self.vocabulary = texts.distinct
        self.automaton = SuffixAutomaton(codes)
        self.pairs = np.zeros((len(texts.distinct) + 1,) * 2, bool)  # the last stands for others
        for text in codes:
            self.pairs[text[:-1], text[1:]] = True
        self.single = [n for n in range(self.phrases) if self.sizes[n] == 1]
        # Phrases that end wherever a match reaches a state (and is long enough).
        whole: list[tuple[int, ...]] = [()] * len(self.automaton.next)
        for state in sorted(range(1, len(whole)), key=self.automaton.length.__getitem__):
            here = tuple(n for n, end in self.automaton.ends[state]
                         if n < self.phrases and end == self.sizes[n]
                         and self.automaton.length[self.automaton.link[state]] < end
                         <= self.automaton.length[state])
            whole[state] = whole[self.automaton.link[state]] + here
        self.whole = whole

    def runs(self, words: Words) -> Iterator[tuple[int, list[int]]]:
        """(first word, tokens) of all runs in which every two neighbours are so in some text.

        No match reaches beyond such a run.
        """
        known = pc.fill_null(pc.index_in(words.distinct, value_set=self.vocabulary),
                             len(self.vocabulary)).to_numpy(zero_copy_only=False)
        tokens = known[words.codes]
        joined = self.pairs[tokens[:-1], tokens[1:]]
        edges = words.first[1:-1]
        joined[edges[(edges > 0) & (edges < len(tokens))] - 1] = False
        flags = np.diff(np.concatenate([[0], joined.astype(np.int8), [0]]))
        for a, b in zip(np.flatnonzero(flags == 1).tolist(), np.flatnonzero(flags == -1).tolist()):
            yield a, tokens[a:b + 1].tolist()
        for n in self.single:
            word = self.automaton.next[0]
            token = next(t for t, s in word.items() if n in self.whole[s])
            alone = np.concatenate([[True], ~joined]) & np.concatenate([~joined, [True]])
            for at in np.flatnonzero((tokens == token) & alone).tolist():
                yield at, [token]

    def matches(self, start: int, tokens: list[int]) \
            -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Phrases as (first word, number) and stretches as (text, first word, end in text, size)."""
        phrases, stretches = [], []
        before = (0, 0)
        for at, (state, size) in enumerate([*self.automaton.stream(tokens), (0, 0)]):
            if size <= before[1] and before[1] >= STRETCH_WORDS:
                stretches += [(n, start + at - before[1], end, before[1])
                              for n, end in self.automaton.ends[before[0]] if n >= self.phrases]
            phrases += [(start + at + 1 - self.sizes[n], n) for n in self.whole[state]
                        if size >= self.sizes[n]]
            before = state, size
        return phrases, stretches

    def spans(self, stretches: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Chains as (text, first word, end word, share of the text covered)."""
        found, chains = [], {}
        for text, start, end, size in sorted(stretches, key=lambda s: (s[0], s[1], s[2])):
            # (words covered, first word, end word, end in the text); none reaches far back.
            live = [c for c in chains.get(text, []) if start - c[2] <= self.sizes[text]]
            fits = [c for c in live if c[2] <= start and c[3] <= end - size]
            covered, first = max(((c[0], c[1]) for c in fits), default=(0, start))
            chain = (covered + size, first, start + size, end)
            chains[text] = [*live, chain]
            if chain[0] >= COVERED * self.sizes[text]:
                found.append((text, first, start + size, chain[0] / self.sizes[text]))
        return found


def scan_licences(documents: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Licence phrases and spans of every document.

    Words are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters. Columns:
    doc_id, n_words, phrases (label and first word of every place where all words of a phrase stand
    in a row), spans (label, first word, end word, share of the licence text covered) and score,
    the largest share; a phrase counts as 1. Null and empty texts have no words. Repeated rows are
    each scanned; other columns are ignored.
    """
    scanner = LicenceScanner(phrases, templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            found: list[list] = [[] for _ in range(len(batch))]
            stretches: dict[int, list] = {}
            for start, tokens in scanner.runs(words) if len(words.codes) else ():
                hits, long = scanner.matches(start, tokens)
                if hits or long:
                    row = int(np.searchsorted(words.first, start, side="right")) - 1
                    first = int(words.first[row])
                    found[row] += [{"label": scanner.labels[n], "start": at - first}
                                   for at, n in hits]
                    stretches.setdefault(row, []).extend(
                        (n, at - first, end, size) for n, at, end, size in long)
            spans = [[{"label": scanner.labels[n], "start": a, "end": b, "share": share}
                      for n, a, b, share in scanner.spans(stretches.get(row, []))]
                     for row in range(len(batch))]
            score = [1.0 if hits else max((s["share"] for s in some), default=0.0)
                     for hits, some in zip(found, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)),
                 pa.array(found, pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
                 pa.array(spans, pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()),
                                                     ("end", pa.int64()), ("share", pa.float64())]))),
                 pa.array(score, pa.float64())],
                names=["doc_id", "n_words", "phrases", "spans", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, n_words bigint, phrases array<struct<label: string, start: bigint>>,"
              " spans array<struct<label: string, start: bigint, end: bigint, share: double>>,"
              " score double")
