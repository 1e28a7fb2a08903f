"""Find license notices in texts by patience alignment with known wordings.

Words that occur once in a stretch of text and once in a notice are anchors.
The longest chain of anchors in the same order on both sides is kept, and the
gaps between them are aligned in the same way.  The share of the notice's words
that find a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.words import text_groups, word_hashes

#: Elements of Creative Commons licenses: (short, in full).
CC = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
      ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
#: Versions of the GNU licenses: (license, name, version).
GNU = (("GPL-3.0", "GNU General Public License", "3"), ("GPL-2.0", "GNU General Public License", "2"),
       ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
       ("AGPL-3.0", "GNU Affero General Public License", "3"))
#: Usual wordings of license notices: (license, notice).  Words in brackets name
#: the license: a text must hold them all, those of one bracket side by side.
NOTICES = (
    ("Apache-2.0", "Licensed under the [Apache License], [Version 2].0"),
    ("MPL-2.0", "Licensed under the [Mozilla Public License], [Version 2].0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License], [v. 2].0"),
    *((name, f"Released under the [{name}] License")
      for name in ("MIT", "BSD", "ISC", "Apache", "MPL", "GPL", "LGPL", "AGPL")),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    *((name, f"This work is licensed under the [{full}], [version {version}]") for name, full, version in GNU),
    *((name, notice) for name, full in dict((name.split("-")[0], full) for name, full, _ in GNU).items() for notice in (
        f"This work is licensed under the [{full}]",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the [{full}] "
        "as published by the Free Software Foundation")),
    *((f"CC-{short}-{version}.0", notice) for short, full in CC for version in (4, 3, 2, 1) for notice in (
        f"Licensed under [CC {short} {version}].0",
        f"This work is licensed under a Creative Commons [{full} {version}].0 International License")),
)


def longest_chain(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first place, in which the second rises too."""
    tops, ends, before = [], [], []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [b], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matching places of two word lists, rising on both sides."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    found = [(i, i) for i in range(head)]
    ends = [(len(a) - tail + i, len(b) - tail + i) for i in range(tail)]
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    once = [{w for w, n in Counter(words).items() if n == 1} for words in (a, b)]
    at = {w: i for i, w in enumerate(b) if w in once[1]}
    chain = longest_chain([(i, at[w]) for i, w in enumerate(a) if w in once[0] and w in at])
    i = j = 0
    for x, y in [*chain, (len(a), len(b))] if chain else []:
        found += [(head + i + p, head + j + q) for p, q in patience(a[i:x], b[j:y])]
        if x < len(a):
            found.append((head + x, head + y))
        i, j = x + 1, y + 1
    return found + ends


class Notice:
    def __init__(self, name: str, text: list[int], named: list[int], least: float):
        """``named`` has a number for each word: 0, or that of its bracket."""
        self.name, self.words, self.distinct = name, text, np.unique(np.array(text, np.uint64))
        self.named = [i for i, n in enumerate(named) if n]
        self.joined = [i for i in self.named if i + 1 < len(named) and named[i + 1] == named[i]]
        self.needed = {text[i] for i in self.named}
        #: Fewer matching words than this cannot reach the coverage.
        self.least = int(np.ceil(least * len(text) - 1e-9))

    def align(self, words: list[int]) -> list[tuple[int, int]] | None:
        """Matching places, if they are enough and hold the words that name the license."""
        if not self.needed.issubset(words):
            return None
        pairs = patience(words, self.words)
        at = {j: i for i, j in pairs}
        if (len(pairs) >= self.least and all(i in at for i in self.named)
                and all(at[i + 1] == at[i] + 1 for i in self.joined)):
            return pairs
        return None

    def find(self, words: np.ndarray) -> set[tuple[int, int, int]]:
        """Every place that is covered enough: matching words, the first and the last of them."""
        hits = np.flatnonzero(np.isin(words, self.distinct))
        n, found = len(self.words), set()
        if len(hits) < self.least:
            return found
        # A stretch of at most twice the notice's length must hold enough of its words.
        dense = np.flatnonzero(hits[self.least - 1:] - hits[:len(hits) - self.least + 1] < 2 * n)
        for i in dense.tolist():
            start = int(hits[i])
            stretch = words[start:start + 2 * n].tolist()
            # The shorter stretch leaves out words of a notice that follows.
            for pairs in (self.align(stretch), self.align(stretch[:n])):
                if pairs:
                    found.add((len(pairs), start + pairs[0][0], start + pairs[-1][0]))
        return found


def bracketed(notice: str) -> list[int]:
    """For each word of a notice the number of its bracket, or 0."""
    numbers = []
    for i, part in enumerate(re.split(r"[\[\]]", notice)):
        numbers += [i if i % 2 else 0] * len(re.findall(r"[^\W_]+", part))
    return numbers


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                  coverage: float = 0.8) -> DataFrame:
    """(doc_id, licenses) for every row of (doc_id, text): the license notices found in the text.

    ``licenses`` holds license, coverage, first_word and last_word for each
    license with a notice covered to at least ``coverage``, by name.  Words that
    a notice has in brackets must all be there.  Where notices overlap, the one
    with most matching words counts; each may still be found elsewhere.  Words
    are runs of letters and digits, counted from 0; case is ignored.  The whole
    text is looked at.  Texts that are null, empty or free of notices get an
    empty list.  Of a license's places the one with most matching words counts,
    then the shortest, then the first.  Repeated rows are scanned alike.  An
    empty table gives no rows.
    """
    plain = lambda text: "".join(c if c.isalnum() else " " for c in text).encode()
    hashes, _, counts = word_hashes([plain(text) for _, text in notices])
    known = [Notice(name, part.tolist(), bracketed(text), coverage)
             for (name, text), part in zip(notices, np.split(hashes, np.cumsum(counts)[:-1]), strict=True)]
    vocabulary = np.unique(hashes)
    kind = "array<struct<license:string,coverage:double,first_word:int,last_word:int>>"
    item = pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                      ("first_word", pa.int32()), ("last_word", pa.int32())])

    def scan(words: np.ndarray, hits: np.ndarray) -> list[dict]:
        present, found = np.unique(words[hits]), []
        own = set(present.tolist())
        for notice in known:
            if not notice.needed <= own:
                continue
            missing = len(notice.distinct) - np.isin(notice.distinct, present).sum()
            if missing <= len(notice.words) - notice.least:
                found += [(-n, -n / len(notice.words), j - i, notice.name, i, j) for n, i, j in notice.find(words)]
        # One stretch of text holds one notice, the one that explains most of its words.
        kept: dict[str, dict] = {}
        taken: list[tuple[int, int]] = []
        for _, less, _, name, i, j in sorted(found):
            at = bisect_left(taken, (i, j))
            if (at == 0 or taken[at - 1][1] < i) and (at == len(taken) or taken[at][0] > j):
                taken.insert(at, (i, j))
                kept.setdefault(name, {"license": name, "coverage": -less, "first_word": i, "last_word": j})
        return [kept[name] for name in sorted(kept)]

    def find(texts: pa.Array) -> pa.Array:
        result = []
        for first, last in text_groups(texts):
            words, _, counts = word_hashes(texts[first:last].cast(pa.binary()).fill_null(b"").to_pylist())
            ends = np.cumsum(counts)
            hit = vocabulary[np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)] == words
            result += [scan(words[e - n:e], hit[e - n:e]) if n else [] for e, n in zip(ends, counts, strict=True)]
        return pa.array(result, pa.list_(item))

    words = F.regexp_replace("text", r"[^\p{L}\p{N}]+", " ")
    return docs.select("doc_id", F.arrow_udf(find, kind)(words).alias("licenses"))
