"""Licence notices in texts by patience alignment.

Text and notice are aligned on words that occur once in both: the longest run of
them that keeps its order in both gives the anchors, and the gaps between
anchors are aligned the same way. The share of the notice's words that find a
partner is its coverage, so changed, missing and added words are tolerated. The
words that name the licence and its version must all be there.

Only texts that hold enough of a notice's words are aligned, and only around
places of so many of its words that no occurrence can lack them all; a notice can
occur many times in a text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.license_texts import NOTICES
from subscriber_analytics.llm.word_memory import WordMemory
from subscriber_analytics.llm.words import hash_words, slices, text_buffers

COVERAGE = 0.8
_MARKS = re.compile(r"^\W+|\W+$")


def bare(word: str) -> str:
    """A word in lower case without the marks around it."""
    return _MARKS.sub("", word.lower())


def aligned(text: list[int], notice: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions with equal words, in order in both sequences."""
    found, waiting = [], [(0, len(text), 0, len(notice))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        ours, theirs = Counter(text[a:b]), Counter(notice[c:d])
        place = {w: k for k, w in enumerate(notice[c:d], c) if theirs[w] == 1 and ours[w] == 1}
        anchors = longest_rising([(k, place[w]) for k, w in enumerate(text[a:b], a) if w in place])
        for x, y in anchors:
            waiting.append((a, x, c, y))
            found.append((x, y))
            a, c = x + 1, y + 1
        if anchors:
            waiting.append((a, b, c, d))
    return sorted(found)


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers rise, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [y]
        ends[pile : pile + 1] = [k]
    at, chain = ends[-1] if ends else -1, []
    while at >= 0:
        chain.append(pairs[at])
        at = back[at]
    return chain[::-1]


def starts(text: np.ndarray, notice: list[int], least: int) -> list[int]:
    """Places in a text where a notice may begin, as seen from its words.

    An occurrence may lack all but ``least`` of the notice's words. The words
    looked for stand at more places of the notice than that, so each occurrence
    holds one of them; those that are rarest in the text are taken.
    """
    at: dict[int, list[int]] = {}
    for k, w in enumerate(notice):
        at.setdefault(w, []).append(k)
    counts = np.bincount(text, minlength=max(notice) + 1)
    found, spare = set(), len(notice) - least
    for w in sorted(at, key=lambda w: (counts[w] * len(at[w]), w)):
        if spare < 0:
            break
        spare -= len(at[w])
        if counts[w]:
            found.update(t - k for t in np.flatnonzero(text == w).tolist() for k in at[w])
    return sorted(found)


def closest(pairs: list[tuple[int, int]], named: list[int], most_other: int) -> list[tuple[int, int]]:
    """The longest run of matched words that names the licence, with at most so many other words in between.

    ``named`` are the notice's positions that must be matched. Names of two or
    three words, such as those of related licences, take no further word inside.
    """
    place = {y: x for x, y in pairs}
    if any(y not in place for y in named) or any(b - a <= 2 and place[b] - place[a] > b - a for a, b in zip(named, named[1:])):
        return []
    best, i = (0, 0), 0
    for j, (x, y) in enumerate(pairs):
        while x - pairs[i][0] - (j - i) > most_other:
            i += 1
        if j + 1 - i > best[1] - best[0] and (not named or pairs[i][1] <= named[0] and y >= named[-1]):
            best = (i, j + 1)
    return pairs[slice(*best)]


def places(text: np.ndarray, notice: list[int], named: list[int], coverage: float) -> Iterator[tuple[int, int, float]]:
    """First word, last word and coverage of each occurrence of a notice in a text.

    Of overlapping occurrences the one with the most matched words stands, and
    what it leaves of the others' surroundings is aligned again.
    """
    least, room = max(1, ceil(coverage * len(notice) - 1e-9)), len(notice) // 4 + 2
    most_other = len(notice) - least + (room if named else 0)
    known = np.concatenate([[0], np.cumsum(np.isin(text, notice))])
    waiting: list[tuple[int, int, int, int, int, int]] = []

    def look(begin: int, end: int) -> None:
        if end - begin >= least and known[end] - known[begin] >= least:
            pairs = closest(aligned(text[begin:end].tolist(), notice), named, most_other)
            if len(pairs) >= least:
                first, last = begin + pairs[0][0], begin + pairs[-1][0]
                heappush(waiting, (-len(pairs), last - first, first, last, begin, end))

    for at in starts(text, notice, least):
        look(max(0, at - room), min(len(text), at + len(notice) + room))
    taken: list[tuple[int, int]] = []
    while waiting:
        matched, _, first, last, begin, end = heappop(waiting)
        k = bisect_left(taken, (first, last))
        near = [span for span in taken[max(0, k - 1) : k + 1] if span[0] <= last and span[1] >= first]
        if near:
            look(begin, near[0][0])
            look(near[0][1] + 1, end)
        else:
            taken.insert(k, (first, last))
            yield first, last, -matched / len(notice)


def find_licenses(
    docs: DataFrame,
    notices: dict[str, str] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
    coverage: float = COVERAGE,
) -> DataFrame:
    """Licence notices of all texts.

    Returns one row per occurrence: the document's id, ``license``, ``first_word``
    and ``last_word`` (positions among the text's words) and ``coverage``, at
    least the given one. Where occurrences overlap, the notice with the most
    matched words stands. Null and empty texts have none; repeated rows are
    searched one by one; extra columns are not read. Words in brackets in a notice
    tell its licence and must be in the text. Words without a letter or digit, such
    as comment marks, are passed over.
    """
    coded = sorted({bare(w) for text in notices.values() for w in text.split()} - {""})
    number = {w: k for k, w in enumerate(coded, 1)}
    known = {name: [number[b] for w in text.split() if (b := bare(w))] for name, text in notices.items()}
    named = {name: [k for k, w in enumerate(w for w in text.split() if bare(w)) if "[" in w] for name, text in notices.items()}
    holds = np.zeros((len(coded) + 1, len(known)), np.float32)
    for k, words in enumerate(known.values()):
        for w in words:
            holds[w, k] += 1
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(lambda words: np.array([[number.get(b, 0) if (b := bare(w)) else -1] for w in words], np.int32).reshape(-1, 1))
        for batch in slices(batches, "text"):
            data, bounds = text_buffers(batch.column("text"))
            words = hash_words(data, bounds)
            codes = memory.values(data, words)[:, 0]
            present = np.zeros((len(batch), len(coded) + 1), np.float32)
            spoken = codes >= 0
            present[np.repeat(np.arange(len(batch)), np.diff(words.first))[spoken], codes[spoken]] = 1
            enough = present[:, 1:] @ holds[1:] >= coverage * holds.sum(axis=0) - 1e-3
            rows = []
            for k in np.flatnonzero(enough.any(axis=1)).tolist():
                text = codes[words.first[k] : words.first[k + 1]]
                at_word = np.flatnonzero(text >= 0)
                found = [
                    (round(share * len(notice)), name, int(at_word[a]), int(at_word[b]), share)
                    for (name, notice), fits in zip(known.items(), enough[k])
                    if fits
                    for a, b, share in places(text[at_word], notice, named[name], coverage)
                ]
                taken: list[tuple[int, int]] = []
                for _, name, a, b, share in sorted(found, key=lambda f: (-f[0], -f[4], f[2], f[1])):
                    at = bisect_left(taken, (a, b))
                    if (at == len(taken) or taken[at][0] > b) and (at == 0 or taken[at - 1][1] < a):
                        taken.insert(at, (a, b))
                        rows.append((batch.column("doc_id")[k].as_py(), name, a, b, share))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [id_column, "license", "first_word", "last_word", "coverage"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
    return source.mapInArrow(search, f"`{id_column}` long, license string, first_word long, last_word long, coverage double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
