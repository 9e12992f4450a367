"""Finds short license notices in texts, spelling mistakes included.

A notice that may hold ``k`` edits is split into ``k + 1`` pieces.  ``k`` edits leave one
piece untouched, so every place to look at holds a piece letter for letter.  One pass
finds all pieces of all notices; the ``regex`` library then matches the notice around
each with its bound on edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import short_batches
from postpulse.llm.tokens import small_batches

# Words are runs of digits, letters a to z and characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# One edit is allowed for this many characters of a notice.
CHARS_PER_EDIT = 12

# Label and words of each notice.
NOTICES = (
    ("mit", "mit license"),
    ("mit", "mit licence"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache", "apache license"),
    ("apache", "apache software license"),
    ("gpl", "general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it"),
    ("agpl", "affero general public license"),
    ("lgpl", "lesser general public license"),
    ("bsd", "bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("mpl", "mozilla public license"),
    ("epl", "eclipse public license"),
    ("cc", "licensed under cc by"),
    ("cc", "creative commons attribution"),
    ("reserved", "all rights reserved"),
)

_NOTICE = pa.struct([("label", pa.string()), ("notice", pa.string()), ("edits", pa.int32()),
                     ("similarity", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                     ("start", pa.int64()), ("end", pa.int64())])
_FOUND = ("n_words bigint, notices array<struct<label:string,notice:string,edits:int,similarity:double,"
          "first_word:bigint,last_word:bigint,start:bigint,end:bigint>>")


class NoticeFinder:
    """Finds ``notices``, pairs of a label and lower-case words, in texts."""

    def __init__(self, notices: Sequence[tuple[str, str]] = NOTICES, chars_per_edit: int = CHARS_PER_EDIT):
        import ahocorasick
        import regex

        self._notices = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (label, words) in enumerate(notices):
            edits = len(words) // chars_per_edit
            pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(words, literal_spaces=True)}){{e<={edits}}}(?= )")
            self._notices.append((label, words, edits, pattern))
            bounds = np.linspace(0, len(words), edits + 2).astype(int).tolist()
            for start, end in zip(bounds, bounds[1:]):
                pieces.setdefault(words[start:end], []).append((number, start))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        self._pieces.make_automaton()

    def find(self, text: str) -> tuple[int, list[dict]]:
        """The number of words of ``text``, whose A to Z are lower case, and its notices.

        Places of one notice that overlap count once, as the one with the fewest edits.
        """
        words = re.findall(WORD, text)
        spaced = f" {' '.join(words)} "
        tried, places = set(), []
        for last, (size, owners) in self._pieces.iter(spaced):
            for number, offset in owners:
                start = last + 1 - size - offset
                if (number, start) in tried:
                    continue
                tried.add((number, start))
                _, notice, edits, pattern = self._notices[number]
                low = max(0, start - edits - 1)
                match = pattern.search(spaced[low:start + len(notice) + edits + 1])
                if match:
                    places.append((number, low + match.start(), low + match.end(), sum(match.fuzzy_counts)))
        return len(words), self._described(text, words, self._apart(places)) if places else []

    @staticmethod
    def _apart(places: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        kept: list[tuple[int, int, int, int]] = []
        for place in sorted(set(places)):
            if kept and kept[-1][0] == place[0] and place[1] < kept[-1][2]:
                if place[3] < kept[-1][3]:
                    kept[-1] = place
            else:
                kept.append(place)
        return kept

    def _described(self, text: str, words: list[str], places: list[tuple[int, int, int, int]]) -> list[dict]:
        # Word k of the spaced text starts at starts[k]; where[k] is its span in the text itself.
        starts = np.cumsum([1, *(len(w) + 1 for w in words)])
        where = [m.span() for m in re.finditer(WORD, text)]
        out = []
        for number, start, end, edits in places:
            label, notice, _, _ = self._notices[number]
            first, last = (np.searchsorted(starts, [start, end - 1], side="right") - 1).tolist()
            out.append({"label": label, "notice": notice, "edits": edits, "similarity": 1 - edits / len(notice),
                        "first_word": first, "last_word": last, "start": where[first][0], "end": where[last][1]})
        return out


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """``id_col``, ``n_words`` and ``notices``: every license notice of each whole text.

    A notice has its label, its edits and similarity (1 without edits), its first and last word,
    counted from 0, and its span of characters in the text.  Null and empty texts have no
    words and no notices.  Repeated rows and ids keep a row each; other columns are not read.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in small_batches(batches, 1):
            texts = pc.fill_null(pc.ascii_lower(batch.column(1)), "").to_pylist()
            counts, found = zip(*map(finder.find, texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(_NOTICE))],
                [id_col, "n_words", "notices"])

    rows = short_batches(docs).select(id_col, F.col(text_col).cast("string"))
    return rows.mapInArrow(search, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {_FOUND}")
