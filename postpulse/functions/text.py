"""Text expressions: hashtags, keyword words, the ASCII word filter, n-gram text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag found in free text when the feed supplied no entities: '#', then
# letters, marks, digits or '_' holding at least one letter, not glued to a
# preceding word character, '&' or '/' (so URL fragments and entities are skipped).
HASHTAG_PATTERN = r"(?<![\p{L}\p{M}\p{N}_&/])#([\p{L}\p{M}\p{N}_]*\p{L}[\p{L}\p{M}\p{N}_]*)"

# Keyword tracking splits lower-cased text on anything but letters, digits and '_'.
KEYWORD_SPLIT = r"[^\p{L}\p{N}_]+"

# A whole token of ASCII letters and digits; \A and \z so a trailing newline fails.
ASCII_WORD = r"\A[a-zA-Z0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_pieces(text) -> Column:
    """Text split on U+0020 only, empty pieces kept."""
    return F.split(_col(text), " ", -1)


def space_hashtags(text) -> Column:
    """Pieces of the space split that begin with '#', kept exactly (case,
    punctuation, embedded newlines, a bare '#')."""
    return F.filter(space_pieces(text), lambda p: p.startswith("#"))


def text_hashtags(text) -> Column:
    """Hashtags found in free text by ``HASHTAG_PATTERN``, without '#'."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 1),
                      F.array().cast("array<string>"))


def post_hashtags(entities="hashtag_entities", text="text") -> Column:
    """The feed's hashtag entities in order; the text fallback when they are NULL."""
    return F.when(_col(entities).isNotNull(), F.transform(_col(entities), lambda e: e["text"])) \
        .otherwise(text_hashtags(text))


def only_words(text) -> Column:
    """Space-separated tokens made wholly of ASCII letters and digits, rejoined by
    single spaces; anything with punctuation is dropped, not trimmed."""
    kept = F.filter(space_pieces(text), lambda p: p.rlike(ASCII_WORD))
    return F.when(_col(text).isNotNull(), F.array_join(kept, " "))


def keyword_words(text) -> Column:
    """Lower-cased words of ``text`` for keyword matching."""
    return F.filter(F.split(F.lower(_col(text)), KEYWORD_SPLIT, -1), lambda w: w != "")


def term_words(term: str) -> list[str]:
    """Words of a tracked term, by the same rule as the text (evaluated in Python
    once per term, since terms are job parameters)."""
    return [w for w in re.split(r"\W+", term.lower()) if w]


def term_matches(words: Column, term: str) -> Column:
    """True when every word of ``term`` occurs among ``words``, in any order."""
    parts = term_words(term)
    if not parts:
        return F.lit(False)
    cond = None
    for w in parts:
        c = F.array_contains(words, F.lit(w))
        cond = c if cond is None else (cond & c)
    return cond


def matches_any_term(text, terms: Sequence[str]) -> Column:
    """True when the text matches any tracked term; an empty list matches all."""
    if not terms:
        return F.lit(True)
    words = keyword_words(text)
    cond = None
    for t in terms:
        c = term_matches(words, t)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False)) & _col(text).isNotNull()


def matched_terms(text, terms: Sequence[str]) -> Column:
    """Array of the tracked terms the text matches, in the given order."""
    words = keyword_words(text)
    hits = F.array(*[F.when(term_matches(words, t), F.lit(t)) for t in terms])
    return F.filter(hits, lambda t: t.isNotNull())


def ngram_text(text) -> Column:
    """Text prepared for character n-grams: lower-cased, URLs removed, every run
    of characters that are not letters or marks made one space, trimmed, then
    padded with one space at each end.  Empty when nothing is left."""
    t = F.lower(_col(text))
    t = F.regexp_replace(t, r"(?U)https?://\S*", "")
    t = F.regexp_replace(t, r"[^\p{L}\p{M}]+", " ")
    t = F.trim(t)
    return F.when(t == "", F.lit("")).otherwise(F.concat(F.lit(" "), t, F.lit(" ")))
