"""Language of texts by a linear-chain conditional random field over their words.

Each word has affix, character n-gram and whole-word (lexicon) features, hashed
into one table of weights per language; transitions between neighbouring words'
languages are learned too.  Forward-backward gives every word's probability of each
language, also in text that switches language; a text's language is the likeliest
over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.storage import short_batches

UNKNOWN = "und"
ORDERS = 4
SLOTS = 1 << 17
# The model is fitted on one stretch of words from at most this many rows of each language.
ROWS_PER_LANGUAGE = 400
FIT_WORDS = 32
# Stretches are cut to this many characters: without spaces, a word may be a whole text.
FIT_CHARS = 100 * FIT_WORDS
FIT_STEPS = 40
# Longer texts are labelled in stretches of this many words.
STRETCH_WORDS = 256
_SLICE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Lower-cases A-Z and turns every other ASCII character into a space.
_LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))

RESULT = "id bigint, lang_pred string, score double, shares map<string,double>, switches int"


def _slots(codes: np.ndarray) -> np.ndarray:
    return ((codes * _MIX) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def word_features(data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Word starts, feature slots per byte for each n-gram length, and each word's lexicon slot.

    ``data`` holds bytes with spaces between words, before the first and after the
    last.  An n-gram belongs to the word that its last byte, or the byte before a
    final space, is in; those holding a space are the word's affixes.  Slot
    ``SLOTS`` stands for no feature.
    """
    letter = data != 32
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    sizes = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1 - starts
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - (starts[0] if len(starts) else len(data))) - np.repeat(starts - (starts[0] if len(starts) else 0), spans)
    inside = place <= np.repeat(sizes, spans)
    base = starts[0] if len(starts) else len(data)
    values, code, grams = data.astype(np.uint64) + np.uint64(1), np.zeros(len(place), np.uint64), []
    for n in range(1, ORDERS + 1):
        code = code * np.uint64(257)
        shifted = values[max(0, base - n + 1):len(data) - n + 1]
        code[len(code) - len(shifted):] += shifted
        grams.append(np.where(inside & (place >= n - 2), _slots(code + np.uint64(n << 40)), SLOTS))
    powers = np.cumprod(np.append(np.uint64(1), np.full(int(sizes.max(initial=0)) + 1, 1_000_003, np.uint64)))
    parts = np.where(inside, values[base:] * powers[np.minimum(place, len(powers) - 1)], np.uint64(0))
    words = np.add.reduceat(parts, starts - base) if len(starts) else parts[:0]
    return starts, grams, _slots(words ^ (words >> np.uint64(31)))


@dataclass
class WordTagger:
    """Weights per feature slot and transition scores of the languages in ``labels``."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, starts: np.ndarray, grams: list[np.ndarray], words: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros((0, len(self.labels)))
        total = sum(self.weights[g] for g in grams)
        return np.add.reduceat(total, starts - starts[0], axis=0) + self.weights[words]

    def posteriors(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over sequences laid end to end in ``scores``.

        Returns each word's label probabilities and the expected number of each transition.
        """
        order = np.argsort(-lengths, kind="stable")
        first, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        potential = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        step = np.exp(self.transitions - self.transitions.max())
        forward, out, pairs = np.zeros_like(potential), np.zeros_like(potential), np.zeros_like(step)
        longest = int(lengths.max(initial=0))
        active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(longest)]
        for t, k in enumerate(active):
            rows = first[:k] + t
            now = potential[rows] if t == 0 else (forward[rows - 1] @ step) * potential[rows]
            forward[rows] = now / now.sum(axis=1, keepdims=True)
        backward = np.ones((len(lengths), len(self.labels)))
        for t in range(longest - 1, -1, -1):
            k = active[t]
            rows = first[:k] + t
            both = forward[rows] * backward[:k]
            out[rows] = both / both.sum(axis=1, keepdims=True)
            ahead = potential[rows] * backward[:k]
            if t:
                joint = forward[rows - 1][:, :, None] * step * ahead[:, None, :]
                pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[:k] = ahead @ step.T
            backward[:k] /= backward[:k].max(axis=1, keepdims=True)
        return out, pairs

    def tag(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The label probabilities of each text's words."""
        at = 0
        while at < len(texts):
            parts, size = [], 0
            while at < len(texts) and size < _SLICE_BYTES:
                parts.append(_plain(texts[at]))
                size += len(parts[-1])
                at += 1
            data = np.frombuffer(b"".join(parts), np.uint8)
            features = word_features(data)
            bounds = np.searchsorted(features[0], np.cumsum([0, *map(len, parts)]))
            counts = np.diff(bounds)
            pieces = [n for c in counts for n in [STRETCH_WORDS] * (c // STRETCH_WORDS) + [c % STRETCH_WORDS] if n]
            found, _ = self.posteriors(self.emissions(*features), np.array(pieces, int))
            yield from np.split(found, bounds[1:-1])


def _plain(text: str) -> bytes:
    return b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" "


def fit_tagger(samples: list[tuple[str, str]], steps: int = FIT_STEPS) -> WordTagger:
    """Fit on ``(language, words)`` by gradient ascent on the likelihood of the word labels.

    Half of the sequences are spliced from two samples, so that transitions between
    languages are seen.
    """
    labels = sorted({lang for lang, _ in samples})
    tagger = WordTagger(labels, np.zeros((SLOTS + 1, len(labels)), np.float32), np.zeros((len(labels),) * 2))
    draw = np.random.default_rng(0)
    words = [(labels.index(lang), _plain(text).split()) for lang, text in samples]
    sequences = [[(label, w) for w in own] for label, own in words]
    for k in draw.permutation(len(words))[:len(words) // 2]:
        other = words[draw.integers(len(words))]
        cut = draw.integers(1, FIT_WORDS)
        sequences[k] = sequences[k][:cut] + [(other[0], w) for w in other[1][cut:]]
    sequences = [s for s in sequences if s]
    if not sequences:
        return tagger
    data = np.frombuffer(b" " + b" ".join(w for s in sequences for _, w in s) + b" ", np.uint8)
    starts, grams, lexicon = word_features(data)
    lengths = np.array([len(s) for s in sequences])
    truth = np.array([label for s in sequences for label, _ in s])
    observed = np.eye(len(labels))[truth]
    inner = np.delete(np.arange(len(truth)), np.cumsum(lengths)[:-1])[1:]
    seen_pairs = np.zeros_like(tagger.transitions)
    np.add.at(seen_pairs, (truth[inner - 1], truth[inner]), 1)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(data))))
    slots = np.concatenate([*grams, lexicon])
    owners = np.concatenate([*[owner] * len(grams), np.arange(len(starts))])
    used, slots = np.unique(slots, return_inverse=True)
    squares, pair_squares = np.full((len(used), len(labels)), 1e-6), np.full_like(seen_pairs, 1e-6)
    for _ in range(steps):
        expected, pairs = tagger.posteriors(tagger.emissions(starts, grams, lexicon), lengths)
        error = observed - expected
        slope = np.stack([np.bincount(slots, error[owners, k], len(used)) for k in range(len(labels))], axis=1)
        slope -= 0.05 * tagger.weights[used]
        squares += slope ** 2
        tagger.weights[used] += (0.2 * slope / np.sqrt(squares)).astype(np.float32)
        tagger.weights[SLOTS] = 0
        pair_slope = seen_pairs - pairs - 0.05 * tagger.transitions
        pair_squares += pair_slope ** 2
        tagger.transitions += 0.2 * pair_slope / np.sqrt(pair_squares)
    return tagger


def sample_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     rows_per_language: int = ROWS_PER_LANGUAGE) -> list[tuple[str, str]]:
    """One stretch of ``FIT_WORDS`` words, or ``FIT_CHARS`` characters, from each of at most ``rows_per_language`` rows
    per language, at a pseudorandom place of the text.

    The chosen ids are as few, so they are broadcast and the texts stay where they are.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows_per_language)
              .select("id").distinct())
    words = F.split(F.trim(F.col("text")), r"\s+")
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.size("words") - FIT_WORDS, F.lit(0)) + 1) + 1
    place = F.pmod(F.xxhash64("id", F.lit(2)), F.greatest(F.length("part") - FIT_CHARS, F.lit(0)) + 1) + 1
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").withColumn("n", F.row_number().over(order.orderBy(F.xxhash64("id"), "id", "text")))
            .where(F.col("n") <= rows_per_language).withColumn("words", words)
            .select("id", "lang", F.array_join(F.slice("words", start.cast("int"), FIT_WORDS), " ").alias("part"))
            .select("lang", F.substr("part", place.cast("int"), F.lit(FIT_CHARS)).alias("part")))
    return [(r.lang, r.part) for r in sorted(rows.collect())]


def _label(tagger: WordTagger, texts: list[str | None]) -> list[tuple[str, float, list, int, float]]:
    """``(language, score, shares, switches, sureness)`` of each text; the last is the mean
    probability of each word's own likeliest language."""
    texts, rows = [t or "" for t in texts], []
    for text, found in zip(texts, tagger.tag(texts) if tagger.labels else [()] * len(texts)):
        if not len(found) or not any(map(str.isalpha, text)):
            rows.append((UNKNOWN, 0.0, [], 0, 0.0))
            continue
        shares, best = found.mean(axis=0), found.argmax(axis=1)
        rows.append((tagger.labels[shares.argmax()], min(1.0, float(shares.max())),
                     list(zip(tagger.labels, shares.tolist())), int((best[1:] != best[:-1]).sum()), float(found.max(axis=1).mean())))
    return rows


def identify(docs: DataFrame, tagger: WordTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``lang_pred``, ``score`` (the mean probability of that
    language over the words), ``shares`` of all languages and language ``switches``.

    Null texts and texts without a letter are ``und`` with score 0, as is everything
    if the tagger knows no language.  Repeated rows are labelled as often as they
    come; of equal scores the first language by name wins.  Other columns are not read.
    """
    schema = pa.schema([("id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                        ("shares", pa.map_(pa.string(), pa.float64())), ("switches", pa.int32())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(row[:4] for row in _label(tagger, batch.column(1).to_pylist())))) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return short_batches(docs).select(F.col(id_col).cast("bigint").alias("id"), text_col).mapInArrow(label, RESULT).withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, tagger: WordTagger, min_sureness: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose words have a language each, with a mean probability of at
    least ``min_sureness``; nothing is shuffled.

    A text may be in several languages.  All rows stay if the tagger knows no language.
    """
    if not tagger.labels:
        return docs
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _label(tagger, batch.column(place).to_pylist())
            yield batch.filter(pa.array([lang != UNKNOWN and sureness >= min_sureness for lang, *_, sureness in found], pa.bool_()))

    return short_batches(docs).mapInArrow(keep, docs.schema)
