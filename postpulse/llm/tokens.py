"""Token ids of texts under a byte-level BPE tokenizer file, for use inside Spark tasks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How the tokenizer cuts a text before merging bytes.
PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space that follows white space or ends a text.
_WIDE_SPACE = r"[\s\x0b\x85\p{Z}]{2}|[\s\x0b\x85\p{Z}]$"


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte sequences by rank, and added tokens, of a ``.tiktoken`` rank file or a ``tokenizer.json``."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, {}
    from tokenizers import Tokenizer

    source = Tokenizer.from_file(path)
    added = {t.content: i for i, t in source.get_added_tokens_decoder().items()}
    # The file writes bytes as characters: printable ones as themselves, the rest from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = count(256)
    byte_of = {chr(b if b in printable else next(spare)): b for b in range(256)}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in source.get_vocab(with_added_tokens=True).items()
            if t not in added}, added


class ByteLevelTokenizer:
    """The ids that a byte-level BPE tokenizer file gives, computed once per distinct word of a batch."""

    def __init__(self, path: str):
        import tiktoken

        ranks, added = read_vocabulary(path)
        self._added = list(added)
        self._bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._width = np.zeros(max(ranks.values()) + 1, np.int64)
        self._width[list(ranks.values())] = [len(t) for t in ranks]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null is empty."""
        texts = pc.fill_null(texts, "")
        alone = pc.match_substring_regex(texts, _WIDE_SPACE)
        for token in self._added:
            alone = pc.or_(alone, pc.match_substring(texts, token))
        out: list = [None] * len(texts)
        for at in np.flatnonzero(alone):
            out[at] = np.array(self._bpe.encode(texts[at].as_py(), allowed_special="all"), np.int32)
        rest = np.flatnonzero(pc.invert(alone))
        for at, ids in zip(rest, self._encode_words(texts.take(pa.array(rest)))):
            out[at] = ids
        return out

    def _encode_words(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of texts in which a space always starts a new token.

        Distinct words are encoded together in one string and told apart by
        their tokens' widths; each text then gathers its words' ids.
        """
        if not len(texts):
            return []
        split = pc.split_pattern(texts, " ")
        bounds = np.asarray(split.offsets)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        ids = np.array(self._bpe.encode_ordinary(" " + " ".join(distinct.to_pylist())), np.int32)
        word_ends = np.cumsum(np.asarray(pc.binary_length(distinct), np.int64) + 1)
        ends = np.searchsorted(np.cumsum(self._width[ids]), word_ends) + 1
        starts = np.concatenate([[0], ends[:-1]])
        code = np.asarray(words.indices)
        start, length = starts[code], (ends - starts)[code]
        # The first word of a text has no space before it.
        firsts = [np.array(self._bpe.encode_ordinary(w), np.int32)
                  for w in pc.take(distinct, pa.array(code[bounds[:-1]])).to_pylist()]
        length[bounds[:-1]] = [len(f) for f in firsts]
        start[bounds[:-1]] = len(ids) + np.cumsum([0, *map(len, firsts[:-1])])
        placed = np.concatenate([[0], np.cumsum(length)])
        gathered = np.concatenate([ids, *firsts])[
            np.repeat(start - placed[:-1], length) + np.arange(placed[-1])]
        return np.split(gathered, placed[bounds[1:-1]])


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``most_bytes`` of text in ``column``."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
        bounds = np.flatnonzero(np.diff(sizes // most_bytes, prepend=0)).tolist()
        for start, end in zip([0, *bounds], [*bounds, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> ByteLevelTokenizer:
    """The tokenizer of ``path``, loaded once per Python worker."""
    return ByteLevelTokenizer(path)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
