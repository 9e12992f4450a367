"""Hierarchical packing of documents into training windows of several lengths.

Documents are cut into full longest windows; what remains of each is routed to
the shortest window length (tier) that holds it.  Tiers are packed from the
longest down.  The gap of a window is filled with the largest remainders of
shorter tiers that fit, and at last with a part cut from one, so only the last
window of a task holds padding.  Windows of one length form step groups of
equal token counts, so every training step costs the same.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import short_batches
from postpulse.llm.tokens import load_tokenizer, small_batches

TIERS = (1024, 512, 256, 128)
STEP_TOKENS = 65_536
END_ID = 0

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "window int, step_group bigint, ids array<int>")
_PIECES_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()), ("step_group", pa.int64()),
    ("ids", pa.list_(pa.int32()))])


class WindowPacker:
    """Packs remainders ``(length, document, start)`` into windows.

    A window is ``(tier, [(document, start, length), ...])``.  What is held at
    any time is the remainders of one batch and less than a shortest window
    from before.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers, reverse=True)
        self.waiting: list[tuple[int, int, int]] = []  # sorted by length

    def cut(self, document: int, length: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """The full longest windows of a document; its remainder waits."""
        top = self.tiers[0]
        for start in range(0, length - top + 1, top):
            yield top, [(document, start, top)]
        if length % top:
            insort(self.waiting, (length % top, document, length - length % top))

    def pack(self, final: bool = False) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Windows filled from what waits; ``final`` also gives the last, unfilled one."""
        waiting = self.waiting
        total = sum(n for n, _, _ in waiting)
        while waiting:
            tier = min(t for t in self.tiers if t >= waiting[-1][0])
            if total < tier:
                # Too little is left for this tier: cut for the longest window it fills.
                tier = max((t for t in self.tiers if t <= total), default=self.tiers[-1])
                if total < tier and not final:
                    return
            window, gap = [], tier
            while gap and waiting:
                at = bisect_right(waiting, gap, key=lambda piece: piece[0])
                length, document, start = waiting.pop(at - 1 if at else 0)
                if length > gap:
                    insort(waiting, (length - gap, document, start + gap))
                    length = gap
                window.append((document, start, length))
                gap -= length
            total -= tier - gap
            yield tier, window


def pack_documents(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every token of ``docs`` in one window: a row per piece of a document.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    window's; ``window`` is the tier's length, ``step_group`` the training step
    and ``ids`` the piece's tokens.  A document is its text's ids under the
    ``tokenizer`` file, then ``END_ID``; null and empty texts are that one id.
    Repeated rows are packed as often as they come; other columns are not read.
    Each task packs what it reads, so nothing is shuffled.
    """
    tiers = tuple(tiers)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        encoder, packer = load_tokenizer(tokenizer), WindowPacker(tiers)
        held: dict[int, tuple[int | None, np.ndarray]] = {}  # of documents with pieces to place
        made = dict.fromkeys(tiers, 0)
        serial = sequences = 0

        def rows(windows: list) -> pa.RecordBatch:
            nonlocal sequences
            out = []
            for tier, window in windows:
                group = first + (made[tier] * tier // step_tokens) * len(tiers) + tiers.index(tier)
                made[tier] += 1
                offset = 0
                for document, start, length in window:
                    doc_id, ids = held[document]
                    out.append((doc_id, start, length, len(ids), first + sequences, offset, tier, group,
                                ids[start:start + length]))
                    offset += length
                sequences += 1
            columns = list(zip(*out)) or [()] * len(_PIECES_ARROW)
            offsets = np.cumsum([0, *columns[2]], dtype=np.int32)
            values = np.concatenate([np.empty(0, np.int32), *columns[-1]])
            arrays = [pa.array(c, f.type) for c, f in zip(columns[:-1], _PIECES_ARROW)]
            return pa.RecordBatch.from_arrays([*arrays, pa.ListArray.from_arrays(offsets, values)],
                                              schema=_PIECES_ARROW)

        for batch in small_batches(batches, 1):
            windows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                held[serial] = doc_id, np.append(ids, np.int32(END_ID))
                windows += packer.cut(serial, len(held[serial][1]))
                serial += 1
            yield rows([*windows, *packer.pack()])
            held = {k: held[k] for _, k, _ in packer.waiting}
        yield rows(list(packer.pack(final=True)))

    return short_batches(docs).select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(packed, PIECES)
