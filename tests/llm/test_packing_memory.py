"""Packing tokenizes texts in little memory."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from cancellens.llm import packing, pieces
from cancellens.llm.textbuf import slices


def test_tokenizing_many_texts_takes_little_memory():
    coder = pieces.encoder(pieces.tokenizer_text(pieces.WORD_TOKENIZER))
    # Made-up words, so that the texts hold as many words as usual ones.
    texts = pa.array([" ".join(f"word{(i * j) % 997}" for j in range(10_000)) for i in range(1, 101)])
    tracemalloc.start()
    for part in slices(texts, packing.TOKENIZED_BYTES):
        pieces.word_ids(part, coder)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 110 * 2**20, peak
