from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstream.llm import packing
from shopstream.llm.packing import default_tokenizer, pack_documents, pack_lengths
from tests.llm.samples import documents, odd_texts, prose

ODD_TOKENS = ["<|startoftext|> Hi<|ENDOFTEXT|> it's 'sun café. É. a b\x1cc x≮ 12ab3.4 İI ΑΣ", "a.b,c!!d ’s don't. we'll-'re", "É. é́!"]


@pytest.mark.parametrize("lane", [packing.LANE_PIECES, 7])
def test_pieces_hold_every_id_and_fill_sequences_without_gaps(spark, monkeypatch, lane):
    monkeypatch.setattr(packing, "LANE_PIECES", lane)
    texts = odd_texts() + ODD_TOKENS
    rows = pack_documents(documents(spark, texts), default_tokenizer(), 512, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert sum((r.ids for r in pieces), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [(r.piece, r.start) for r in pieces] == [(i, 512 * i) for i in range(len(pieces))]
        assert all(r.length == 512 for r in pieces[:-1])
    for places in by_sequence.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512


@pytest.mark.parametrize("seed", range(4))
def test_few_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(5, 1.2, 5000).astype(int) + 1, 1024)
    sequence, _ = pack_lengths(lengths, 1024)
    assert len(np.unique(sequence)) <= -(-lengths.sum() // 1024) * 1.002 + 1
    assert np.bincount(sequence, lengths).max() <= 1024


def test_clashing_columns_repeated_rows_and_empty_table(spark):
    assert pack_documents(documents(spark, []), default_tokenizer()).count() == 0
    docs = documents(spark, [prose(1, 50)] * 3 + [None]).selectExpr("5L as doc_id", "text", "1 as length", "2 as sequence_id")
    rows = pack_documents(docs, default_tokenizer()).collect()
    assert len(rows) == 4 and len({r.sequence_id for r in rows}) == 1
