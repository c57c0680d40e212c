import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cellwatch.llm.curve_packing import ChunkIds, hilbert_key, packed, packing_report

TEXTS = [None, "", " ", "Hello, World's  end\n\n<|endoftext|> x", "é ́a　ZWÖLF ΟΔΟΣ Σ\x1cfoo\x85bar 東京'll", "word " * 3000,
         "y" * 5000, "Hello, World's  end", "\t\ttabs\r\nI'm 12345 years 😀😀", "Hello, World's  end"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_neighbours_on_the_curve_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_ids_equal_those_of_the_whole_text(tokenizer):
    whole, chunks = Tokenizer.from_str(tokenizer), ChunkIds(tokenizer, limit=5)
    texts = [text or "" for text in TEXTS] + ["İstanbul ªº Ðe ß. ŉ x.. Été, don't, a,b ." ]
    for text, ids in zip(texts, chunks.of(pa.array(texts))):
        assert list(np.frombuffer(ids, "<u4")) == whole.encode(text, add_special_tokens=False).ids


def test_pieces_tile_documents_and_sequences(spark, tokenizer):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, row int")
    whole = Tokenizer.from_str(tokenizer)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in packed(docs, tokenizer, max_tokens=256).collect():
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for i, text in enumerate(TEXTS):
        pieces = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.tokens for p in pieces), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p.doc_tokens == len(ids) and p.length == len(p.tokens) // 4 for p in pieces)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    lengths = []
    for n in range(len(by_sequence)):
        pieces = sorted(by_sequence[n], key=lambda p: p.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        lengths.append(sum(p.length for p in pieces))
    assert set(lengths[:-1]) == {256} and 0 < lengths[-1] <= 256


def test_copies_lie_side_by_side(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    at = {p.doc_id: (p.sequence_id, p.offset) for p in packed(docs, tokenizer).where("start = 0").collect()}
    order = sorted(at, key=at.get)
    assert order.index(9) == order.index(7) + 1


def test_report_and_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    ids = Tokenizer.from_str(tokenizer).encode("a b", add_special_tokens=False).ids + [1]
    crc = zlib.crc32(np.array(ids, "<u4").tobytes())
    assert [tuple(r) for r in packing_report(docs, tokenizer).orderBy("offset").collect()] == [
        (None, 0, 3, crc, 3, 0, 0), (None, 0, 3, crc, 3, 0, 3)]
    assert packing_report(docs.limit(0), tokenizer).count() == 0
