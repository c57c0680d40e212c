import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cellwatch.llm.piece_tokens import PieceModel, piece_token_report


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    letters = "aaeeiioottnnsshhrr" + "bcdfglmpuwy" + "   ..,\n\t" + "éüñ東京😀▁\x00AB19<>_-'\"/{}()"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(90))) for _ in range(4000)]
    runs = [" " * a + rng.choice(["", "x", "the", "東", "\n", "😀"]) + " " * b for a in range(20) for b in range(20)]
    return ["", " ", "<s>", "<0x0A>", "<unk> </s>", "aaaa" * 500, "ab" * 3000, "é" * 999, "東" * 300, *runs, *made]


def test_ids_and_text_equal_the_library(path, texts):
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = PieceModel(file.read(), limit=3000)
    for text in texts:
        want = library.encode(text, add_bos=True, add_eos=True)
        got = model.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == want, text
        assert model.decode(got) == library.decode(want), text


def test_bytes_without_a_character_decode_like_the_library(path):
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = PieceModel(file.read())
    rng = random.Random(8)
    for _ in range(300):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(8)]
        assert model.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_report(spark, path):
    docs = spark.createDataFrame([(1, None), (2, "Hello  wörld"), (2, "Hello  wörld")], "doc_id long, text string")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        got = piece_token_report(docs, file.read())
    want = []
    for key, text in ((1, ""), (2, "Hello  wörld"), (2, "Hello  wörld")):
        ids = library.encode(text, add_bos=True, add_eos=True)
        want.append((key, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert sorted(tuple(r) for r in got.collect()) == want
    with open(path, "rb") as file:
        assert piece_token_report(docs.limit(0), file.read()).count() == 0
