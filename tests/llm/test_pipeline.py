"""The whole pipeline over a few made-up documents."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_distinct_text_comes_out_once(spark, scratch):
    from tokenizers import Tokenizer

    draw = random.Random(8)

    def prose(n):
        nouns = "river stone garden window letter market winter engine harbour mountain bottle candle".split()
        return " ".join("the" if k % 5 == 0 else draw.choice(nouns) + str(draw.randrange(90)) for k in range(n))

    passage, twice = prose(60), prose(90)
    rows = [(1, twice), (1, twice), (2, twice.replace(" ", "  ")), (3, twice.title()), (4, f"{prose(50)} {passage} {prose(40)}"),
            (5, f"{prose(45)} {passage} {prose(45)}"), (6, prose(70)), (6, prose(80)), (7, "$ # % " * 40), (8, None), (9, ""),
            (None, prose(75))]
    docs = spark.createDataFrame([(i, text, "en", "made up", len(text or "")) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [int.from_bytes(p.tokens[i:i + 4], "little") for p in pieces for i in range(0, len(p.tokens), 4)]
    texts, start = [], 0
    for end in (i for i, token in enumerate(ids) if token == 1):
        texts.append(tokenizer.decode(ids[start:end]).replace("</w>", "").replace(" ", ""))
        start = end + 1
    plain = lambda text: text.replace(" ", "")
    assert len(texts) == 6
    assert sum(plain(passage) in text for text in texts) == 1
    assert {plain(text) for i, text in rows if i in (6, None)} <= set(texts)
    assert texts.count(plain(twice)) == 1
