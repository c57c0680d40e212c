"""Packing of tokenised documents into fixed-length sequences along a Hilbert curve."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import stored, text_of

DIMENSIONS = 3
BITS = 10
MAX_TOKENS = 2048
END_ID = 1
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # all of ASCII but the apostrophe, which starts contractions
LATIN_END = "\u0180"


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of integer points, one per row, along a Hilbert curve with ``bits`` bits a side."""
    x = points.T.astype(np.int64).copy()
    side = 1 << (bits - 1)
    level = side
    while level > 1:
        low = level - 1
        for axis in x:
            inside = (axis & level) != 0
            swap = np.where(inside, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inside, low, swap)
            axis ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = side
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


class ChunkIds(dict):
    """Token ids, as little-endian 32-bit integers, of text without blanks or line breaks.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its chunks in order.  Common chunks are kept up to
    ``limit``, then the table starts afresh.
    """

    def __init__(self, tokenizer: str, limit: int = 400_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer), limit
        self.model = self.tokenizer.model
        letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: letters.pre_tokenize_str(chr(code))[0][0] for code in range(128, ord(LATIN_END))}
        self.words: dict[str, bytes] = {}
        self.tails = {"": b""}

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        stem = chunk.rstrip(PUNCTUATION)
        word = stem.lower()
        if word.isalpha() and max(word) < LATIN_END:
            # Such a word is one piece to the tokenizer, and what follows it another.
            tail = chunk[len(stem):]
            if tail not in self.tails:
                self.tails[tail] = self._encoded(tail)
            ids = self.words.get(word)
            if ids is None:
                letters = word if word.isascii() else word.translate(self.letters)
                ids = self.words[word] = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            ids += self.tails[tail]
        else:
            ids = self._encoded(chunk)
        self[chunk] = ids
        return ids

    def of(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; each distinct chunk is looked up once."""
        if len(self) > self.limit:
            self.clear()
            self.words.clear()
            self.tails = {"": b""}
        chunks = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = chunks.flatten().dictionary_encode()
        known = [self[chunk] for chunk in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        chosen = coded.indices.to_numpy()
        lengths = sizes[chosen]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(sizes) - sizes)[chosen] - ends[:-1]
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(shift, lengths) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(chunks.value_lengths().to_numpy())])].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def tokenised(docs: DataFrame, tokenizer: str, key: str, text: str, end_id: int) -> DataFrame:
    """Per row: key, ``row`` number, ``tokens`` (little-endian 32-bit ids) and its place on the curve.

    A document's vector is the mean of one pseudo-random direction per token
    id; its direction in few dimensions, on a grid, gives the Hilbert key.
    """
    rows = docs.select(docs[key].alias("key"), F.monotonically_increasing_id().alias("row"),
                       text_of(docs[text]).alias("body"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        chunks, end = ChunkIds(tokenizer), np.array([end_id], "<u4").tobytes()
        size = max(chunks.tokenizer.get_vocab_size(), end_id + 1)
        directions = np.random.default_rng(7).standard_normal((size, DIMENSIONS)).astype(np.float32)
        for batch in batches:
            for part in range(0, len(batch), 1024):
                some = batch.slice(part, 1024)
                tokens = [ids + end for ids in chunks.of(some.column("body"))]
                vectors = np.array([directions[np.frombuffer(t, "<u4")].mean(axis=0) for t in tokens])
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
                places = hilbert_key(((vectors + 1) / 2 * ((1 << BITS) - 1)).round())
                yield pa.RecordBatch.from_arrays(
                    [some.column("key"), some.column("row"), pa.array(tokens, pa.binary()),
                     pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(places)],
                    names=["key", "row", "tokens", "n_tokens", "place"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"key {kind}, row long, tokens binary, n_tokens long, place long")


def _starts(tokens: DataFrame) -> DataFrame:
    """``row`` and ``at``: how many tokens lie before it along the curve, over all documents.

    Narrow rows are range-sorted and summed within each partition.  The driver
    sees one total per partition.
    """
    ordered = (tokens.select("place", "row", "n_tokens").repartitionByRange("place", "row")
               .sortWithinPartitions("place", "row").withColumn("part", F.spark_partition_id()))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
            if len(ends):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("part"),
                     pa.array(ends - batch.column("n_tokens").to_numpy()), pa.array(ends)],
                    names=["row", "part", "within", "end"])
                before = int(ends[-1])

    placed = stored(ordered.mapInArrow(summed, "row long, part int, within long, end long"), "curve-order")
    totals = placed.groupBy("part").agg(F.max("end").alias("total")).orderBy("part").collect()
    before = accumulate((r.total for r in totals), initial=0)
    spark = tokens.sparkSession
    offsets = spark.createDataFrame([(r.part, at) for r, at in zip(totals, before)], "part int, before long")
    return placed.join(F.broadcast(offsets), "part").select("row", (F.col("before") + F.col("within")).alias("at"))


def packed(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
           max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Documents cut and packed into sequences of ``max_tokens`` tokens, neighbours on the curve together.

    ``tokenizer`` is the text of a tokenizer file.  Each document's ids end in
    ``end_id``.  Returns one row per piece: key, ``start`` (ids of the document
    before it), ``length``, ``tokens`` (little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.  Laid end
    to end along the curve, documents are cut only where a sequence is full, so
    all sequences but the last one are full.  Null and empty texts are a single
    ``end_id``; repeated rows are packed once each; ties keep input order.
    """
    tokens = stored(tokenised(docs, tokenizer, key, text, end_id), "tokenised")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 512):
                some = batch.slice(part, 512)
                rows, starts, pieces = [], [], []
                for i, (at, ids) in enumerate(zip(some.column("at").to_pylist(), some.column("tokens").to_pylist())):
                    n = len(ids) // 4
                    cuts = [0, *range(max_tokens - at % max_tokens, n, max_tokens), n]
                    for a, b in zip(cuts, cuts[1:]):
                        rows.append(i)
                        starts.append(a)
                        pieces.append(ids[4 * a:4 * b])
                at = some.column("at").to_numpy()[rows] + np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [some.column("key").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary()),
                     some.column("n_tokens").take(pa.array(rows, pa.int64())),
                     pa.array(at // max_tokens), pa.array(at % max_tokens)],
                    names=["key", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

    kind = tokens.schema["key"].dataType.simpleString()
    pieces = (tokens.select("key", "row", "tokens", "n_tokens").join(_starts(tokens), "row")
              .select("key", "tokens", "n_tokens", "at").mapInArrow(
                  cut, f"key {kind}, start long, length long, tokens binary, doc_tokens long, "
                       "sequence_id long, offset long"))
    return pieces.withColumnRenamed("key", key)


def packing_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per piece of a document: its place in the packed sequences and a checksum of its ids."""
    return packed(docs, tokenizer).select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                                          "doc_tokens", "sequence_id", "offset")
