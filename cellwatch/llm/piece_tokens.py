"""Encoding and decoding with SentencePiece merge models.

The encoder keeps, for every prefix of a text, the one token that its encoding
ends in.  An automaton gives the tokens that end at each place; a candidate is
right if the token before it stays apart from it.  The ids are then read off
from the end.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import text_of

SPACE = "▁"
NORMAL, BYTE = 1, 6


class PieceModel:
    """A SentencePiece model of merge type, read from its file's bytes.

    Handles models that leave text as it is but for the space mark, put one
    space first, fall back to bytes for unknown characters, and have no piece
    with a space after another character; others raise ValueError.
    """

    def __init__(self, model: bytes, limit: int = 400_000):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trainer = proto.normalizer_spec, proto.trainer_spec
        pieces = [(piece.piece, piece.type) for piece in proto.pieces]
        if (trainer.model_type != trainer.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not (rules.add_dummy_prefix and rules.escape_whitespaces and trainer.byte_fallback)
                or any(SPACE in text.lstrip(SPACE) or kind not in (1, 2, 3, BYTE) for text, kind in pieces)):
            raise ValueError("this kind of SentencePiece model is not supported")
        self.begin, self.end = trainer.bos_id, trainer.eos_id
        self.pieces = [text for text, _ in pieces]
        self.normal = {text: i for i, (text, kind) in enumerate(pieces) if kind == NORMAL}
        self.bytes = {int(text[3:5], 16): i for i, (text, kind) in enumerate(pieces) if kind == BYTE}
        self.byte_of = {i: byte for byte, i in self.bytes.items()}
        self.limit, self.known = limit, {}
        scores = [piece.score for piece in proto.pieces]
        # Runs of spaces merge after everything else, in a way of their own.
        self.runs = {len(text): i for text, i in self.normal.items() if text.startswith(SPACE * 2)}
        if any(self.pieces[i].strip(SPACE) or scores[i] > min(scores) for i in self.runs.values()):
            raise ValueError("this kind of SentencePiece model is not supported")
        self.runs[1] = self.normal[SPACE]
        self._order_merges(scores)
        self.automaton = ahocorasick.Automaton()
        for text, i in self.normal.items():
            if i in self.rank:
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}

    def _order_merges(self, scores: list[float]) -> None:
        """Give each piece its place in the merge order and the pair that it is merged from."""
        self.rank = {i: -1 for text, i in self.normal.items() if len(text) == 1}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        longer = [(-scores[i], len(text), i, text) for text, i in self.normal.items()
                  if len(text) > 1 and i not in self.runs.values()]
        for place, (_, _, i, text) in enumerate(sorted(longer)):
            for cut in range(1, len(text)):
                pair = self.normal.get(text[:cut]), self.normal.get(text[cut:])
                if pair[0] in self.rank and pair[1] in self.rank and self._stay_apart(*pair, place):
                    self.rank[i], self.parts[i], self.merged[pair] = place, pair, i
                    break

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge reaches over the border between two tokens before the merge ``until``.

        Undoes the later of the two tokens' merges step by step.  Of equal
        merges the leftmost comes first.
        """
        rank = self.rank
        while True:
            over = self.merged.get((left, right))
            if over is not None and rank[over] < until:
                return False
            if rank[left] > rank[right]:
                until, left = rank[left], self.parts[left][1]
            elif rank[right] >= 0:
                until, right = rank[right] + 1, self.parts[right][0]
            else:
                return True

    def _spaces(self, count: int) -> list[int]:
        """Ids of so many single spaces: the leftmost pair that forms a piece merges first."""
        sizes: list[int] = []
        for _ in range(count):
            size = 1
            while sizes and sizes[-1] + size in self.runs:
                size += sizes.pop()
            sizes.append(size)
        return [self.runs[size] for size in sizes]

    def _unit(self, text: str) -> bytes:
        """Ids of a stretch that starts with spaces and has none after that."""
        last: list[tuple[int, int] | None] = [None] * len(text)
        apart = self.apart
        for end, token in self.automaton.iter(text):
            if last[end] is not None:
                continue
            before = end - token[1]
            if before >= 0 and last[before] is not None:
                pair = last[before][0], token[0]
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self._stay_apart(*pair, len(self.pieces))
                if not fits:
                    continue
            last[end] = token
        ids, at = [], len(text) - 1
        while at >= 0:
            token = last[at]
            if token is None:
                ids += [self.bytes[byte] for byte in reversed(text[at].encode())]
                at -= 1
            else:
                ids.append(token[0])
                at -= token[1]
        ids.reverse()
        if text.startswith(SPACE * 2):
            alone = next((i for i, piece in enumerate(ids) if piece != self.runs[1]), len(ids))
            ids[:alone] = self._spaces(alone)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers, with begin and end ids."""
        if len(self.known) > self.limit:
            self.known.clear()
            self.apart.clear()
        known, found = self.known, []
        plain = not (text[:1] == " " or "  " in text or SPACE in text)
        units = text.split(" ") if plain else [
            unit[1:] for unit in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
        for unit in units if text else []:
            ids = known.get(unit)
            if ids is None:
                ids = self._unit(SPACE + unit)
                if len(unit) <= 64:
                    known[unit] = ids
            found.append(ids)
        return array("I", [self.begin]).tobytes() + b"".join(found) + array("I", [self.end]).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that form no character become U+FFFD each."""
        if not hasattr(self, "surfaces"):
            self.surfaces = [text.replace(SPACE, " ").encode() if text in self.normal else b"" for text in self.pieces]
            for i, byte in self.byte_of.items():
                self.surfaces[i] = bytes([byte])
        text = b"".join(map(self.surfaces.__getitem__, memoryview(ids).cast("I")))
        try:
            found = text.decode()
        except UnicodeDecodeError:
            found = re.sub("[\udc80-\udcff]", "\ufffd", text.decode("utf-8", "surrogateescape"))
        return found.removeprefix(" ")


def piece_tokens(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, ``tokens`` (little-endian 32-bit ids, begin and end included) and ``decoded`` text.

    ``model`` holds the bytes of a model file.  Null counts as empty; repeated
    rows are encoded alike.
    """
    rows = docs.select(docs[key].alias("key"), text_of(docs[text]).alias("body"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model)
        for batch in batches:
            for part in range(0, len(batch), 512):
                some = batch.slice(part, 512)
                tokens = [pieces.encode(body) for body in some.column("body").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [some.column("key"), pa.array(tokens, pa.binary()), pa.array(map(pieces.decode, tokens), pa.string())],
                    names=["key", "tokens", "decoded"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"key {kind}, tokens binary, decoded string").withColumnRenamed("key", key)


def piece_token_report(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: the number of ids, and hashes of the ids and of the text decoded from them."""
    return piece_tokens(docs, model).select(
        "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
