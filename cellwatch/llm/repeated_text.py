"""Removal of long repeated substrings over a whole collection, exact to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellwatch.llm.anchors import anchored_runs
from cellwatch.llm.column_bwt import repeated_starts
from cellwatch.llm.storage import KEY, row_key, stored

WIDTH = 400
PASSAGE_WORDS = 51
PASSAGE_WIDTH = 200  # bytes; so many words have more unless they are very short
HEAVY_ANCHOR = 20_000
STRINGS_AT_ONCE = 20_000
RUN = ["anchor", "digest"]
PLACE = [*KEY, "start"]
REMOVED = "n_bytes long, kept binary, spans array<struct<start: bigint, end: bigint>>"


def _runs(rows: DataFrame, width: int) -> DataFrame:
    """Every window of every text, as runs of windows with one anchor, and a digest of the run's bytes."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 1024):
                some = batch.slice(part, 1024)
                owners, columns = [], [[] for _ in range(5)]
                for i, body in enumerate(some.column("body")):
                    data = body.as_buffer()
                    if data is None or data.size < width:
                        continue
                    whole = memoryview(data)
                    for start, count, lead, anchor in anchored_runs(np.frombuffer(data, np.uint8), width):
                        ends = (start + count + width - 1).tolist()
                        digest = np.fromiter((xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(start.tolist(), ends)),
                                             np.uint64, len(start))
                        for column, values in zip(columns, (start, count, lead, anchor, digest.view(np.int64))):
                            column.append(values)
                        owners.append(np.full(len(start), i))
                if owners:
                    owner = pa.array(np.concatenate(owners))
                    start, count, lead, anchor, digest = map(np.concatenate, columns)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("key_a").take(owner), some.column("key_b").take(owner), pa.array(start),
                         pa.array(count.astype(np.int32)), pa.array(lead.astype(np.int32)), pa.array(anchor),
                         pa.array(digest)], names=[*KEY, "start", "count", "lead", *RUN])

    return rows.mapInArrow(scanned, "key_a long, key_b long, start long, count int, lead int, anchor long, digest long")


def _strings(rows: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The bytes of the wanted runs, read from the texts that hold them.

    Takes ``rows`` with all columns, so that Spark deals the texts out once for
    this and for the removal.
    """
    lists = wanted.groupBy(*KEY).agg(F.collect_list(F.struct("start", "count", "lead", *RUN)).alias("runs"))

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                some = batch.slice(part, 256)
                runs, lengths = some.column("runs").flatten(), some.column("runs").value_lengths().to_numpy()
                starts = runs.field("start").to_numpy()
                ends = starts + runs.field("count").to_numpy() + width - 1
                owners = np.repeat(np.arange(len(some)), lengths)
                bodies = [memoryview(body.as_buffer()) for body in some.column("body")]
                strings = [bytes(bodies[i][a:b]) for i, a, b in zip(owners.tolist(), starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [runs.field("anchor"), *(some.column(k).take(pa.array(owners)) for k in KEY), runs.field("start"),
                     runs.field("digest"), runs.field("lead"), pa.array(strings, pa.binary())],
                    names=["anchor", *PLACE, "digest", "lead", "string"])

    return rows.join(lists, KEY).select("row", *KEY, "body", "runs").mapInArrow(
        taken, "anchor long, key_a long, key_b long, start long, digest long, lead int, string binary")


def _ranges(anchor: np.ndarray, digest: np.ndarray, starts: list[np.ndarray]) -> pa.RecordBatch:
    """Rows (anchor, digest, low, high) for each stretch of successive starts."""
    owner = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
    start = np.concatenate([*starts, np.empty(0, np.int64)]).astype(np.int64)
    breaks = (np.diff(start) != 1) | (np.diff(owner) != 0)
    low = np.flatnonzero(np.concatenate([[True], breaks])[:len(start)])
    high = np.flatnonzero(np.concatenate([breaks, [True]])[:len(start)])
    return pa.RecordBatch.from_arrays([pa.array(anchor[owner[low]]), pa.array(digest[owner[low]]),
                                       pa.array(start[low]), pa.array(start[high])], names=[*RUN, "low", "high"])


def _compared(strings: DataFrame, width: int, keep_first: bool) -> DataFrame:
    """Stretches of windows that another string with the same anchor also holds, by column-wise transform.

    With ``keep_first`` those that a string from an earlier place holds.
    """

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []

        def ranges(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
            anchor, digest, lead, string = zip(*rows)
            return _ranges(np.array(anchor, np.int64), np.array(digest, np.int64),
                           repeated_starts(list(string), list(lead), width, keep_first))

        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in (*RUN, "lead", "string"))):
                if len(held) >= STRINGS_AT_ONCE and held[-1][0] != row[0]:
                    yield ranges(held)
                    held = []
                if not held or held[-1][:2] != row[:2]:
                    held.append(row)
        if held:
            yield ranges(held)

    return strings.repartition("anchor").sortWithinPartitions("anchor", *PLACE, "digest").mapInArrow(
        transformed, "anchor long, digest long, low long, high long")


def _counted(strings: DataFrame, width: int, keep_first: bool) -> DataFrame:
    """The same stretches for anchors with very many different strings: each window is counted by its hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                string = batch.column("string")[i].as_py()
                starts = range(len(string) - width + 1)
                digests = [xxhash.xxh3_128_digest(string[a:a + width]) for a in starts]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).take(pa.array([i] * len(starts))) for name in (*RUN, *PLACE)),
                     pa.array(starts, pa.int64()), pa.array(digests, pa.binary())], names=[*RUN, *PLACE, "low", "window"])

    each = strings.dropDuplicates(RUN).mapInArrow(
        windows, "anchor long, digest long, key_a long, key_b long, start long, low long, window binary")
    repeated = each.groupBy("window").agg(F.count("*").alias("count"), F.min(F.struct(*PLACE)).alias("first")).where("count > 1")
    found = each.join(repeated, "window")
    if keep_first:
        found = found.where(F.struct(*PLACE) != F.col("first"))
    return found.select(*RUN, "low", F.col("low").alias("high"))


def _long_enough(data: memoryview, spans: list[tuple[int, int]], least_words: int) -> list[tuple[int, int]]:
    """The spans that touch so many words, without the words that they cut at their ends."""
    found = []
    for a, b in spans:
        part = bytes(data[a:b])
        if len(part.split()) < least_words:
            continue
        cut_before = a > 0 and not bytes(data[a - 1:a]).isspace()
        cut_after = b < len(data) and not bytes(data[b:b + 1]).isspace() and not part[-1:].isspace()
        if cut_before:
            rest = part if part[:1].isspace() else part[len(part.split(None, 1)[0]):]
            a = b - len(rest.lstrip())  # white space stays between the words on either side
        if cut_after:
            b -= len(part.rsplit(None, 1)[-1])
        if a < b:
            found.append((a, b))
    return found


def _removed(batches: Iterator[pa.RecordBatch], width: int, least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 256):
            some = batch.slice(part, 256)
            kept, spans, sizes = [], [], []
            for body, marks in zip(some.column("body"), some.column("marks")):
                data, own = memoryview(body.as_buffer() or b""), []
                if marks.is_valid and len(marks):
                    low, high = (marks.values.field(n).to_numpy() for n in ("low", "high"))
                    order = np.argsort(low, kind="stable")
                    low, end = low[order], np.maximum.accumulate(high[order] + width)
                    opens = np.concatenate([[True], low[1:] > end[:-1]])
                    own = list(zip(low[opens].tolist(), end[np.append(opens[1:], True)].tolist()))
                if least_words:
                    own = _long_enough(data, own, least_words)
                edges = [0, *(edge for span in own for edge in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])) if body.is_valid else None)
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in own])
            yield pa.RecordBatch.from_arrays(
                [some.column("row"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["row", "n_bytes", "kept", "spans"])


def repeated_text(docs: DataFrame, text: str = "text", width: int = WIDTH, heavy: int = HEAVY_ANCHOR,
                  keep_first: bool = False, least_words: int = 0) -> DataFrame:
    """Every row with the bytes that are left once repeated text is gone.

    A byte goes if it lies in a string of ``width`` bytes that also starts
    anywhere else in the collection, the same text included; all copies go.
    With ``keep_first`` the copy in one document stays, the same one for all of
    a passage, and repeated rows are no copies of each other.  With
    ``least_words`` only stretches of so many words go, and words that a
    stretch cuts stay whole.
    Returns ``row`` (the row's other columns), ``n_bytes``, ``kept`` (bytes
    left) and ``spans`` (start and end of each stretch removed).  Texts are
    UTF-8.  A null text has no bytes and stays null; repeated rows are copies
    like any others.

    Each window of ``width`` bytes has a content-defined anchor, so equal
    windows meet under one key, and windows that share an anchor travel as one
    run.  Runs with equal bytes are counted, not compared.  Runs that share an
    anchor but differ are compared once per distinct run, by a column-wise
    Burrows-Wheeler transform with common prefixes.  An anchor with more than
    ``heavy`` distinct runs has its windows counted one by one over the
    cluster instead, with the same result.
    """
    others = F.struct(*[docs[c] for c in docs.columns if c != text])
    rows = docs.select(others.alias("row"), *row_key(F.xxhash64(others), docs[text]),
                       docs[text].cast("binary").alias("body"))
    runs = stored(_runs(rows.select(*KEY, "body"), width), "text-runs")
    kinds = stored(runs.groupBy(*RUN).agg(F.count("*").alias("copies"), F.min(
        F.struct(*KEY, "start", "count", "lead")).alias("one")), "distinct-runs")
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("n_kinds")).where("n_kinds > 1")
    wanted = kinds.join(shared, "anchor").select("one.*", *RUN, (F.col("n_kinds") > heavy).alias("crowded"))
    found = _compared(_strings(rows, wanted.where("not crowded"), width), width, keep_first)
    if not wanted.where("crowded").isEmpty():
        found = found.unionByName(_counted(_strings(rows, wanted.where("crowded"), width), width, keep_first))
    first = F.struct(*[F.col(f"one.{name}").alias(name) for name in PLACE])
    whole = kinds.where("copies > 1").select(*RUN, F.lit(0).cast("long").alias("low"),
                                             (F.col("one.count") - 1).cast("long").alias("high"), first.alias("first"))
    marked = runs.select(*PLACE, *RUN).join(whole.unionByName(found, allowMissingColumns=True), RUN)
    if keep_first:
        marked = marked.where(F.col("first").isNull() | (F.col("first") != F.struct(*PLACE)))
    marks = (marked.groupBy(*KEY).agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"),
                                                       (F.col("start") + F.col("high")).alias("high"))).alias("marks")))
    joined = rows.join(marks, KEY, "left").select("row", "body", "marks")
    schema = StructType([rows.schema["row"], *StructType.fromDDL(REMOVED)])
    return joined.mapInArrow(lambda batches: _removed(batches, width, least_words), schema)


def _text(kept: Column) -> Column:
    """Kept bytes as text; a character that a cut has split is dropped."""
    body = kept.cast("string")
    return F.when(F.is_valid_utf8(body), body).otherwise(F.regexp_replace(F.make_valid_utf8(body), "\ufffd", ""))


def without_repeated_text(docs: DataFrame, text: str = "text", width: int = WIDTH, keep_first: bool = False,
                          least_words: int = 0) -> DataFrame:
    """``docs`` with repeated text cut out of the text column; texts of which only white space is left go.

    A cut may fall within a character, whose bytes are then dropped.  Null and
    empty texts stay as they are.
    """
    left = repeated_text(docs, text, width, keep_first=keep_first, least_words=least_words).where(
        (F.size("spans") == 0) | _text(F.col("kept")).rlike(r"\S"))
    return left.select(*[(_text(F.col("kept")) if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])


def without_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` in which every passage of over 50 words stays in one document only.

    Passages of fewer than PASSAGE_WIDTH bytes stay, however many words they have.
    """
    return without_repeated_text(docs, text, PASSAGE_WIDTH, keep_first=True, least_words=PASSAGE_WORDS)


def repeated_text_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and stretches removed as repeated, a hash of what is left, and that as text."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return repeated_text(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"), _text(F.col("kept")).alias("text"))
