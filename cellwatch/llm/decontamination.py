"""Search of documents for benchmark texts, and their removal, in DataFrame operations only.

Benchmark texts are cut into windows of words.  Their hashes are broadcast as a
set, in blocks of a fixed size, and every window of the documents is looked up
in it as it is scanned.  The few that are found are then compared word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import KEY, row_key, stored, text_of

WINDOW_WORDS = 10
HASHES_AT_ONCE = 4_000_000  # some 200 MB in every executor
# ASCII characters that are no part of a word: all but digits and letters.
GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words(text: Column) -> Column:
    """The text's words, A-Z in lower case; null has none."""
    spaced = F.translate(text_of(text), ascii_uppercase + GAPS, ascii_lowercase + " " * len(GAPS))
    return F.array_remove(F.split(spaced, " "), "")  # twice as fast as a pattern


def benchmark_windows(items: DataFrame, item: str = "item_id", text: str = "text",
                      length: int = WINDOW_WORDS) -> DataFrame:
    """``(item, window)``: every run of ``length`` words of every item, or all words of a shorter one."""
    cut = items.select(items[item].alias("item"), words(items[text]).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(length))
    return (cut.select("item", "words", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"))
            .select("item", F.slice("words", F.col("at"), F.col("size")).alias("window")).distinct())


def _found(docs: DataFrame, windows: DataFrame, hashes_at_once: int) -> DataFrame:
    """``(KEY, at, window)`` of every document window that is one of ``windows``."""
    kinds = stored(windows.select("window", F.xxhash64("window").alias("hash")).distinct(), "benchmark-hashes")
    sizes = [r[0] for r in kinds.select(F.size("window")).distinct().collect()]  # at most one per length
    if not sizes:
        return docs.select(*KEY, F.lit(0).alias("at"), "words").withColumnRenamed("words", "window").where("false")
    # Unlike explode, explode_outer adds no filter that would split every text a second time.
    starts = F.when(F.size("words") >= F.col("size"), F.sequence(F.lit(1), F.size("words") - F.col("size") + 1))
    places = (docs.withColumn("size", F.explode(F.array(*map(F.lit, sizes)))).withColumn("at", F.explode_outer(starts))
              .withColumn("window", F.slice("words", F.col("at"), F.col("size"))))
    blocks = -(-kinds.count() // hashes_at_once)
    found = None
    for block in range(blocks):
        some = kinds.where(F.pmod("hash", F.lit(blocks)) == block).select("hash").distinct()
        hits = places.join(F.broadcast(some), F.xxhash64("window") == F.col("hash"), "left_semi").select(*KEY, "at", "window")
        found = hits if found is None else found.unionByName(hits)
    # Equal hashes are only a hint; this join compares the words.
    return stored(found, "benchmark-hits").join(kinds.select("window"), "window", "left_semi")


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", length: int = WINDOW_WORDS,
                   hashes_at_once: int = HASHES_AT_ONCE) -> DataFrame:
    """One row per document that holds a benchmark window: KEY, ``hit`` and ``items``.

    ``hit`` lists the places (from 1) of all words inside such windows, ``items``
    the items that those windows belong to, as sorted strings.  A window is
    ``length`` words of one item, or all words of a shorter item.  Items with a
    null text have no windows; a null item id counts as an item named by the
    empty string.  Repeated documents share their row.

    The documents are scanned once per ``hashes_at_once`` distinct windows, and
    only found windows are shuffled.
    """
    windows = stored(benchmark_windows(items, item, item_text, length), "benchmark-windows")
    cut = docs.select(*row_key(docs[key], docs[text]), words(docs[text]).alias("words"))
    found = _found(cut, windows, hashes_at_once)
    inside = F.sequence(F.col("at"), F.col("at") + F.size("window") - 1)
    hit = found.groupBy(*KEY).agg(F.array_distinct(F.flatten(F.collect_set(inside))).alias("hit"))
    names = (found.select(*KEY, "window").distinct().join(windows, "window")
             .groupBy(*KEY).agg(F.sort_array(F.collect_set(F.coalesce(F.col("item").cast("string"), F.lit("")))).alias("items")))
    return hit.join(names, KEY)


def without_benchmark_text(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                           item: str = "item_id", item_text: str = "text", length: int = WINDOW_WORDS,
                           whole_documents: bool = False) -> DataFrame:
    """``docs`` without the words inside benchmark windows, or without the documents that hold any.

    A word goes with the punctuation and white space behind it.  Documents that
    lose all their words stay, with what stood before the first one.  Null and empty texts stay
    as they are; repeated rows are treated alike.
    """
    hits = benchmark_hits(docs, items, key, text, item, item_text, length).select(
        *[F.col(k).alias(f"hit_{k}") for k in KEY], "hit")
    own = row_key(docs[key], docs[text])
    same = (own[0] == hits["hit_key_a"]) & (own[1] == hits["hit_key_b"])
    if whole_documents:
        return docs.join(hits, same, "left_anti")
    parts = F.regexp_extract_all(docs[text], F.lit(f"[^{GAP}]+[{GAP}]*"), F.lit(0))
    left = F.transform(F.array_except(F.sequence(F.lit(1), F.size(parts)), hits["hit"]), lambda at: F.get(parts, at - 1))
    body = F.when(hits["hit"].isNull(), docs[text]).otherwise(
        F.concat(F.regexp_extract(docs[text], f"^[{GAP}]*", 0), F.array_join(left, "")))
    return docs.join(hits, same, "left").select(*[(body if c == text else docs[c]).alias(c) for c in docs.columns])


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, how many lie in benchmark windows, and the items these belong to."""
    hits = benchmark_hits(docs, items)
    rows = docs.select("doc_id", *row_key(docs["doc_id"], docs["text"]), F.size(words(docs["text"])).alias("size"))
    names = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, KEY, "left").select(
        "doc_id", F.col("size").cast("long").alias("n_words"), F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.size(names).cast("long").alias("n_items"), F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("hit").isNotNull().alias("contaminated"))
