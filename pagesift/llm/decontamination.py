"""Find passages of a benchmark in documents with one Aho-Corasick automaton.

Texts are normalised to their words: A-Z in lower case, everything else in ASCII
but digits and letters separates. Each benchmark item gives all its windows of
consecutive words (a short item is one window); all windows form one automaton,
which passes over a document once. A match's place in the normalised text leads to
the words it covers and from there to their place in the original text.

Null and empty texts have no words and match nothing. Items without an id are found
like others and count as one item with an empty id; repeated items count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pagesift.llm.tables import written
from pagesift.session import read_table

#: What separates words once A-Z are in lower case.
BETWEEN_WORDS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW_WORDS = 10
#: Code points of benchmark text in one automaton; a larger benchmark takes several passes.
MAX_ITEM_CHARS = 4_000_000

#: Hit words as runs (first and last word, start and end in the original text), and the items found.
FOUND = ("struct<n_words: bigint, runs: array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>, "
         "items: array<string>>")
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")]))),
    ("items", pa.list_(pa.string()))])


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def normalised(lower: str) -> str:
    """The words of a text in ASCII lower case, with one space before, between and after them."""
    return f" {BETWEEN_WORDS.sub(' ', lower).strip(' ')} "


def build_automaton(items: list[tuple[str, str]], window_words: int) -> tuple[ahocorasick.Automaton, list[set[str]]]:
    """An automaton of all windows of the items, and the items that hold each window."""
    holders: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        words = normalised(lower_ascii(text)).split(" ")[1:-1]
        if words != [""]:
            for at in range(max(1, len(words) - window_words + 1)):
                holders.setdefault(tuple(words[at:at + window_words]), set()).add(item)
    automaton = ahocorasick.Automaton()
    for k, window in enumerate(holders):
        automaton.add_word(f" {' '.join(window)} ", (k, len(window)))
    automaton.make_automaton()
    return automaton, list(holders.values())


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def find_windows(text: str | None, earlier: dict | None, automaton: ahocorasick.Automaton,
                 holders: list[set[str]]) -> dict:
    """Add the matches of one document to those that ``earlier`` passes found."""
    lower = lower_ascii(text or "")
    joined = normalised(lower)
    n_words = joined.count(" ") - 1 if joined != "  " else 0
    runs = [(r["first"], r["last"]) for r in earlier["runs"]] if earlier else []
    items = set(earlier["items"]) if earlier else set()
    matches = list(automaton.iter(joined)) if n_words and len(automaton) else []
    if not matches:
        return earlier or {"n_words": n_words, "runs": [], "items": []}
    spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32)
    for end, (k, length) in matches:
        last = int(np.searchsorted(spaces, end)) - 1
        runs.append((last - length + 1, last))
        items |= holders[k]
    starts, at = [], 0
    for gap in BETWEEN_WORDS.finditer(lower):
        if gap.start() > at:
            starts.append((at, gap.start()))
        at = gap.end()
    if at < len(lower):
        starts.append((at, len(lower)))
    return {"n_words": n_words, "items": sorted(items),
            "runs": [{"first": a, "last": b, "start": starts[a][0], "end": starts[b][1]} for a, b in merged(runs)]}


def benchmark_parts(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items, in parts that one automaton can hold; at least one part."""
    part, room = [], MAX_ITEM_CHARS
    rows = benchmark.filter("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for item, text in rows.toLocalIterator():
        if part and len(text) > room:
            yield part
            part, room = [], MAX_ITEM_CHARS
        part.append((item, text))
        room -= len(text)
    yield part


def finder(spark: SparkSession, part: list[tuple[str, str]], window_words: int):
    """A column function (text, found so far) that adds the matches with some items."""
    items = spark.sparkContext.broadcast(part)

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton, holders = build_automaton(items.value, window_words)
        for texts, found in batches:
            yield pa.array((find_windows(t.as_py(), f.as_py(), automaton, holders)
                            for t, f in zip(texts, found)), FOUND_ARROW)

    return find


def matches(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each document's row in column ``doc`` and what was found in its ``text`` in column ``found``."""
    spark = docs.sparkSession
    out = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(FOUND).alias("found"))
    for k, part in enumerate(benchmark_parts(benchmark)):
        if k:
            out = written(out, "benchmark-matches")
        out = out.withColumn("found", finder(spark, part, window_words)("doc.text", "found"))
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: words, hit words, items found and the hit spans of the original text."""
    n_hit = F.aggregate("found.runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return matches(docs, benchmark, window_words).select(
        F.col("doc.doc_id").alias("doc_id"), F.col("found.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.size("found.runs") > 0).alias("contaminated"), F.col("found.items").alias("items"),
        F.transform("found.runs", lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end")))
        .alias("spans"))


def uncontaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window, rows unchanged."""
    return matches(docs, benchmark, window_words).filter(F.size("found.runs") == 0).select("doc.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
