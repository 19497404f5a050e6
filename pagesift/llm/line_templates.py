"""Drop lines that recur across documents, found by a fixed-depth template tree.

A line's path in the tree is its number of words, its leading words, and the rest of
its words with some of them left open. Digits count as a field that varies anywhere.
Longer lines also belong to three templates that each leave a third of the words after
the leading ones open, and shorter ones to templates that leave a single word open, so
"Posted by <name> on Monday" is one template for all names. A template recurs if enough
documents have a line of it: two for a long passage without open fields, more for short
lines, and most for short lines with an open word, which differ by chance more often.

Copies of a document share its lines too, but aren't pages with boilerplate. A document is
a copy if one other document shares most of both texts, by how their lines begin, so that
edits further on do no harm. It keeps its lines; whether it stays is up to document
deduplication. All other documents lose their recurring lines, however short they are.

Copies find each other by pairs of line starts that a hash picks from each text. Documents
that merely quote some lines of a text rarely have both starts of a pair, so however many
there are, they don't come between its copies. Two texts that share 80 % of their words
miss each other once in 10,000 times, and those that barely share half once in 7 times.

A line counts once per document, empty lines are kept and count for nothing, and null
or empty texts stay as they are. Rows that repeat are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pagesift.llm.tables import bound, join_counted, written
from pagesift.session import read_table

MIN_DOCS = 3
#: Documents that make a long line recur, and a short line with an open word.
PASSAGE_DOCS = 2
OPEN_WORD_DOCS = 10
#: Share of the words of both documents in lines that begin alike, from which one is a copy of the other.
COPY_SHARE = 0.5
START_WORDS = 5
#: Words of a line for which its start counts once more.
MARK_WORDS = 10
#: Pairs of line starts by which copies find each other.
START_PAIRS = 16
LEADING_WORDS = 2
#: From this length on, a line is a passage, and its templates leave a third of it open.
PASSAGE_WORDS = 9
#: From this length on, a shorter line has templates with an open word.
MIN_OPEN_WORDS = 5
#: Kinds of templates, kept in the last two bits of their hashes.
PASSAGE, LINE, OPEN_WORD = range(3)


def masked_lines(text: Column) -> Column:
    """The words of each line of a text, with every run of digits as one sign."""
    masked = F.regexp_replace(F.regexp_replace(text, r"[\t\x0B\f\r]++", " "), r"\d++", "#")
    return F.transform(F.split(masked, "\n"), lambda line: F.filter(F.split(line, " "), lambda word: word != ""))


def template_hash(kind: int, *parts: Column) -> Column:
    return F.xxhash64(F.lit(kind), *parts).bitwiseAND(F.lit(-4)).bitwiseOR(F.lit(kind))


def line_templates(words: Column) -> Column:
    """Hashes of the templates that the words of a masked line belong to."""
    n = F.size(words)
    third = F.ceil((n - LEADING_WORDS) / 3).cast("int")

    def open_word(k: Column) -> Column:
        return template_hash(OPEN_WORD, k, F.slice(words, 1, k - 1), F.slice(words, k + 1, n))

    def open_thirds(parts: Column) -> Column:
        return F.array(template_hash(PASSAGE, n, parts), *[
            template_hash(LINE, n, *[F.lit(0) if k == left_open else parts[k] for k in range(4)]) for left_open in (1, 2, 3)])

    # Each word of a passage is hashed once, with its third.
    passage = bound(F.array(F.xxhash64(F.slice(words, 1, LEADING_WORDS)), *[
        F.xxhash64(F.slice(words, LEADING_WORDS + 1 + third * k, third)) for k in range(3)]), open_thirds)
    single = F.transform(F.sequence(F.lit(LEADING_WORDS + 1), F.greatest(n, F.lit(LEADING_WORDS + 1))), open_word)
    return (F.when(n >= PASSAGE_WORDS, passage)
            .when(n >= MIN_OPEN_WORDS, F.concat(F.array(template_hash(LINE, words)), single))
            .otherwise(F.array(template_hash(LINE, words))))


def start_marks(words: Column) -> Column:
    """Marks of how a line begins: the longer the line, the more."""
    counts = F.sequence(F.lit(0), (F.size(words) / MARK_WORDS).cast("int"))
    return bound(F.xxhash64(F.slice(words, 1, START_WORDS)), lambda start: F.transform(counts, lambda k: F.xxhash64(k, start)))


def picked_pairs(marks: Column) -> Column:
    """Hashes of pairs of marks. The more two texts share, the more of the same pairs are picked from both."""
    def pick(k: int) -> Column:
        # Flipping bits by a fixed pattern puts the marks in another order.
        return F.array_min(F.transform(marks, lambda mark: mark.bitwiseXOR(F.lit(0x5DEECE66D1234567 * (2 * k + 1) % (1 << 63)))))

    return F.array(*[F.xxhash64(F.lit(k), pick(2 * k), pick(2 * k + 1)) for k in range(START_PAIRS)])


def document_key(doc_id: Column, text: Column) -> Column:
    """Finds a document's recurring lines again."""
    return F.xxhash64(doc_id, text)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row per text with words: its hash ``text_hash``, how many documents have it (``n``), the ``key`` of
    one of them, the ``templates`` of its lines and the ``marks`` of their starts."""
    def outline(lines: Column) -> Column:
        return F.struct(F.array_distinct(F.flatten(F.transform(lines, line_templates))).alias("templates"),
                        F.array_distinct(F.flatten(F.transform(lines, start_marks))).alias("marks"))

    lines = F.filter(F.array_distinct(masked_lines(F.col("text"))), lambda words: F.size(words) > 0)
    rows = docs.select(F.xxhash64("text").alias("text_hash"), F.struct(
        document_key(F.col("doc_id"), F.col("text")).alias("key"), bound(lines, outline).alias("outline")).alias("doc"))
    texts = rows.groupBy("text_hash").agg(F.count("*").alias("n"), F.first("doc").alias("doc"))
    return texts.select("text_hash", "n", "doc.key", "doc.outline.*").filter(F.size("marks") > 0)


def near_copies(texts: DataFrame, copy_share: float) -> DataFrame:
    """Hashes of the texts that share most of their words with another text."""
    picked = written(texts.select("text_hash", F.explode(picked_pairs(F.col("marks"))).alias("pair")), "start-pairs")
    met = picked.groupBy("pair").agg(F.count("*").alias("n"), F.min("text_hash").alias("first"),
                                     F.max("text_hash").alias("last")).filter("first != last")
    pairs = (join_counted(picked, met, "pair", "n", picked.count())
             .select("text_hash", F.explode(F.array("first", "last")).alias("other"))
             .filter("text_hash != other").distinct())
    pairs = written(pairs.join(texts.select("text_hash", "marks"), "text_hash"), "likely-copies")
    others = pairs.groupBy("other").count().join(
        texts.select(F.col("text_hash").alias("other"), F.col("marks").alias("other_marks")), "other")
    shared = F.size(F.array_intersect("marks", "other_marks"))
    return (join_counted(pairs, others, "other", "count", pairs.count())
            .filter(shared >= copy_share * F.greatest(F.size("marks"), F.size("other_marks")))
            .select("text_hash").distinct())


def shared_templates(docs: DataFrame, min_docs: int = MIN_DOCS, copy_share: float = COPY_SHARE) -> DataFrame:
    """Per key of documents with recurring lines that aren't copies: the hashes of the recurring templates."""
    texts = written(distinct_texts(docs), "line-templates")
    members = texts.select("text_hash", "key", "n", F.explode("templates").alias("template"))
    counted = members.groupBy("template").agg(F.count("*").alias("n_texts"), F.sum("n").alias("n_docs"))
    kind = F.col("template").bitwiseAND(F.lit(3))
    needed = F.when(kind == PASSAGE, PASSAGE_DOCS).when(kind == LINE, min_docs).otherwise(OPEN_WORD_DOCS)
    common = written(counted.filter(F.col("n_docs") >= needed).drop("n_docs"), "recurring-templates")
    # Texts of several documents are copies.
    found = join_counted(members.filter("n = 1"), common, "template", "n_texts", members.count())
    return (found.groupBy("text_hash", "key").agg(F.collect_set("template").alias("recurring"))
            .join(near_copies(texts, copy_share), "text_hash", "left_anti").drop("text_hash"))


def without_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS, copy_share: float = COPY_SHARE) -> DataFrame:
    """Each document's row in ``doc``, its new ``text`` and how many lines were dropped (``n_dropped``)."""
    rows = docs.select(F.struct("*").alias("doc"), document_key(F.col("doc_id"), F.col("text")).alias("key"))
    joined = rows.join(shared_templates(docs, min_docs, copy_share), "key", "left")
    lines = F.split("doc.text", "\n")

    def kept(masked: Column) -> Column:
        return F.filter(lines, lambda _, k: bound(
            masked[k], lambda words: (F.size(words) == 0) | ~F.arrays_overlap("recurring", line_templates(words))))

    return (joined.withColumn("kept", F.when(F.col("recurring").isNotNull(), bound(masked_lines(F.col("doc.text")), kept)))
            .select("doc", F.coalesce(F.array_join("kept", "\n"), "doc.text").alias("text"),
                    F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("n_dropped")))


def deduplicated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, copy_share: float = COPY_SHARE) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without recurring lines, and ``n_dropped``."""
    return without_recurring_lines(docs, min_docs, copy_share).select("doc.doc_id", "text", "n_dropped")


def drop_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return deduplicated_lines(read_table(spark, data_dir, "documents"))
