"""Find secrets in text and tell them from look-alikes with a random forest.

Patterns propose candidates: credentials in URLs, values assigned to names, and long strings without spaces. A
random forest then decides by a candidate's length, how its characters follow each other, how
much of it dictionary words cover, and what the path and the words around it say. It learns from
labelled findings, so checksums, identifiers and placeholders that a pattern can't exclude are
removed. Findings give places, not values.

Null and empty texts have no candidates, a null path says nothing, and rows that repeat have
findings of their own.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

#: What stands before "@" in a URL, without the user if there's a password; a value after a name, which may have dots,
#: and "=" or ":"; or any long run of characters that keys are made of.
CANDIDATE = re.compile(r"""://(?:[^\s/:@"']*+:)?+([^\s/@"']++)@|(?<![\w/+.-])(?:
    \.*+[A-Za-z_][\w.-]{0,80}+["']?\s*+(?:=|:(?!//))\s*+["']?([\w/+.~!@$%^&*-]{8,}={0,2})|([\w/+-]{20,}={0,2}))""", re.X)
WORD = re.compile(r"[A-Za-z]+")
#: Words that names, placeholders and code are made of.
DICTIONARY = frozenset("""access account admin api app auth base build cache change changeme client code config count current
    data database default demo dummy email enter example false file first from get group hash here host http https id index
    insert item key last link list load local login main manager me message model my name new node none null number object
    page password path placeholder port private process product public read request response sample secret server service
    session set some start string system test text time token true type update url user value version with word write your
    """.split())
#: Neighbouring words that go with secrets, and those that go with other long values.
SECRET_WORDS = frozenset("apikey api auth bearer credential credentials key passphrase passwd password private pwd secret token".split())
OTHER_WORDS = frozenset("build checksum commit digest etag fingerprint hash id image md revision sha sum uuid version".split())
SAMPLE_PATHS = frozenset("demo doc docs example examples fixture fixtures mock sample samples spec test tests".split())
NEAR_CHARS = 60


def features(value: str, before: str, after: str, path: str) -> list[float]:
    """What the forest sees of a candidate."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    steps = Counter(zip(kinds, kinds[1:]))
    n_steps = max(1, len(value) - 1)
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    # Words in camel case and snake case count singly.
    parts = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)]
    letters = value.lower()
    vowels = sum(letters.count(v) for v in "aeiou")
    near = [[w.lower() for w in WORD.findall(text)] for text in (before, after)]
    path_words = {w.lower() for w in WORD.findall(path)}
    return [float(x) for x in (
        len(value), entropy, entropy / math.log2(max(2, len(value))),
        *(steps[a, b] / n_steps for a in "dulo" for b in "dulo"),
        sum(a == b for a, b in zip(value, value[1:])) / n_steps,
        sum(len(w) for w in parts if w in DICTIONARY) / len(value), vowels / len(value),
        all(c in "0123456789abcdefABCDEF" for c in value), value.count("-") / len(value), value.count("/") / len(value),
        any(w in SECRET_WORDS for w in near[0][-4:]), any(w in OTHER_WORDS for w in near[0][-4:]),
        any(w in SECRET_WORDS for w in near[1][:3]), any(w in OTHER_WORDS for w in near[1][:3]),
        bool(path_words & SAMPLE_PATHS))]


def candidates(text: str | None, path: str | None) -> list[dict]:
    """Place and features of every candidate in a text."""
    out = []
    for found in CANDIDATE.finditer(text or ""):
        start, end = found.span(found.lastindex)
        out.append({"start": start, "end": end, "features": features(
            text[start:end], text[max(0, start - NEAR_CHARS):start], text[end:end + NEAR_CHARS], path or "")})
    return out


CANDIDATES = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType()),
                                   StructField("features", ArrayType(DoubleType()))]))


@F.arrow_udf(CANDIDATES)
def candidates_of(texts: pa.Array, paths: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("features", pa.list_(pa.float64()))]))
    return pa.array((candidates(t.as_py(), p.as_py()) for t, p in zip(texts, paths)), kind)


def proposed(texts: DataFrame, path: str) -> DataFrame:
    """One row per candidate: the text's row in ``doc``, ``start``, ``end`` and ``features``."""
    return (texts.select(F.struct("*").alias("doc"), F.explode(candidates_of("text", F.col(path).cast("string"))).alias("found"))
            .select("doc", "found.start", "found.end", array_to_vector("found.features").alias("features")))


def train(findings: DataFrame, trees: int = 40, depth: int = 8) -> RandomForestClassificationModel | None:
    """Fit the forest to labelled findings; None if there are none.

    Each row has ``text``, ``path``, the finding's ``value_start`` in the text, and ``is_secret``.
    """
    rows = (proposed(findings, "path").filter("start = doc.value_start")
            .select("features", F.col("doc.is_secret").cast("double").alias("label")))
    if rows.isEmpty():
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows)


def scan(docs: DataFrame, model: RandomForestClassificationModel | None, path: str = "path") -> DataFrame:
    """One row per candidate: ``doc_id``, ``start`` and ``end`` in the text, ``score`` and ``is_secret``.

    Null and empty texts have no candidates, and rows that repeat are scanned each. Without a forest, every
    candidate passes for a secret, with score 1.
    """
    found = proposed(docs.select("doc_id", "text", path), path)
    if model is None:
        return found.select("doc.doc_id", "start", "end", F.lit(1.0).alias("score"), F.lit(True).alias("is_secret"))
    judged = model.transform(found)
    score = vector_to_array("probability")[1]
    return judged.select("doc.doc_id", "start", "end", score.alias("score"), (score >= 0.5).alias("is_secret"))
