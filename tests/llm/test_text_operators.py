"""Operators on documents against brute-force versions. All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pagesift.llm import decontamination, line_templates, mixing, quality, simhash


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


ODD_ROWS = [(900, None, None), (901, "", "a"), (902, "  \n ", "a"), (None, prose(9, 30), "b"), (903, "x" * 200_000, "b")]


def test_simhash_groups_match_brute_force(spark, docs):
    base = prose(1, 400)
    near = [base.replace(" ", " zz ", 1), base + " end", base]
    rows = [(k, t, "a") for k, t in enumerate([base, *near, *(prose(s, 60) for s in range(2, 40))])]
    got = simhash.near_duplicates(docs(rows + rows[:1] + ODD_ROWS)).collect()
    assert len(got) == len(rows) + 1 + len(ODD_ROWS)
    prints = {(r["doc_id"], int(r["fingerprint"], 16)) for r in got}
    group = {i: {i} for i, _ in prints}
    for _ in group:
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = group[i] | group[j]
    assert all(r["component_id"] == min(x for x in group[r["doc_id"]] if x is not None)
               for r in got if r["doc_id"] is not None)
    kept = simhash.keep_one_of_each(docs(rows + rows[:1]))
    assert kept.columns == ["doc_id", "text", "source", "n_chars", "found"]
    assert kept.filter("doc_id = 0").count() == 1 and kept.filter("doc_id = 3").count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 6])
def test_anchors_miss_no_near_fingerprint(spark, max_bits):
    rng = random.Random(max_bits)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), max_bits):
            b ^= 1 << bit
        pairs += [(x - (1 << 64) if x >> 63 else x,) for x in {a, b}]
    found = simhash.link_fingerprints(spark.createDataFrame(pairs, "fp long"), max_bits).distinct().count()
    assert found == (300 if max_bits else 0)


def test_decontamination_matches_brute_force(spark, docs):
    item = prose(50, 14)
    short = "Only Three, words"
    rows = [(1, f"{prose(51, 20)}. {item.upper()}! {prose(52, 5)}", "a"), (2, prose(53, 40), "a"),
            (3, "before; ONLY three--words after", "b"), (4, "only three", "b"), *ODD_ROWS]
    items = spark.createDataFrame([(7, item), (8, short), (8, short), (9, None), (10, "...")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination(docs(rows), items).collect()}
    assert [got[k]["n_hit"] for k in (1, 2, 3, 4, 900, 901)] == [14, 0, 3, 0, 0, 0]
    assert got[1]["items"] == ["7"] and got[3]["items"] == ["8"]
    span = got[3]["spans"][0]
    assert rows[2][1][span["start"]:span["end"]] == "ONLY three--words"
    clean = decontamination.uncontaminated(docs(rows), items)
    assert clean.count() == len(rows) - 2 and clean.columns[-1] == "found"


def test_large_benchmark_takes_several_passes(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_ITEM_CHARS", 30)
    items = spark.createDataFrame([(k, prose(60 + k, 12)) for k in range(3)], "item_id long, text string")
    text = " ".join(prose(60 + k, 12) for k in range(3))
    got = decontamination.contamination(docs([(1, text, "a")]), items).first()
    assert (got["n_hit"], got["n_items"]) == (36, 3)


def test_recurring_lines_go_and_copies_stay(spark, docs):
    notice = "Posted by {} on day {} of this year in our travel section"
    rows = [(k, f"{prose(k, 40)}\n{notice.format(prose(k + 500, 1), k)}", "a") for k in range(6)]
    copies = [(100 + k, f"{prose(77, 30)}\n{prose(78, 30)}", "b") for k in range(5)]
    got = {r["doc_id"]: r for r in line_templates.deduplicated_lines(docs(rows + copies + ODD_ROWS)).collect()}
    assert all(got[k]["text"] == rows[k][1].split("\n")[0] for k in range(6))
    assert all(got[k]["text"] == t for k, t, _ in copies + ODD_ROWS)
    assert len(got) == len(rows + copies + ODD_ROWS)


def test_edited_copies_stay_and_short_pages_lose_shared_passages(spark, docs):
    passages = [prose(300 + k, 12) for k in range(3)]
    pages = [(k, f"{passages[k]}\n{passages[(k + 1) % 3]}\nown {prose(k, 2)}", "a") for k in range(3)]
    text = [prose(400 + k, 30) for k in range(10)]
    edited = [(100 + k, "\n".join(f"{line} {prose(k, 1)}" if n % 3 == k else line for n, line in enumerate(text)), "b")
              for k in range(3)]
    got = {r["doc_id"]: r["text"] for r in line_templates.deduplicated_lines(docs(pages + edited + edited[:1])).collect()}
    assert all(got[k] == t for k, t, _ in edited)
    assert all(got[k] == t.split("\n")[-1] for k, t, _ in pages)


def test_similar_lines_of_one_document_stay(spark, docs):
    topics = "sport politics weather".split()
    text = "\n".join(f"Write to the editor of the paper about {topic}" for topic in topics)
    assert line_templates.deduplicated_lines(docs([(1, text, "a"), (2, prose(1, 20), "a")])).filter("n_dropped > 0").isEmpty()
    # The same row three times is three documents, each a copy.
    assert line_templates.deduplicated_lines(docs([(1, text, "a")] * 3)).filter("n_dropped = 0").count() == 3


def test_short_lines_with_a_name_and_passages_of_two_documents_go(spark, docs):
    passage = prose(600, 15)
    rows = [(k, f"{prose(k, 40)}\nPosted by {prose(k + 700, 1)} on Monday", "a") for k in range(12)]
    rows += [(100 + k, f"{prose(100 + k, 40)}\n{passage}", "a") for k in range(2)]
    got = line_templates.deduplicated_lines(docs(rows)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {k: t.split("\n")[0] for k, t, _ in rows}


def test_mix_reaches_its_targets(spark, docs):
    rows = [(k, prose(k, 20 + k % 7), source) for k, source in enumerate(["a"] * 300 + ["b"] * 40 + ["c"] * 200 + [None] * 60)]
    table = docs(rows + ODD_ROWS)
    got = mixing.words_taken(table).withColumn("source", F.lit(None)).collect()
    size = {None: 0, "a": 0, "b": 0, "c": 0}
    for _, text, source in rows + ODD_ROWS:
        size[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    target, free, rest = {}, set(size), sum(size.values())
    while over := [s for s in free if rest * weights[s] / sum(weights[x] for x in free) > 3 * size[s]]:
        target |= {s: 3 * size[s] for s in over}
        free -= set(over)
        rest = sum(size.values()) - sum(target.values())
    target |= {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
    by_size = {size[s]: s for s in size}
    for s in size:
        own = [r for r in got if by_size[r["source_size"]] == s]
        assert own[0]["target"] == pytest.approx(target[s])
        assert sum(r["taken"] for r in own) == pytest.approx(target[s], abs=20)
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert mixing.mixed(table).count() == sum(r["copies"] for r in got)


def test_one_very_long_document_does_not_miss_the_target(docs):
    rows = [(k, prose(k, 2000 if k % 40 == 0 else 15 + k % 60), "abc"[k % 3]) for k in range(240)]
    for seed in range(3):
        got = mixing.words_taken(docs(rows), seed=seed).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
        assert all(r["taken"] == pytest.approx(r["target"], rel=0.03) for r in got)


def test_quality_classifier_needs_no_labels(spark, docs):
    good = [(k, ". ".join(prose(k + s, 12).capitalize() for s in range(4)) + ".", "a") for k in range(0, 600, 4)]
    poor = [(1000 + k, " ".join(w.upper() + "!!" for w in prose(k, 50).split()), "a") for k in range(25)]
    poor += [(2000 + k, " ".join(w + "$$$" for w in prose(k, 50).split()), "a") for k in range(25)]
    kept = {r["doc_id"] for r in quality.good_documents(docs(good + poor + ODD_ROWS[:3])).collect()}
    assert kept == {k for k, _, _ in good}


def test_toxic_prose_is_not_good(spark, docs):
    # The insults are made up for the test.
    clean = [(k, f"{prose(k, 30).capitalize()}. {prose(k + 900, 30).capitalize()}.", "a") for k in range(80)]
    clean += [(100, f"The clown came to the circus. {prose(100, 40).capitalize()}.", "a")]
    toxic = [(1000 + k, t.replace(" ", f" {a} ", 1) + f" You {b}.", "a") for k, ((_, t, _), (a, b)) in enumerate(zip(
        clean, [("idiot", "moron"), ("Vollidiot", "Trottel"), ("connard", "salaud"), ("gilipollas", "pendejo")] * 5))]
    poor = [(2000 + k, " ".join(w.upper() + "!!" for w in prose(k, 50).split()), "a") for k in range(20)]
    kept = {r["doc_id"] for r in quality.good_documents(docs(clean + toxic + poor)).collect()}
    assert kept == {k for k, _, _ in clean}


def test_empty_tables_give_empty_results(docs):
    none = docs([])
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    for result in (simhash.near_duplicates(none), simhash.keep_one_of_each(none), decontamination.contamination(none, items),
                   line_templates.deduplicated_lines(none), mixing.words_taken(none), mixing.mixed(none),
                   quality.quality_scores(none)):
        assert result.count() == 0


def test_copies_stay_whole_though_others_quote_their_lines(docs):
    def copy(k, edit):
        return "\n".join(prose(1000 * k + j, 14) + (" edited" if j == edit else "") for j in range(12))
    pairs = [(100 * k + edit, copy(k, edit), "s") for k in range(10) for edit in (1, 7)]
    quotes = [(10_000 + 100 * k + 10 * j + n, f"{prose(1000 * k + j, 14)}\n{prose(77_000 + 1000 * k + 10 * j + n, 30)}", "s")
              for k in range(10) for j in range(10) for n in range(3)]
    got = {r["doc_id"]: r["n_dropped"] for r in line_templates.deduplicated_lines(docs(pairs + quotes)).collect()}
    assert all(got[doc_id] == 0 for doc_id, *_ in pairs)
    assert all(got[doc_id] == 1 for doc_id, *_ in quotes)
