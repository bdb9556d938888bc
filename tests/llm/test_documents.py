"""Quality rules, near-duplicates, decontamination and mixing against plain-Python versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeloom.llm import decontaminate, mixing, neardup, quality
from tests.llm.helpers import DOCS, documents, prose, shingle_set, words

# Made-up texts with odd white space, repeats, symbols and no words at all.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one two", "a b c a b c", "x\x0by\x0cz\r\nx", "#tag $5 *|* <b>", "l1\nl1\n\nl1 \n", "é è   ü",
    prose(1, 60), "a b " * 60, (prose(2, 12) + "\n") * 8, prose(3, 3000), "$ " * 70 + prose(4, 70), "ABC DEF GHI " * 3 + prose(5, 80),
]


def repeated(w: list[str]) -> int:
    runs = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
    return len({k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)})


def test_quality_measures_match_plain_python(spark):
    docs = documents(spark, list(enumerate(ODD_TEXTS)))
    found = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    for k, text in enumerate(ODD_TEXTS):
        w, q = words(text), found[k]["quality"]
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert (q["n_words"], q["word_chars"]) == (len(w), sum(map(len, w))), k
        assert q["n_symbols"] == sum(c in "#*$%&|<>" for c in text or ""), k
        assert (q["n_dup_lines"], q["n_repeat_words"]) == (len(lines) - len(set(lines)), repeated(w)), k
        failed = len(w) < 50 or 100 * repeated(w) > 50 * len(w)
        assert found[k]["base_failed"] == failed, k
        assert not (failed and found[k]["kept"]), k
    assert found[10]["kept"] and found[13]["kept"] and not found[14]["kept"]


def test_repeated_lines_weigh_by_their_length(spark):
    # Made-up texts: three lines of which a short one comes twice, and prose with one line ten times.
    clean, junk = f"w1 w2\n{prose(20, 120)}\nw1 w2", prose(21, 100) + ("\n" + prose(22, 8)) * 10
    docs = documents(spark, [(1, clean), (2, junk)])
    found = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    assert found[1]["quality"]["n_dup_lines"] == 1 and found[1]["quality"]["dup_line_chars"] == 5
    assert found[1]["kept"] and not found[2]["base_failed"] and not found[2]["kept"]


def test_rule_order_changes_no_verdict(spark):
    measured = quality.measured_texts(documents(spark, list(enumerate(ODD_TEXTS)))).cache()
    rules = quality.prose_rules(F.col("quality"), F.coalesce("text", F.lit("")))
    kept = [
        sorted(r[0] for r in measured.where(quality.rejected_by(rules, order).isNull()).select("doc_id").collect())
        for order in (list(rules), list(rules)[::-1])
    ]
    assert kept[0] == kept[1]
    costs = [quality.RuleCost("slow", 2.0, 0.5), quality.RuleCost("fast", 0.1, 0.2), quality.RuleCost("idle", 0.1, 0.0)]
    assert quality.cascade_order(costs) == ["fast", "slow", "idle"]


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {k: shingle_set(t, size) for k, t in texts.items()}
    root = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


@pytest.mark.parametrize("size", [2, 5])
def test_duplicate_groups_match_all_pairs(spark, size):
    texts: dict[int, str | None] = {0: None, 1: "", 2: "  ", 3: "one", 4: "ONE", 5: "one two"}
    for k in range(12):
        texts[100 + k] = prose(k, 150)
        texts[200 + k] = prose(k, 150).upper() if k % 3 == 0 else prose(k, 150) + " " + prose(50 + k, 3 * k)
    chain = prose(99, 200).split()  # each text is close to the next only
    for k in range(10):
        texts[300 + k] = " ".join(chain[8 * k : 8 * k + 120])
    found = neardup.duplicate_groups(documents(spark, list(texts.items())), shingle_words=size).collect()
    expected = components(texts, size, 80)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {k: len(shingle_set(t, size)) for k, t in texts.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_groups_of_copies_keep_one(spark):
    base = prose(7, 120).split()
    rows = [(k, " ".join(base)) for k in range(300)]
    rows += [(1000 + k, " ".join([*base[:k % 110], f"own{k}", *base[k % 110 + 1 :]])) for k in range(300)]
    rows += [(5000, prose(8, 120))]
    kept = neardup.without_near_duplicates(documents(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 5000]


def test_leaks_are_found_and_clean_documents_are_not(spark):
    items = [(k, prose(1000 + k, 30 + 7 * k)) for k in range(6)] + [(6, None), (7, "too short"), (8, prose(1000, 30))]
    changed = items[3][1].split()
    changed[20] = "other"
    rows = [
        (0, prose(1, 400)), (1, None), (2, ""), (3, prose(2, 200) + "\n" + items[0][1].upper() + ".\n" + prose(3, 300)),
        (4, items[2][1]), (5, prose(4, 90) + " " + " ".join(changed) + " " + prose(5, 90)), (6, "too short"),
        (7, prose(6, 9000) + " " + items[5][1]),
    ]
    docs = documents(spark, rows).withColumn("item", F.lit("own column"))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: sorted(x["item"] for x in r["leaks"]) for r in decontaminate.with_leaks(docs, table).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [0, 8], 4: [2], 5: [3], 6: [], 7: [5]}
    clean = decontaminate.without_leaks(docs, table)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [0, 1, 2, 6]
    assert decontaminate.without_leaks(docs, table.limit(0)).count() == len(rows)


def test_targets_are_shared_by_weight_and_bounded():
    assert mixing.shared_targets([100, 100, 100], [1, 2, 3], 300, 3) == pytest.approx([50, 100, 150])
    assert mixing.shared_targets([10, 1000, 0], [3, 1, 2], 1010, 3) == pytest.approx([30, 980, 0])


def test_mix_comes_near_its_targets(spark):
    sources = ["a", "b", "é", None]
    rows = [(k, prose(k, 5 + k * 7 % 60), "en", sources[0 if k % 3 else k // 3 % 4]) for k in range(1200)]
    docs = documents(spark, [*rows, (5000, None, "en", "a"), (5001, "", None, None)])
    plan = mixing.planned_copies(docs).collect()
    assert len(plan) == 1202
    for name in sources:
        own = [r for r in plan if r["source"] == name]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert taken == pytest.approx(own[0]["target"], rel=0.02, abs=70)
    assert max(r["copies"] for r in plan) <= 3
    again = {(r["id"], r["copies"]) for r in mixing.planned_copies(docs.repartition(3)).collect()}
    assert again == {(r["id"], r["copies"]) for r in plan}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)


def plain_copies(rows: list[tuple], targets: dict[str | None, float], seed: int) -> Counter:
    """How often each (doc_id, source, size) is taken, in all its rows: every row laid end to end within its source."""
    offset, taken = random.Random(seed).random(), Counter()
    for name in {r[1] for r in rows}:
        own = sorted((size, key) for key, source, size in rows if source == name)
        total = sum(size for size, _ in own)
        rate = targets[name] / total if total else 0.0
        for k, (size, key) in enumerate(own):
            taken[key, name, size] += math.floor((k + 1) * rate + offset) - math.floor(k * rate + offset)
    return taken


def test_mix_counts_every_repeated_row(spark):
    # 500 rows of one document among 500 others, and two texts of one size under one id.
    rows = [(1, prose(1, 40), "en", "a")] * 500 + [(10 + k, prose(k, 20 + k % 50), "en", "a" if k % 2 else "b") for k in range(1000)]
    rows += [(5, prose(5, 30), "en", "b"), (5, prose(6, 30), "en", "b"), (5, prose(6, 30), "fr", "b")]
    docs = documents(spark, rows).repartition(4)
    plan = mixing.planned_copies(docs, seed=3)
    found = {(r["id"], r["source"], r["size"]): r for r in plan.collect()}
    targets = {r["source"]: r["target"] for r in found.values()}
    expected = plain_copies([(r[0], r[3], len(r[1].split())) for r in rows], targets, 3)
    assert {k: r["copies"] for k, r in found.items()} == dict(expected)
    each = mixing.row_copies(plan, seed=3, block=7).collect()
    assert len(each) == len(rows)
    split, mixed = Counter(), Counter()
    for r in each:
        split[r["id"], r["source"], r["size"]] += r["copies"]
        assert r["copies"] <= 3
    for r in mixing.mixed_documents(docs, seed=3).collect():
        mixed[r["doc_id"], r["source"], len(r["text"].split())] += 1
    assert +split == +mixed == +expected
    for name, target in targets.items():
        assert sum(key[2] * n for key, n in mixed.items() if key[1] == name) == pytest.approx(target, rel=0.02)


def test_cascade_gives_the_verdicts_of_all_measures(spark):
    docs = documents(spark, list(enumerate(ODD_TEXTS * 2)))
    expected = sorted(r["doc_id"] for r in quality.quality_verdicts(docs).where("kept").collect())
    assert sorted(r["doc_id"] for r in quality.keep_good_documents(docs).collect()) == expected and len(expected) >= 4


def test_a_rejected_text_meets_no_further_rule(spark):
    docs = documents(spark, [(1, "too short"), (2, prose(1, 80))])
    rules = {"few words": F.size(F.split("text", " ")) < 50, "fails": F.raise_error(F.lit("measured")).isNull()}
    order = ["few words", "fails"]
    assert docs.where("doc_id = 1").where(quality.rejected_by(rules, order).isNull()).count() == 0
    with pytest.raises(Exception, match="measured"):
        docs.where(quality.rejected_by(rules, order).isNull()).count()


def test_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([], DOCS)
    assert quality.keep_good_documents(docs).count() == 0
    assert neardup.without_near_duplicates(docs).count() == 0
    assert mixing.mixed_documents(docs).count() == 0


def test_rows_without_ids_and_repeated_rows(spark):
    text = prose(11, 80)
    docs = documents(spark, [(None, text), (1, text), (1, text), (2, text), (None, None)]).withColumn("id", F.lit(9)).withColumn("text to search", F.lit("own"))
    left = neardup.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in left.collect()) == [0, 0, 1]
    items = spark.createDataFrame([(1, prose(12, 40))], "item_id long, text string")
    assert decontaminate.without_leaks(docs, items).count() == 5
    assert quality.keep_good_documents(docs.withColumn("quality", F.lit(1))).columns == [*docs.columns, "quality"]
    assert mixing.mixed_documents(docs.withColumn("size", F.lit(1))).columns == [*docs.columns, "size"]


@pytest.mark.parametrize("words", [2, 200, 255, 300])
def test_fingerprint_of_a_window_has_the_bits_of_most_of_its_word_pairs(words):
    # Made-up word hashes; the second half repeats one word, so that some bits are set in every pair of a window.
    hashes = np.random.default_rng(7).integers(0, 1 << 63, 1200).astype(np.uint64)
    hashes[600:] = hashes[600]
    starts = np.arange(0, len(hashes) - words, 37)
    got = decontaminate.Fingerprints(hashes, words).of(starts, starts + words)
    pairs = decontaminate.shingles(hashes, 2)
    for start, mark in zip(starts.tolist(), got.tolist(), strict=True):
        bits = np.unpackbits(pairs[start : start + words - 1].view(np.uint8)).reshape(-1, 64)
        assert np.packbits(bits.sum(axis=0) > (words - 1) // 2).view(np.uint64)[0] == mark


def test_only_sets_that_pairs_name_are_moved_to_confirm_them(spark):
    from lakeloom.llm.neardup import confirmed

    # Made-up shingle sets: 1 and 2 share four of five, 3 is unlike both, 4 is in no pair.
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3, 4, 5]), (3, [7, 8]), (4, [1, 2, 3, 4])], "id long, shingles array<long>")
    found = confirmed(spark.createDataFrame([(1, 2), (3, 2)], "a long, b long"), sets, 80)
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_each_pair_of_candidates_has_one_first_meeting(spark):
    text = [f"w{k}" for k in range(120)]
    draw = random.Random(3)
    rows = [(n, " ".join(w if draw.random() > 0.03 else f"x{n}" for w in text)) for n in range(40)]
    signed = neardup.signatures(documents(spark, rows).select(F.col("doc_id").alias("id"), "text"), 2)
    members = neardup.table_members(signed).join(signed, "id")
    found = members.select("bucket", "id", neardup.earlier_keys(F.col("bucket"), F.col("first"), F.col("second")).alias("earlier")).collect()
    buckets = {}
    for row in found:
        buckets.setdefault(row.bucket, []).append((row.id, set(row.earlier)))
    meetings = Counter()
    for rows in buckets.values():
        for a, earlier in rows:
            meetings.update({(a, b): not earlier & other for b, other in rows if a < b})
    assert len(meetings) > 100
    assert set(meetings.values()) == {1}
