"""Likeness draws, repeated passages and infilling against plain-Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import importance, infill, repeats
from tests.llm.helpers import DOCS, documents, prose

ODD_TEXTS = [None, "", "a", " \n\t ", "É x É, y-z 9 A_b\x7fq", "one two", "<P> kept as it is", "x" * 300 + " yy zz " + "q" * 70000, "  lead and trail \x0b\x0c"]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_buckets(text: str | None) -> tuple[int, list[int]]:
    w = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
    runs = (" ".join(w[k : k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1))
    return len(w), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_draw(docs: list[tuple], target: list[str | None]) -> dict[int, tuple]:
    found = {k: plain_buckets(text) for k, text in docs}
    s, t = (Counter(b for _, bs in x for b in bs) for x in (found.values(), map(plain_buckets, target)))
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    rows = {}
    for k, (n, bs) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in bs)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = (n, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    best = sorted((k for k in rows if rows[k][0] >= 20), key=lambda k: (-rows[k][3], k))
    ranks = {k: place for place, k in enumerate(best[: 5 * len(best) // 100], 1)}
    return {k: (*r, ranks.get(k)) for k, r in rows.items()}


def test_draw_matches_plain_python(spark):
    target = [prose(k, 40, vocabulary=50) for k in range(5)] + [None, ""]
    rows = list(enumerate(ODD_TEXTS)) + [(100 + k, prose(k, 10 + k % 40, vocabulary=50 if k % 7 == 0 else 5000)) for k in range(400)]
    docs = documents(spark, rows).withColumn("weight", F.lit("own")).withColumn("id", F.lit("own")).repartition(5)
    like = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r["id"]: tuple(r)[1:] for r in importance.importance_draw(docs, like).collect()}
    expected = plain_draw(rows, target)
    assert found == expected and sum(r[-1] is not None for r in expected.values()) > 10
    drawn = importance.drawn_documents(docs, like)
    assert drawn.columns == docs.columns and {r["doc_id"] for r in drawn.collect()} == {k for k, r in expected.items() if r[-1]}


def test_draw_of_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [(7, prose(1, 30))] * 50 + [(None, prose(1, 30))] * 10)
    like = spark.createDataFrame([], "text string")
    ranks = [r["rank"] for r in importance.importance_draw(docs, like).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3] and len(ranks) == 60
    assert importance.importance_draw(docs.limit(0), like).count() == 0
    assert importance.importance_draw(docs.limit(10), like).where("rank is null").count() == 10


@pytest.mark.parametrize("seed", range(3))
def test_kth_largest_value(spark, seed):
    draw = random.Random(seed)
    values = [draw.randrange(-(10 ** (1 + 5 * seed)), 50) for _ in range(700)]
    table = spark.createDataFrame([(v,) for v in values], "v long").repartition(6)
    for k in (1, 2, 350, 699, 700):
        assert importance.kth_largest(table, k) == sorted(values, reverse=True)[k - 1]
    with pytest.raises(ValueError):
        importance.kth_largest(table, 701)


def plain_repeats(texts: list[str | None], length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + length] for b in raw for k in range(len(b) - length + 1))
    out = []
    for b in raw:
        cut = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                cut[k : k + length] = b"x" * length
        out.append(([m.span() for m in re.finditer(b"x+", cut)], bytes(x for x, c in zip(b, cut, strict=True) if not c)))
    return out


@pytest.mark.parametrize("length", [200, 64])
def test_repeated_passages_match_a_count_of_all_strings(spark, length):
    draw = random.Random(length)

    def letters(n: int) -> str:
        return "".join(draw.choice("abcdefgh é\n") for _ in range(n))

    passages = [letters(n) for n in (199, 200, 201, 230, 420, 1000)]
    texts = [None, "", "a" * 500, "a" * 199, "ab" * 300, letters(3000)]
    for _ in range(80):  # passages, some cut short or with one letter changed, between letters of their own
        parts = []
        for _ in range(draw.randrange(1, 5)):
            p = draw.choice(passages)
            p = p[draw.randrange(60) * draw.randrange(2) : len(p) - draw.randrange(60) * draw.randrange(2)]
            k = draw.randrange(len(p)) if draw.random() < 0.3 else len(p)
            parts += [p[:k] + "#" * (k < len(p)) + p[k + 1 :], letters(draw.choice([0, 1, 5, 50, 300]))]
        texts.append("".join(parts))
    docs = documents(spark, list(enumerate(texts))).withColumn("kept", F.lit("own")).repartition(3)
    left = repeats.without_repeats(docs, length=length, part_bytes=20_000)
    assert left.columns == ["doc_id", "lang", "source", "n_chars", "kept", "kept'", "removed"]
    found = {r["doc_id"]: ([(s["start"], s["end"]) for s in r["removed"]], bytes(r["kept'"])) for r in left.collect()}
    assert [found[k] for k in range(len(texts))] == plain_repeats(texts, length)


def test_repeated_passages_of_copies_and_empty_tables(spark):
    docs = documents(spark, [(1, prose(1, 100))] * 3 + [(2, prose(2, 100))])
    assert sorted((r["doc_id"], len(r["kept"]) > 0) for r in repeats.without_repeats(docs).collect()) == [(1, False)] * 3 + [(2, True)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def plain_infill(doc_id: int | None, text: str | None) -> tuple:
    text, digest = text or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_match_plain_python_and_can_be_restored(spark):
    texts = ODD_TEXTS * 3 + ["𝄞 é́ \r\n x"] * 10 + [f" {prose(k, 1 + 97 * k)}\n" for k in range(60)]
    rows = [*enumerate(texts), (None, prose(5, 50)), (3, "of one id"), (3, "of one id")]
    docs = documents(spark, rows).withColumn("infill", F.lit("own"))
    out = infill.infilled_documents(docs)
    assert out.columns == [*docs.columns, "infill'"]
    found = out.select("doc_id", "infill'.*", "text", infill.restored_text(F.col("text"), F.col("infill'.form")).alias("restored")).collect()
    assert sorted(((r["doc_id"], *tuple(r)[1:6]) for r in found), key=str) == sorted(((k, *plain_infill(k, t)) for k, t in rows), key=str)
    assert sorted(((r["doc_id"], r["restored"]) for r in found), key=str) == sorted(((k, t or "") for k, t in rows), key=str)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert infill.infilled_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_skip_list_finds_every_rank():
    widths = [random.Random(k).randrange(1, 9) for k in range(700)]
    units = infill.SkipList(widths, stride=4)
    assert [units.code_points_before(k) for k in range(701)] == [sum(widths[:k]) for k in range(701)]
