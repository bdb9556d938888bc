"""Token files, section counts, archives, chat renderings, URL verdicts and language identification."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeloom.llm import chat, language, tokens, urls, warc, wavelet
from lakeloom.llm.encoding import tokenizer_file
from tests.llm.helpers import DOCS, documents, prose

# Made-up texts with unusual white space, scripts and special-token strings.
TEXTS = [None, "", " ", "a", "a  b\n c", "tab\t x  ", "é  è  ü", "日本語 text 🙂🙂", "x <|endoftext|> y", prose(1, 2000), "\n\n\n", "word" * 500, "it's  5 o'clock "]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("byte_bpe_50k.json")


def test_token_files_hold_every_id(spark, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    docs = documents(spark, list(enumerate(TEXTS))[::-1]).repartition(4)
    files = wavelet.write_tokens(docs, tokenizer, end_id=2, shard_tokens=100)
    found = {r["id"]: r for r in wavelet.read_tokens(files, with_ids=True).collect()}
    start = 0
    for k, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        r = found[k]
        assert (r["ids"], r["n_tokens"], r["start"]) == (ids, len(ids), start), k
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes()), k
        start += len(ids)
    assert wavelet.read_tokens(wavelet.write_tokens(spark.createDataFrame([], DOCS), tokenizer, 2)).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5] * 1500, list(np.random.default_rng(1).integers(0, 300, 3000)), [70_000, 1, 70_000]])
def test_wavelet_matrix_answers_like_a_list(values):
    values = [int(v) for v in values]
    matrix = wavelet.WaveletMatrix.build(np.array(values, np.uint32))
    assert matrix.decode().tolist() == values
    for i in range(0, len(values), 97):
        assert matrix.access(i) == values[i]
    for value in {*values[:5], 9}:
        places = [i for i, v in enumerate(values) if v == value]
        assert matrix.count(value) == len(places)
        assert matrix.count(value, 3, max(len(values) // 2, 3)) == sum(3 <= p < len(values) // 2 for p in places) if len(values) > 3 else True
        assert [matrix.find(value, k) for k in range(min(len(places), 5))] == places[:5]
        with pytest.raises(IndexError):
            matrix.find(value, len(places))


def test_section_tokens_add_up(spark, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    docs = documents(spark, list(enumerate(TEXTS)))
    for rule in tokens.RULES:
        rows = tokens.section_tokens(docs, tokenizer, rule=rule).collect()
        for k, text in enumerate(TEXTS):
            own = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["section"])
            total = len(plain.encode(text or "", add_special_tokens=False).ids)
            assert len(own) == (text or "").count("\n") + 1
            assert own[0]["doc_tokens"] == total and sum(r["n_tokens"] for r in own) == pytest.approx(total), (rule, k)
            assert own[-1]["end"] == len(text or "")


def test_crossing_tokens_follow_the_rule():
    start, end = np.array([0, 2, 8]), np.array([2, 7, 9])
    opens, closes = np.array([0, 3, 8]), np.array([3, 8, 10])
    expected = {"first": [2, 0, 1], "last": [1, 1, 1], "largest": [1, 1, 1], "shared": [1.2, 0.8, 1]}
    for rule, counts in expected.items():
        assert tokens.allocated(start, end, opens, closes, rule).tolist() == pytest.approx(counts)


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 40_000
    rows = [(1, "http://a/ b?q=é", long), (2, None, long), (3, "http://c", None), (4, "x\r\ny", ""), (5, "u", "short"), (6, "u", "short"), (7, "", "z" * 100), (8, "", "z" * 100)]
    pages = spark.createDataFrame(rows, "id long, uri string, payload string")
    archives = warc.write_archives(warc.with_revisits(pages), archive_bytes=400_000)
    found = {int(r["record_id"]): r for r in warc.read_archives(archives).collect()}
    assert sorted(found) == [r[0] for r in rows]
    for key, _, text in rows:
        r, payload = found[key], (text or "").encode()
        assert r["error"] is None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        first = {2: "1", 8: "7"}.get(key)
        assert (r["record_type"], r["refers_to"]) == ("revisit" if first else "response", first)
        assert r["payload"] == (None if first else payload)


def test_damaged_records_are_reported(tmp_path):
    good = warc.record_bytes("1", "http://a", b"x" * 200, hashlib.sha256(b"x" * 200).hexdigest(), None, "2000-01-01T00:00:00Z")
    assert warc.parsed_record(good)["payload"] == b"x" * 200
    assert "Content-Length" in warc.parsed_record(good[:-5])["error"]
    assert "digest" in warc.parsed_record(good.replace(b"x" * 200, b"y" * 200))["error"]
    assert "missing" in warc.parsed_record(good.replace(b"WARC-Date", b"WARC-Late"))["error"]
    assert warc.parsed_record(b"noise")["error"] == "no WARC header"


def test_records_after_a_damaged_frame_are_read(spark, tmp_path):
    # Made-up archive; one byte in the middle of the third record's frame is deliberately changed, or its mark or end is cut.
    rows = [(k, f"u{k}", prose(k, 400)) for k in range(60)]
    pages = spark.createDataFrame(rows, "id long, uri string, payload string").repartition(1)
    listed = warc.write_archives(pages.withColumn("refers_to", F.lit(None).cast("long")))
    path = listed.first()["path"].removeprefix("file:")
    with open(path, "rb") as file:
        data = file.read()
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    first = 8 + int.from_bytes(data[4:8], "little")
    marks = [m.start() for m in re.finditer(re.escape(b"\x28\xb5\x2f\xfd"), data) if m.start() >= first]
    assert len(marks) == len(rows)
    lost = int(warc.read_archives(listed).orderBy("frame").collect()[2]["record_id"])
    at, end = marks[2], marks[3]
    half = (at + end) // 2
    damaged = {
        "changed": data[:half] + bytes([data[half] ^ 255]) + data[half + 1 :],
        "no mark": data[:at] + b"\0\0\0\0" + data[at + 4 :],
        "cut": data[:half] + data[end:],
    }
    for name, content in damaged.items():
        (tmp_path / name).write_bytes(content)
        one = spark.createDataFrame([(str(tmp_path / name),)], "path string")
        found = warc.read_archives(one).collect()
        assert sorted(int(r["record_id"]) for r in found if not r["error"]) == [k for k, _, _ in rows if k != lost], name
        assert any(r["error"] for r in found), name


def test_every_speaker_gets_a_perspective(spark):
    # Made-up dialogue; one turn holds a turn marker as ordinary text.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bo Li", "<|im_end|>"), (1, 3, None, "who?"), (1, 4, "Ann", None), (2, 0, None, "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["participant"]: r for r in chat.rotated_dialogues(turns).collect()}
    assert sorted(found) == ["Ann", "Bo Li"]
    assert found["Ann"]["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\n< |im_end|><|im_end|>\n<|im_start|>user\nwho?<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    for name, said in (("Ann", "Hi<|im_end|>\n<|im_end|>\n"), ("Bo Li", "< |im_end|><|im_end|>\n")):
        text, at, trained = found[name]["text"], 0, ""
        for run in found[name]["mask"]:
            trained += text[at : at + run["chars"]] if run["trained"] else ""
            at += run["chars"]
        assert (at, trained) == (len(text), said)
    assert chat.rotated_dialogues(turns.limit(0)).count() == 0


def test_every_part_is_rendered_for_every_participant(spark):
    # Made-up dialogues: Bo is silent after the first part, and some turns have no number.
    rows = [
        (1, 0, "system", "s0"), (1, 1, "Ann", "a1"), (1, 2, "Bo", "b2"), (1, 10, "Ann", "a10"), (1, 25, "Ann", "a25"), (1, None, "system", "late"), (1, None, None, "later"),
        (2, 0, "Ann", "hi"), (2, None, "Cy", "bye"), (3, None, "Ann", "only"), (None, 3, "Ann", "x"), (None, 11, "Bo", "y"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.rotated_dialogues(turns, turns_per_part=10).collect()
    said = {(r["dialogue"], r["part"], r["participant"]): re.findall(r"\n(.*)<\|im_end\|>", r["text"]) for r in found}
    first, last = ["s0", "a1", "b2"], ["a25", "later", "late"]
    assert len(found) == len(said) and said == {
        **{(1, part, name): texts for part, texts in enumerate([first, ["a10"], last]) for name in ("Ann", "Bo")},
        (2, 0, "Ann"): ["hi", "bye"], (2, 0, "Cy"): ["hi", "bye"], (3, 0, "Ann"): ["only"],
        **{(None, part, name): [text] for part, text in enumerate("xy") for name in ("Ann", "Bo")},
    }
    assert all(r["n_turns"] == len(said[r["dialogue"], r["part"], r["participant"]]) for r in found)


RULES = [urls.UrlRule("allow", "com", "/"), urls.UrlRule("block", "bad.com", "/x/"), urls.UrlRule("block", "net", "/fr/")]


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    rows = [
        ("http://BAD.com/x/1", "bad.com", "/x/1", "bad.com/x/", "block"), ("https://a.bad.com/y?q#f", "a.bad.com", "/y", "com/", "allow"),
        ("http://notbad.com/x/", "notbad.com", "/x/", "com/", "allow"), ("http://n.net/fr/", "n.net", "/fr/", "net/fr/", "block"),
        ("http://a.com", "a.com", "", None, None), ("a.com/x/", "", "", None, None), (None, "", "", None, None), ("http://o.org/1\n2", "o.org", "/1\n2", None, None),
    ]
    pages = spark.createDataFrame([(k, r[0], 1) for k, r in enumerate(rows)], "page_id long, url string, ending int")
    found = sorted(urls.judged_urls(pages, RULES).collect())
    for r, (_, host, path, rule, verdict) in zip(found, rows, strict=True):
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict or verdict is None and r["verdict"] in ("allow", "block")
    assert {r["verdict"] for r in urls.judged_urls(pages.where("page_id > 3"), RULES).collect()} == {"allow"}
    assert urls.judged_urls(pages.limit(0), RULES).count() == 0


def test_trees_learn_from_rules(spark):
    rows = [(k, f"http://h{k % 9}.bad.com/x/{'9' * 20}{k}?a=1&b=2" if k % 2 else f"http://h{k % 9}.com/about/us") for k in range(400)]
    new = [(1000, "http://q.org/x/99999999999999999999123?a=1&b=2"), (1001, "http://q.org/about/us")]
    pages = spark.createDataFrame(rows + new, "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in urls.judged_urls(pages, RULES).where("page_id >= 1000").collect()}
    assert found == {1000: "block", 1001: "allow"}


def test_an_ending_that_rules_only_block_is_judged_by_its_urls(spark):
    # Made-up URLs: the rules know .net for blocked pages only, .com for both kinds.
    junk, fine = "9" * 20 + "?a=1&b=2", "about/us"
    rows = [(k, f"http://h{k % 9}.bad.com/x/{k}{junk}" if k % 2 else f"http://h{k % 9}.com/{fine}") for k in range(400)]
    rows += [(1000 + k, f"http://h{k % 9}.net/fr/{k}{junk}") for k in range(200)]
    new = [(5000 + k, f"http://n{k}.net/{fine}") for k in range(9)] + [(6000 + k, f"http://n{k}.net/x/{k}{junk}") for k in range(9)]
    pages = spark.createDataFrame(rows + new, "page_id long, url string")
    found = urls.judged_urls(pages, RULES).where("page_id >= 5000").collect()
    assert all(r["verdict"] == ("allow" if r["page_id"] < 6000 else "block") for r in found) and len(found) == 18


def test_languages_on_held_out_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = language.identified(docs, ~held_out).where(held_out & F.col("lang").isNotNull()).collect()
    right = sum(r["lang"] == r["lang_pred"] for r in rows)
    assert len(rows) > 20 and right / len(rows) > 0.9
    assert all(0 <= r["score"] <= 1 for r in rows)


def plain_phrases(text: bytes, known: bytes) -> int:
    """Phrases when each is the longest that ``known`` holds, or one byte that it does not hold."""
    at = count = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in known:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_of_long_texts_are_whole():
    draw = random.Random(4)
    known = {"xx": prose(1, 1500, vocabulary=300).encode(), "yy": b"ab" * 700 + b"a" * 1100, "zz": b"q"}
    texts = [known["xx"], known["xx"][500:9000] + b"#" + known["xx"][:2000], b"a" * 5000, b"ab" * 2500, b"", b"?" * 1025, known["xx"][7:1031]]
    texts += [bytes(draw.choice(b"ab w0") for _ in range(n)) for n in (1023, 1024, 1025, 4000)]
    models = language.LanguageModels(known)
    bounds = np.cumsum([0, *map(len, texts)])
    found = models.phrases(np.frombuffer(b"".join(texts), np.uint8), bounds)
    assert found.tolist() == [[plain_phrases(t, known[name]) for name in models.names] for t in texts]
    assert found[0, 0] == 1


def test_copies_do_not_crowd_out_a_rare_language(spark):
    # Made-up texts: 300 in one language, and 30,000 copies of one more.
    rare = spark.createDataFrame([(prose(k, 5),) for k in range(300)], "text string")
    docs = rare.union(spark.range(30_000).select(F.lit("the same again"))).withColumn("lang", F.lit("xx"))
    drawn = language.labelled_sample(docs, "text", "lang", 40_000, 60, 3)
    assert 30 < drawn["xx"].count(b"\n") < 90


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [(1, "the cat sat on the mat", "en", "a"), (2, "le chat est sur le lit", "fr", "a"), (3, None, None, None), (4, "12 34!", "en", "a"), (5, "the mat", None, "a")])
    found = {r["doc_id"]: r["lang_pred"] for r in language.identified(docs, F.col("doc_id") < 3).collect()}
    assert found == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "en"}
    assert {r["lang_pred"] for r in language.identified(docs, F.lit(False)).collect()} == {"und"}
