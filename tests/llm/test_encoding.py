"""Encoding by distinct pieces gives the ids of encoding whole texts."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest

from lakeloom.llm.encoding import BatchEncoder, tokenizer_file
from tests.llm.helpers import prose

# Made-up texts with white space of every kind at every place.
TEXTS = [None, "", "a", "a ", "a  ", "  a", " ", "  ", "x \nfoo", "x\n foo", "x\n\n  foo  \n", "<|endoftext|> a <|endoftext|>b", "é  è\t ü",
         "a\x85 b", "a \x1c", "don't I'LL  've", "𝄞 x" * 3, prose(1, 400), prose(2, 400).upper()]


@pytest.mark.parametrize("spans", [False, True])
@pytest.mark.parametrize("merges_spaces", [False, True])
def test_ids_equal_those_of_whole_texts(tmp_path, spans, merges_spaces):
    path = tokenizer_file("byte_bpe_50k.json")
    if merges_spaces:  # a made-up vocabulary with one token for two spaces
        model = {"type": "BPE", "vocab": {"a": 0, "Ġ": 1, "ĠĠ": 2}, "merges": [["Ġ", "Ġ"]], "unk_token": "a"}
        before = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        path = str(tmp_path / "spaces.json")
        with open(path, "w") as f:
            json.dump({"version": "1.0", "added_tokens": [], "pre_tokenizer": before, "model": model}, f)
    encoder = BatchEncoder(path, spans=spans, remembered=50)
    for texts in (TEXTS, TEXTS[::-1]) if not merges_spaces else (["a  ", "a   a", " ", "a a", "   "],) * 2:
        ids, n, _ = encoder.encode(pa.array(texts, pa.string()), spans=spans)
        found = [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])]
        assert found == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_and_signs_are_encoded_apart():
    from lakeloom.llm.encoding import cut_runs

    assert cut_runs(b" one,\nTwo3", np.array([0])) == "\0Ġone\0,\0Ċ\0Two\0003"


def test_runs_give_the_ids_of_whole_texts():
    encoder = BatchEncoder(tokenizer_file("byte_bpe_50k.json"))
    # Made up for the test: signs, line ends and letters of several scripts in every order.
    parts = ["Word", "größe", "слово", "中文", "12", ",", "...", "'s", "n't", "-", "\n", "\n\n", "<|", "€", "́", " "]
    texts = [f"{a}{b}{c} {a}{c}" for a in parts for b in parts for c in parts]
    for more in ([], ["a<|endoftext|>b"]):
        ids, counts, _ = encoder.encode(pa.array(texts + more))
        whole = [e.ids for e in encoder.tokenizer.encode_batch(texts + more, add_special_tokens=False)]
        assert counts.tolist() == [len(i) for i in whole]
        assert ids.tolist() == [i for own in whole for i in own]
