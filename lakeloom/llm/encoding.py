"""Fast batch encoding with a byte-level BPE tokenizer file.

Byte-level BPE never merges across a space that begins a word, so a text's ids
are the ids of its space-separated pieces in order. Corpora repeat words, so
encoding each distinct piece of a batch once gives the same ids as encoding
every text, several times faster. Texts where a space stands between other
white space, and tokenizers of another kind, are encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space inside a run of white space, or at the end of one that ends a text: there a piece boundary may fall inside a token.
INNER_SPACE = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}] ([\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]|$)"

#: A word with the space before it.
PLAIN_PIECE = r"^ [^\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+$"

#: Letters that are letters in every version of Unicode, and signs without the apostrophe, which can begin a token such as 's.
LETTERS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{410}-\x{44F}\x{3041}-\x{3096}\x{30A1}-\x{30FA}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
SIGNS = r"!-&(-/:-@\[-`{-~"

#: A piece of letters, digits, signs and single line ends. No token reaches from a run of one kind into the next.
SIMPLE_PIECE = rf"^ ?[{LETTERS}0-9{SIGNS}]+(\n[{LETTERS}0-9{SIGNS}]+)*\n?$"

#: Kind of each byte of a simple piece: 0 sign, 1 letter, 2 digit, 3 line end, 4 space, which belongs to the run after it.
KINDS = np.array([1 if b > 127 or chr(b).isalpha() else 2 if chr(b).isdigit() else {"\n": 3, " ": 4}.get(chr(b), 0) for b in range(256)], np.uint8)

#: The printable character as which byte-level BPE writes each byte.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = np.arange(256, dtype="<u2")
BYTE_CHARACTERS[[b for b in range(256) if b not in PRINTABLE]] = 256 + np.arange(256 - len(PRINTABLE))


def cut_runs(text: bytes, starts: np.ndarray) -> str:
    """Simple pieces, which begin at ``starts``, in byte characters and with a zero character between runs."""
    kinds = KINDS[np.frombuffer(text, np.uint8)]
    new = np.zeros(len(kinds), bool)
    new[1:] = (kinds[1:] != kinds[:-1]) & (kinds[:-1] != 4)
    new[starts] = True
    return np.insert(BYTE_CHARACTERS[np.frombuffer(text, np.uint8)], np.flatnonzero(new), 0).tobytes().decode("utf-16-le")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Encodes Arrow text arrays with one tokenizer file.

    ``spans`` says whether :meth:`encode` shall be able to tell where each token stands, which takes longer.
    ``remembered`` bounds how many distinct pieces are kept from batch to batch.
    """

    def __init__(self, path: str, spans: bool = False, remembered: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        before = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not spec.get("normalizer")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
        )
        self.with_spans, self.remembered = spans, remembered
        self.added = [t["content"] for t in spec["added_tokens"]]
        if self.by_piece:
            from tokenizers.pre_tokenizers import CharDelimiterSplit

            #: The same model for runs that are cut and written as byte characters already.
            self.by_run = Tokenizer.from_file(path)
            self.by_run.pre_tokenizer = CharDelimiterSplit("\0")
        added = {t["id"]: len(t["content"].encode()) for t in spec["added_tokens"]}
        vocabulary = {i: len(token) for token, i in self.tokenizer.get_vocab().items()} | added
        #: Bytes of each token; a byte-level token has one character per byte.
        self.widths = np.zeros(max(vocabulary, default=0) + 1, np.int64)
        self.widths[list(vocabulary)] = list(vocabulary.values())
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.spans = np.empty(0, np.uint32), np.empty((0, 2), np.int32)
        self.begins, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def _slots(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each piece stand, encoding those not seen yet."""
        if len(self.slots) > self.remembered:
            self._forget()
        new = [p for p in dict.fromkeys(pieces) if p not in self.slots]
        if new:
            ids, counts, spans, order = (*self._tokens(new, True), range(len(new))) if self.with_spans else self._joined(new)
            self.slots.update(zip(new, (len(self.counts) + np.asarray(order)).tolist(), strict=True))
            self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
            if self.with_spans:
                self.spans = np.concatenate([self.spans, spans.astype(np.int32)])
        return np.fromiter((self.slots[p] for p in pieces), np.int64, len(pieces))

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, None, np.ndarray]:
        """Flat ids and tokens per piece, in an order of their own, and the place that each piece has in it.

        Simple pieces are encoded run by run. Others with no white space but a leading space are encoded as one text,
        as they would stand in one. In both, the widths of the tokens tell the pieces apart.
        """
        every = pa.array(pieces, pa.large_string())
        together = "\0".join(pieces)
        # An added token may join several runs.
        cut = not any(content in together for content in self.added)
        kind = np.where(pc.match_substring_regex(every, SIMPLE_PIECE) if cut else np.zeros(len(every), bool), 0, 2)
        other = np.flatnonzero(kind)
        kind[other[pc.match_substring_regex(every.take(pa.array(other)), PLAIN_PIECE).to_numpy(zero_copy_only=False)]] = 1
        simple, plain, rest = (every.filter(pa.array(kind == k)) for k in range(3))
        parts = [self._cut(simple, True), self._cut(plain, False), self._tokens(rest.to_pylist(), False)[:2]]
        order = np.empty(len(pieces), np.int64)
        order[np.argsort(kind, kind="stable")] = np.arange(len(pieces))
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts]), None, order

    def _cut(self, pieces: pa.Array, simple: bool) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and tokens per piece, encoded as one text."""
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64)
        text = "".join(pieces.to_pylist())
        tokenizer = self.by_run if simple else self.tokenizer
        text = cut_runs(text.encode(), np.append(0, ends[:-1])) if simple and text else text
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1, prepend=0)

    def _tokens(self, texts: list[str], spans: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Flat ids, tokens per text and, if asked for, (start, end) characters of each token."""
        encode = self.tokenizer.encode_batch if spans else self.tokenizer.encode_batch_fast
        encoded = encode(texts, add_special_tokens=False)
        counts = np.fromiter((len(e) for e in encoded), np.int64, len(encoded))
        total = int(counts.sum())
        ids = np.fromiter((i for e in encoded for i in e.ids), np.uint32, total)
        if not spans:
            return ids, counts, None
        flat = (x for e in encoded for span in e.offsets for x in span)
        return ids, counts, np.fromiter(flat, np.int64, 2 * total).reshape(-1, 2)

    def encode(self, texts: pa.Array, spans: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Ids of all texts in order, tokens per text, and each token's characters in its text.

        A null text counts as empty. Spans are None unless asked for.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_piece:
            return self._tokens(texts.to_pylist(), spans)
        whole = pc.match_substring_regex(texts, INNER_SPACE).to_numpy(zero_copy_only=False)
        if whole.any():
            return self._mixed(texts, whole, spans)
        return self._pieces(texts, spans)

    def _mixed(self, texts: pa.Array, whole: np.ndarray, spans: bool):
        parts = [self._pieces(texts.filter(pa.array(~whole)), spans), self._tokens(texts.filter(pa.array(whole)).to_pylist(), spans)]
        counts = np.empty(len(texts), np.int64)
        counts[~whole], counts[whole] = parts[0][1], parts[1][1]
        by_whole = np.repeat(whole, counts)
        merged = []
        for k in (0, 2) if spans else (0,):
            out = np.empty((len(by_whole), *parts[0][k].shape[1:]), parts[0][k].dtype)
            out[~by_whole], out[by_whole] = parts[0][k], parts[1][k]
            merged.append(out)
        return merged[0], counts, merged[1] if spans else None

    def _pieces(self, texts: pa.Array, spans: bool):
        split = pc.split_pattern(texts, " ")
        bounds = np.asarray(split.offsets, dtype=np.int64)
        bounds = bounds - bounds[0]
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        words = coded.dictionary.to_pylist()
        # A text's first piece has no space before it; the others take theirs along.
        first = np.zeros(len(codes), bool)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        starts, where = np.unique(codes[first], return_inverse=True)
        codes[first] = len(words) + where
        slots = self._slots([f" {w}" for w in words] + [words[k] for k in starts])
        begins, of_piece = self.begins[slots][codes], self.counts[slots][codes]
        ends = np.cumsum(of_piece)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(begins - (ends - of_piece), of_piece)
        through = np.concatenate([[0], ends])
        per_text = through[bounds[1:]] - through[bounds[:-1]]
        if not spans:
            return self.ids[at], per_text, None
        lengths = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = np.concatenate([lengths + 1, lengths[starts]])[codes]
        before = np.cumsum(lengths) - lengths
        shift = before - np.repeat(before[bounds[:-1].clip(max=max(len(before) - 1, 0))], np.diff(bounds)) if len(before) else before
        return self.ids[at], per_text, self.spans[at] + np.repeat(shift, of_piece)[:, None]


@lru_cache(maxsize=4)
def encoder(path: str, **options) -> BatchEncoder:
    """The encoder of a file, loaded once in each Python process."""
    return BatchEncoder(path, **options)
