"""Byte-pair encoding and decoding of texts with the vocabulary file of a public tokenizer.

The encoder is a streaming transducer. From the merge list it computes how many symbols after
a token can still change that token (the lookahead). A token that this many known symbols
follow is final and is emitted, so a word of any length needs a buffer of constant size.
The decoder turns ids back into text piece by piece and keeps only its place in the output.

Supported are files of the `tokenizers` library with a BPE model over byte-level characters,
a word-end suffix, and NFC, white-space and lower-case normalisation.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from claimsight.llm.columns import as_document
from claimsight.llm.shingles import slices

#: Distinct words whose ids an encoder remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

#: Letters of U+0080-U+024F. Texts of these and ASCII are split by a faster pattern.
LATIN = "À-ÖØ-öø-ɏ"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(0x100 + k) for k in range(256))
    return [chr(b) if b in printable else next(others) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], lengths: dict[str, int]) -> int:
    """How many symbols after a token's end can influence where it ends.

    Unknown text to the right can let or stop a merge (left, right) at its border. This moves
    the border of what is uncertain to the start of `left`. Only a later merge whose right part
    begins there, with `left` or with what grew from it, can carry it further. The longest
    such chain, found from the last merge to the first, bounds the influence.
    """
    first_part = {left + right: left for left, right in merges}
    reach: dict[str, int] = {}
    longest = 0
    for left, right in reversed(merges):
        length = lengths[left] + reach.get(left, 0)
        longest = max(longest, length)
        begin: str | None = right
        while begin is not None:
            reach[begin] = max(reach.get(begin, 0), length)
            begin = first_part.get(begin)
    return longest + max(lengths.values())


class Encoder:
    """Encodes texts as the tokenizer file says, without adding special tokens."""

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("the tokenizer file must hold a BPE model with a word-end suffix")
        self.vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        suffix = model["end_of_word_suffix"]
        self.inner = [self.vocab[c] for c in byte_characters()]
        self.final = [self.vocab[c + suffix] for c in byte_characters()]
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.lengths = {t: len(t.removesuffix(suffix)) for t in self.vocab}
        self.lookahead = sufficient_lookahead(merges, self.lengths)
        self.sizes = {self.vocab[t]: n for t, n in self.lengths.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        latin = pattern.replace(r"\s", "\t-\r ").replace(r"\p{L}", f"A-Za-z{LATIN}").replace(r"\p{N}", "0-9")
        self.latin_words = re.compile(latin)
        self.other_than_latin = re.compile(f"[^\0-\x7f{LATIN}]")
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pairs = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, len(keys)).astype(np.int32)
        self.products = np.array([new for _, new in self.merges.values()], np.int32)
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> array:
        """The ids of `text`; strings of special tokens in it become these tokens."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[array]:
        """The ids of each text."""
        split = [self._split(text) for text in texts]
        words = set().union(*(part for parts in split for part in parts if isinstance(part, list)))
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known = {}
        known = self.known
        new = [word for word in words if word not in known]
        short = [word for word in new if len(word) <= 40]
        known.update(zip(short, self._merge_all(short), strict=True))
        long = {word: self._symbols(word) for word in new if len(word) > 40}
        out = []
        for parts in split:
            ids = array("i")
            for part in parts:
                if isinstance(part, int):
                    ids.append(part)
                elif long and not long.keys().isdisjoint(part):
                    for word in part:
                        ids.extend(self.stream(long[word]) if word in long else known[word])
                else:
                    ids.extend(chain.from_iterable(map(known.__getitem__, part)))
            out.append(ids)
        return out

    def _split(self, text: str) -> list[int | list[str]]:
        """The ids of special tokens in `text`, and the lists of words between them."""
        parts = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                parts.append(self.special[part])
            elif part:
                # A capital sigma becomes the same letter everywhere, also at the end of a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                words = self.words if self.other_than_latin.search(part) else self.latin_words
                parts.append(words.findall(part))
        return parts

    def _symbols(self, word: str) -> list[int]:
        symbols = word.encode()
        return [*(self.inner[b] for b in symbols[:-1]), self.final[symbols[-1]]]

    def _merge_all(self, words: list[str]) -> list[tuple[int, ...]]:
        """The tokens of many short words at once: each round applies every word's first merge."""
        if not words:
            return []
        encoded = [word.encode() for word in words]
        ends = np.cumsum([len(x) for x in encoded])
        symbols = np.frombuffer(b"".join(encoded), np.uint8)
        tokens = np.array(self.inner, np.int32)[symbols]
        tokens[ends - 1] = np.array(self.final, np.int32)[symbols[ends - 1]]
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        none = len(self.products)
        done_tokens, done_words = [], []
        while len(tokens):
            pairs = tokens[:-1].astype(np.int64) << 32 | tokens[1:]
            places = np.searchsorted(self.pairs, pairs)
            ranks = np.where((self.pairs[places] == pairs) & (word[:-1] == word[1:]), self.ranks[places], none)
            ranks = np.append(ranks, none)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(begins, append=len(word))
            best = np.minimum.reduceat(ranks, begins)
            finished = np.repeat(best == none, sizes)
            done_tokens.append(tokens[finished])
            done_words.append(word[finished])
            chosen = (ranks == np.repeat(best, sizes)) & ~finished
            # Of overlapping occurrences (a, a, a) the first, third, ... are merged.
            at = np.flatnonzero(chosen)
            runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
            tokens[at] = self.products[ranks[at]]
            stay = ~finished
            stay[at + 1] = False
            tokens, word = tokens[stay], word[stay]
        tokens, word = np.concatenate(done_tokens), np.concatenate(done_words)
        tokens = tokens[np.argsort(word, kind="stable")].tolist()
        stops = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [tuple(tokens[a:b]) for a, b in zip([0, *stops], stops, strict=False)]

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """The tokens of one word from its symbols, each emitted as soon as it is final."""
        buffer: list[int] = []
        limit = 4 * self.lookahead
        for symbol in symbols:
            buffer.append(symbol)
            if len(buffer) >= limit:
                used = 0
                for token in self._merge(buffer):
                    if used + self.sizes[token] + self.lookahead > len(buffer):
                        break
                    used += self.sizes[token]
                    yield token
                del buffer[:used]
        yield from self._merge(buffer)

    def _merge(self, symbols: list[int]) -> list[int]:
        tokens, merges = list(symbols), self.merges
        while len(tokens) > 1:
            best = min((found for pair in zip(tokens, tokens[1:]) if (found := merges.get(pair))), default=None)
            if best is None:
                break
            merged, k, last = [], 0, len(tokens) - 1
            while k <= last:
                if k < last and merges.get((tokens[k], tokens[k + 1])) == best:
                    merged.append(best[1])
                    k += 2
                else:
                    merged.append(tokens[k])
                    k += 1
            tokens = merged
        return tokens


class Decoder:
    """Turns ids into text: the tokens' strings with a space between them, as for files without a decoder."""

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])

    def feed(self, ids: pa.Array, begun: bool = False) -> str:
        """The text of the next ids; `begun` says whether any came before them."""
        text = " ".join(self.names.take(ids).to_pylist())
        return f" {text}" if begun and len(ids) else text

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


@lru_cache(1)
def _coders(spec: bytes) -> tuple[Encoder, Decoder]:
    return Encoder(spec), Decoder(spec)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, decoded): the ids of each whole text, and the text that they decode to.

    A null text is empty. Empty texts have no ids and decode to an empty text; repeated rows
    each have their own result.
    """
    with open(tokenizer_file, "rb") as file:
        spec = file.read()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(spec)
        for batch in batches:
            for part in slices(batch):
                ids, offsets = array("i"), array("i", [0])
                for found in encoder.encode_all(part["text"].to_pylist()):
                    ids.extend(found)
                    offsets.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], lists, decoder.decode(lists)], ["doc_id", "ids", "decoded"])
        # The worker process outlives this task; what it no longer needs goes back to the system.
        encoder.known = {}
        pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return as_document(docs).select("doc_id", "text").mapInArrow(code, f"doc_id {kind}, ids array<int>, decoded string")
