import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimsight.llm import jobs
from claimsight.llm.bpe import Decoder, Encoder, encode_documents
from claimsight.llm.shingles import slices

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "x" * 5000, "a <|endoftext|>b<|startoftext|>", "ΑΣ ΟΔΟΣ İ", "it's I'LL é", "\x1c\x85\xa0 \t", "1²½ 😀!!", None]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def spec():
    with open(FILE, "rb") as file:
        return file.read()


def test_words_longer_than_the_buffer(library, spec):
    encoder, choose = Encoder(spec), random.Random(5)
    parts = ["a", "an", "the", "ing", "tion", "h", "e", "in", "er", "s", "t", "re", "aa", "b", "ly"]
    for size in [5, 50, 3000] * 20:
        word = "".join(choose.choice(parts) for _ in range(size))
        assert list(encoder.encode(word)) == library.encode(word, add_special_tokens=False).ids


def test_decoder_keeps_its_place(library, spec):
    ids = library.encode("the thing is, isn't it", add_special_tokens=False).ids
    decoder = Decoder(spec)
    pieces = [decoder.feed(pa.array([i]), begun=k > 0) for k, i in enumerate(ids)]
    assert "".join(pieces) == library.decode(ids, skip_special_tokens=False)


def test_odd_texts(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(0, "", "x")], "doc_id long, text string, ids string")
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_documents(docs, FILE).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode_documents(docs.limit(0), FILE).count() == 0


def test_whole_table(spark, small_dir, library):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, jobs.bpe_round_trip(spark, small_dir).collect())) == sorted(expected)


def test_long_batches_are_worked_on_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 100] * 8000})
    parts = list(slices(batch))
    assert sum(part.num_rows for part in parts) == 8000
    assert max(part.nbytes for part in parts) < 1_100_000
