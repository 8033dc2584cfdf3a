"""Prefix counts, compared with encoding every prefix on its own. All texts are made up."""

import os
import random

import pytest
from tokenizers import Tokenizer

from flyby.llm import token_counts as tc

PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
PARTS = [
    "'re", "'ll", "'v", "'", " ", "  ", "\n", "\r\n", "\xa0", "\x1c", "hello", " world", "don't", "é", "ş", "日本語", "🙂",
    "<|endoftext|>", "<|endo", "12", "345", "²", "!?", "...", " the", "THE",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def each_prefix(library, text):
    return [len(e.ids) for e in library.encode_batch([text[:i] for i in range(len(text) + 1)], add_special_tokens=False)]


def test_counts_equal_those_of_every_prefix_encoded_alone(library):
    counter, draw = tc.PrefixCounter(PATH), random.Random(3)
    for _ in range(800):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 9)))
        assert counter.counts(text).tolist() == each_prefix(library, text), repr(text)


def test_documents_keep_their_rows_and_columns(spark, library):
    texts = [None, "", " ", "same", "same", "It's  𝒳 1234\n\n x", "ab " * 9000, "y" * 5000, "a<|endoftext|>b"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: r for r in tc.token_counts(docs, PATH).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 512)
    assert tc.with_prefix_counts(docs, PATH).columns == ["doc_id", "text", "n_tokens", "prefix_tokens"]
    with pytest.raises(ValueError, match="already present"):
        tc.with_prefix_counts(docs, PATH, counts="n_tokens")
    assert tc.token_counts(docs.where("false"), PATH).count() == 0


def test_texts_are_cut_to_the_longest_start_that_fits(spark, library):
    texts = [None, "", "one two three four", "antidisestablishmentarianism", "日本語日本語", "a  b  c   d", "we'll they're"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for budget in (0, 1, 3, 5):
        cut = {r.doc_id: r.text for r in tc.cut_to_budget(docs, PATH, budget).collect()}
        for i, text in enumerate(texts):
            fits = [k for k, n in enumerate(each_prefix(library, text or "")) if n <= budget]
            assert cut[i] == (None if text is None else text[: fits[-1]])
