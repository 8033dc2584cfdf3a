"""Operators on texts, compared with plain Python on small rows. All texts and credentials are made up."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from flyby.llm import byte_bpe, credentials, line_windows, packing, sharding, shingle_join, shingles, toxicity, url_rules

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/word_bpe_49k.json"
ODD = [None, "", " ", "a", "It's  𝒳 1234 été\n\n x \x1c", "ab " * 9000, "y" * 5000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, size string")


def test_token_ids_equal_the_merges_and_decode_to_the_text(odd):
    ranks = byte_bpe.ByteBpe(RANKS)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={v: k for k, v in ranks.bytes_of.items()}, special_tokens={})
    rows = byte_bpe.encode_texts(odd, RANKS, decoded="decoded").collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row["ids"] == plain.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    again = byte_bpe.decode_ids(byte_bpe.encode_texts(odd, RANKS), RANKS).where("decoded != cast(text AS binary)")
    assert again.count() == 0
    with pytest.raises(ValueError, match="already present"):
        byte_bpe.encode_texts(odd, RANKS, ids="size")


def test_packed_windows_hold_every_token_once(odd):
    tokenizer = Tokenizer.from_file(WORDS)
    rows = packing.pack_documents(odd.repartition(2), WORDS, size=64).collect()
    documents, windows = {}, {}
    for r in rows:
        documents.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(ODD):
        ids = [x for _, piece in sorted(documents[i]) for x in piece]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    fills = []
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        fills.append(end)
    assert max(fills) == 64 and sum(f < 64 for f in fills) <= 2


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, "z" * (i % 97 + i % 7 * 30)) for i in range(3000)] + [(5000 + i, None) for i in range(40)] + [(5, "é")]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < sizes.mean() / 10_000
    assert (found.groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])
    assert set(found["text_crc32"]) == {zlib.crc32((t or "").encode()) for _, t in rows}
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_differencing_beats_filling_the_smallest_first():
    places, sums = sharding.difference([[s, 0] for s in (8, 7, 6, 5, 4)])
    assert sorted(sums) == [14, 16] and len(places) == 5


def test_urls_follow_the_longest_rule(spark):
    urls = {
        "https://a.EXAMPLE.org/en/1x?q": ("example.org/en/1", "block"),
        "http://example.org/en/2#/en/1": ("org/", "allow"),
        "http://badexample.org/es/": ("org/", "allow"),
        "x://shop.com/de/": ("com/de/", "block"),
        "x://shop.com?/de/": (None, "allow"),
        "shop.com/de/": (None, "allow"),
        None: (None, "allow"),
        "": (None, "allow"),
        "x://" + "a." * 3000 + "com/fr/" + "b" * 3000: ("com/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *urls])], "page_id long, url string")
    rules = spark.createDataFrame([*url_rules.SITE_RULES, (None, "block"), ("nohost", "block")], "rule string, verdict string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls)
    assert all((r["rule"], r["verdict"]) == urls[r["url"]] for r in rows)
    assert url_rules.judge_urls(pages, rules.where("false")).where("verdict != 'allow'").count() == 0


def test_weak_secrets_count_only_with_their_counterparts(spark):
    key = "Zq8" * 12
    texts = [
        f"user: bob\n{key}\nhttps://host/x",
        f"{key} stands alone",
        "user: bob" + " " * 400 + key,
        "see https://host/x",
        "𝒳 token=secret : abcdefgh AKIA" + "B" * 16 + " " + "0a" * 12,
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    rows = credentials.secret_report(docs).collect()
    assert len(rows) == 2 * len(texts)
    spans = {r["doc_id"]: r["spans"] for r in rows}
    assert spans[0] == f"identifier:0:9,secret:10:46,endpoint:47:61"
    assert [spans[i] for i in (1, 2, 3, 5, 6)] == [""] * 5
    assert spans[4] == "assign:2:14,access:26:46,hex:47:71"
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_secrets(docs).collect()}
    assert masked[4] == "𝒳 [secret] : abcdefgh [secret] [secret]" and masked[1] == texts[1] and masked[5] is None


def test_long_keys_count_from_end_to_start_and_as_a_whole(spark):
    line = "Zq8/" * 16  # made up, like all keys here
    wrapped = "\n".join([line] * 9 + ["Zq8w=="])
    texts = [
        line * 7 + "\nuser: bob",
        f"user: bob\n{wrapped}\nThe end",
        f"{wrapped}\nuser: bob",
        "user: bob" + " " * 301 + line,
        "user: bob" + " " * 300 + line + "\nThanks\n",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in credentials.secret_report(docs).collect()}
    n = len(wrapped)
    assert spans[0] == "secret:0:448,identifier:449:458"
    assert spans[1] == f"identifier:0:9,secret:10:{10 + n}"
    assert spans[2] == f"secret:0:{n},identifier:{n + 1}:{n + 10}"
    assert spans[3] == "" and spans[4] == "identifier:0:9,secret:309:373"
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_secrets(docs).collect()}
    assert masked[1] == "[secret]\n[secret]\nThe end"


def test_repeated_passages_go_but_for_the_first(spark):
    passage = "one\ntwo\nthree\nfour"
    texts = [passage + "\nown", "x\n" + passage + "\ny", "a\na\na\na\na\na", "one\ntwo", "\n\n\n\n", "\n\n\n\n", None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, line int")
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_windows.remove_repeated_lines(docs).collect()}
    assert found[0] == (texts[0], 0)
    assert found[1] == ("x\ny", 4)
    assert found[2] == ("a\na\na", 3)
    assert [found[i] for i in range(3, 8)] == [(t, 0) for t in texts[3:]]


def test_copies_of_short_texts_go_but_for_the_first(spark):
    texts = ["one", "one\ntwo", "one", "one\ntwo", "one\ntwo\nthree", "two", " ", " ", "\n", "\n", "one\n", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_windows.remove_repeated_lines(docs).collect()}
    assert found == {i: (t, 0) for i, t in enumerate(texts)} | {2: ("", 1), 3: ("", 2)}


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    clean, bad = [f"the {w} walks home" for w in ("cat", "man", "sun", "dog", "fox")], "you grobnik"
    rows = [(i, ". ".join([clean[i % 5], bad if i % 4 == 0 else clean[i % 3], clean[i % 2]]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id % 3 != 1"))
    scored = toxicity.score_documents(docs, model, locate=0.3).where("doc_id % 3 = 1 OR doc_id > 800").collect()
    for r in scored:
        assert (r["score"] >= 0.3) == (r["toxic"] == 1)
        assert [r["text"][a:b].strip() for a, b in r["offending"]] == ([bad] if r["toxic"] else [])


def test_length_alone_makes_no_document_toxic(spark):
    clean = [f"the {w} walks home" for w in ("cat", "man", "sun", "dog", "fox")]
    rows = [(i, ". ".join([clean[i % 5], "you grobnik" if i % 4 == 0 else clean[i % 3]]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    long = ". ".join([text for _, text, toxic in rows if not toxic] * 160)
    texts = spark.createDataFrame([(0, long), (1, long + ". you grobnik"), (2, clean[0])], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(texts, model).collect()}
    assert scores[0] < 0.3 <= scores[1] and scores[2] < 0.3


def test_similar_documents_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    texts = [None, "", " ", "One two", "one TWO", "one two three", "a b c d e", "a b c d e f"]
    for size in (12, 40, 90, 300, 700):
        base = draw.integers(0, 9999, size).astype(str)
        for k in range(14):
            words = base.copy()
            words[draw.integers(0, size, k * size // 150)] = "x"
            texts.append(" ".join(words[: size - k * size // 90]))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [set() for _ in texts]
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert len(set(component)) < len(texts) - 20


def test_one_row_of_similar_documents_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(7, a), (7, a), (None, a + " end"), (None, b), (None, b), (3, c), (3, b + " end"), (4, c), (None, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(7, a), (3, c), (3, b + " end"), (None, None), (5, "")], key=str)
    alone = docs.where("doc_id IS NULL AND text LIKE 'b%'")
    assert [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, alone, "").collect()] == [(None, b)]


def test_shingles_of_a_sliced_column():
    texts = pa.array(["x", None, "A b c d e f", "a B c d e f"])
    sets = shingles.shingle_sets(texts.slice(1))
    assert [len(s) for s in sets] == [0, 2, 2] and (sets[1] == sets[2]).all()
