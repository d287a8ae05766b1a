"""Corpus operators against brute force and round trips, on small odd tables."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from cratekit.llm import bpe, credentials, exact_dedup, families, fuse_filter, near_dedup, packing, quality, url_filter, warc
from cratekit.llm.rows import sifted

os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])

WORDS = [f"word{i}" for i in range(60)]
LONG = " ".join(WORDS)
DOCS = "doc_id long, text string, lang string, row string, doc string"


def table(spark, texts):
    rows = [(i, text, "en", "kept", "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, None, None, None, None)], DOCS)


def test_encoder_equals_merging_by_rank():
    vocabulary = bpe.read_vocabulary("byte_bpe_50k.tiktoken")
    expected = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(vocabulary), special_tokens={}
    )
    encoder = bpe.TextEncoder(vocabulary)
    for text in ["", " ", "a  b\n\n c ", "don't 123 é日本🙂", "x" * 3000, "<|endoftext|>", "unquestionablyness " * 9]:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert encoder.decode(ids) == text


def test_texts_encoded_together_equal_merging_by_rank():
    vocabulary = bpe.read_vocabulary("byte_bpe_50k.tiktoken")
    expected = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(vocabulary), special_tokens={}
    )
    draw = random.Random(3)
    parts = [*"  \n\t''stmdrevlabXé1²٣.,!#一🙂\u0301\u00a0\x1c", "'s", "'re", "  ", " the", "tion", "ab" * 200]
    texts = ["".join(draw.choices(parts, k=draw.choice([0, 1, 2, 5, 40]))) for _ in range(3000)]
    encoded = list(bpe.TextEncoder(vocabulary).encode_all(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [expected.encode_ordinary(text) for text in texts]


def test_words_never_met_before_are_not_encoded_one_by_one(monkeypatch):
    encode, alone = bpe.MergeTransducer.encode, []
    monkeypatch.setattr(bpe.MergeTransducer, "encode", lambda self, word: alone.append(word) or encode(self, word))
    draw = random.Random(4)
    text = " ".join("".join(draw.choices("aeinorst", k=9)) for _ in range(5000))
    encoder = bpe.TextEncoder(bpe.read_vocabulary("byte_bpe_50k.tiktoken"))
    assert encoder.decode(encoder.encode(text)) == text
    assert len(alone) <= 100


def test_filter_finds_every_key_and_few_others():
    keys = np.random.default_rng(1).integers(0, 2**63, 4000).astype(np.uint64)
    built = fuse_filter.build(keys[:2000])
    assert fuse_filter.may_contain(built, keys[:2000]).all()
    assert fuse_filter.may_contain(built, keys[2000:]).mean() < 0.02
    assert not fuse_filter.may_contain(fuse_filter.build(keys[:0]), keys).any()


def test_copies_keep_the_largest_id_and_all_columns(spark):
    docs = table(spark, ["Same", "sAME", "É", "é", "", LONG, LONG])
    docs = docs.unionByName(docs.filter("doc_id = 1"))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_near_duplicates_form_one_class(spark):
    edited = " ".join(WORDS[:30] + ["new"] + WORDS[30:])
    docs = table(spark, [LONG, edited, LONG.upper(), " ".join(reversed(WORDS)), "short", "short", ""])
    kept = near_dedup.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6]
    assert near_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_texts_of_a_band_are_linked_through_any_other(spark, monkeypatch):
    """Each text is similar to its neighbours only, and one band holds them all."""
    monkeypatch.setattr(near_dedup, "text_bands", lambda texts: [np.arange(near_dedup.SHARED_BANDS)] * len(texts))
    chain = [" ".join(f"w{i}" for i in range(start, start + 60)) for start in range(0, 54, 6)]
    apart = [" ".join(f"w{i}" for i in range(start, start + 60)) for start in (200, 210)]
    docs = table(spark, chain + apart).filter("doc_id is not null")
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()) == [8, 9, 10]


def test_few_texts_are_left_to_join_with_the_wanted_rows(spark, monkeypatch):
    docs = spark.range(20_000).selectExpr("concat('file#', id) as row", "repeat('x', 100) as text")
    for most in (1 << 12, 1):
        monkeypatch.setattr("cratekit.llm.rows._MOST_BITMAPS", most)
        for step, others in ((10, 0.05), (1_000, 0.05), (10**6, 0.05)):
            wanted = docs.filter(f"substring(row, 6) % {step} = 0").select("row")
            left = {r.row for r in sifted(docs, wanted, "row").select("row").collect()}
            names = {r.row for r in wanted.collect()}
            assert names <= left and len(left - names) < (others if most > 1 else 0.1) * 20_000
    assert sifted(docs, docs.limit(0), "row").count() == 0


@pytest.mark.parametrize("block", [20, 2048])
def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch, block):
    """One large group of near copies around the limit, unlike texts that share a passage, and repeated shingles."""
    monkeypatch.setattr(families, "BLOCK_SETS", block)
    rng = np.random.default_rng(4)
    word = lambda n: [f"w{w}" for w in rng.integers(0, 10**6, n)]

    def edited(words):
        words = list(words)
        for at in rng.integers(0, len(words), int(rng.integers(0, 8))):
            words[at] = f"new{rng.integers(10**6)}"
        return " ".join(words)

    base, passage, refrain = word(200), word(60), word(12)
    texts = [edited(base) for _ in range(120)] + [" ".join(word(60) + passage + word(60)) for _ in range(40)]
    texts += [edited(refrain * 10 + word(20)) for _ in range(10)] + [" ".join(refrain * n) for n in (10, 11, 12, 20)]
    each = []
    for text in texts:
        words = text.split()
        each.append(Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = (each[a] & each[b]).total()
            if group[a] != group[b] and 10 * shared >= 8 * (each[a].total() + each[b].total() - shared):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    largest = {g: i for i, g in enumerate(group)}
    docs = table(spark, texts).filter("doc_id is not null").selectExpr("doc_id as row", "doc_id", "text").repartition(3)
    found = {r.doc_id: r.class_id for r in near_dedup.label_documents(docs).collect()}
    assert found == {i: largest[g] for i, g in enumerate(group)}


def test_packing_places_every_id_once(spark):
    vocabulary = bpe.read_vocabulary("byte_bpe_50k.tiktoken")
    docs = table(spark, ["", LONG, LONG * 12, "a b", "a b"])
    rows = packing.pack_documents(docs, vocabulary, capacity=64).toPandas()
    ends = rows.sort_values(["sequence_id", "offset"])
    assert ((ends.groupby("sequence_id").length.cumsum() - ends.length) == ends.offset).all()
    assert ends.groupby("sequence_id").length.sum().max() <= 64
    assert (rows[rows.piece > 0].length == 64).all()


def test_archives_give_back_every_page(spark, tmp_path):
    big = "<p>" + "é" * 900
    pages = [(1, "http://a/", big), (5, None, big), (None, "http://b/ \n", big), (2, "c", None), (3, "c", "x"), (3, "c", "x")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/out")
    rows = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, f"{tmp_path}/out").collect()}
    assert rows == {
        (5, "response", None, 1803), (1, "revisit", 5, 1803), (None, "revisit", 5, 1803), (2, "response", None, 0), (3, "response", None, 1)
    }
    with pytest.raises(FileExistsError):
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/out")


def test_weak_credentials_need_a_partner_nearby(spark):
    # The keys and addresses are made up for this test.
    weak = "Zk3" + "aB9x" * 6
    texts = [f"user: admin7 then {weak}", weak, f"user: admin7 {'. ' * 300}{weak}", "password = hunter2hunter2"]
    docs = table(spark, texts)
    found = credentials.find_credentials(docs.selectExpr("coalesce(doc_id, 99) as row", "doc_id", "text"))
    kinds = {r.row: [credentials.KINDS[s.kind] for s in r.spans] for r in found.collect()}
    assert kinds == {0: ["identifier", "secret"], 1: [], 2: [], 3: ["assign"], 99: []}
    masked = {r.doc_id: r.text for r in credentials.mask_credentials(docs).collect()}
    assert masked[3] == "[credential]" and masked[1] == weak and masked[None] is None


def test_counts_and_certified_cutoffs(spark):
    repeated = " ".join(WORDS[:10] * 2)
    row = quality.measure(table(spark, [repeated + "\n#|\n#|"]), "doc_id").filter("doc_id = 0").first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (22, 4, 1, 20)
    draws = spark.sql("select 1L as k, 3L as n")
    chance = draws.select(quality.log_chance_at_most(draws.k, draws.n, 0.5))
    assert np.exp(chance.first()[0]) == pytest.approx(0.5)


def test_longest_url_rule_decides(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://EXAMPLE.net/en/1", "http://a.example.net/de/", "http://b.net", "none", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert verdicts[0] == ("example.net/en/", "allow") and verdicts[1] == ("net/", "block")
    assert verdicts[2][0] is None and verdicts[4][0] is None


def test_unknown_substrings_have_no_weight_in_a_large_url_model(spark):
    """Both kinds of URL have the same characters and lengths, so only what was learnt of others could tell."""
    digits = np.random.default_rng(3).integers(0, 16, (4000, 60))
    urls = [("".join(f"{d:x}" for d in row), i % 2 == 0) for i, row in enumerate(digits)]
    weights = url_filter.learn_weights(spark.createDataFrame(urls, "url string, accepted boolean"))
    unknown = spark.createDataFrame([("жшщыэюя" * 3,)], "url string")
    assert url_filter.score_urls(unknown, weights).first().score == pytest.approx(0, abs=1e-9)


def test_packed_sequences_of_the_pipeline_hold_the_texts(spark):
    vocabulary = bpe.read_vocabulary("byte_bpe_50k.tiktoken")
    packed = corpus_pipeline.pack_sequences(spark, table(spark, [LONG * 12]).filter("doc_id = 0"), "")
    pieces = packed.orderBy("piece").collect()
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
    assert bpe.TextEncoder(vocabulary).decode(ids[:-1].tobytes()) == LONG * 12
