"""Tree encoding, source divergence and lexical search against plain versions, on rows made up for the tests."""

import math
import os
import random
import re
from array import array
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.llm import lexical_search as search
from riskframe.llm import tree_bpe
from riskframe.llm.divergence import source_divergence

DOCS = "doc_id long, text string, lang string, source string, n long, term string, share long, length long, m long, item long"
WORDS = ["Ab", "ab", "the", "thé", "x1", "42", "中文", "don't", "A-b", "über", "zeta", "rho", "pi", "omega", "nu"]


@pytest.fixture(scope="module")
def plain():
    encoder = tree_bpe.tree_encoder(Path(os.environ["TOKENIZER_DIR"], tree_bpe.RANKS_FILE).read_bytes())
    return encoder, tiktoken.Encoding("plain", pat_str=tree_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def rows(count, seed=3):
    pick = random.Random(seed)
    found = [
        (i, " ".join(pick.choices(WORDS, k=pick.randint(0, 30))), pick.choice(["en", "de", None]), pick.choice(["a", "a", "b", "c", None]))
        for i in range(count)
    ]
    return [*found, (count, None, "en", "a"), (count + 1, "", "fr", "only"), (3, found[3][1], "en", "a"), (None, "rho pi", "en", "b")]


def table(spark, found):
    return spark.createDataFrame([(*r, 1, "t", 2, 3, 4, 5) for r in found], DOCS)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n'aeinst0")), max_size=60))
def test_tree_encoding_equals_merging_whole_texts(plain, text):
    encoder, merged = plain
    ids = array("i", encoder.encode(text)).tolist()
    assert ids == merged.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


def test_joining_is_associative(plain):
    encoder, merged = plain
    pick = random.Random(8)
    for _ in range(300):
        parts = ["".join(pick.choices("abeinrst", k=pick.randint(0, 12))) for _ in range(3)]
        a, b, c = (tuple(array("i", encoder.encode(p))) for p in parts)
        whole = encoder.join(encoder.join(a, b), c)
        assert whole == encoder.join(a, encoder.join(b, c)) == tuple(merged.encode_ordinary("".join(parts)))


def test_long_texts_and_odd_rows_are_encoded(spark, plain):
    texts = [None, "", "a" * 30_001, "word " * 20_000, "".join(random.Random(1).choices("abcdefgh", k=50_000)), "x\x1c  \n y"]
    ranks = tree_bpe.ship_ranks(spark)
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(texts)]).withColumn("ids", tree_bpe.encode_text(F.col("text"), ranks))
    for row in docs.withColumn("back", tree_bpe.decode_ids(F.col("ids"), ranks)).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == plain[1].encode_ordinary(text) and bytes(row["back"]) == text.encode()
    assert docs.limit(0).count() == 0


def test_memo_keeps_giving_right_results_when_full(monkeypatch):
    monkeypatch.setattr(tree_bpe, "MEMORY", 300_000)
    memo = tree_bpe.Memo(lambda key: key * 2)
    assert all(memo[str(i % 3000)] == str(i % 3000) * 2 for i in range(9000))
    assert len(memo) + len(memo.older) < 3000


def brute_divergence(found, least):
    groups, holding = {}, {}
    for _, text, lang, source in found:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.setdefault((lang or "", source or ""), Counter()).update(words)
        holding.setdefault(lang or "", Counter()).update(set(words))
    want = set()
    for lang, documents in holding.items():
        kept = [t for t, n in documents.items() if n >= least]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        own = {s: c for (g, s), c in groups.items() if g == lang}
        typical = shares(sum(own.values(), Counter()))
        for source, counts in own.items():
            p = shares(counts)
            pairs = [(sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o) for o in own if o != source for q in [shares(own[o])]]
            words = [((p[t] - typical[t]) ** 2 // (p[t] + typical[t]), t) for t in kept if counts[t] and p[t] > typical[t]]
            for part, values in (("pair", pairs), ("term", words)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[: 10 if part == "term" else None]
                want |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return want


@pytest.mark.parametrize("least", [1, 10, 10_000])
def test_source_divergence_matches_direct_sums(spark, least):
    found = rows(150) + [(1000 + i, f"w{i}x" * 2 + " " + "abcdefghij"[i % 10] * (1 + i // 10), "en", "ab"[i % 2]) for i in range(200)]
    got = source_divergence(table(spark, found), least_documents=least).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == brute_divergence(found, least)


def test_source_divergence_of_an_empty_table(spark):
    assert source_divergence(table(spark, []).limit(0)).count() == 0


def brute_search(docs, items, k):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(words(text))) for i, text, *_ in docs if words(text)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    documents = Counter(t for _, c in counts for t in c)
    want = []
    for item_id, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * documents[t] + 1))) for t in set(words(text))}
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items() if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        want += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(want, key=str)


@pytest.mark.parametrize("cells", [40, 20_000_000])
def test_lexical_search_matches_direct_sums(spark, monkeypatch, cells):
    monkeypatch.setattr(search, "BLOCK_CELLS", cells)  # small blocks: several passes over the documents
    docs = rows(120)
    items = [(1, "The omega, the OMEGA"), (2, None), (3, "nowhere"), (4, "x1 42 中文 über"), (5, "rho pi"), (None, "zeta")]
    got = search.lexical_search(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, got.collect()), key=str) == brute_search(docs, items, 7)


def test_lexical_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "rho")], "item_id long, text string")
    assert search.lexical_search(table(spark, []).limit(0), items).count() == 0
    assert search.lexical_search(table(spark, rows(5)), items.limit(0)).count() == 0


def test_products_stay_exact_beyond_double_range():
    weights = np.full((400_000, 1), 28_001.0)
    impacts = np.full((1, 400_000), 999_999.0)
    assert search.score_tile(weights, impacts)[0, 0] == 400_000 * 28_001 * 999_999
