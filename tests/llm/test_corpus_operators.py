"""Corpus operators on small rows, against brute force, round trips and planted cases.

All texts below are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.llm import mixing, near_dedup, packing, token_files, toxicity
from riskframe.llm.components import components
from riskframe.llm.exact_dedup import exact_duplicates
from riskframe.llm.licenses import TEXTS, find_licenses, known_licenses, whole_texts
from riskframe.llm.line_dedup import line_chunks, remove_repeated_lines
from riskframe.llm.near_dedup import near_duplicates, parity_bitmap, possible_pairs
from riskframe.llm.quality import fit_quality, score_quality
from riskframe.llm.tokens import WordEncoder, encoded, ship_tokenizer, word_encoder
from riskframe.llm.vector_search import top_k

DOCS = "doc_id long, text string, source string, name string, row string, kept string"
RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choices("abcdefghijklmnoprstu", k=RANDOM.randint(2, 8))) for _ in range(900)]


def prose(words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def table(spark, texts, sources=None):
    """Documents with extra columns whose names operators also use."""
    rows = [(i, t, (sources or {}).get(i), "n", "r", "k") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(6000, 1)
    return [(1, None), (2, ""), (3, "one"), (4, long), (5, long), (6, long[:-1] + "#"), (7, "one"), (None, "one"), (3, "two  words\n"), (9, " \t")]


def test_short_lines_that_many_texts_share_stay(spark):
    code = [f"def {name}(x):\n    if x:\n        {name}(x - 1)\n    }}\n}}\nend" for name in ("walk", "count")]
    talk = [f"{start}\nYes.\nNo.\n{end}" for start, end in (("Is it far?", "Then go."), ("Did they come?", "A pity."))]
    docs = table(spark, list(enumerate([*code, *talk])))
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()} == dict(enumerate([*code, *talk]))


def test_exact_duplicates(spark, odd_texts):
    found = exact_duplicates(table(spark, odd_texts), block_bytes=64).collect()
    groups = {}
    for doc_id, text in odd_texts:
        groups.setdefault(text or "", []).append(doc_id)
    expected = [
        (i, max(g, key=lambda x: (x is not None, x or 0)), len(g), hashlib.sha256(t.encode()).hexdigest())
        for t, g in groups.items()
        for i in g
    ]
    order = lambda rows: sorted(rows, key=str)
    assert order((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == order(expected)
    assert sum(r["kept"] for r in found) == len(groups)
    assert exact_duplicates(table(spark, [])).count() == 0
    assert exact_duplicates(table(spark, [(1, "a"), (1, "a")])).filter("kept").count() == 1


def test_apportionment_matches_seat_by_seat_choice(spark):
    votes = {"a": 530, "b": 270, "c": 150, "d": 49, "e": 1, "f": 0}
    for seats in (1, 3, 7, 100):
        rows = spark.createDataFrame([(0, k, v, seats) for k, v in votes.items()], "g int, party string, votes long, seats long")
        won = dict.fromkeys(votes, 0)
        for _ in range(seats):
            won[max(votes, key=lambda k: votes[k] / (2 * won[k] + 1))] += 1
        got = mixing.apportion(rows, ["g"], "party", "votes", "seats", "quota").collect()
        assert {r["party"]: r["quota"] for r in got} == won


def test_mix_reaches_targets(spark):
    texts = [(i, prose(40 + i % 90, i)) for i in range(400)] + [(900, None), (901, "")]
    docs = mixing.count_words(table(spark, texts, {i: ["a", "b", "c", None][min(3, i % 11)] for i in range(400)}))
    rows = mixing.mix(docs, (5, 2, 1)).collect()
    assert len(rows) == 402 and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in ("a", "b", "c", None):
        part = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in part) == pytest.approx(part[0]["target"], abs=17)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixing.mix(docs, (5, 2, 1)).exceptAll(spark.createDataFrame(rows, mixing.mix(docs, (5, 2, 1)).schema)).count() == 0
    assert mixing.mix(docs.limit(0), (5, 2, 1)).count() == 0


def test_mixing_stage_takes_as_many_words_as_the_mix(spark):
    from corpus_pipeline import mix_by_source

    texts = [(1, prose(1000, 1)), (2, prose(30, 2).replace(" ", " \n", 3)), (3, prose(500, 3))]
    docs = table(spark, texts, {1: "a", 2: "b", 3: "c"})
    taken = {r["doc_id"]: r["taken"] for r in mixing.mix(mixing.count_words(docs), (5, 2, 1)).collect()}
    got = mix_by_source(spark, docs, "").collect()
    assert any(n % len(dict(texts)[i].split()) for i, n in taken.items())
    for i, text in texts:
        parts = [r["text"] for r in got if r["doc_id"] == i]
        assert sum(len(part.split()) for part in parts) == taken[i] and all(text.startswith(part) for part in parts)


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    texts = [(i, t) for i, t in odd_texts if i not in (None, 3)]
    for group in range(12):
        words = prose(60, 100 + group).split()
        for copy in range(6):
            changed = list(words)
            for place in random.Random(group * 10 + copy).sample(range(60), copy):
                changed[place] = "new" + str(place * copy)
            texts.append((100 + group * 10 + copy, " ".join(changed).upper()))
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + 2]) for j in range(max(1, len(words) - 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicates(table(spark, [*texts, (None, "one")]), width=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {**label, None: None}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    assert near_duplicates(table(spark, [])).count() == 0


def test_common_phrases_do_not_make_texts_worth_comparing(spark, monkeypatch):
    compared, confirmed = [], near_dedup._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    phrases = [prose(10, 700 + i) for i in range(80)]
    texts = [(i, " ".join(random.Random(i).sample(phrases, 10))) for i in range(60)]  # every phrase is in several texts
    assert all(r["kept"] for r in near_duplicates(table(spark, texts), width=2).collect())
    assert sum(compared) < 20


def test_bitmaps_rule_out_most_pairs_but_no_link():
    rng = np.random.default_rng(5)
    base = {n: rng.integers(0, 2**63, n, dtype=np.uint64) for n in (125, 260, 5000)}
    sets = []
    for n, shingles in base.items():
        for changed in [n // 9] * 30 + [n // 25] * 4:  # changed in other places each, so 0.65 similar, and four 0.85
            own = shingles.copy()
            own[rng.choice(n, changed, replace=False)] = rng.integers(0, 2**63, changed, dtype=np.uint64)
            sets.append(np.unique(own[: n - changed // 2]))
    sizes, nobody = np.array([len(s) for s in sets]), np.zeros(len(sets), dtype=bool)
    pairs = possible_pairs(sizes, np.arange(len(sets)), nobody, [parity_bitmap(s) for s in sets], 80)
    found = {(int(min(p)), int(max(p))) for p in pairs}
    both = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a in range(len(sets)) for b in range(a + 1, len(sets))}
    links = {(a, b) for (a, b), n in both.items() if 100 * n >= 80 * (sizes[a] + sizes[b] - n)}
    assert links and links <= found and len(found - links) < len(sets)


def test_long_lists_are_compared_in_cells(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL_ROWS", 4)
    sets = {node: np.arange(10 * node, 10 * node + 100, dtype=np.uint64) for node in range(24)}  # near to the next ones only
    lists = spark.createDataFrame([(node, 100, 1) for node in sets], "node long, n long, key long")
    groups = spark.createDataFrame([(3, 2), (2, 2)], "node long, component long")
    parities = spark.createDataFrame([(node, parity_bitmap(s)) for node, s in sets.items()], "node long, parity binary")
    rows = near_dedup._across_components(lists, groups, parities, 80).collect()
    assert sorted((r["a"], r["b"]) for r in rows) == [(a, a + 1) for a in range(23) if a != 2]


def test_repeated_passages_go(spark):
    shared, lines = [prose(9, 300 + i) for i in range(30)], [prose(9, 500 + i) for i in range(60)]
    passage = "\n".join(shared)
    texts = [(i, "\n".join([*lines[8 * i : 8 * i + 4], passage, *lines[8 * i + 4 : 8 * i + 8]])) for i in range(4)]
    texts += [(10, None), (11, ""), (12, "alone"), (13, "alone"), (14, "\n".join(lines[50:58]))]
    rows = {r["doc_id"]: r for r in remove_repeated_lines(table(spark, texts)).collect()}
    whole = dict(texts)
    assert all(rows[i]["text"] == whole[i] for i in (0, 10, 11, 12, 13, 14))
    for i in (1, 2, 3):
        assert not any(line in rows[i]["text"] for line in shared) and rows[i]["removed_chunks"] == 1
        assert all(line in rows[i]["text"] for line in lines[8 * i : 8 * i + 8])
    assert remove_repeated_lines(table(spark, [])).count() == 0
    assert "".join(passage[a:b] for a, b in line_chunks(passage)) == passage


def test_passages_go_to_their_true_ends(spark):
    passage, quote = prose(70, 801).split(), "zürich " + prose(59, 802)
    quoted = " ".join(passage[:30])  # an earlier document holds only a part of the passage
    own = [[prose(40, 810 + i), "Own" + str(i), prose(40, 830 + i)] for i in range(8)]
    texts = {0: f"{own[0][0]} {own[0][1]} {quoted} {own[0][1]} {own[0][2]}"}
    for i in (1, 2, 3):
        texts[i] = f"é {own[i][0]} {own[i][1]} {' '.join(passage)} {own[i][1]} {own[i][2]}"
    for i in (4, 5):
        texts[i] = f"{own[i][0]} {own[i][1]}\n{quote}\n{own[i][1]} {own[i][2]}"
    texts[6] = f"{own[6][0]}\none line with seven words in all\nand one line with six\n{own[6][2]}"
    texts[7] = f"{own[7][0]}\none line with seven words in all\nand one line with six\n{own[7][2]}"
    rows = {r["doc_id"]: r["text"] for r in remove_repeated_lines(table(spark, list(texts.items()))).collect()}
    assert all(rows[i] == texts[i] for i in (0, 4, 6))
    assert " ".join(passage[30:]) in rows[1]
    for i in (2, 3):
        assert rows[i] == f"é {own[i][0]} {own[i][1]} {own[i][1]} {own[i][2]}"
    assert rows[5] == f"{own[5][0]} {own[5][1]}\n{own[5][1]} {own[5][2]}"
    assert rows[7] == f"{own[7][0]}\n{own[7][2]}"


def test_quality_separates_held_out_text(spark):
    good = [(i, prose(80, i), 1) for i in range(300)]
    bad = [(1000 + i, " ".join(w + "%%$$"[i % 2 :] for w in prose(80, 2000 + i).split()), 0) for i in range(150)]
    labelled = spark.createDataFrame([*good, *bad, (5000, None, 1), (5001, "x", None)], "doc_id long, text string, quality int")
    model = fit_quality(labelled.filter("doc_id % 3 <> 0"))
    scores = {r["doc_id"]: (r["score"], r["quality"]) for r in score_quality(labelled, model).collect()}
    held = [(s >= 0.5) == (q == 1) for i, (s, q) in scores.items() if i % 3 == 0 and q is not None]
    assert np.mean(held) > 0.97 and all(0 <= s <= 1 for s, _ in scores.values())
    assert score_quality(labelled.limit(0), model).count() == 0
    assert fit_quality(labelled.filter("quality = 1")).slope == 0


def test_toxicity_finds_disguised_words(spark):
    insults = ["blorgface", "snivelwort", "grubnoggin"]  # invented insults
    rows = []
    for i in range(600):
        words = prose(30, 7000 + i).split()
        if toxic := i % 4 == 0:
            words[i % 30] = insults[i % 3]
        rows.append((i, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame([*rows, (9000, None, 1)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.filter("doc_id % 5 <> 0"))
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(labelled, model).collect()}
    assert np.mean([(r["score"] >= 0.5) == (r["toxic"] == 1) for i, r in scored.items() if i % 5 == 0 and i < 9000]) > 0.97
    disguised = [(1, "you blorgxface"), (2, "b l o r g f a c e"), (3, "Snivel-wort!"), (4, prose(30, 1)), (5, ""), (6, None)]
    result = toxicity.score_toxicity(spark.createDataFrame(disguised, "doc_id long, text string"), model)
    assert {r["doc_id"] for r in result.filter("score >= 0.5").collect()} == {1, 2, 3}


def test_search_matches_brute_force(spark):
    numbers = np.random.default_rng(3).integers(-40, 40, (700, 8)).astype(float)
    numbers[100:300] = numbers[100]  # many equal vectors, so ties decide
    rows = [(i, v.tolist()) for i, v in enumerate(numbers)]
    odd = [(2000, None), (2050, [1.0, None, *[0.0] * 6]), (2100, [float("nan")] * 8), (2150, [float("inf")] * 8), (2200, [1.0]), (None, [0.0] * 8)]
    got = top_k(spark.createDataFrame([*rows, *odd], "vec_id long, vector array<double>"), "vec_id % 50 = 0", k=5)
    expected = []
    for query in range(0, 700, 50):
        scores = numbers @ numbers[query]
        best = sorted((i for i in range(700) if i != query), key=lambda i: (-scores[i], i))[:5]
        expected += [(query, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == expected
    assert top_k(spark.createDataFrame([], "vec_id long, vector array<double>"), "true").count() == 0


def test_search_with_repeated_ids_and_huge_vectors(spark):
    numbers = np.random.default_rng(5).integers(-40, 40, (400, 8)).tolist()
    numbers[7] = [2**40] + [3] * 7  # its products pass 2^53
    numbers[50] = [2**20 + 1] * 8
    rows = [(i, v) for i, v in enumerate(numbers)] + [(i, [x + 1 for x in numbers[i]]) for i in (0, 100, 101)]
    got = top_k(spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, vector array<double>"), "vec_id % 50 = 0", k=5)
    expected = []
    for place, (query, vector) in enumerate(rows):
        if query % 50 == 0:
            scores = [(-sum(x * y for x, y in zip(vector, v, strict=True)), i) for at, (i, v) in enumerate(rows) if at != place]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_search_finds_all_over_many_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # as on large tables, whose tasks are not merged
    try:
        rows = [(i, [float(i % 7), float(i % 11)]) for i in range(300)]
        assert top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vec_id % 50 = 0", k=5).count() == 30
    finally:
        spark.conf.set(name, before)


def test_licences(spark):
    texts = [
        (1, "Copyright (c) 2020 Nobody\n" + TEXTS["MIT"].upper().replace("\n", " ")),
        (2, "Some prose.\nReleased under the MIT Licence.\nMore prose."),
        (3, "MIT License is mentioned here"),
        (4, None),
        (5, ""),
    ]
    found = {(r["doc_id"], r["license_id"], r["whole_text"]) for r in find_licenses(table(spark, texts), known_licenses(spark)).collect()}
    assert found == {(1, "MIT", True), (2, "MIT", False)}


def test_licence_files_with_titles_and_any_wrapping(spark):
    """The holders named here are made up."""
    isc = TEXTS["ISC"].replace("\n", " ").replace("above copyright notice", "above\ncopyright notice")
    mit = TEXTS["MIT"].replace("\n", " ").replace("OR COPYRIGHT HOLDERS", "OR\nCOPYRIGHT HOLDERS")
    texts = [
        (1, "MIT License\n\nCopyright (c) 2020 Nobody\n\n" + mit),
        (2, "The MIT License (MIT)\r\n\r\nCopyright © 2020 Nobody\r\nAll rights reserved.\r\n\r\n" + mit),
        (3, "ISC License\n\nCopyright Nobody At All\n\n" + isc),
        (4, "Copyright 2004-2010 Nobody\n" + isc),
        (5, "MIT License\n\nA story.\n" + mit),
    ]
    found = find_licenses(table(spark, texts), known_licenses(spark)).filter("whole_text").collect()
    assert {(r["doc_id"], r["license_id"]) for r in found} == {(1, "MIT"), (2, "MIT"), (3, "ISC"), (4, "ISC")}


def test_long_licence_texts_are_known(spark):
    """The holder named here is made up."""
    texts = whole_texts()
    assert len(texts) == 11
    docs = [(i, "Copyright (c) 2020 Nobody\n\n" + " \n".join(texts[name].split("\n"))) for i, name in enumerate(sorted(texts))]
    apache, bsd = texts["Apache-2.0"], texts["BSD-3-Clause"]
    docs += [(50, apache.partition("END OF TERMS")[0]), (51, re.sub(r"(?m)^\d\.", "  *", "BSD 3-Clause License\n\n" + bsd))]
    docs += [(52, apache.replace("perpetual", "brief"))]
    found = find_licenses(table(spark, docs), known_licenses(spark)).filter("whole_text").collect()
    expected = {**dict(enumerate(sorted(texts))), 50: "Apache-2.0", 51: "BSD-3-Clause"}
    assert {r["doc_id"]: r["license_id"] for r in found} == expected and len(found) == len(expected)


def test_words_encode_as_whole_texts_do():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        definition = file.read()
    texts = ["", " ", "  a  b ", "it's, 'fine'...  \n\n x", "é ü   z", "a.b, c!? 12.5% (x)", "<|endoftext|> end", prose(50, 3), "\x1c \x85 q"]
    whole = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(definition)
    for _ in range(2):  # with all words new, then with all words known
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == whole


def test_long_words_are_not_kept():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        encoder = WordEncoder(file.read())
    long = "xy" * 3000
    texts = [f"{long} a {long}, {long}", f"b {long}! a"]
    plain = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == plain
    assert max(map(len, [*encoder.spaced, *encoder.bare])) < 100


def test_new_words_are_encoded_together():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        encoder = WordEncoder(file.read())
    tokenizer, given = encoder.tokenizer, []

    def encode(texts, **options):
        given.extend(texts)
        return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = SimpleNamespace(encode_batch_fast=encode)
    texts = [prose(900, 8), "a\nb c\n\nd \ne é\u2003f  g <|endoftext|> h\n", "x y\u00a0 z "]
    plain = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == plain
    assert len(encoder.spaced) > 400 and len(given) < 20


def test_words_are_freed_after_the_last_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer = SimpleNamespace(value=file.read())
    batches = iter([pd.DataFrame({"doc_id": [1, 2], "text": ["one two three", None]})])
    assert [(i, len(ids)) for i, ids in encoded(batches, tokenizer, 0)] == [(1, 16), (2, 4)]
    encoder = word_encoder(tokenizer.value)
    assert not encoder.spaced and not encoder.bare


def test_columns_named_like_working_columns_are_kept(spark):
    clashing = ("shards", "source_blocks", "_size", "_source", "seats", "rank", "each", "first_rank", "slot_length", "in_1", "_cell")
    extra = [F.lit(name).alias(name) for name in clashing]
    docs = mixing.count_words(table(spark, [(i, prose(20, i)) for i in range(30)]))
    mixed = mixing.mix(docs.select("doc_id", "source", "size", *extra), (5, 2, 1))
    pieces = spark.createDataFrame([(i, 0, 1 + i % 9) for i in range(40)], "doc_id long, piece int, length int")
    packed = packing.pack(pieces.select("*", *extra), 16)
    assert mixed.drop(*clashing).exceptAll(mixing.mix(docs.select("doc_id", "source", "size"), (5, 2, 1))).count() == 0
    assert packed.drop(*clashing).exceptAll(packing.pack(pieces, 16)).count() == 0
    for result, rows in ((mixed, 30), (packed, 40)):
        assert result.select(*clashing).distinct().collect() == [clashing] and result.count() == rows


def test_packing_fills_sequences(spark, odd_texts):
    pieces = packing.token_pieces(table(spark, odd_texts), ship_tokenizer(spark), capacity=128)
    rows = packing.pack(pieces, 128).collect()
    bins = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and (r["piece"] == 0 or r["length"] == 128)
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(bins) == -(-sum(r["length"] for r in rows) // 128)
    assert packing.pack(pieces.limit(0), 128).count() == 0


def test_token_files_round_trip(spark, odd_texts, tmp_path):
    ids = [np.array(x, "<u4").tobytes() for x in ([7] * 5, [], [70000, 7, 3, 16777300], list(range(900)))]
    numbers, lengths, back = token_files.decode_block(token_files.encode_block([None, 1, 2, 3], ids))
    assert (numbers, lengths.tolist(), back.tobytes()) == ([None, 1, 2, 3], [5, 0, 4, 900], b"".join(ids))
    docs, tokenizer = table(spark, odd_texts), ship_tokenizer(spark)
    rows = token_files.read_token_files(token_files.write_token_files(docs, tokenizer, str(tmp_path), block_tokens=3000)).collect()
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: r["start"])] == sorted((i for i, _ in odd_texts), key=lambda x: (x is not None, x or 0))
    plain = packing.token_pieces(docs, tokenizer, capacity=10**9).select(F.crc32("ids")).collect()
    assert sorted(zlib.crc32(r["ids"]) for r in rows) == sorted(r[0] for r in plain)
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), tokenizer, str(tmp_path))).count() == 0


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns and after.count() > 0.7 * docs.count()
    assert re.fullmatch(r"\d+", str(corpus_pipeline.run(spark, small_dir).count()))


def test_repeated_passages_agree_with_comparing_all_runs(spark):
    """All words of the passages go from later texts, and no others."""
    shuffled = random.Random(77)
    passages = [prose(shuffled.randint(51, 120), 900 + i) for i in range(12)]
    texts = []
    for i in range(60):
        parts = [f"a{i}{j} {prose(shuffled.randint(20, 60), 1000 + 3 * i + j)} z{i}{j}" for j in range(3)]
        texts.append(f"{parts[0]} {shuffled.choice(passages)} {parts[1]}\n{shuffled.choice(passages)} {parts[2]}")
    found = {r["doc_id"]: r["text"].split() for r in remove_repeated_lines(table(spark, list(enumerate(texts)))).collect()}
    width, seen = 12, set()
    for i, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[at : at + width]) for at in range(len(words) - width + 1)]
        shared = {at + step for at, run in enumerate(runs) if run in seen for step in range(width)}
        for at, run in enumerate(runs):
            if run in runs[:at]:
                shared.update(range(at, at + width))
        assert found[i] == [word for at, word in enumerate(words) if at not in shared]
        seen.update(runs)


def test_pipeline_hands_over_few_texts_at_a_time(spark, monkeypatch, tmp_path):
    import corpus_pipeline

    spark.range(5_000, numPartitions=1).selectExpr("id doc_id").write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(spark, docs, source_dir):
        return docs.coalesce(1).mapInPandas(lambda batches: (pd.DataFrame({"rows": [len(b)]}) for b in batches), "rows long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    usual = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    rows = [r.rows for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(rows) == 5_000 and max(rows) <= 2_000
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == usual
