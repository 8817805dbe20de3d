"""Corpus operators on small invented rows, against plain Python and exact round trips."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import odd_dir, tables_dir
from tidepool.llm import queries
from tidepool.llm.groups import connected_groups
from tidepool.llm.neighbours import nearest_neighbours
from tidepool.llm.packing import pack_documents
from tidepool.llm.personal_data import find_personal_data, redact_personal_data
from tidepool.llm.piece_encoding import decode_pieces, encode_documents, encode_words
from tidepool.llm.pieces import PieceModel
from tidepool.llm.quality_rules import first_failed_rule, order_rules, repeated_words, text_words
from tidepool.llm.repeated_lines import _blocks_apart, _clearly_similar, _filed_lines, _frequent_runs, _share_enough, _similar, _with_close_lines, edit_similarity, repeated_lines, without_repeated_lines
from tidepool.llm.similar_documents import similar_documents
from tidepool.llm.token_counts import WordCounter, token_count
from tidepool.llm.toxicity import ToxicityModel, learn_lexicon
from tidepool.session import Steps, shared_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
BASE = " ".join(f"word{i}" for i in range(60))
# Invented texts: odd white space, symbols, copies, a text without words and a very long word.
TEXTS = [None, "", "  \n\t", "a  b", "né 日本 <s>\x00", BASE, BASE, BASE.replace("word30", "other"), "x" * 3000, "one two three"]


def documents(spark, texts=TEXTS):
    rows = [(i, t, f"d{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string")


def test_connected_groups_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    found = {r.node: r.root for r in connected_groups(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 91: 90}


def test_similar_documents_count_every_link(spark):
    found = {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in similar_documents(documents(spark)).collect()}
    assert found[5] == found[6] == (5, 2, 2) and found[7] == (5, 2, 1)
    assert all(found[i] == (i, 0, 1) for i in (0, 1, 2, 3, 4, 8, 9))
    assert similar_documents(documents(spark, [])).count() == 0


def test_similar_documents_equal_brute_force(spark):
    rows = [r for r in spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").collect()]

    def ngrams(text):
        w = re.findall(r"[0-9a-z_\x80-\U0010ffff]+", text.lower())
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}

    sets = {r.doc_id: ngrams(r.text) for r in rows}
    links = {i: 0 for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    found = {r.doc_id: r.n_links for r in queries.similar_document_classes(spark, tables_dir("sf0.001")).collect()}
    assert found == links


def test_edit_similarity_equals_the_distance_table():
    for a, b in itertools.product(itertools.product("ab", repeat=3), itertools.product("abc", repeat=4)):
        row = list(range(5))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        assert edit_similarity(list(a), list(b)) == pytest.approx(1 - row[-1] / 4)


def test_lines_of_any_length_compare_in_bulk_as_one_by_one():
    rng = random.Random(3)
    lines = []
    for size in [1, 5, 63, 64, 65, 128, 129, 200] * 40:
        line = [rng.choice("abcdef") for _ in range(size)]
        lines += [line, [w if rng.random() < 0.85 else rng.choice("xyz") for w in line] + ["a"] * rng.randrange(3)]
    starts = np.cumsum([0, *map(len, lines)])
    a = np.arange(0, len(lines), 2)
    found = _similar(np.array([ord(w) for line in lines for w in line], np.uint64), starts, a, a + 1, 0.8)
    assert found.tolist() == [edit_similarity(lines[i], lines[i + 1]) >= 0.8 for i in a]
    assert 0 < found.sum() < len(found)


def test_clearly_similar_lines_are_similar():
    rng = random.Random(4)
    line = [rng.randrange(10**6) for _ in range(100)]
    lines = [line, line[:40] + [7] + line[40:], line[:9] + [7] + line[10:], line[::-1], line[50:] + line[:50], line[:80], line[:79]]
    for _ in range(200):
        lines.append([w if rng.random() < 0.9 else rng.randrange(9) for w in line if rng.random() < 0.95])
    starts = np.cumsum([0, *map(len, lines)])
    others = np.arange(1, len(lines))
    words = np.array([w for other in lines for w in other], np.uint64)
    clear = _clearly_similar(words, starts, np.zeros_like(others), others, 0.8)
    assert clear[:6].tolist() == [True, True, False, False, True, False]
    assert not (clear & ~_similar(words, starts, np.zeros_like(others), others, 0.8)).any()


def test_long_lines_of_other_words_are_not_compared_word_by_word():
    chance = np.random.default_rng(5)
    line, other = chance.integers(0, 2**63, (2, 1000)).astype(np.uint64)
    near = np.where(np.arange(1000) % 5 == 0, other, line)
    found = _share_enough(np.concatenate([line, near, other]), np.array([0, 1000, 2000, 3000]), np.array([0, 0]), np.array([1, 2]), 0.8)
    assert found.tolist() == [True, False]


def test_joined_lines_of_a_frequent_run_do_not_meet_again():
    # Run 1 has joined lines only; run 2 has 30 lines of its own besides.
    rows = pd.DataFrame({"run": np.repeat([1, 2], 20_480), "line": range(40_960), "root": 7})
    assert not list(_blocks_apart(iter([rows[:20_480]])))
    rows.loc[rows.index[-30:], "root"] = range(100, 130)
    met = pd.concat(_blocks_apart(iter([rows])))
    assert set(met["run"]) == {2} and met["others"].map(len).sum() <= 2 * 20_480
    pairs = {(b, o) for b, others in zip(met["block"], met["others"]) for o in others}
    own = set(met["block"][met["line"] >= 40_930])
    assert pairs == {(b, o) for b in range(80) for o in range(80) if b in own or o in own}


def test_lines_meet_by_their_own_words_rather_than_by_a_frequent_passage(spark):
    # Invented lines of 30 words of their own around a passage that all of them have.
    chance = np.random.default_rng(8)
    own = [[f"w{i}" for i in chance.integers(0, 10**9, 30)] for _ in range(3000)]
    lines = [" ".join([*w[:15], *"as it was said at the very beginning".split(), *w[15:]]) for w in own]
    texts = spark.createDataFrame([(i, i, line) for i, line in enumerate(lines)], "id long, row long, text string")
    frequent = _frequent_runs(texts, 0.8, 5)
    near = [" ".join("new" if i % 6 == 2 else w for i, w in enumerate(line.split())) for line in lines[:300]]
    runs = [set(r) for r in _filed_lines([*lines[:300], *near], 0.8, 5, frequent)[1]["runs"]]
    assert len(frequent) and len(set().union(*runs[:300])) == sum(map(len, runs[:300]))
    assert sum(bool(a & b) for a, b in zip(runs[:300], runs[300:])) >= 0.98 * 300


def test_lines_that_meet_several_times_are_compared_once():
    same = pd.DataFrame({"line": [7, 8, 9] * 2, "group": [1] * 3 + [2] * 3, "side": 0, "size": 10, **{f"bits{i}": [0, 0, -1] * 2 for i in range(4)}})
    close = pd.concat(_with_close_lines(0.8)(iter([same])))
    assert close["line"].tolist() == [7, 8, 7, 8] and close["group"].nunique() == 1


def test_tables_made_on_the_way_to_repeated_lines_are_gone(spark):
    folder = f"{shared_dir(spark)}/tidepool"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    rows = spark.createDataFrame([(i, i, f"{BASE} {i}") for i in range(4)], "row long, doc_id long, text string")
    assert repeated_lines(rows).count() == 3
    made = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert {"line-places", "repeated-lines"} <= made
    assert not made & {"lines", "shared-runs", "distinct-lines", "close-lines", "written-lines", "similar-lines", "frequent-lines", "grouped-lines"}


def test_only_lines_in_question_are_joined_with_their_groups(spark, monkeypatch):
    # Invented lines: 300 that have common words in their middle, 300 of their own words, and one copy.
    lines = [f"a{i} the same words b{i}" for i in range(300)] + [" ".join(f"{c}{i}" for c in "cdefg") for i in range(300)]
    rows = spark.createDataFrame([(i, i, line) for i, line in enumerate([*lines, lines[-1]])], "row long, doc_id long, text string")
    sizes, store = {}, Steps.store

    def counted(self, df, name, *args):
        table = store(self, df, name, *args)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(Steps, "store", counted)
    assert [tuple(r) for r in repeated_lines(rows).collect()] == [(600, 0)]
    assert (sizes["distinct-lines"], sizes["frequent-lines"], sizes["grouped-lines"]) == (600, 300, 1)


def test_repeated_lines_keep_the_first_place(spark):
    near = BASE.replace("word30", "the word30").upper()
    docs = documents(spark, [None, f"{BASE}\nshort", f"own words of this one text\n{BASE}\nshort", near, ""])
    kept = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert kept == {0: None, 1: f"{BASE}\nshort", 2: "own words of this one text\nshort", 3: "", 4: ""}
    assert {r.doc_id for r in without_repeated_lines(docs, keep_emptied=False).collect()} == {0, 1, 2, 4}
    clash = docs.withColumn("gone", F.lit(1)).withColumn("left", F.lit(2))
    assert without_repeated_lines(clash).columns == clash.columns


@pytest.mark.parametrize("size", [5, 10, 20, 60])
@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.95])
def test_similar_lines_meet(size, similarity):
    random = np.random.default_rng(size)
    edits = int((1 - similarity) * size + 1e-9)
    met = 0
    for _ in range(300):
        line = [f"w{i}" for i in random.integers(0, 10**6, size)]
        other = list(line)
        for i in random.choice(size, edits, replace=False):
            other[i] = "new"
        assert edit_similarity(line, other) >= similarity - 1e-9
        _, found = _filed_lines([" ".join(line), " ".join(other)], 0.8, 5)
        met += found["line"].nunique() == 1 or bool(set(found["runs"][0]) & set(found["runs"][1]))
    assert met >= 0.98 * 300


def test_similar_lines_equal_brute_force(spark):
    # Invented lines of few different words, so that many have much in common.
    random = np.random.default_rng(3)
    lines = [" ".join(random.choice(["he", "she", "is", "in", "the", "house"], random.integers(5, 9))) for _ in range(400)]
    group = list(range(len(lines)))
    for a, b in itertools.combinations(range(len(lines)), 2):
        if group[a] != group[b] and edit_similarity(lines[a].split(), lines[b].split()) >= 0.8:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    kept = {r.doc_id for r in without_repeated_lines(documents(spark, lines)).collect() if r.text}
    assert kept == set(group)


def test_texts_of_many_repeated_lines(spark):
    # Invented lines; the time for a text is in proportion to its lines.
    lines = [" ".join(f"w{i * 31 + k * k}" for k in range(8)) for i in range(12_000)]
    texts = ["\n".join(lines), "\n".join(x for i, line in enumerate(lines) for x in (line, f"own line number{i} of the second text{i}"))]
    kept = {r.doc_id: r.text for r in without_repeated_lines(documents(spark, texts), similarity=1.0).collect()}
    assert kept[0] == texts[0] and kept[1] == "\n".join(texts[1].split("\n")[1::2])


def test_exact_copies_of_lines_with_few_words(spark):
    texts = ["版权所有未经许可不得转载\nAll rights reserved.\none", "版权所有未经许可不得转载\nAll rights reserved.\ntwo"]
    assert {r.doc_id: r.text for r in without_repeated_lines(documents(spark, texts)).collect()} == {0: texts[0], 1: "two"}


def test_lines_of_rows_that_share_an_id(spark):
    rows = [(1, BASE), (2, f"{BASE}\nsome"), (2, "a line that stands only here\nother"), (None, f"{BASE}\nnone")]
    kept = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted([BASE, "some", rows[2][1], "none"])


def test_documents_in_any_script_outlive_a_repeated_line(spark):
    own = ["Жили старик со старухой", "Μια φορά κι έναν καιρό", "كان يا ما كان", "很久很久以前"]
    kept = without_repeated_lines(documents(spark, [BASE, *[f"{BASE}\n{t}" for t in own], f"{BASE}\n—"]), keep_emptied=False).collect()
    assert {r.doc_id: r.text for r in kept} == {0: BASE, **dict(enumerate(own, 1))}


def test_packing_holds_every_token_once(spark):
    texts = [*TEXTS, "the end " * 2000, "a <|endoftext|> b", "<|endoftext|>\n  <|endoftext|><|endoftext", " \u200b<|endoftext|>x"]
    pieces = pack_documents(documents(spark, texts), RANKS, length=64).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]])
        assert ids.tolist() == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert all((p["offset"] == p["length"].cumsum() - p["length"]).all() for _, p in filled)
    assert (filled["length"].sum() < 64).sum() <= 1 and (filled["length"].sum() <= 64).all() and pieces["doc_id"].nunique() == len(texts)
    assert pack_documents(documents(spark, []), RANKS).count() == 0


def test_related_documents_of_a_large_corpus_share_sequences(spark):
    # Invented texts of common words; each document of a planted group has most of its four rare names.
    common = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", i), F.lit(900)).cast("string")))
    others = spark.range(100_000).select(F.col("id").alias("doc_id"), F.array_join(common, " ").alias("text"))
    names = ["Zanzibar", "quasar", "Kierkegaard", "ukulele", "Mahmoud", "turquoise", "Nietzsche", "walrus"]
    groups = [names[:4], names[4:]]
    chance = random.Random(4)
    planted = [(-1 - i - 10 * g, " ".join(chance.sample([*(w for w in groups[g] for _ in "ab"), *(f"w{chance.randrange(900)}" for _ in range(30))], 38))) for g in (0, 1) for i in range(8)]
    pieces = pack_documents(others.unionByName(spark.createDataFrame(planted, others.schema)), RANKS)
    found = pieces.where("doc_id < 0").select("doc_id", "sequence_id").toPandas()
    for g in (0, 1):
        own = found[(-1 - found["doc_id"]) // 10 == g]
        assert own["doc_id"].nunique() == 8 and own["sequence_id"].nunique() <= 3


def test_personal_data_spans_and_redaction(spark):
    # Invented addresses and numbers; the card and account numbers only pass their checksums.
    text = "é mail a.b@c.org, from 10.0.0.255 or 1.2.3.400; card 4111 1111 1111 1111, 4111 1111 1111 1112; call +1 (555) 010-9999, IBAN GB82 WEST 1234 5698 7654 32"
    docs = documents(spark, [text, None, "", "7" * 5000, "a" * 5000 + "@"])
    rows = docs.select(find_personal_data(F.col("text")).alias("f"), redact_personal_data(F.col("text")).alias("r")).collect()
    assert [(s.kind, text[s.start : s.end]) for s in rows[0].f] == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert rows[0].r == "é mail [EMAIL], from [IP] or 1.2.3.400; card [CARD], 4111 1111 1111 1112; call [PHONE], IBAN [IBAN]"
    assert [r.f for r in rows[1:]] == [[]] * 4 and [r.r for r in rows[1:3]] == [None, ""]


def test_redaction_covers_every_finding(spark):
    # Invented numbers and addresses.
    texts = {
        "123-45-6789 is my SSN": "[SSN] is my SSN",
        "SSN: 123-45-6789, 234-56-7891": "SSN: [SSN], [SSN]",
        "to anna+4915112345678@mail.de.": "to [EMAIL].",
        "123-45-6789 parts": "123-45-6789 parts",
    }
    rows = documents(spark, list(texts)).select("text", redact_personal_data(F.col("text")).alias("r")).collect()
    assert {r.text: r.r for r in rows} == texts


def test_quality_rules(spark):
    docs = documents(spark, ["a b c d a b c", "a a a a", "a b", None, BASE])
    assert [r[0] for r in docs.select(repeated_words(text_words(F.col("text")))).collect()] == [6, 4, 0, 0, 0]
    order = order_rules(docs)
    failed = [r[0] for r in docs.select(first_failed_rule(F.col("text"), order)).collect()]
    assert failed[4] is None and all(failed[:4])


def counted_by_hand(text):
    """Words, characters in them, symbols, repeated lines and words in repeated windows of a text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_plain_python(spark, tmp_path):
    chance = random.Random(5)
    signs = ["a", "b", " ", " ", "\n", "\t", "#", "|", "\x0b", "\u00a0", "é", "a b a", "line\n"]
    texts = [*TEXTS, *("".join(chance.choices(signs, k=chance.randrange(200))) for _ in range(300)), "a b c " * 5000]
    for name, rows in (("texts", texts), ("blank", ["", " \n", None]), ("none", [])):
        documents(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = queries.quality_rule_verdicts(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == len(rows)
        for r in found:
            n_words, _, _, _, n_repeated = want = counted_by_hand(rows[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
            assert r.base_failed == (n_words < 50 or 2 * n_repeated > n_words) and not (r.base_failed and r.kept)


def test_token_counts_and_pieces_equal_the_library(spark):
    docs = documents(spark)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    want = [library.encode(t or "") for t in TEXTS]
    assert [r[0] for r in docs.select(token_count(F.col("text"), PIECES)).collect()] == [len(w) for w in want]
    rows = encode_documents(docs, PIECES).withColumn("back", decode_pieces(F.col("ids"), PIECES)).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == want and [r.back for r in rows] == [t or "" for t in TEXTS]


def test_pieces_of_odd_words_equal_the_library(spark):
    # Invented words of many lengths, some with characters outside the vocabulary.
    chance = random.Random(8)
    texts = ["".join(chance.choices(["th", "e", "in", "ß", ".", "\n", " ", "日", "\U0001f40b", "x" * 70, "&&&"], [9, 9, 9, 2, 1, 1, 4, 0.2, 0.2, 0.2, 1], k=200)) for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = encode_documents(documents(spark, texts), PIECES)
    assert {r.doc_id: r.ids for r in rows.collect()} == dict(enumerate(library.encode(texts)))


def test_documents_are_encoded_where_they_are(spark):
    # Encoded texts are larger than the corpus, and so is a shuffle of it.
    plan = encode_documents(documents(spark), PIECES)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_unigram_lattice_equals_brute_force(spark):
    scores = {"▁": -2.0, "a": -1.5, "b": -1.4, "ab": -2.0, "ba": -2.2, "▁a": -3.0, "aba": -3.1}
    model = PieceModel({p: 300 + i for i, p in enumerate(scores)}, scores, unigram=True)
    every = ["".join(w) for n in range(1, 5) for w in itertools.product("▁abé", repeat=n)]

    def best(word):
        ways = [(0.0, [])]
        for end in range(1, len(word) + 1):
            ways.append(max(
                (ways[s][0] + scores.get(word[s:end], model.unknown_score), ways[s][1] + ([model.ids[word[s:end]]] if word[s:end] in scores else [3 + b for b in word[s:end].encode()]))
                for s in range(end) if word[s:end] in scores or end - s == 1))
        return ways[-1][1]

    found = {r.word: r.ids for r in encode_words(spark.createDataFrame([(w,) for w in every], "word string"), model).collect()}
    assert {w: len(i) for w, i in found.items()} == {w: len(best(w)) for w in every} == WordCounter(model).counts(every)


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(60, 8)).astype("float32")
    vectors[10:20] = vectors[10]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8), (104, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 5 == 0).toPandas().sort_values(["query_id", "rank"])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for query, own in found.groupby("query_id"):
        cosine = np.round(unit @ unit[query], 12)
        order = [i for i in np.lexsort((np.arange(60), -cosine)) if i != query][:5]
        assert own["vec_id"].tolist() == order and np.allclose(own["score"], cosine[order])
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_toxic_segments_equal_brute_force():
    """The best segment of all, then the best ones before and after it, and so on."""
    chance = random.Random(3)

    def best(weights, first=0):
        sums = [0.0, *itertools.accumulate(weights)]
        score, a, b = max((sums[b] - sums[a], a, b) for a in range(len(sums)) for b in range(a, len(sums)))
        return [*best(weights[:a], first), (first + a, first + b), *best(weights[b:], first + b)] if score > 0 else []

    for _ in range(300):
        model = ToxicityModel({f"w{i}": chance.gauss(-0.2, 1) for i in range(30)})
        words = [f"w{chance.randrange(32)}" for _ in range(chance.randrange(40))]
        n, found = model.segments(" ".join(words))
        weights = [model.lexicon.get(w, model.unseen) for w in words]
        assert n == len(words) and [(a, b) for a, b, _ in found] == best(weights)
        assert np.allclose([s for _, _, s in found], [sum(weights[a:b]) for a, b, _ in found])


def test_toxic_segments_of_a_very_long_text():
    # Each segment starts lower than all before it; looking at every one of them would take hours.
    n, found = ToxicityModel({"bad": 1.0}).segments("bad well then " * 300_000)
    assert n == 900_000 and len(found) == 300_000


def test_word_weights_of_labelled_texts(spark):
    rows = [(f"calm{i} x{i} common", 0.0) for i in range(6)] + [(f"foul x{i} y{i} common", 1.0) for i in range(3)] + [(None, 0.0)]
    weights = learn_lexicon(spark.createDataFrame(rows, "text string, label double"), prior=2.0, cost=0.5)
    # Three toxic and seven harmless texts; the first letters of calm0 to calm5 count as one word.
    rate = lambda seen, n, size: (seen + 2 * n / 10 + size / 10) / (size + 2)
    odds = {"foul": (3, 0), "common": (3, 6), "calm*": (0, 6), "comm*": (3, 6), **{f"x{i}": (1, 1) for i in range(3)}}
    assert weights == pytest.approx({w: np.log(rate(a, a + b, 3) / rate(b, a + b, 7)) - 0.5 for w, (a, b) in odds.items()})
    assert learn_lexicon(spark.createDataFrame([("a", 1.0)], "text string, label double")) == {}


@pytest.mark.parametrize("job, label, least", [(queries.quality_scores, "quality", 0.97), (queries.toxicity_scores, "toxic", 0.97)])
def test_classifiers_on_held_out_documents(spark, job, label, least):
    folder = tables_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = job(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.select(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


def test_neighbour_recall(spark):
    folder = tables_dir("sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas().sort_values("vec_id", ignore_index=True)
    unit = np.stack(table["embedding"].map(np.asarray)).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = queries.nearest_vectors(spark, folder).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for query in found.index:
        cosine = unit @ unit[np.searchsorted(table["vec_id"], query)]
        nearest = [v for v in table["vec_id"].to_numpy()[np.argsort(-cosine)[:6]] if v != query][:5]
        hits += len(found[query] & set(nearest))
    assert hits >= 0.9 * 5 * len(found)


@pytest.mark.parametrize("job", [
    queries.quality_scores, queries.toxicity_scores, queries.similar_document_classes, queries.line_deduplicated_documents,
    queries.packed_sequences, queries.personal_data_spans, queries.quality_rule_verdicts, queries.document_token_counts,
    queries.piece_encoded_documents])
def test_jobs_cover_tables_with_nulls_and_repeated_rows(spark, job):
    rows = spark.read.parquet(f"{odd_dir()}/documents.parquet")
    assert job(spark, odd_dir()).select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()
