"""Tokenizers, text statistics and scores against plain versions and the reference libraries."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from listing_analytics.llm import byte_bpe, packing, quality_classifier, quality_rules, text_arrays, text_stats, toxic_passages
from listing_analytics.llm.queries import tokenizer_file

# Made up for the test: white space of all kinds, long runs, marks, repeated lines and names of special tokens.
TEXTS = ["", " ", "a", "it's  we'll\n\n go", "x y \x1c z\x85", "ab" * 5000, "a" * 3001, " " * 99 + "x", "Σίσυφος ÉTÉ été 漢字 123!?",
         "<|endoftext|> <|ENDOFTEXT|>", "one, two. three!\nfour\n\none, two. three!\n", "a b c d e a b c d e f", "#* $% word | <tag>", None]


def test_byte_bpe_equals_the_reference_library():
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe.Encoder(vocabulary)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    texts = [t or "" for t in TEXTS]
    for _ in range(2):  # the second time from memory
        ids = encoder.encode(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [reference.encode_ordinary(t) for t in texts]
    assert byte_bpe.Decoder(vocabulary).decode(ids) == [t.encode() for t in texts]


def test_encoded_table_decodes_to_its_texts(spark):
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = byte_bpe.encode(documents, vocabulary, decoded=True)
    rows = encoded.orderBy("doc_id").collect()
    assert [r.decoded.decode() for r in rows] == [t or "" for t in TEXTS]
    assert [r.n_tokens for r in rows] == [len(r.ids) // 4 for r in rows]
    assert byte_bpe.decode(encoded.drop("decoded"), vocabulary).orderBy("doc_id").collect() == rows
    assert byte_bpe.encode(documents.where("doc_id < 0"), vocabulary).count() == 0


def test_word_tokenizer_equals_the_reference_library():
    definition = tokenizer_file("word_bpe_49k.json").decode()
    reference = Tokenizer.from_str(definition)
    ids = packing.WordTokenizer(definition).encode(TEXTS)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [reference.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_document_counts():
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def plain(text):
        words = word.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if word.search(x)]
        return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]

    got = []
    for part in text_arrays.slices(pa.array(TEXTS), 100):
        counts = text_stats.document_counts(part)
        got += np.column_stack([counts[n] for n in text_stats.NAMES[:5]]).tolist()
    assert got == [plain(t or "") for t in TEXTS]


@pytest.mark.parametrize("scores", [[], [-1], [2, -1, 2], [2, -3, 2], [4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], [1, -2, 3.5, -1, 1, -9, 7]])
def test_maximal_segments(scores):
    def best_first(lo, hi):
        sums = [(sum(scores[i:j]), -(j - i), i, j) for i in range(lo, hi) for j in range(i + 1, hi + 1)]
        total, _, i, j = max(sums, default=(0, 0, 0, 0))
        return best_first(lo, i) + [(i, j, total)] + best_first(j, hi) if total > 0 else []

    assert [(i, j) for i, j, _ in toxic_passages.maximal_segments(scores)] == [(i, j) for i, j, _ in best_first(0, len(scores))]


def test_packing_places_every_piece_without_gaps():
    histogram = np.random.default_rng(1).integers(0, 40, 65)
    histogram[0] = 0
    fill = collections.defaultdict(list)
    for r in packing.place_lengths(histogram, 64).itertuples():
        for k in range(r.count):
            fill[r.sequence + k].append((r.offset, r.length))
    assert np.bincount([n for v in fill.values() for _, n in v], minlength=65).tolist() == histogram.tolist()
    for v in fill.values():
        v.sort()
        assert [o for o, _ in v] == np.cumsum([0] + [n for _, n in v])[:-1].tolist() and sum(v[-1]) <= 64


def test_packing_leaves_little_padding():
    lengths = np.random.default_rng(3).lognormal(6, 1, 50_000).astype(int) % 2048 + 1
    runs = packing.place_lengths(np.bincount(lengths, minlength=2049), 2048)
    assert lengths.sum() > 0.995 * 2048 * (runs["sequence"] + runs["count"]).max()


@pytest.fixture(scope="module")
def labelled(spark, sf_small):
    folder = os.path.join(os.path.dirname(sf_small), "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("operator, label", [(toxic_passages, "toxic"), (quality_classifier, "quality")])
def test_scores_separate_held_out_documents(labelled, operator, label):
    documents, labels = labelled
    rows = operator.score(documents, labels).where("held_out").join(labels, "doc_id").where(f"{label} is not null").toPandas()
    assert (rows["predicted"] == rows[label]).mean() > 0.97
    assert rows[rows[label] == 1]["score"].median() > 0.9 > 0.1 > rows[rows[label] == 0]["score"].median()


def test_rules_keep_clean_documents_without_labels(spark, labelled):
    documents, labels = labelled
    rows = quality_rules.judge(documents).join(labels, "doc_id").toPandas()
    assert rows[(rows["quality"] == 1) & ~rows["base_failed"]]["kept"].mean() > 0.98
    assert rows[rows["quality"] == 0]["kept"].mean() < 0.05


def test_rules_keep_clean_documents_where_most_are_junk(spark):
    # Made up for the test: 40 ordinary texts and 60 full of symbols.
    texts = [f"House {i} has a garden, two rooms and a cellar. It was sold in May." for i in range(40)]
    texts += [f"House {i} ## $$ has | a garden, ## two %% rooms && and a cellar. It was ** sold." for i in range(60)]
    rows = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    assert (rows["kept"] == (rows["doc_id"] < 40)).all()


def test_good_documents_that_break_one_weak_rule_are_kept(spark, labelled):
    documents, labels = labelled
    rows = quality_rules.judge(documents).join(labels.where("quality = 1"), "doc_id").where("not base_failed").toPandas().set_index("doc_id")
    assert rows["kept"][[30, 3314, 8061]].all()  # one of three lines, or two of six, repeated
    assert rows["kept"][[4895, 5706, 9138]].all()  # a dozen words and a long number
    assert rows["kept"].all()


def _posteriors(counts):
    """Clean probabilities by votes for a made-up corpus, given as documents per combination of the rules that vote strongly, weakly or for clean text."""
    rules = [*quality_rules.JUNK_RULES, *quality_rules.CLEAN_RULES]
    codes = []
    for combination in counts:
        code = 0
        for rule in rules:
            vote = 2 if rule.upper() in combination.split() else int(rule in combination.split())
            code = code * (3 if rule in quality_rules.JUNK_RULES else 2) + vote
        codes.append(code)
    model = quality_rules.fit_votes(np.array(codes), np.array(list(counts.values())))
    return dict(zip(counts, model.clean_probability(np.array(codes))))


def test_other_rules_outvote_one_strong_vote():
    clean = "sentences word_length lower_case"
    got = _posteriors({clean: 9_000, f"DIGITS {clean}": 9, f"SYMBOLS {clean}": 500, "SYMBOLS DIGITS capitals": 300, "DIGITS shouting": 20})
    assert got[clean] > 0.99 and got[f"DIGITS {clean}"] > 0.5  # a long number alone is no junk here
    assert max(got[k] for k in got if "SYMBOLS" in k or "shouting" in k) < 0.01


def test_several_weak_votes_reject_a_text():
    clean = "sentences word_length lower_case"
    got = _posteriors({clean: 9_000, f"symbols {clean}": 40, f"digits {clean}": 40, "symbols shouting digits word_length": 12, "SYMBOLS SHOUTING sentences": 200})
    assert got[f"symbols {clean}"] > 0.5 < got[f"digits {clean}"]
    assert got["symbols shouting digits word_length"] < 0.1


def test_rules_on_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "one two", 1), (4, "A plain text of a few words, nothing more. It has two sentences.", 1)]
    documents = spark.createDataFrame(rows + rows[3:], "doc_id long, text string, votes int")
    got = quality_rules.judge(documents)
    assert got.columns[5:8] == ["n_repeat_words", "base_failed", "kept"]
    assert sorted((r.doc_id, r.base_failed, r.kept) for r in got.collect()) == [(1, True, False), (2, True, False), (3, True, False), (4, False, True), (4, False, True)]
    assert quality_rules.keep_clean(documents).columns == documents.columns
