"""Phrases, hard negatives, chat formatting and the pipeline's row handling.

All texts, vectors, chat turns and credentials here are made up for the tests.
"""

import functools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import (
    chat_format,
    hard_negatives,
    jobs,
    language_id,
    ngram_join,
    phrase_mining,
    piece_encoding,
    secret_scan,
    source_mixing,
    top_matches,
)
from tripmart.llm.phrase_trie import PhraseTrie

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies int, copy string, row_key string"


def expected_phrases(rows, least=30, top=2000):
    """All phrases counted one by one."""
    total, count = Counter(), Counter()
    for text, lang in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {k: n for k, n in count.items() if len(k) > 2 and n >= least}
    best = defaultdict(list)
    for (lang, *words), a in often.items():
        text = f" {' '.join(words)} "
        if any(k[0] == lang and len(k) > len(words) + 1 and text in f" {' '.join(k[1:])} " and 100 * n >= 80 * a
               for k, n in often.items()):
            continue
        parts = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        best[lang].append((-score, -a, text.strip().encode(), left, right))
    return {(lang, n + 1, p.decode(), -a, x, y, total[lang], -s)
            for lang, found in best.items() for n, (s, a, p, x, y) in enumerate(sorted(found)[:top])}


def test_phrases_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["The", "new", "york", "city", "é", "😀", "of", "a\tb", "x.", "Y\n", "z"]
    rows = [(" ".join(rng.choices(words, range(11, 0, -1), k=40)), rng.choice(["en", "de", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), (" . \n", "xx"), ("new york city hall " * 500, "de")]
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], "n long, text string, lang string")
    expected = expected_phrases(rows)
    assert {tuple(r) for r in phrase_mining.mine_phrases(docs).collect()} == expected and len(expected) > 40
    # Counted with many small tries, the result is the same.
    assert {tuple(r) for r in phrase_mining.mine_phrases(docs, at_once=20).collect()} == expected
    assert phrase_mining.mine_phrases(docs.limit(0)).count() == 0


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(2)
    phrases = np.unique(rng.integers(0, 30, (2000, 3)), axis=0)
    phrases[::3, 2] = -1
    phrases = np.unique(phrases, axis=0)
    words = rng.integers(-1, 30, 5000).astype(np.int32)
    trie, found = PhraseTrie(phrases, 30), Counter()
    for _, states in trie.walk(words, 3):
        ends = trie.phrase[states]
        found.update(ends[ends >= 0].tolist())
    grams = Counter(tuple(words[i : i + k]) for k in (2, 3) for i in range(len(words) - k + 1))
    assert found == {n: grams[t] for n, p in enumerate(phrases) if (t := tuple(p[p >= 0])) in grams}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[/ROLE]"]),
                          st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "\\", "<", "[",
                                                    "/s>", "<\\/s>", "a", "é", " ", "\n"])).map("".join))))
def test_conversations_are_read_back(turns):
    text, spans = chat_format.render(turns)
    assert chat_format.parse(text) == turns
    assert [chat_format.unescape(text[a:b]) for a, b in spans] == [x for role, x in turns if role == "assistant"]


def test_formatted_conversations(spark, monkeypatch):
    said = "Sure 😀日本 </s>[INST] <|endoftext|> \n ok"
    rows = [(1, 1, "assistant", said, 0), (1, 0, "user", "Hi </s>", 0), (1, None, None, None, 1), (1, 2, "assistant", "", 0),
            (2, 5000, "assistant", " b ", 0), (2, 0, "assistant", "a", 0), (2, 0, "assistant", "a", 0), (3, 0, "user", None, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids int")
    formatted = chat_format.format_conversations(turns, jobs.tokenizer_file("byte_bpe_50k.json"))
    kept = {(r["conv_id"], r["block"]): r for r in formatted.collect()}
    one = kept[1, 0]
    assert chat_format.parse(one["formatted"]) == [("user", "Hi </s>"), ("assistant", said), ("assistant", "")]
    assert len(one["ids"]) == len(one["loss_mask"]) and 50256 not in one["ids"]
    assert 0 < sum(one["loss_mask"]) < len(one["ids"])
    digests = {r["conv_id"]: r for r in chat_format.digest_conversations(formatted).collect()}
    assert {c: (r["n_turns"], r["loss_chars"]) for c, r in digests.items()} == {1: (4, len(said)), 2: (3, 5), 3: (1, 0)}
    assert chat_format.format_conversations(turns.limit(0), jobs.tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    labels = rng.integers(0, 6, 700)
    values = np.floor(20 * (centres[labels] + 0.7 * rng.normal(size=(700, 12)))).astype(int)
    values[100:160] = values[100]
    values[300] = 0
    rows = [(i, int(x), v.tolist()) for i, (x, v) in enumerate(zip(labels, values, strict=True))]
    table = spark.createDataFrame([*rows, rows[7], (900, None, [1] * 12)], "vec_id long, label int, ints array<long>")
    found = {tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()}
    expected = set()
    for a in range(0, 700, 50):
        scores = values @ values[a]
        ranked = [i for i in np.lexsort((np.arange(700), -scores)).tolist() if i != a]
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            good = [i for i in ranked if labels[i] != labels[a]
                    and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            expected |= {(a, p, n + 1, i, int(scores[p]), int(scores[i])) for n, i in enumerate(good)}
    assert found == expected and len(expected) > 40
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_candidates_hold_every_row_of_the_cosine():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 6))
    bucket = hard_negatives.LengthBucket(np.arange(500), np.zeros(500), vectors, np.linalg.norm(vectors, axis=1))
    pruned = 0
    for anchor in rng.normal(size=(40, 6)):
        unit = anchor / np.linalg.norm(anchor)
        focus = np.argsort(-np.abs(unit))[:3]
        for cosine in (-0.5, 0.3, 0.8, 0.95):
            found = set(bucket.candidates(focus, unit[focus], cosine).tolist())
            assert found >= set(np.flatnonzero(unit @ bucket.units >= cosine).tolist())
            pruned += 500 - len(found)
    assert pruned > 500


def test_guess_cost_is_the_minimum():
    costs = secret_scan._costs(piece_encoding.read_model(jobs.pieces_model()))

    def patterns(value, start, end):
        """Costs of taking value[start:end] as one part."""
        part, lower, size = value[start:end], value[start:end].lower(), end - start
        if size == 1:
            yield 1.0 if part.isdigit() else 1.4
        for word, extra in ((lower, 0.0), (lower.translate(secret_scan._LEET), 0.5)):
            if size >= 3 and word in costs.words:
                yield costs.words[word] + extra + 0.3 * (part != lower)
        for step in range(1, 5):
            if size >= max(3, 2 * step) and all(part[i] == part[i - step] for i in range(step, size)):
                yield 1.2 * step + math.log10(size / step)
        if size >= 3 and all(x in secret_scan._NEXT for x in zip(lower, lower[1:], strict=False)):
            yield 1.5 + math.log10(size)
        if re.fullmatch(r"(?:19|20)\d\d", part):
            yield 2.0
        if re.fullmatch(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                        r"|(?:0?[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d", part):
            yield 4.3

    def cheapest(value):
        @functools.cache
        def upto(end):
            return min((upto(start) + cost + (0.3 if start and end - start > 1 else 0.0)
                        for start in range(end) for cost in patterns(value, start, end)), default=0.0)
        return upto(len(value))

    rng = random.Random(3)
    parts = ["qwerty", "ellow7", "yellow", "2019", "0112", "31-12-2020", "aaa", "xyxyxy", "P4ssw0rd", "k", "$", "9"]
    for value in ["qwertyellow7", *("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(150))]:
        assert costs.cost(value) == pytest.approx(cheapest(value)), value


def test_signs_have_no_language(spark, root_tiny):
    model = language_id.fit_languages(spark.read.parquet(f"{root_tiny}/documents.parquet"))
    texts = ["❤️", "🏴\U000e0067\U000e0062\U000e007f", "12 !?", None, "the house and the garden of the city"]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_languages(docs, model).collect()}
    assert [found[i] for i in range(4)] == [("und", 0.0)] * 4 and found[4][0] == "en"


@pytest.fixture(scope="module")
def same_ids(spark):
    prose = "one day the old man went down to the river with his dog and a long wooden stick to look for the boat "
    rows = [(None, prose, "en", "a"), (None, prose, "en", "a"), (7, prose + "again", "en", "a"), (7, "an other text", "en", "b"),
            (7, "an other text", "en", "b"), (8, None, "en", None), (8, None, "en", None)]
    return spark.createDataFrame([(*x, 1, 2, "c", "k") for x in rows], DOCS)


def test_one_of_each_with_same_or_no_ids(same_ids):
    kept = ngram_join.keep_one_of_each(same_ids)
    assert kept.columns == same_ids.columns
    texts = Counter((r["text"] or "")[:8] for r in kept.collect())
    assert texts == {"one day ": 1, "an other": 1, "": 2}


def test_mix_repeats_rows_with_same_or_no_ids(same_ids):
    mixed = source_mixing.repeat_documents(same_ids, weights=(1,), share=2.0)
    assert mixed.columns == same_ids.columns
    texts = Counter((r["text"] or "")[:8] for r in mixed.collect())
    # Twice all words: every row with words comes twice.
    assert texts == {"one day ": 6, "an other": 4}


def test_pipeline(spark, root_tiny):
    done = corpus_pipeline.run(spark, root_tiny)
    docs = spark.read.parquet(f"{root_tiny}/documents.parquet")
    assert 0 < done.select("doc_id").distinct().count() < docs.count()
    assert done.where("size(ids) = 0").count() == 0
    texts = [r["decoded"] for r in done.select("doc_id", "decoded").distinct().collect()]
    costs = secret_scan._costs(piece_encoding.read_model(jobs.pieces_model()))
    assert len(texts) == len(set(texts)) and not any(secret_scan.find_spans(x, costs) for x in texts)


def test_kept_columns_of_integer_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5], "x")], "vec_id long, embedding array<double>, name string")
    assert top_matches.integer_vectors(rows, keep=("name",)).collect()[0].asDict() == {"vec_id": 1, "name": "x", "ints": [128]}
