"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from martstar.llm import class_model, language, near_duplicates, repeated_passages
from martstar.llm.chat import format_windows, read_windows
from martstar.llm.class_model import score_texts
from martstar.llm.decontamination import contamination_report, without_benchmark
from martstar.llm.language import identify_language
from martstar.llm.mixing import cycled_weights, mix_documents, source_targets
from martstar.llm.quality_model import score_quality
from martstar.llm.quality_rules import judge, without_rejected
from martstar.llm.range_coder import decode_block, encode_block
from martstar.llm.token_store import WordEncoder, read_tokens, write_tokens

DOCS = "doc_id long, text string, lang string, source string, size string"


def prose(seed, words, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark, *texts):
    """Documents numbered from 0, with a column whose name operators also use."""
    return spark.createDataFrame([(at, text, "en", f"s{at % 3}", "x") for at, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, one-word, repeated and very long texts, and a row without any value."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", "x"), (3, " \n\t", "en", "a", "x"), (4, "one", "en", "b", "x"),
            (5, prose(1, 30000), "en", "b", "x"), (6, "one", "en", "b", "x"), (6, "one", "en", "b", "x"),
            (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_benchmark_hits_cover_every_shared_window(spark):
    item, short = prose(2, 14), "rare pair"
    words = item.split()
    docs = documents(spark, f"{prose(3, 40)} {' '.join(words[2:13]).upper()}, {prose(4, 9)}", " ".join(words[:9]),
                     "a rare pair. Rare-pair", None)
    benchmark = spark.createDataFrame([(7, item), (8, short), (9, None), (10, item)], "item_id long, text string")
    out = {r["doc_id"]: r for r in contamination_report(docs, benchmark).collect()}
    assert [(out[at]["n_words"], out[at]["n_hit"], sorted(out[at]["items"])) for at in range(4)] == [
        (60, 11, [7, 10]), (9, 0, []), (5, 4, [8]), (0, 0, [])]
    assert without_benchmark(docs, benchmark).columns == docs.columns
    assert sorted(r["doc_id"] for r in without_benchmark(docs, benchmark).collect()) == [1, 3]


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    rng, texts = random.Random(5), []
    for family in range(6):
        words = prose(family, 90).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(90)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [None, "", "two words", "Two  words", texts[0]]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[at:at + 5]) for at in range(max(len(words) - 4, min(len(words), 1)))})
    group = list(range(len(sets)))
    for _ in sets:
        for one, first in enumerate(sets):
            for other in range(one):
                shared = len(first & sets[other])
                if shared and 100 * shared >= 80 * len(first | sets[other]):
                    group[one] = group[other] = min(group[one], group[other])
    for block in (2000, 5):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        out = near_duplicates.near_duplicate_groups(documents(spark, *texts)).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out} == {
            at: (len(sets[at]), group[at]) for at in range(len(texts))}


@pytest.mark.parametrize("shard_words", [1_000_000, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, shard_words):
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard_words)
    shared = prose(8, 70).split()
    texts = [f"{prose(at, 30)} {' '.join(shared[at:at + 60])} {prose(at + 50, 20)}" for at in range(8)]
    texts += [None, texts[2], " ".join(shared[:49])]
    texts += [f"{'so ' * 60}{texts[0]}", f"{'so ' * 90}on", "so " * 70, "la di " * 40, "la di " * 50]
    seen, expected = set(), {}
    for at, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[start:start + 50]) for start in range(len(words) - 49)]
        gone = {start + step for start, window in enumerate(windows) if window in seen for step in range(50)}
        seen.update(windows)
        expected[at] = (len(gone), " ".join(word for place, word in enumerate(words) if place not in gone))
    out = repeated_passages.remove_repeated_passages(documents(spark, *texts)).collect()
    assert {r["doc_id"]: (r["n_removed"], r["text"]) for r in out} == expected


def test_passages_of_one_word_repeated_a_million_times(spark):
    texts = ["go " * 1_000_000, "go " * 1_000_003, "stop " + "go " * 1_000_001]
    out = repeated_passages.remove_repeated_passages(documents(spark, *texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in out} == {
        0: (1_000_000, 0), 1: (1_000_003, 1_000_003), 2: (1_000_002, 1_000_001)}


def test_range_coder_round_trip_and_checksum():
    rng = np.random.default_rng(3)
    for count in (0, 1, 300, 40_000):
        for size in (1, 3, 50_257):
            ids = np.minimum(rng.geometric(0.01, count) - 1, size - 1)
            assert (decode_block(encode_block(ids, size)) == ids).all()
    block = bytearray(encode_block(ids, size))
    block[-9] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(block))


def test_token_files_round_trip(spark, odd, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = WordEncoder(path)
    rng = random.Random(1)
    pieces = ["a", "b'", "É", " ", "  ", "\n", "\t", "'ll", "1", "日", "\u3000", "."]
    texts = ["".join(rng.choices(pieces, k=9)) for _ in range(3000)]
    plain = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == plain
    write_tokens(odd, str(tmp_path / "tokens"), path, block_tokens=1000)
    stored = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    rows = sorted(odd.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"])
    assert [r["doc_id"] for r in stored] == [r["doc_id"] for r in rows]
    assert [r["ids"] for r in stored] == [encoder.tokenizer.encode(r["text"] or "").ids + [0] for r in rows]


def test_each_piece_of_text_is_tokenized_once():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode(["Été river, river; river", "Été  river.\nÉté river", None])
    assert sorted(encoder.known.to_pylist()) == ["\nÉté", "  river", " river", ",", ".", ";", "Été"]
    assert encoder.encode([None, ""]) == [b"", b""] and encoder.encode([]) == []
    rng = random.Random(7)
    pieces = ["a", "É", "×", "÷", "ȿ", "ɀ", "Ж", " ", "\n", "\r\n", "\x1c", "\x85", "\xa0", "'s", "²", "<|endoftext|>", "\u0301"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(5000)]
    plain = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == plain


def test_mix_fills_targets_under_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 2000), (None, 90)], "source string, source_size long")
    out = {r["source"]: r["target"] for r in source_targets(cycled_weights(sizes)).collect()}
    # 3100 words: a stops at 30, null (weight 5) at 270, and b and c share the other 2800 as 2 to 1.
    assert out == pytest.approx({"a": 30, None: 270, "b": 2800 * 2 / 3, "c": 2800 / 3})
    docs = documents(spark, *[prose(at, 20) for at in range(600)])
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and abs(mixed.count() - 600) < 10
    assert sorted(mixed.collect()) == sorted(mix_documents(docs.repartition(7)).collect())


def test_quality_rules_reject_symbols_and_keep_prose(spark):
    rng = random.Random(2)
    sentence = lambda: "The " + " ".join(rng.choice(["of", "and", "water", "garden", "to", "stone"]) + rng.choice(["", "s", "ly"])
                                          for _ in range(rng.randrange(8, 14))) + ". "
    texts = ["".join(sentence() for _ in range(12)) for _ in range(40)]
    texts += [re.sub(" ", "### ", texts[0]), texts[1].upper(), "short text", None, "again and again " * 30]
    docs = documents(spark, *texts)
    verdicts = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge(docs).collect()}
    assert all(verdicts[at] == (False, True) for at in range(40))
    assert [verdicts[at] for at in range(40, 45)] == [(False, False)] * 2 + [(True, False)] * 3
    assert without_rejected(docs).count() == 40


def test_quality_rules_keep_languages_with_few_documents(spark):
    rng = random.Random(3)
    english = lambda: " ".join(rng.choice(["the", "of", "and", "water", "garden", "to", "stone"]) for _ in range(90)) + "."
    hindi = "नदी के किनारे एक छोटा सा गाँव था जहाँ लोग मिलकर खेती करते थे और शाम को कहानियाँ सुनाते थे"
    words = hindi.split()
    texts = [" ".join(rng.sample(words, len(words)) + rng.sample(words, len(words))) + "।" for _ in range(4)]
    marked = ", ".join("abcdefghijklmnopqrstuvwxyz") + ", " + "; ".join("zyxwvutsrqponmlkjihgfedcba")
    rows = [(at, english(), "en") for at in range(30)]
    rows += [(30, texts[0], "hi"), (31, texts[1], "hi"), (32, texts[2], None), (33, marked, "xx"), (34, marked, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in judge(docs).where("NOT kept").collect()} == {34}


def test_chat_windows_round_trip(spark):
    texts = ["\\### user: </turn>\n", "####", "a\\", None, "", prose(1, 40), "</turn>"]
    rows = [(1, at, ["system", "user", "assistant", None, "a:b"][at % 5], text) for at, text in enumerate(texts * 6)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_windows(turns, budget=160, history=30)
    assert windows.count() > 2
    assert windows.where("size(split(text, '[ \n]+')) > 170").count() == 0
    [back] = read_windows(windows).collect()
    assert [(t["role"], t["text"]) for t in back["turns"]] == [(role or "", text or "") for _, _, role, text in rows]
    assert back["learned"] == "".join(text or "" for _, _, role, text in rows if role == "assistant")


def test_class_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(4)
    groups = [[f"{letter}{at}" for at in range(60)] for letter in "abc"]
    text = lambda: " ".join(rng.choice(groups[at % 3]) for at in range(60))
    docs = documents(spark, *[text() for _ in range(300)], None)
    out = score_texts(docs, docs.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert sum(r["score"] for r in out) > 0.85 * sum(r["base_score"] for r in out)
    [empty] = [r for r in out if r["doc_id"] == 300]
    assert (empty["n_tokens"], empty["n_known"], empty["train_tokens"]) == (1, 1, 200 * 61)


@pytest.mark.parametrize("frequent", [20, 400])
def test_words_without_a_symbol_get_the_class_of_their_neighbours(spark, monkeypatch, frequent):
    """All words end alike, so only what stands next to them tells them apart."""
    monkeypatch.setattr(class_model, "OWN_SYMBOLS", 10)
    monkeypatch.setattr(class_model, "FREQUENT", frequent)
    rng = random.Random(8)
    groups = [[f"{letter}{at}xx" for at in range(100)] for letter in "abc"]
    text = lambda: " ".join(rng.choice([f"{'abc'[at % 3]}xx", *groups[at % 3]] if at % 2 else [f"{'abc'[at % 3]}xx"])
                            for at in range(60))
    docs = documents(spark, *[text() for _ in range(300)])
    model, words, total, kinds = class_model.train_class_model(docs)
    known = dict(zip(model.words.tolist(), model.classes.tolist())) | {r["word"]: r["class"] for r in words.collect()}
    assert (len(known), total) == (kinds, 300 * 61)
    hashes = [class_model._tokens(*class_model.wd.text_buffer(class_model.pa.array([" ".join(group)])))[0][:-1] for group in groups]
    classes = [{known[word] for word in group.tolist() if word in known} for group in hashes]
    assert not (classes[0] & classes[1] or classes[0] & classes[2] or classes[1] & classes[2])
    shares = 10 ** model.transitions
    assert shares.sum(axis=1) == pytest.approx(1)


def test_class_model_scores_do_not_depend_on_which_words_are_frequent(spark, monkeypatch):
    """Words that are joined count like those known on every executor."""
    monkeypatch.setattr(class_model, "OWN_SYMBOLS", 10)
    docs = documents(spark, *[prose(at, 50, 300) for at in range(80)], "unseen words here", "", None)
    docs = docs.unionAll(docs.where("doc_id = 3"))
    monkeypatch.setattr(class_model, "FREQUENT", 10)
    model, words, total, kinds = class_model.train_class_model(docs.where("doc_id < 60"))
    out = score_texts(docs, docs.where("doc_id < 60")).orderBy("doc_id").collect()
    rows = words.toArrow()
    at = np.argsort(every := np.concatenate([model.words, rows["word"].to_numpy()]))
    model.words, model.counts = every[at], np.concatenate([model.counts, rows["n"].to_numpy()])[at]
    model.classes = np.concatenate([model.classes, rows["class"].to_numpy()])[at]
    for row, (text,) in zip(out, docs.orderBy("doc_id").select("text").collect()):
        hashes, ending, bounds = class_model._tokens(*class_model.wd.text_buffer(class_model.pa.array([text], "string")))
        found, known, own = model.look_up(hashes, ending)
        chances = (np.log10(np.where(known, model.counts[found], 0) + class_model.SMOOTHING) - model.sizes[own]
                   + model.transitions[class_model._before(own, bounds), own])
        assert (row["score"], row["n_known"]) == (pytest.approx(chances.sum()), known.sum())


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["ze", "tru", "fi"]}
    rows = [(at, " ".join("".join(rng.choices(parts[name], k=3)) for _ in range(12)), name)
            for at, name in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame([*rows, (200, None, "aa"), (201, "12 !?", "bb")], "doc_id long, text string, lang string")
    out = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs, docs.where("doc_id < 120")).collect()}
    assert all(out[at] == name for at, _, name in rows[120:]) and out[200] == out[201] == "und"


def test_language_model_learns_from_whole_texts(monkeypatch):
    sizes, buckets = [], language._buckets
    monkeypatch.setattr(language, "_buckets", lambda data, *more: sizes.append(len(data)) or buckets(data, *more))
    language.train_language_model(["ab " * 20000, "cd"], ["aa", "bb"])
    assert 60000 in sizes


def test_repeated_texts_are_learned_once(spark):
    rows = [(prose(0, 9), "aa")] * 300 + [(prose(at, 9), "aa") for at in range(1, 101)] + [(prose(0, 9), "bb")]
    found = language.training_texts(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert sorted(map(tuple, found)) == sorted(set(rows))
    few = language.training_texts(spark.createDataFrame(rows, "text string, lang string"), 20).collect()
    assert sorted(row["lang"] for row in few) == ["aa"] * 20 + ["bb"] and set(map(tuple, few)) <= set(rows)


def test_language_groups_end_with_their_text():
    texts = [b"", b"ab", b"c", b"", b"defgh", b"ij"]
    ends = np.cumsum([len(text) for text in texts])
    alone = [language._buckets(np.frombuffer(text, dtype=np.uint8), np.array([len(text)])) for text in texts]
    joined = language._buckets(np.frombuffer(b"".join(texts), dtype=np.uint8), ends)
    assert (joined == np.concatenate(alone, axis=1)).all()


def test_quality_model_learns_labels(spark):
    docs = documents(spark, *[prose(at, 60) if at % 2 else "$$ ".join(prose(at, 60).split()) for at in range(300)], None)
    labels = spark.createDataFrame([(at, at % 2) for at in range(200)], "doc_id long, quality int")
    out = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert all((out[at] > 0.5) == bool(at % 2) for at in range(200, 300)) and 0 <= out[300] <= 1


OPERATORS = {
    "contamination_report": lambda docs: contamination_report(docs, docs.selectExpr("doc_id AS item_id", "text")),
    "near_duplicate_groups": near_duplicates.near_duplicate_groups,
    "remove_repeated_passages": repeated_passages.remove_repeated_passages,
    "judge": judge,
    "score_texts": lambda docs: score_texts(docs, docs),
    "identify_language": lambda docs: identify_language(docs, docs),
    "score_quality": lambda docs: score_quality(docs, docs.selectExpr("doc_id", "1 AS quality")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd, name):
    assert OPERATORS[name](odd).count() == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0
