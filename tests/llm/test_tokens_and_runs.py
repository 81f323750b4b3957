"""Token counts, token alignment and periodic runs against plain Python versions.

All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martstar.llm import queries, token_alignment, token_counts
from martstar.llm.periodic_runs import collapse_runs
from martstar.llm.token_alignment import TokenizerPair, align_tokens, rate_links
from martstar.llm.token_counts import Transducer, Vocabulary, count_pieces, count_tokens

DOCS = "doc_id long, text string, n_tokens string, runs string, block string"
BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = [None, "", " ", "a", "  two  blanks ", "tab\tand\nline\n\nbreaks\r\n", "<s> </s> <0x0A> <|endoftext|>", "\n", "\nlike",
       "a\0b", "x▁y", "▁", "漢字" * 300, "é́🙂" * 90, "unbroken" * 2000, "=" * 5001, " " * 700, "ab" * 3000 + " c", "don't won't",
       "plain words, repeated twice.", "plain words, repeated twice."]


def documents(spark, texts):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(at, text, "x", "x", "x") for at, text in enumerate(texts)], DOCS)


def test_token_counts_match_the_library(spark):
    reader = SentencePieceProcessor(model_file=PIECES)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aeinrst  \n.▁7é") for _ in range(rng.randrange(400))) for _ in range(300)]
    counted = {row["doc_id"]: (row["n_bytes"], row["n_tokens"]) for row in count_tokens(documents(spark, texts), PIECES).collect()}
    assert counted == {at: (len((text or "").encode()), len(reader.encode(text or ""))) for at, text in enumerate(texts)}
    assert count_tokens(documents(spark, []), PIECES).collect() == []


def test_chunk_maps_join_whatever_the_chunk_size(monkeypatch):
    transducer, reader = Transducer(Vocabulary.load(PIECES)), SentencePieceProcessor(model_file=PIECES)
    texts = ["aaaa" * 50 + "b", "the" * 80, "=-" * 70 + " end", " " * 100]
    codes = np.array([ord(one) for text in texts for one in text])
    bounds = np.cumsum([0] + [len(text) for text in texts])
    for size in (1, 3, 16, 1000):
        monkeypatch.setattr(token_counts, "CHUNK", size)
        assert count_pieces(transducer, codes, bounds).tolist() == [len(reader.encode(text)) for text in texts]


def test_models_that_change_texts_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as formats

    model = formats.ModelProto()
    with open(PIECES, "rb") as file:
        model.ParseFromString(file.read())
    model.normalizer_spec.name = "nmt_nfkc"
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        Vocabulary.load(str(tmp_path / "other.model"))


def plain_alignment(pair, text):
    """Groups of ids, by walking both token sequences at once."""
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.encode_special_tokens = True
    a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = SentencePieceProcessor(model_file=PIECES).encode(text) if text else []
    if b"".join(pair.b_bytes[at] for at in b) != (f" {text}".encode() if text else b""):
        return []
    groups, size = [], 0
    while a:
        left, right, size = [], [], 0
        while not left or size:
            if size <= 0:
                left.append(a.pop(0))
                size += len(pair.a_bytes[left[-1]])
            else:
                right.append(b.pop(0))
                size -= len(pair.b_bytes[right[-1]])
        groups.append((left, right))
    return groups


def test_alignment_matches_a_walk_over_both_sides(spark):
    with open(BYTE_LEVEL, "rb") as a, open(PIECES, "rb") as b:
        pair = TokenizerPair(a.read(), b.read())
    assert (pair.a_bytes[262], pair.b_bytes[3 + 10]) == (b" the", b"\n")
    docs = documents(spark, ODD)
    groups = {row["doc_id"]: [(one["a"], one["b"]) for one in row["groups"]] for row in align_tokens(docs, BYTE_LEVEL, PIECES).collect()}
    expected = {at: plain_alignment(pair, text) for at, text in enumerate(ODD)}
    assert groups == expected
    links = {at: Counter((a, b) for left, right in found for a in left for b in right) for at, found in expected.items()}
    documents_of = Counter(link for found in links.values() for link in found)
    most = {}
    for (a, _), count in documents_of.items():
        most[a] = max(most.get(a, 0), count)
    rated = {row["doc_id"]: row for row in rate_links(docs, BYTE_LEVEL, PIECES).collect()}
    for at, found in expected.items():
        row, text = rated[at], ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), links[at].total())
        assert row["n_best"] == sum(n for link, n in links[at].items() if documents_of[link] == most[link[0]])
        assert row["count_sum"] == sum(n * documents_of[link] for link, n in links[at].items())
        assert row["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if found else "")
    assert rate_links(documents(spark, []), BYTE_LEVEL, PIECES).collect() == []


def test_few_blocks_are_decoded_at_once(spark, monkeypatch, tmp_path):
    path = str(tmp_path / "blocks")
    monkeypatch.setattr(token_alignment, "fresh_folder", lambda *_: path)
    small_batches = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(small_batches)
    spark.conf.set(small_batches, "1")
    try:
        docs = documents(spark, ["one text of many"] * 40).coalesce(1)
        assert rate_links(docs, BYTE_LEVEL, PIECES).count() == 40
    finally:
        spark.conf.set(small_batches, before)
    groups = [file.metadata.row_group(at).num_rows for file in map(pq.ParquetFile, (tmp_path / "blocks").glob("*.parquet"))
              for at in range(file.num_row_groups)]
    assert sum(groups) == 40 and max(groups) <= 16


def plain_runs(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for at, equal in enumerate(same):
            if equal and start is None:
                start = at
            elif not equal and start is not None:
                length = at - start + period
                inside = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in runs)
                if length >= max(6, 4 * period) and not inside:
                    runs.append((start, length, period))
                start = None
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_periodic_runs_match_a_search_over_all_periods(spark):
    rng, texts = random.Random(2), [None, "", " \n", "ha " * 5, "ha " * 6, "a b\n" * 4 + "a", "x " * 3000 + "y"]
    for _ in range(400):
        words = []
        while len(words) < rng.choice([8, 60, 200]):
            words += rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(1, 11)) * rng.randint(1, 7)
        texts.append(" ".join(words))
    found = {row["doc_id"]: row for row in collapse_runs(documents(spark, texts)).collect()}
    for at, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {word for start, length, period in runs for word in range(start + period, start + length)}
        assert [tuple(run) for run in found[at]["runs"]] == runs
        assert found[at]["text"] == " ".join(word for place, word in enumerate(words) if place not in gone)
    assert collapse_runs(documents(spark, [])).collect() == []


def test_run_report_names_the_longest_run(spark):
    # Two runs of eight words: the first in the text counts.
    rows = queries.periodic_runs(documents(spark, ["a a a a a a a a b c b c b c b c d", "no runs here"])).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:6] == (2, 0, 8, 1, 8000)
    assert rows[0]["runs_sha256"] == hashlib.sha256(b"0,8,1\n8,8,2\n").hexdigest()
    assert rows[0]["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()
    assert tuple(rows[1])[1:6] == (0, None, None, None, None)
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
