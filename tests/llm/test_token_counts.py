"""Token counts equal the library's.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from leadspark.llm.common import prepare
from leadspark.llm.token_counts import TokenCounter, count_tokens

ODD = ["", None, " ", "\n\n a\n", "▁▁ x ▁", "<s> </s> <unk> <0x0A>", "é漢字🙂\x00 　", "a" * 30_000, "word " * 20_000, "the the the", "the the the"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library(model_file):
    import sentencepiece

    model, counter = sentencepiece.SentencePieceProcessor(model_file=model_file), TokenCounter(model_file)
    rng = random.Random(5)
    signs = [*" \n\t\r▁ab.é漢🙂'0", "<s>", "\x00", " ", "the", " and", "ing"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(20_000)]
    assert [counter.count(t) for t in texts + ODD] == [len(model.encode(t or "")) for t in texts + ODD]


def test_whole_tokens_are_proved_one_by_one(model_file):
    counter = TokenCounter(model_file)
    assert len(counter.whole) > 20_000 and " the" in counter.whole
    assert all(len(counter.model.encode(piece[1:])) == 1 for piece in list(counter.whole)[::50] if piece[0] == " " and piece.strip(" "))


def test_rows_of_a_table(spark, model_file):
    docs = prepare(spark).createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x")], "doc_id long, text string, n_tokens string")
    found = count_tokens(docs, model_file, limit=3)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    counter = TokenCounter(model_file)
    want = [(i, len((t or "").encode()), counter.count(t), counter.count(t) > 3) for i, t in enumerate(ODD)]
    assert sorted(map(tuple, found.where("doc_id is not null").collect())) == want
    assert found.where("doc_id is null").count() == 1
    assert count_tokens(docs.limit(0), model_file).count() == 0
