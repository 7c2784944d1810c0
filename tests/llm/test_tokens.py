"""Token ids, pieces and counts of awkward made-up texts against the reference encoder of the vocabulary."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwise.llm import packing, token_totals
from tickwise.llm.tokens import encoder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", "x" + " " * 1_200_000 + "y", "\n" * 2_000_000, "a\t \n" * 40_000 + " " * 100_000, "é漢 \U0001f600"]


@pytest.fixture(scope="module")
def want():
    reference = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    return [reference.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_ids(want):
    assert [encoder(RANKS)(t) for t in TEXTS] == want


def test_pieces_and_counts(spark, want):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).cache()
    found = {i: [] for i in range(len(TEXTS))}
    for r in packing.tokenized_pieces(docs, RANKS).orderBy("doc_id", "piece").collect():
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: ids + [packing.END] for i, ids in enumerate(want)}
    counts = docs.select("doc_id", token_totals.token_count(docs["text"], RANKS).alias("tokens")).collect()
    assert {r.doc_id: r.tokens for r in counts} == {i: len(ids) for i, ids in enumerate(want)}
