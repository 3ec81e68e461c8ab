import io
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.token_shards import END_ID, TextEncoder, WaveletFile, _encoder, read_shards, write_shards, write_wavelet
from tests.llm.helpers import SCHEMA, docs_df, with_clashing_columns

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   three \t tab \n \n line\n\n end ",
    "it's 'quoted' don't <|endoftext|> x<|endoftext|>y",
    "Éa 🙂 日本語 wörd nbsp  em",
    "same same same",
    "line\nwith\nbreaks and words\n",
    "long word " * 30_000,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_come_back_as_encoded(spark, name):
    path = os.path.join(FOLDER, name)
    docs = with_clashing_columns(docs_df(spark, [(100 - i, t) for i, t in enumerate(TEXTS)]), ["id", "shard", "start"])
    rows = sorted(read_shards(*write_shards(docs, path, shard_docs=4)).collect())
    tokenizer = Tokenizer.from_file(path)
    start = 0
    for row, text in zip(rows, reversed(TEXTS), strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert (row.start, row.n_tokens) == (start, len(expected))
        assert np.frombuffer(row.tokens, "<u4").tolist() == expected
        start += len(expected)


def test_pieces_give_the_ids_of_whole_texts(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = _encoder(file.read())
    assert encoder.by_piece
    texts = [r.text for r in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("text").collect()]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [e.ids for e in whole]


class Recorder:
    """A tokenizer that remembers the texts it was given."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.texts = tokenizer, []

    def encode_batch_fast(self, texts, **options):
        self.texts += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_a_word_is_encoded_once_whatever_follows_it():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    texts = ["a tree, tree. tree tree?! tree", "b tree; café. café, (tree). x²., it's.", "c ... .\n d.\n\n e,\n", "d 1. 1, ). ),"]
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder.tokenizer = Recorder(encoder.tokenizer)
    found = encoder.encode(texts[:1]) + encoder.encode(texts[1:])
    assert [np.frombuffer(b, "<u4").tolist() for b in found] == whole
    assert sum(text.split(" ").count("tree") for text in encoder.tokenizer.texts) == 1
    assert not any("tree" + end in text for text in encoder.tokenizer.texts for end in ",.;?")


@pytest.mark.parametrize("top", [1, 2, 50_000, 70_000])
def test_lookups_match_a_plain_array(top):
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.zipf(1.3, 600_000), top).astype(np.uint32) - 1
    file = io.BytesIO()
    write_wavelet(file, ids, [5], [len(ids)])
    shard = WaveletFile(file)
    assert (shard.tokens() == ids).all()
    for position in (0, 262_143, 262_144, 599_999, *rng.integers(0, len(ids), 10).tolist()):
        token = int(ids[position])
        assert shard.access(position) == token
        before = int((ids[:position] == token).sum())
        assert shard.count(token, position) == before
        assert shard.occurrence(token, before) == position
    assert shard.count(99_999_999) == 0
    with pytest.raises(IndexError):
        shard.occurrence(0, len(ids))


def test_missing_and_repeated_ids_and_empty_table(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = docs_df(spark, [(3, "a b"), (None, "c"), (3, "a b"), (None, None)])
    rows = sorted(read_shards(*write_shards(docs, path)).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == [None, None, 3, 3]
    assert read_shards(*write_shards(spark.createDataFrame([], SCHEMA), path)).collect() == []
