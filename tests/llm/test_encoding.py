import hashlib
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ledger_spark.llm import queries
from ledger_spark.llm.chunks import Chunks
from ledger_spark.llm.encoding import decode_ids, encode_texts, encode_frequent_chunks
from ledger_spark.llm.tokenizer import Codec, load_codec, resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose, word_vocabulary

FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    " ",
    "\n\n",
    " " * 70,
    "z" * 90,
    "'s",
    prose(3, 30),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=40), max_size=25).map(
    "".join
)

load_reference_tokenizer = cache(Tokenizer.from_file)


def reference_encode(path, text):
    return (
        load_reference_tokenizer(path).encode(text or "", add_special_tokens=False).ids
    )


def encode_in_chunks(codec, texts, mean_bytes):
    chunks = Chunks(pa.array(texts, pa.string()), mean_bytes)
    return chunks.splice(codec.encode(chunks.texts), codec.encode)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=5), st.sampled_from([16, 64]))
def test_chunked_encoding_matches_full_text_encoding(name, texts, mean_bytes):
    path = resolve_vocabulary_path(name)
    ids = encode_in_chunks(load_codec(path), texts, mean_bytes)
    expected = [reference_encode(path, text) for text in texts]
    assert ids.to_pylist() == expected
    decoded = load_reference_tokenizer(path).decode_batch(
        expected, skip_special_tokens=False
    )
    assert load_codec(path).decode(ids).to_pylist() == decoded


@pytest.mark.parametrize("add_prefix_space, use_regex", [(True, True), (False, False)])
def test_chunked_encoding_handles_context_dependent_tokenization(
    tmp_path, add_prefix_space, use_regex
):
    path = f"{tmp_path}/vocabulary.json"
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space, use_regex=use_regex
    )
    tokenizer.save(path)
    texts = [
        prose(seed, 400).replace("a ", "a\n").replace("o ", "o  ") for seed in range(5)
    ]
    expected = [reference_encode(path, text) for text in texts]
    assert encode_in_chunks(Codec(path), texts, 32).to_pylist() == expected


def test_repeated_passage_shares_chunks_at_any_offset(spark):
    passage = prose(0, 3000)
    texts = [
        f"{prose(seed, 7 * seed)} {passage} {prose(-seed - 100, 50)}"
        for seed in range(1, 20)
    ]
    docs = make_documents_df(spark, enumerate(texts)).repartition(3)
    path = word_vocabulary()
    shared_chunks = encode_frequent_chunks(docs, path).collect()
    assert (
        0.85 * len(passage)
        < sum(len(row.text) for row in shared_chunks)
        < 1.1 * len(passage)
    )
    assert encode_frequent_chunks(docs, path, max_bytes=100).isEmpty()
    for byte_limit in (0, 1 << 20):
        rows = encode_texts(docs, path, shared_bytes=byte_limit).collect()
        assert [row.ids for row in rows] == [
            reference_encode(path, row.text) for row in rows
        ]


def test_byte_level_encoding_round_trips(spark):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    encoded = encode_texts(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), path)
    decoded = [row.decoded for row in decode_ids(encoded, path).collect()]
    assert decoded == [text or "" for text in EDGE_CASE_TEXTS]
    invalid_ids = spark.createDataFrame(
        [(None,), ([64, None, -1, 50257, 65],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(invalid_ids, path).collect()] == [
        "",
        "ab",
    ]


def test_query_matches_reference_tokenizer(spark, mixed_dir, mixed_texts):
    rows = queries.document_tokens(spark, mixed_dir).collect()
    path = word_vocabulary()
    assert len(rows) == len(mixed_texts)
    for row in rows:
        ids = reference_encode(path, mixed_texts[row.doc_id])
        texts = " ".join(map(str, ids)), load_reference_tokenizer(path).decode(
            ids, skip_special_tokens=False
        )
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )
