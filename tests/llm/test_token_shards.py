"""Tests for the wavelet matrix against NumPy arrays, and token shards against tokenizer output."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.llm import queries, tokenizing
from tallyhouse.llm.token_shards import stored_order, write_token_shards
from tallyhouse.llm.tokenizing import TextEncoder
from tallyhouse.llm.wavelet import WaveletMatrix
from tallyhouse.session import overriding
from tests.helpers import sort_rows, rows
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.mark.parametrize("length", [0, 1, 63, 512, 513, 3000, 70_000])
@pytest.mark.parametrize("alphabet", [1, 5, 65_536, 200_000])
def test_wavelet_matrix_operations_match_numpy_reference(length, alphabet):
    rng = np.random.default_rng(length)
    ids = rng.choice([0, alphabet - 1, *rng.integers(alphabet, size=8)], length)
    original_matrix = WaveletMatrix.of(ids.astype(np.min_scalar_type(alphabet - 1)))
    matrix = WaveletMatrix([plane.packed for plane in original_matrix.planes], length)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {*ids.tolist(), 3, -1, 1 << 20}:
        positions = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(positions)
        assert (
            matrix.rank(token, np.arange(1, length + 1)) == np.cumsum(ids == token)
        ).all()
        assert (matrix.select(token, np.arange(len(positions))) == positions).all()


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_tokenizer_on_arbitrary_text(name, by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(f"{name}.json"))
    encoder = TextEncoder(tokenizer.to_str(), 70_000)
    assert encoder.by_word == by_word
    edge_cases = [*" \t\n\x0b\x1c\x85\xa0 ́Σİ'", "'s", "<|endoftext|>", "word"]
    text_strategy = st.lists(st.sampled_from(edge_cases) | st.text(max_size=3)).map(
        "".join
    )

    @settings(deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=4))
    def assert_matches_tokenizer(batch):
        encodings = tokenizer.encode_batch(batch, add_special_tokens=False)
        expected = [[*encoding.ids, 70_000] for encoding in encodings]
        ids, lengths = encoder.encode(pa.array(batch))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


def test_encoder_matches_tokenizer_for_characters_before_punctuation():
    text = " ".join(f"A{chr(code_point)}." for code_point in range(0xD800))
    encoder = TextEncoder(Tokenizer.from_file(get_tokenizer_path()).to_str(), 1)
    assert [encoder.encode(pa.array([text]))[0].tolist()] == encode_texts([text])


@pytest.mark.parametrize("remembered", [1, 50, 10_000])
def test_token_ids_are_independent_of_cache_size(monkeypatch, remembered):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", remembered)
    encoder = TextEncoder(Tokenizer.from_file(get_tokenizer_path()).to_str(), 1)
    assert encoder.by_word
    for seed, lang in enumerate(["en", "de", "es"] * 2):
        texts = [
            generate_text(seed, 300, lang),
            generate_text(seed, 50, lang).upper(),
            "Ёж Яблоко, " + "ü" * 40,
        ]
        assert encoder.encode(pa.array(texts))[0].tolist() == sum(
            encode_texts(texts), []
        )


def test_query_digests_match_tokenizer_output(spark, small_dir):
    docs = sorted(
        corpora.read_table_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected, start = [], 0
    for doc, ids in zip(docs, encode_texts([doc["text"] for doc in docs])):
        expected.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert sort_rows(queries.token_shard_digests(spark, small_dir)) == expected


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    return corpora.make_edge_case_records() + [
        (100 - i, generate_text(i)) for i in range(60)
    ]


@pytest.fixture(scope="module")
def shards(spark, records, tmp_path_factory):
    docs = corpora.with_conflicting_columns(documents(spark, records))
    output_dir = str(tmp_path_factory.mktemp("tokens") / "set")
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return write_token_shards(
            docs, output_dir, get_tokenizer_path(), 1, shard_tokens=500
        )


@pytest.fixture(scope="module")
def stream(shards) -> list[tuple]:
    """Return (global position, doc_id, offset in document, token ID) for every stored token."""
    return [
        (doc.start + offset, doc.doc_id, offset, token)
        for doc in shards.documents().orderBy("start").collect()
        for offset, token in enumerate(np.frombuffer(doc.ids, "<u4").tolist())
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(shards, records, stream):
    stored_docs = shards.documents().orderBy("start").collect()
    assert [(doc.doc_id,) for doc in stored_docs] == sort_rows(
        record[:1] for record in records
    )
    expected = zip(
        [record[0] for record in records],
        encode_texts([record[1] for record in records]),
    )
    decoded = (
        (doc.doc_id, np.frombuffer(doc.ids, "<u4").tolist()) for doc in stored_docs
    )
    assert sort_rows(decoded) == sort_rows(expected)
    assert [entry[0] for entry in stream] == list(range(len(stream)))
    assert (
        sum(name.endswith(".parquet") for name in os.listdir(f"{shards.folder}/shards"))
        > 16
    )


def test_range_reads_lookups_and_counts_work_across_shards(shards, stream):
    start = len(stream) - 2000
    target_token = stream[-2][3]
    expected_tail = [(position, token) for position, _, _, token in stream[start:]]
    assert sort_rows(shards.tokens_between(start, start + 9000)) == expected_tail
    assert sort_rows(shards.tokens_between(len(stream), len(stream) + 5)) == []
    assert sort_rows(shards.occurrences(target_token)) == [
        entry[:3] for entry in stream if entry[3] == target_token
    ]
    ids = [entry[3] for entry in stream]
    expected_counts = [(token, ids.count(token)) for token in (1, target_token, 99_999)]
    assert sort_rows(shards.token_counts([target_token, 1, 99_999])) == expected_counts


def test_existing_shards_are_never_overwritten(spark, shards):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents(spark, []), shards.folder, get_tokenizer_path(), 1)


@pytest.mark.parametrize("from_files", [True, False])
def test_stored_order_preserves_file_or_partition_order(spark, tmp_path, from_files):
    docs = documents(
        spark,
        [(doc_id, generate_text(doc_id, 600 - 20 * doc_id)) for doc_id in range(30)],
    )
    doc_id_desc = docs["doc_id"].desc()
    docs = docs.repartitionByRange(5, doc_id_desc).sortWithinPartitions(doc_id_desc)
    if from_files:
        docs.write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    output_shards = write_token_shards(
        docs, f"{tmp_path}/set", get_tokenizer_path(), 1, stored_order(docs)
    )
    assert rows(output_shards.documents().orderBy("start").select("doc_id")) == [
        *zip(range(29, -1, -1))
    ]


def test_empty_table(spark, tmp_path):
    output_shards = write_token_shards(
        documents(spark, []), str(tmp_path), get_tokenizer_path(), 1
    )
    assert (
        output_shards.documents().collect()
        == output_shards.occurrences(1).collect()
        == []
    )
