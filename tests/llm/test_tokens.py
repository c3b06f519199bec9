"""Test pre-tokenization, token counts and token files against the underlying tokenizer libraries."""

from itertools import accumulate
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from cursorsift.llm.batches import broadcast_by_value
from cursorsift.llm.token_counts import _join_piece_counts, count_tokens
from cursorsift.llm.token_files import (
    TokenLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from cursorsift.llm.tokenizing import Tokenizer, tokenizer_path
from tests.comparison import assert_same_rows, get_physical_plan, tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0  　▁́éΣİß日😀.;1'",
    *("  ", "    ", "the", "ing", "'s", "<s>", "<|endoftext|>", "<0x0A>"),
]
TRICKY_TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=100)
# Synthetic URL that exceeds the length limit for broadcast pre-tokens.
LONG_URL = "https://example.org/" + random_text(0, 20).replace(" ", "/")


def library_encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_pretoken_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer(tokenizer_path(name), cache_size=200)
    encode = library_encoder(name)

    def assert_encodings_match(texts):
        assert tokenizer.encode(pa.array(texts), 7).to_pylist() == [
            [*encode(t), 7] for t in texts
        ]

    assert_encodings_match(
        [a + b + c for a in FRAGMENTS for b in FRAGMENTS for c in FRAGMENTS]
    )
    given(TRICKY_TEXTS)(assert_encodings_match)()


def test_uncached_words_are_batched_into_few_library_inputs():
    name = "word_bpe_49k.json"
    text = " ".join(f"Wört{n}," for n in range(1000))
    tokenizer = Tokenizer(tokenizer_path(name))
    library_spy = tokenizer._library = Mock(wraps=tokenizer._library)

    assert tokenizer.encode(pa.array([text]), 1).to_pylist() == [
        [*library_encoder(name)(text), 1]
    ]
    n_batch_inputs = sum(
        len(call.args[0]) for call in library_spy.encode_batch_fast.call_args_list
    )
    assert n_batch_inputs + library_spy.encode.call_count < 10


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    vocabulary = {"f": 0, " ": 1, "f ": 2}
    model = tokenizers.Tokenizer(tokenizers.models.BPE(vocabulary, [("f", " ")]))
    model.save(str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="word by word"):
        Tokenizer(str(tmp_path / "phrases.json"))


@pytest.mark.parametrize("max_common", [0, 40, 500_000])
def test_token_counts_match_library_for_any_broadcast_limit(
    spark, many_partitions, max_common
):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, f"the the {random_text(n % 7, 3 * n)}") for n in range(30)
    ]
    rows += [(200 + n, f"{LONG_URL} {'x' * (50 + n)} {LONG_URL}") for n in range(30)]
    docs = with_clashing_columns(make_documents(spark, rows))
    counts = count_tokens(
        docs, Tokenizer(tokenizer_path("piece_bpe_32k.model")), max_common
    )

    encode = library_encoder("piece_bpe_32k.model")
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(tuples(counts), expected)


def test_frequent_long_pretoken_does_not_skew_join(
    spark, many_partitions, word_tokenizer
):
    pretokens_df = make_documents(spark, [(n, LONG_URL) for n in range(800)]).toDF(
        "row", "pretoken"
    )
    joined_df = _join_piece_counts(
        pretokens_df, broadcast_by_value(spark, word_tokenizer)
    )
    partition_sizes = (
        joined_df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == 800 and partition_sizes.max() < 400


def test_edge_case_rows_round_trip_through_token_files(
    spark, tmp_path, word_tokenizer, word_ids
):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))
    write_token_files(docs, str(tmp_path), word_tokenizer, end_id=1)
    stored_rows = tuples(read_token_files(spark, str(tmp_path)).orderBy("start"))

    doc_ids, starts, sizes, token_ids = zip(*stored_rows)
    assert doc_ids == (None, None, -9, 1, 2, 3, 4, 5, 6, 7, 7, 8, 8)
    assert starts == (0, *accumulate(sizes[:-1])) and sizes == tuple(
        map(len, token_ids)
    )
    assert_same_rows(
        zip(doc_ids, token_ids),
        [(doc_id, [*word_ids(t), 1]) for doc_id, t in EDGE_CASE_DOCUMENTS],
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_are_sorted_indexed_and_support_pushdown(
    spark, many_partitions, tmp_path, word_tokenizer, word_ids, encoding, stored_as
):
    rows = [(n, random_text(n, 200)) for n in range(400)]
    layout = TokenLayout(encoding, row_group_bytes=2**14, page_bytes=2**11, page_rows=8)
    write_token_files(
        make_documents(spark, rows[::-1]), str(tmp_path), word_tokenizer, 1, layout
    )

    files = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert len(files) > 1
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(400))
    ids_column = files[0].metadata.row_group(0).column(4)
    assert files[0].metadata.num_row_groups > 1
    assert stored_as in " ".join(ids_column.encodings)
    assert (
        ids_column.has_offset_index
        and files[0].metadata.row_group(0).column(0).has_column_index
    )

    plan = get_physical_plan(
        read_token_files(spark, str(tmp_path)).where("doc_id = 5").drop("ids")
    )
    assert "EqualTo(doc_id,5)" in plan and "ids:array" not in plan

    token_stream = [token_id for _, text in rows for token_id in (*word_ids(text), 1)]
    range_rows = tuples(
        read_token_range(spark, str(tmp_path), 1000, 90_000).orderBy("start")
    )
    assert [
        token_id for *_, token_ids in range_rows for token_id in token_ids
    ] == token_stream[1000:90_000]
    assert read_token_range(
        spark, str(tmp_path), len(token_stream), 2 * len(token_stream)
    ).isEmpty()


def test_handles_empty_input(spark, tmp_path, word_tokenizer):
    write_token_files(
        make_documents(spark, []), str(tmp_path), word_tokenizer, end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert count_tokens(make_documents(spark, []), word_tokenizer).isEmpty()
