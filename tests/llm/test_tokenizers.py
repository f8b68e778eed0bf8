"""Test token counting, encoding and decoding against the tokenizers library."""

import json
from itertools import pairwise

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civicstats.llm import bpe, jobs
from civicstats.llm.pretokens import (
    BYTE_CHARACTERS,
    PreTokenizer,
    read_tokenizer,
    extract_splitting_rules,
)
from civicstats.llm.token_counts import (
    TABLE_SLOTS,
    count_tokens,
    build_table_from_corpus,
    build_table_from_vocabulary,
)
from civicstats.llm.workers import BoundedCache
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    round_trip_digests,
    with_clashing_columns,
)
from tests.support import executed_plan, read_rows, collect_tuples

ROWS = [*make_edge_case_rows("Twice told."), *enumerate(EDGE_CASE_TEXTS, 10)]


@pytest.fixture(
    scope="module", params=[jobs.COUNTING_TOKENIZER, jobs.ENCODING_TOKENIZER]
)
def file(request):
    return request.param


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_str(read_tokenizer(file))


@pytest.fixture(scope="module")
def pre_tokenizer(file):
    return PreTokenizer(extract_splitting_rules(read_tokenizer(file)))


def pre_tokenize(pre_tokenizer, text):
    return [
        "".join(BYTE_CHARACTERS[byte] for byte in pre_token.encode())
        for pre_token in pre_tokenizer.split(text)
    ]


def pre_tokenize_with_library(library, text):
    normalized = library.normalizer.normalize_str(text) if library.normalizer else text
    return [
        pre_token for pre_token, _ in library.pre_tokenizer.pre_tokenize_str(normalized)
    ]


def encode_with_library(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), max_size=30, unique=True),
)
def test_merge_pairs_merges_leftmost_lowest_rank_pair_first(symbols, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merged_ids = [3 + sum(pair) % 5 for pair in pairs]
    expected = list(symbols)
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(expected))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        expected[index : index + 2] = [merged_ids[rank]]
    assert bpe.merge_pairs(symbols, ranks, merged_ids) == expected


@settings(max_examples=500, deadline=None)
@given(text=st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'slΣé1")))
def test_pre_tokens_match_library(library, pre_tokenizer, text):
    assert pre_tokenize(pre_tokenizer, text) == pre_tokenize_with_library(library, text)


def test_latin1_normalization_matches_library(library, pre_tokenizer):
    text = "".join(
        f"A{chr(code_point)}B {chr(code_point)} " for code_point in range(256)
    )
    assert pre_tokenize(pre_tokenizer, text) == pre_tokenize_with_library(library, text)


def test_vocabulary_lookup_table_has_correct_token_counts(file, library, pre_tokenizer):
    table = build_table_from_vocabulary(file)
    for pre_token in pre_tokenizer.split("the house of the people"):
        digest = xxhash.xxh3_64_intdigest(pre_token.encode())
        slot = digest % TABLE_SLOTS
        assert (table.hashes[slot], table.lengths[slot]) == (
            digest,
            len(encode_with_library(library, pre_token)),
        )
    assert (table.hashes != 0).sum() > 0.75 * library.get_vocab_size()


def test_count_tokens_is_lazy_and_does_not_shuffle(spark, file):
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('read too early')) AS text"
    )
    assert "Exchange" not in executed_plan(count_tokens(unreadable_df, file))


def test_rejects_unsupported_tokenizer_option(file):
    spec = json.loads(read_tokenizer(file))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        extract_splitting_rules(json.dumps(spec))


def test_full_cache_keeps_oldest_entries():
    decoder = json.JSONDecoder()
    cache = BoundedCache(decoder.decode, max_bytes=10_000)
    assert all(cache[str(number)] == number for number in range(1000))
    assert "0" in cache and len(cache) < 100


def test_frequent_pre_tokens_use_lookup_table(spark):
    docs_df = documents(spark, [(1, " kato kato miren"), (2, " kato")])
    table = build_table_from_corpus(docs_df, jobs.COUNTING_TOKENIZER)
    assert sum(table.lengths > 0) == 2
    table.lengths[:] = 100
    assert collect_tuples(
        count_tokens(docs_df, jobs.COUNTING_TOKENIZER, table), "n_tokens"
    ) == [(100,), (300,)]


@pytest.mark.parametrize("table_is_empty", [False, True])
def test_edge_case_counts_do_not_depend_on_lookup_table(
    spark, file, library, table_is_empty
):
    table = (
        build_table_from_corpus(documents(spark, []), file) if table_is_empty else None
    )
    counts_df = count_tokens(with_clashing_columns(documents(spark, ROWS)), file, table)
    expected = [
        (doc_id, len(encode_with_library(library, text))) for doc_id, text in ROWS
    ]
    assert sorted(collect_tuples(counts_df, "doc_id", "n_tokens"), key=repr) == sorted(
        expected, key=repr
    )


def test_encodes_and_decodes_edge_case_rows(spark, file, library):
    result_df = bpe.decode(
        bpe.encode(with_clashing_columns(documents(spark, ROWS)), file), file
    )
    rows = collect_tuples(result_df, "text", "token_ids", "decoded")
    assert len(rows) == len(ROWS)
    for text, ids, decoded in rows:
        assert ids == encode_with_library(library, text) and decoded == library.decode(
            ids, skip_special_tokens=False
        )
        assert library.normalizer or decoded == (text or "")


def test_decode_handles_null_unknown_and_invalid_ids(spark, file, library):
    id_lists = [None, [], [64, None, 99_999, -1, 65], [70_000], [127, 64]]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            list(enumerate(id_lists)), "id int, token_ids array<int>"
        ),
        file,
    )
    assert "from_json" not in executed_plan(decoded_df)
    known_id_lists = [[], [], [64, 65], [], [127, 64]]
    assert collect_tuples(decoded_df, "id", "decoded") == list(
        enumerate(map(library.decode, known_id_lists))
    )


def test_encoding_is_correct_when_worker_cache_is_reused_across_tasks(spark):
    library = Tokenizer.from_str(read_tokenizer(jobs.COUNTING_TOKENIZER))
    docs_df = spark.range(3 * spark.sparkContext.defaultParallelism).selectExpr(
        "string(id * 7919) AS text"
    )
    encoded_df = bpe.encode(
        docs_df.repartition(docs_df.count()), jobs.COUNTING_TOKENIZER
    )
    assert all(
        ids == encode_with_library(library, text)
        for text, ids in collect_tuples(encoded_df)
    )


def test_empty_input_returns_no_rows(spark, file):
    assert (
        collect_tuples(
            bpe.decode(bpe.encode(count_tokens(documents(spark, []), file), file), file)
        )
        == []
    )


def test_sample_token_counts_match_library(spark, sample_dir):
    library = Tokenizer.from_str(read_tokenizer(jobs.COUNTING_TOKENIZER))
    rows = read_rows(sample_dir, "documents")
    counts = sorted(
        (
            row["doc_id"],
            len(row["text"].encode()),
            len(encode_with_library(library, row["text"])),
        )
        for row in rows
    )
    assert collect_tuples(jobs.token_counts(spark, sample_dir)) == [
        (*row, row[2] > 1024) for row in counts
    ]


def test_bpe_round_trip_on_sample_documents(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    assert collect_tuples(jobs.bpe_round_trip(spark, sample_dir)) == round_trip_digests(
        rows
    )
