import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from ludorec.llm import jobs
from ludorec.llm.packing import assemble_sequences, cut_into_pieces, pack_pieces, search
from ludorec.llm.packing.tokens import WordEncoder
from ludorec.runtime.small_tables import create_local_relation
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_texts,
)

FRAGMENTS = [
    *" \n\t\r.,'é×語😀7\u00a0\u0085 \u3000",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def expected_pieces(tokenizer, docs, capacity):
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        starts = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        ]
        for piece, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            yield doc_id, piece, start, end - start, zlib.crc32(
                np.array(token_ids[start:end], "<u4")
            )


def collect_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate([0, *(piece.length for piece in pieces)])
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_encoder_matches_full_text_tokenization(name):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(2)
    encoder = WordEncoder(reference_tokenizer.to_str())
    assert encoder.may_cut == (name == jobs.TOKENIZER_FILE)
    for n_texts in (1, 500, 500):
        texts = ["".join(rng.choices(FRAGMENTS, k=n % 25)) for n in range(n_texts)]
        actual = [
            list(token_ids)
            for token_ids in encoder.encode([text.encode() for text in texts])
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [5, 4, 4, 3, 2, 2]
    bins = search.best_fit_decreasing(sizes, 10)
    assert (len(bins), len(search.improve_packing(bins, sizes, 10, max_sweeps=5))) == (
        3,
        2,
    )


def test_local_search_halves_gap_to_lower_bound_for_medium_items():
    sizes = random.Random(3).choices(range(200, 520), k=3000)
    bins = search.best_fit_decreasing(sizes, 1024)
    lower_bound = sum(sizes) / 1024
    assert (
        len(search.improve_packing(bins, sizes, 1024, 20)) - lower_bound
        < (len(bins) - lower_bound) / 2
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_lowers_sum_of_squared_loads(sizes):
    initial_bins = search.best_fit_decreasing(sizes, 30)
    bins = search.improve_packing(initial_bins, sizes, 30, max_sweeps=20)
    before, after = (
        [sum(sizes[item] for item in items) for items in packing]
        for packing in (initial_bins, bins)
    )
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(0 < load <= 30 for load in after) and np.dot(after, after) >= np.dot(
        before, before
    )


def test_packed_sequences_preserve_document_tokens(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        " the" * 63,
        " the" * 64,
        " the" * 127,
        generate_text(0, 20_000),
    ]
    rows = [
        *enumerate(texts + [generate_text(n, n % 40) for n in range(150)]),
        *[(None, "again")] * 300,
    ]
    pieces = cut_into_pieces(
        make_documents_df(spark, rows), get_tokenizer_path(), 64, 2
    )
    packed = pack_pieces(pieces, 64, pool_size=100).cache()
    actual = sorted((row[:5] for row in packed.collect()), key=str)
    assert actual == sorted(expected_pieces(tokenizer, rows, 64), key=str)
    sequences = collect_sequences(packed.collect(), 64)
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert assembled == {
        sequence_id: b"".join(part.ids for part in parts)
        for sequence_id, parts in sequences.items()
    }
    packed.unpersist()


def test_null_doc_ids_do_not_skew_partitions(spark):
    docs = make_documents_df(spark, [(None, generate_text(n, 8)) for n in range(390)])
    packed = pack_pieces(
        cut_into_pieces(docs, get_tokenizer_path(), 64, 2), 64, pool_size=100
    )
    partition_sizes = (
        packed.select(spark_partition_id().alias("task")).toPandas().task.value_counts()
    )
    assert partition_sizes.sum() == 390 and partition_sizes.max() < 130


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert jobs.pack_documents(make_documents_df(spark, [])).collect() == []
    pieces = create_local_relation(
        spark, [(1, 0, 9)], "doc_id BIGINT, piece INT, length BIGINT"
    )
    with pytest.raises(Exception, match="from 1 to 8 tokens"):
        pack_pieces(pieces, 8).collect()


def test_job_packs_within_one_percent_of_lower_bound(
    spark, larger_sample_dir, tokenizer
):
    rows = jobs.sequence_packing(spark, larger_sample_dir).collect()
    expected = expected_pieces(tokenizer, load_texts(larger_sample_dir).items(), 1024)
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        len(collect_sequences(rows, 1024))
        <= 1.01 * sum(row.length for row in rows) / 1024
    )
