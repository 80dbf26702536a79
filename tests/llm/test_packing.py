import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.patterns import best_fit, plan_sequences
from starmart.llm.queries import sequence_packing
from starmart.llm.tokens import (
    DEFAULT_VOCABULARY,
    ID_TYPE,
    Encoder,
    tokenize_into_pieces,
)
from tests.helpers import collect_multiset, make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_leading_columns_equal,
    write_data_dir,
    make_documents_df,
    random_text,
    read_rows,
)

CHUNK_SCHEMA = "doc_id bigint, piece int, length bigint"


def read_tokenizer_file(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def get_sequence_lengths(packed):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    end_offsets = defaultdict(int)
    for row in sorted(packed.collect(), key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    fragments = [
        *" \n\t\r\x1c\u00a0\u3000'a1é.語😀",
        "'s",
        "'LL",
        "word",
        "<|endoftext|>",
    ]
    texts = [
        "".join(random.Random(size).choices(fragments, k=size)) for size in range(300)
    ]
    texts += [
        "".join(random.Random(0).choices(fragments[:-1], k=200_000)),
        " " * 200_000,
    ]
    encoder = Encoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    for text in texts:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(max_examples=60)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**9)))
def test_plan_assigns_each_chunk_once_within_capacity(histogram):
    assigned_counts = Counter()
    for pattern, n_sequences in plan_sequences(histogram, 30).items():
        assert 0 < sum(pattern) <= 30
        for length in pattern:
            assigned_counts[length] += n_sequences
    assert assigned_counts == histogram


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = {40: 1000, 30: 2000}
    assert best_fit(histogram, 100).total() == 1167
    assert plan_sequences(histogram, 100) == {(40, 30, 30): 1000}


def test_plan_pairs_scarce_short_chunks_with_long_chunks():
    assert plan_sequences({59: 300, 40: 100, 30: 200}, 100).total() == 300


def test_chunks_match_tokenizer_and_packing_is_near_optimal(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text") + EDGE_CASE_DOCUMENTS
    expected = []
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append((doc_id, chunk_index, start, len(chunk), crc32(chunk)))

    packed = sequence_packing(
        spark, write_data_dir(tmp_path, documents=(rows, DOCUMENT_SCHEMA))
    )
    assert_leading_columns_equal(packed, expected)
    lengths = get_sequence_lengths(packed)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_sequences_decode_to_original_documents(spark):
    texts = {doc_id: random_text(doc_id, doc_id) for doc_id in range(12)}
    packed = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, list(texts.items())), 64, 50256),
        64,
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    decoded = {}
    for row in assemble_sequences(packed).collect():
        chunks = np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
        decoded |= {
            doc_id: tokenizer.decode(ids.tolist())
            for doc_id, ids in zip(row.doc_ids, chunks)
        }
    assert decoded == texts


def test_packs_all_duplicate_chunks_of_equal_length(spark, like_a_cluster):
    rows = [(None, 0, 3, "old", "kept")] * 1000 + [
        (n, 0, 7, "old", "kept") for n in range(1000)
    ]
    packed = pack_pieces(
        make_df(spark, rows, f"{CHUNK_SCHEMA}, offset string, rank string"), 10
    )
    assert (get_sequence_lengths(packed), collect_multiset(packed, "rank")) == (
        [10] * 1000,
        {"kept": 2000},
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(tokenize_into_pieces(make_documents_df(spark, []), 8, 0), 8).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_df(spark, [(1, 0, length)], CHUNK_SCHEMA), 10)
