import os
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name, lit
from tokenizers import Tokenizer

from placelink import workspace
from placelink.llm.packing import (
    assemble_sequences,
    cut_pieces,
    place_pieces,
    plan_slots,
)
from placelink.llm.token_files import read_token_files, write_token_files
from placelink.llm.tokenizing import Encoder
from tests.helpers import row_multiset, rows
from tests.llm import made_up

FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\x85\x1c.,'!aZ1éЖµ×𠀀",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark)


def unpack_token_ids(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts), 7)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*encode(text), 7] for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Some WORDS,  and more. É"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder(spark, path).encode(pa.array([text]), 0)[0].tolist() == [
        *expected,
        0,
    ]


@pytest.mark.parametrize("end_id, id_type", [(0, "<u2"), (70_000, "<u4")])
def test_token_files_can_be_memory_mapped_without_spark(
    spark, tmp_path, encode, end_id, id_type
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [made_up.random_text(n, n) for n in range(40)]
    shuffled = made_up.documents(
        session, random.Random(0).sample(list(enumerate(texts)), 40)
    )
    (tmp_path / "shard-000001-unfinished.ids").write_bytes(b"left by a lost executor")
    write_token_files(shuffled, str(tmp_path), end_id)

    shards = pq.read_table(tmp_path / "manifest").sort_by("position").to_pylist()
    memmap_ids = []
    assert len(shards) > 1
    for shard in shards:
        assert (shard["base"], shard["id_type"]) == (sum(map(len, memmap_ids)), id_type)
        ids = np.memmap(tmp_path / f"{shard['shard']}.ids", id_type, "r")
        offsets = np.memmap(tmp_path / f"{shard['shard']}.offsets", "<u8", "r")
        memmap_ids += [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
    assert memmap_ids == [[*encode(text), end_id] for text in texts]
    spark_rows = sorted(rows(read_token_files(spark, str(tmp_path)), "doc_id", "ids"))
    assert [unpack_token_ids(ids) for _, ids in spark_rows] == memmap_ids
    with pytest.raises(FileExistsError):
        write_token_files(shuffled, str(tmp_path), end_id)


def test_sharding_scales_with_input_and_splits_hot_key(spark, tmp_path):
    docs = spark.range(6000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, id, 7) AS doc_id",
        "IF(id % 3 = 1, 'a copy', string(id)) AS text",
    )
    write_token_files(docs, str(tmp_path), 0, shard_documents=300)
    shard_sizes = pq.read_table(tmp_path / "manifest")["n_documents"].to_pylist()
    assert sum(shard_sizes) == 6000 and max(shard_sizes) <= 600
    index_rows = sorted(rows(read_token_files(spark, str(tmp_path)), "start", "doc_id"))
    assert [(doc_id,) for _, doc_id in index_rows] == sorted(rows(docs, "doc_id"))


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_slots_places_every_piece_without_gaps(histogram):
    sequence_lengths, ranks = Counter(), Counter()
    for slot in plan_slots(histogram, 24):
        assert slot.first_rank == ranks[slot.length]
        ranks[slot.length] += slot.count
        for i in range(slot.count):
            sequence = slot.first_sequence + i // slot.per_sequence
            assert (
                sequence_lengths[sequence]
                == slot.offset + i % slot.per_sequence * slot.length
            )
            sequence_lengths[sequence] += slot.length
    assert ranks == histogram and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    assert max(sequence_lengths.values(), default=0) <= 24
    assert sum(length <= 12 for length in sequence_lengths.values()) <= 1


def test_plan_slots_fills_shortest_pack_first_and_scales_to_large_counts():
    slots = plan_slots({7: 10**12, 6: 10**12, 3: 10**12}, 10)
    placements = [(slot.first_sequence, slot.offset) for slot in slots]
    assert placements == [(0, 0), (10**12, 0), (10**12, 6)]
    with pytest.raises(ValueError):
        plan_slots({11: 1}, 10)


def test_ranking_spreads_skewed_pieces_across_tasks(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pieces = session.range(6000, numPartitions=24).selectExpr(
        "IF(id % 2 = 0, id, NULL) AS doc_id", "0L AS start", "6L AS length"
    )
    materialized_dfs = []
    original_materialize = workspace.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(workspace, "materialize", materialize_spy)
    placements = sorted(rows(place_pieces(pieces, 24), "sequence_id", "offset"))
    assert placements == [(n // 4, n % 4 * 6) for n in range(6000)]
    (ranked_df,) = materialized_dfs
    assert max(rows(ranked_df.groupBy(input_file_name()).count(), "count")) < (1000,)


def test_assembled_sequences_match_piece_placements(spark):
    texts = [made_up.random_text(n, n % 9) for n in range(30)] + ["the same"] * 30
    pieces = cut_pieces(made_up.documents(spark, texts), 1, max_tokens=24)
    placed = place_pieces(pieces, 24)
    shuffled = pieces.repartition(5).withColumn("offset", lit("x"))
    assert row_multiset(place_pieces(shuffled, 24)) == row_multiset(placed)

    sequences = {row[0]: row[1:] for row in rows(assemble_sequences(placed, 99, 24))}
    for doc_id, _, length, _, ids, sequence_id, offset in rows(placed):
        n_tokens, doc_ids, offsets, all_ids = sequences[sequence_id]
        assert doc_ids[offsets.index(offset)] == doc_id
        assert unpack_token_ids(all_ids)[offset : offset + length] == unpack_token_ids(
            ids
        )
        assert unpack_token_ids(all_ids)[n_tokens:] == [99] * (24 - n_tokens) * (
            n_tokens.bit_count() > 1
        )
