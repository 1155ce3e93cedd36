from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from placelink.llm import language_model, pitman_yor
from placelink.llm.bigrams import CountResponse, TokenChunk
from placelink.llm.messages import pack_arrays, unpack_arrays
from placelink.llm.pitman_yor import (
    PitmanYor,
    TableCountDistribution,
    log_stirling_numbers,
)
from placelink.llm.word_classes import Tokens, WordClasses, build_word_classes
from tests.helpers import rows
from tests.llm import made_up

IDS = st.none() | st.integers(-(2**63), 2**63 - 1)


def seating_weights_by_table_count(customers: int, discount: float) -> Counter:
    """Sum Chinese restaurant process seating weights by table count, one customer at a time."""
    weights = Counter({1: 1.0})
    for n_seated in range(1, customers):
        existing_table_weights = Counter(
            {t: w * (n_seated - discount * t) for t, w in weights.items()}
        )
        weights = existing_table_weights + Counter(
            {t + 1: w for t, w in weights.items()}
        )
    return weights


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))))
def test_pack_arrays_round_trip(lists):
    packed = pack_arrays(*(np.array(values, np.int64) for values in lists))
    assert [values.tolist() for values in unpack_arrays(pa.py_buffer(packed))] == lists


@given(st.lists(st.tuples(IDS, st.text("aAbé \n"), st.booleans()), min_size=1))
@settings(deadline=None)
def test_pack_tokens_round_trip(documents):
    ids, texts, held_out = map(list, zip(*documents))
    columns = {"doc_id": pa.array(ids, pa.int64()), "text": texts, "held_out": held_out}
    tokens = Tokens.of(pa.record_batch(columns))
    unpacked = Tokens.unpack(pa.py_buffer(tokens.pack()))
    assert (unpacked.doc_ids.to_pylist(), unpacked.held_out.tolist()) == (ids, held_out)
    for field in ("hashes", "codes", "bounds"):
        assert getattr(unpacked, field).tolist() == getattr(tokens, field).tolist()


@pytest.mark.parametrize(
    "customers, weight", list(product([2, 20, 120], [0.05, 3, 60]))
)
def test_sampled_table_counts_match_exact_mean(customers, weight):
    unnormalized_probs = {
        t: w * weight**t
        for t, w in seating_weights_by_table_count(customers, 0.75).items()
    }
    expected = sum(t * w for t, w in unnormalized_probs.items()) / sum(
        unnormalized_probs.values()
    )
    distribution = TableCountDistribution(
        np.full(20_000, customers), 0.75, log_stirling_numbers(0.75)
    )
    samples = distribution.draw(
        np.full(20_000, float(weight)), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(
        expected, rel=0.02 if customers <= 32 else 0.1
    )


def test_predictions_converge_to_exact_posterior_mean(monkeypatch):
    monkeypatch.setattr(pitman_yor, "_STRENGTH_STEPS", ())
    bigram_counts = [(0, 0, 4), (0, 1, 2), (1, 0, 3), (1, 1, 0), (0, 2, 0), (2, 0, 0)]
    contexts, word_ids, counts = np.array(bigram_counts).T
    d, strength, vocab_size = 0.5, 1.5, 3

    def seating_weight(customers, tables) -> float:
        new_table_weight = np.prod(strength + d * np.arange(sum(tables)))
        seatings = np.prod(
            [seating_weights_by_table_count(c, d)[t] for c, t in zip(customers, tables)]
        )
        return (
            new_table_weight * seatings / np.prod(strength + np.arange(sum(customers)))
        )

    def predictive_probs(customers, tables, base_probs):
        backoff_mass = (strength + d * sum(tables)) * base_probs
        discounted_counts = np.array(customers) - d * np.array(tables)
        return (discounted_counts + backoff_mass) / (strength + sum(customers))

    weights, predictions = [], []
    for a, b, c in product(range(1, 5), range(1, 3), range(1, 4)):
        for parent_tables in product(range(1, a + c + 1), range(1, b + 1)):
            child_weight = seating_weight([4, 2], [a, b]) * seating_weight([3], [c])
            weights.append(
                child_weight
                * seating_weight([a + c, b], parent_tables)
                / vocab_size ** sum(parent_tables)
            )
            parent_probs = predictive_probs(
                [a + c, b, 0], [*parent_tables, 0], 1 / vocab_size
            )
            context0_probs = predictive_probs([4, 2, 0], [a, b, 0], parent_probs)
            context1_probs = predictive_probs([3, 0, 0], [c, 0, 0], parent_probs)
            predictions.append(
                np.array([context0_probs, context1_probs, parent_probs])[
                    contexts, word_ids
                ]
            )

    model = PitmanYor(discount=d, initial_strength=strength, samples=3000)
    sampled = model.predict(contexts, word_ids, counts, vocab_size, chain=0)
    assert sampled == pytest.approx(
        np.average(predictions, axis=0, weights=weights), abs=0.006
    )


def test_scores_form_context_dependent_distribution_with_many_classes_and_chunks(spark):
    vocabulary = ["a", "b", "c", "d"]
    eval_texts = [
        " ".join(text) for size in range(5) for text in product(vocabulary, repeat=size)
    ]
    eval_texts += ["a rare", "b rare"]
    docs = made_up.documents(
        spark, eval_texts + ["a b c", "A B", "d"] * 100 + ["a rare"] * 5
    )

    def compute_scores(df, chunk_bytes: int) -> list[tuple]:
        held_out = col("doc_id") < len(eval_texts)
        return sorted(
            rows(language_model.score_texts(df, held_out, chunk_bytes=chunk_bytes))
        )

    scored = compute_scores(docs, 1000)
    probs = {text: 10**score for text, (*_, score, _) in zip(eval_texts, scored)}
    assert 0.8 < sum(probs.values()) <= 1
    assert all(
        probs[text] == pytest.approx(1 / 3, abs=0.12) for text in ("a b c", "a b", "d")
    )
    assert probs["b a"] < 0.01 and probs["a rare"] > 20 * probs["b rare"]
    assert compute_scores(docs.repartition(3), 1000) == scored
    assert [row[:6] for row in compute_scores(docs, 10**6)] == [
        row[:6] for row in scored
    ]


def test_discount_applies_to_transitions_from_hot_words(spark):
    docs = made_up.documents(spark, ["b a", *["a b"] * 200])

    def score_unseen_bigram(discount: float) -> float:
        model = PitmanYor(discount=discount)
        held_out = col("doc_id") == 0
        scored = language_model.score_texts(docs, held_out, model, chunk_bytes=200)
        return scored.filter("held_out").first()["score"]

    assert score_unseen_bigram(0.1) != score_unseen_bigram(0.9)


def test_multi_hop_routing_does_not_change_scores(spark):
    texts = [" the ".join(made_up.words(seed % 40, 30)) for seed in range(60)]
    docs = made_up.documents(spark, [*texts, "", None])
    chunk_bytes = sum(map(len, texts)) // 20
    held_out = col("doc_id") % 7 == 2

    def compute_scores(max_fanout: int) -> list[tuple]:
        limits = {"chunk_bytes": chunk_bytes, "max_fanout": max_fanout}
        return sorted(rows(language_model.score_texts(docs, held_out, **limits)))

    assert compute_scores(4) == compute_scores(1024)


@given(st.integers(1, 10**8), st.integers(2, 5000))
def test_hops_do_not_exceed_max_fanout(n_partitions, max_fanout):
    spans = language_model._plan_hop_spans(n_partitions, max_fanout)
    assert spans[-1] == 1
    assert all(
        span <= next_span * max_fanout
        for span, next_span in pairwise([n_partitions, *spans])
    )


def test_hot_word_does_not_cause_partition_skew(spark):
    text = " ".join(
        word if n % 3 else "hot" for n, word in enumerate(made_up.words(1, 90_000))
    )
    tokens = Tokens.of(
        pa.record_batch({"doc_id": [1], "text": [text], "held_out": [False]})
    )
    classes = build_word_classes(
        spark.createDataFrame(pa.table({"tokens": [tokens.pack()]})), 200
    )
    assert max(classes.hot_training_counts) == 30_000
    request_sizes = list(map(len, TokenChunk(tokens, classes).questions().values()))
    assert max(request_sizes) < 4 * np.mean(request_sizes)


def test_held_out_texts_do_not_leak_into_training(spark):
    def compute_scores(last_text: str, held_out) -> list[tuple]:
        docs = made_up.documents(spark, ["a b a b", "b c", "a c d", last_text])
        return sorted(rows(language_model.score_texts(docs, held_out)))[:3]

    assert compute_scores("a c d d", col("doc_id") > 1) == compute_scores(
        "x", col("doc_id") > 1
    )
    assert {row[3:7] for row in compute_scores("x", lit(True))} == {(0, 0, 0, 0)}


@pytest.mark.parametrize("chunk_bytes", [2000, 10**6])
def test_contexts_with_colliding_low_hash_bits_do_not_share_counts(spark, chunk_bytes):
    hashes = {
        f"w{n}": xxhash.xxh3_64_intdigest(f"w{n}".encode()) for n in range(50_000)
    }
    word_by_low_bits = {}
    for word, word_hash in hashes.items():
        colliding_word = word_by_low_bits.setdefault(word_hash % 2**32, word)
        if colliding_word != word:
            break
    # Two out-of-vocabulary words in the same class (set by the high hash bits) must score the same.
    control_word = next(
        w
        for w in hashes
        if w != colliding_word and hashes[w] >> 54 == hashes[colliding_word] >> 54
    )
    texts = [
        f"{colliding_word} next",
        f"{control_word} next",
        *[f"{word} next"] * 20,
        made_up.random_text(1, 1000),
    ]
    docs = made_up.documents(spark, texts)
    held_out = col("doc_id") < 2
    scored = language_model.score_texts(docs, held_out, chunk_bytes=chunk_bytes)
    first, second = rows(scored.filter("held_out").select("score"))
    assert colliding_word != word and first == second


def test_scoring_payloads_omit_word_hashes_and_deduplicate_values():
    text = " ".join(f"word{n}" for n in range(5000))
    tokens = Tokens.of(
        pa.record_batch({"doc_id": [1], "text": [text], "held_out": [False]})
    )
    classes = WordClasses(4, tokens.hashes[:1], np.ones(1, np.int64))
    assert (
        sum(map(len, TokenChunk.packed_for_scores(tokens, classes)))
        < len(tokens.pack()) / 3
    )

    rng = np.random.default_rng(0)
    values = rng.choice(rng.integers(1 << 21, size=200), 5000)
    packed = CountResponse(values).pack()
    assert len(packed) < 0.6 * len(pack_arrays(values))
    assert (
        CountResponse.joined([pa.py_buffer(packed)]).values.tolist() == values.tolist()
    )
