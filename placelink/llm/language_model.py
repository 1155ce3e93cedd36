"""Score texts with a hierarchical Pitman-Yor bigram model trained on the same corpus.

Words are assigned to classes, and the bigram probability is factored in two steps (Goodman 2001):

    P(word | context) = P(class | context) * P(word | context, class)

This shards the model into *parts*, each an independent Chinese restaurant franchise: one per range
of contexts, which predicts classes, and one per class, which predicts words. A single task can
therefore run a full Gibbs chain, and the model is never collected in one place. A small corpus has
one class, which reduces to the plain bigram model.

Hot words do not skew any part. As a predicted word, a hot word has its own class and needs no
second step. As a context, it is spread across all classes in the second step. In the first step it
is an ordinary restaurant, whose customers are pre-aggregated to one count per class.

The corpus is processed in chunks. Each chunk sends each part one request with its distinct bigrams
and their counts, and receives their probabilities in response. When there are too many parts, a
request covers a range of parts and goes to a *relay*, which merges the requests of several chunks
and forwards them to narrower ranges. The message count thus grows linearly with the corpus rather
than quadratically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from placelink.llm.bigrams import (
    SCORE_SCHEMA,
    CountResponse,
    TokenChunk,
    MergedRequests,
)
from placelink.llm.chunks import CHUNK_BYTES, route_messages, materialize_chunks
from placelink.llm.corpus import in_small_batches, select_texts
from placelink.llm.messages import unpack_arrays
from placelink.llm.pitman_yor import PitmanYor
from placelink.llm.word_classes import Tokens, WordClasses, build_word_classes
from placelink.operators.skew import choose_partition_count
from placelink.workspace import materialize, materialize_with, release_materialized

# Above this many receivers, messages become so small that adding a relay level is cheaper.
MAX_FANOUT = 1024

# Schema of the messages between chunks and parts. A relay acts as a part when receiving requests
# and as a chunk when forwarding them. A negative ``part`` marks state that a receiver needs again
# to process its responses.
_MESSAGE_SCHEMA = "part long, chunk long, body binary"


@in_small_batches
def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    model: PitmanYor = PitmanYor(),
    chunk_bytes: int = CHUNK_BYTES,
    max_fanout: int = MAX_FANOUT,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Tokens are whitespace-separated words with A-Z lowercased, plus one end token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram model), ``score`` (under ``model``)
    and ``perplexity``. All out-of-vocabulary words in a class share one token.

    There is one chunk and one class per ``chunk_bytes`` of text, and a task needs about 25 times
    that much memory. A chunk or relay sends to at most ``max_fanout`` receivers of each kind; this
    limit does not affect scores. By default, a relay level is added at 6 GB of text and at 6 TB.

    A null or empty text consists of just the end token, and a null ``held_out`` is treated as
    false. Rows with null or duplicate IDs are scored and counted individually. Without training
    rows, every token is out of vocabulary. Empty input yields no rows.
    """
    if max_fanout < 2:
        raise ValueError("max_fanout must be at least 2")
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = select_texts(docs, is_held_out.alias("held_out"))
    chunks, numbered_chunks, n_chunks = materialize_chunks(texts, chunk_bytes)
    classes = build_word_classes(chunks, n_chunks)
    exchange = _Exchange(
        classes, model, choose_partition_count(docs.sparkSession, classes.n_shared)
    )
    spans = _plan_hop_spans(classes.n_shared, max_fanout)
    relayed_requests = []
    requests = exchange.ask(numbered_chunks, spans[0])
    for span in spans[1:]:
        relayed_requests.append(materialize(requests))
        requests = exchange.pass_on(relayed_requests[-1], span)
    responses = exchange.answer(requests)
    for requests in reversed(relayed_requests):
        responses = exchange.hand_back(responses, requests)
    scored, metrics = materialize_with(
        exchange.score(responses, numbered_chunks),
        tokens=expr("coalesce(sum(IF(held_out, 0, n_tokens)), 0)"),
        words=expr("coalesce(sum(new_words), 0)"),
    )
    release_materialized(chunks, *relayed_requests)
    vocab_size = metrics["words"] + np.count_nonzero(classes.hot_training_counts)
    log_total = math.log10(metrics["tokens"] + vocab_size + 1)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(metrics["tokens"]).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def _plan_hop_spans(n_parts: int, max_fanout: int) -> list[int]:
    """Return the number of parts per message at each hop: powers of two decreasing evenly to 1."""
    n_bits = (n_parts - 1).bit_length()
    n_hops = max(math.ceil(n_bits / (max_fanout.bit_length() - 1)), 1)
    return [1 << n_bits * hops_left // n_hops for hops_left in reversed(range(n_hops))]


@dataclass(frozen=True)
class _Exchange:
    """Request and response stages between chunks and parts. All but the first start with a shuffle."""

    classes: WordClasses
    model: PitmanYor
    tasks: int

    def ask(self, chunks: DataFrame, span: int) -> DataFrame:
        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_id, body in zip(batch["chunk"].to_pylist(), batch["tokens"]):
                    bodies_by_range = TokenChunk(
                        Tokens.unpack(body.as_buffer()), self.classes
                    ).questions(span)
                    yield _addressed(bodies_by_range, chunk_id, span)

        return chunks.mapInArrow(build_requests, _MESSAGE_SCHEMA)

    def pass_on(self, requests: DataFrame, span: int) -> DataFrame:
        def forward_requests(
            relay_id: int, chunk_ids: list[int], bodies: list[pa.Buffer]
        ) -> pa.RecordBatch:
            bodies_by_range = MergedRequests(relay_id, bodies).question.split(
                self.classes, span
            )
            return _addressed(dict(bodies_by_range), relay_id, span)

        return self._deliver(requests, "part", "chunk", forward_requests)

    def answer(self, requests: DataFrame) -> DataFrame:
        def train_and_respond(
            part_id: int, chunk_ids: list[int], bodies: list[pa.Buffer]
        ) -> pa.RecordBatch:
            merged = MergedRequests(part_id, bodies)
            response_bodies = merged.replies(merged.learn(self.classes, self.model))
            return _build_message_batch(
                [part_id] * len(chunk_ids), chunk_ids, response_bodies
            )

        return self._deliver(requests, "part", "chunk", train_and_respond)

    def hand_back(self, responses: DataFrame, requests: DataFrame) -> DataFrame:
        def forward_responses(
            relay_id: int, part_ids: list[int], bodies: list[pa.Buffer]
        ) -> pa.RecordBatch:
            chunk_ids = [-1 - part_id for part_id in part_ids if part_id < 0]
            merged = MergedRequests(relay_id, bodies[: len(chunk_ids)])
            response_bodies = merged.replies(
                CountResponse.joined(bodies[len(chunk_ids) :])
            )
            return _build_message_batch(
                [relay_id] * len(chunk_ids), chunk_ids, response_bodies
            )

        replayed_requests = requests.selectExpr("-1 - chunk", "part", "body")
        return self._deliver(
            responses.union(replayed_requests), "chunk", "part", forward_responses
        )

    def score(self, responses: DataFrame, chunks: DataFrame) -> DataFrame:
        def emit_chunk_state(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_id, body in zip(batch["chunk"].to_pylist(), batch["tokens"]):
                    bodies = TokenChunk.packed_for_scores(
                        Tokens.unpack(body.as_buffer()), self.classes
                    )
                    yield _build_message_batch([-2, -1], [chunk_id, chunk_id], bodies)

        def score_chunk(
            chunk_id: int, part_ids: list[int], bodies: list[pa.Buffer]
        ) -> pa.RecordBatch:
            tokens = Tokens.unpack(bodies[1])
            scores = TokenChunk(tokens, self.classes, *unpack_arrays(bodies[0])).scores(
                bodies[2:]
            )
            return pa.record_batch(
                {"doc_id": tokens.doc_ids, "held_out": tokens.held_out} | scores
            )

        messages = responses.union(chunks.mapInArrow(emit_chunk_state, _MESSAGE_SCHEMA))
        schema = f"doc_id long, held_out boolean, {SCORE_SCHEMA}"
        return self._deliver(messages, "chunk", "part", score_chunk, schema)

    def _deliver(
        self,
        messages: DataFrame,
        receiver_col: str,
        sender_col: str,
        handler: Callable[[int, list[int], list[pa.Buffer]], pa.RecordBatch],
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Call ``handler`` per receiver with its ID, ascending sender IDs and message bodies."""

        def handle_group(batch: pa.RecordBatch) -> pa.RecordBatch:
            bodies = [body.as_buffer() for body in batch["body"]]
            return handler(
                batch[receiver_col][0].as_py(), batch[sender_col].to_pylist(), bodies
            )

        return route_messages(
            messages, receiver_col, sender_col, self.tasks, handle_group, schema
        )


def _addressed(
    bodies_by_range: Mapping[int, bytes], sender_id: int, span: int
) -> pa.RecordBatch:
    """Build one message per range, assigning senders round-robin to its relays (one per part)."""
    receiver_ids = [range_start + sender_id % span for range_start in bodies_by_range]
    return _build_message_batch(
        receiver_ids, [sender_id] * len(bodies_by_range), list(bodies_by_range.values())
    )


def _build_message_batch(
    part_ids: Sequence, chunk_ids: Sequence, bodies: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch({"part": part_ids, "chunk": chunk_ids, "body": bodies})
