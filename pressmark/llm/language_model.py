"""Scores texts with a hierarchical Pitman-Yor bigram language model trained on the corpus itself.

In the Chinese restaurant representation, each context word has a restaurant whose customers are the words that follow
it. Each table adds one customer to a parent restaurant shared by all contexts, and the parent backs off to a uniform
distribution over the vocabulary plus one unknown word. Table counts are drawn by Gibbs sampling, and the predictive
probabilities are averaged over several samples.

The model is never pruned, broadcast or collected. Three kinds of partition exchange messages (see :mod:`parcels`):

- a *block* holds consecutive texts as dictionary-encoded tokens;
- a *bucket* holds a partition of the vocabulary, and those words' table counts in the parent restaurant;
- a *cell* holds a partition of the distinct (context, word) bigrams. Bigrams are partitioned by the hash of
  the pair, so even the most frequent context is spread over all cells.

Each sender pre-aggregates its output, so a frequent word or bigram is shuffled only once per sender.
Every random draw is seeded by its word or bigram and by the sweep, so the scores do not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pressmark.llm import arrays
from pressmark.llm.draws import RandomStreams
from pressmark.llm.parcels import (
    Inbox,
    MessageRouter,
    MessageStore,
    choose_address_count,
    shuffle_and_apply,
    to_block_messages,
    apply_without_shuffle,
    make_message,
)
from pressmark.llm.seating import Restaurant

SCORES_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
# Sentinel sender address for deltas that need no reply.
NO_ANSWER = -1


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters for both model levels, and the numbers of burn-in and sampling sweeps."""

    context: Restaurant = Restaurant(discount=0.8, strength=10.0)
    parent: Restaurant = Restaurant(discount=0.6, strength=100.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "at least one sample is needed, and the burn-in cannot be negative"
            )


class _ModelContext(NamedTuple):
    """The model, partition counts, message router, training token count and vocabulary size."""

    model: PitmanYor
    buckets: int
    cells: int
    post: MessageRouter
    tokens: int
    words: int = 0


def _pack_block(address: int, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words, tokens, lengths = arrays.dictionary_encode_words(block["text"])
    held_out, has_id = (
        flags.to_numpy(zero_copy_only=False)
        for flags in (block["held_out"], block["id"].is_valid())
    )
    count = np.bincount(tokens[np.repeat(~held_out, lengths)], minlength=len(words))
    yield make_message(
        "words",
        address,
        address,
        amount=len(words),
        hash=arrays.string_hashes(words),
        count=count,
    )
    yield make_message(
        "tokens",
        address,
        address,
        amount=len(tokens),
        tokens=tokens,
        lengths=lengths,
        held_out=held_out,
    )
    yield make_message(
        "ids",
        address,
        address,
        amount=count.sum(),
        id=block["id"].fill_null(0).to_numpy(),
        has_id=has_id,
    )


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).astype(np.int64)


def _send_words(inbox: Inbox, setup: _ModelContext) -> Iterator[pa.RecordBatch]:
    words = inbox.only("words")
    columns = {
        "hash": words.hash,
        "count": words.count,
        "place": np.arange(len(words.hash)),
    }
    yield setup.post.deal(
        "words", _hash_to_bucket(words.hash, setup.buckets), inbox.address, **columns
    )


def _assign_word_ids(inbox: Inbox, setup: _ModelContext) -> Iterator[pa.RecordBatch]:
    """Count a bucket's words and rank them by frequency. A word's id is ``rank * buckets + bucket``."""
    address = inbox.address
    received = inbox.joined("words")
    hashes, word_index = np.unique(received.hash, return_inverse=True)
    count = _totals(word_index, received.count)
    order = np.argsort(-count, kind="stable")
    rank = np.argsort(order)[word_index]
    yield setup.post.deal(
        "numbers",
        received.sender,
        address,
        place=received.place,
        number=rank * setup.buckets + address,
    )
    yield make_message("asked", address, address, rank=rank, block=received.sender)
    yield make_message(
        "counts", address, address, amount=np.count_nonzero(count), count=count[order]
    )
    yield make_message(
        "seeds",
        address,
        address,
        seed=(hashes[order] >> np.uint64(33)).astype(np.int64),
    )


def _totals(groups: np.ndarray, counts: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(groups, counts, size).astype(np.int64)


def _block_bigrams(inbox: Inbox, n_cells: int) -> tuple[np.ndarray, ...]:
    """Return the context, word and cell of each distinct bigram in a block, and each token's bigram index.

    Words are indices into the ``numbers`` messages. The end token also serves as the first word's context.
    """
    word_ids = inbox.joined("numbers")
    tokens = np.argsort(word_ids.place)[inbox.only("tokens").tokens]
    bigrams, bigram_index = np.unique(
        np.roll(tokens, 1) << 32 | tokens, return_inverse=True
    )
    context = bigrams >> 32
    word = bigrams & (2**32 - 1)
    hashes = arrays.mix64(word_ids.number.astype(np.uint64))
    return (
        context,
        word,
        _hash_to_bucket(arrays.mix64(hashes[context]) + hashes[word], n_cells),
        bigram_index,
    )


def _send_bigrams(inbox: Inbox, setup: _ModelContext) -> Iterator[pa.RecordBatch]:
    context, word, cell, bigram_index = _block_bigrams(inbox, setup.cells)
    block = inbox.only("tokens")
    word_ids = inbox.joined("numbers").number
    customers = np.bincount(
        bigram_index[np.repeat(~block.held_out, block.lengths)], minlength=len(cell)
    )
    columns = {
        "context": word_ids[context],
        "word": word_ids[word],
        "customers": customers,
    }
    yield setup.post.deal("dishes", cell, inbox.address, **columns)


def _send_table_deltas(
    setup: _ModelContext, sender: int, word_ids, context, word, delta
) -> pa.RecordBatch:
    """Sum the table count deltas by context and by predicted word, and send them to each word's bucket."""
    context_deltas, word_deltas = (
        _totals(indices, delta, len(word_ids)) for indices in (context, word)
    )
    rank, bucket = np.divmod(word_ids, setup.buckets)
    return setup.post.deal(
        "changes", bucket, sender, rank=rank, hosted=context_deltas, served=word_deltas
    )


def _count_bigrams(inbox: Inbox, setup: _ModelContext) -> Iterator[pa.RecordBatch]:
    """Count a cell's bigrams and initialise their table counts. Only repeated (``busy``) bigrams are ever resampled."""
    address = inbox.address
    received = inbox.joined("dishes")
    encoded = pa.array(np.append(received.context, received.word)).dictionary_encode()
    word_ids, (context, word) = (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().reshape(2, -1),
    )
    bigrams, bigram_index = np.unique(
        context.astype(np.int64) << 32 | word, return_inverse=True
    )
    context = bigrams >> 32
    word = bigrams & (2**32 - 1)
    customers = _totals(bigram_index, received.customers)
    tables = setup.model.context.first_seating(customers)
    is_repeated = customers > 1
    yield _send_table_deltas(setup, NO_ANSWER, word_ids, context, word, tables)
    # An entry of 0 or 1 is the bigram's count; larger entries are indices into the repeated bigrams, offset by 2.
    yield make_message(
        "asked",
        address,
        address,
        entry=np.where(is_repeated, np.cumsum(is_repeated) + 1, customers)[
            bigram_index
        ],
        block=received.sender,
    )

    word_ids, inverse = np.unique(
        word_ids[np.append(context[is_repeated], word[is_repeated])],
        return_inverse=True,
    )
    context, word = inverse.reshape(2, -1)
    zeros = np.zeros(len(word), np.int64)
    yield _send_table_deltas(setup, address, word_ids, context, word, zeros)
    yield make_message(
        "busy",
        address,
        address,
        number=word_ids,
        context=context,
        word=word,
        customers=customers[is_repeated],
    )
    yield make_message(
        "seating",
        address,
        address,
        amount=tables.sum(),
        tables=tables[is_repeated],
        summed=zeros,
    )


def _resample_contexts(
    inbox: Inbox, setup: _ModelContext, sweep: int
) -> Iterator[pa.RecordBatch]:
    address = inbox.address
    model = setup.model
    bigrams = inbox.only("busy")
    state = inbox.only("seating")
    tables = state.tables
    if len(tables):
        word_stats = inbox.answers("news", bigrams.number % setup.buckets)
        rng = RandomStreams(
            word_stats.seed[bigrams.context] << 32 | word_stats.seed[bigrams.word],
            model.seed,
            sweep,
            0,
        )
        tables = model.context.reseat(
            bigrams.customers,
            tables,
            word_stats.hosted[bigrams.context],
            word_stats.chance[bigrams.word],
            rng,
        )
    delta = tables - state.tables
    table_sums = state.summed + tables * (sweep > model.burn_in)
    yield _send_table_deltas(
        setup, address, bigrams.number, bigrams.context, bigrams.word, delta
    )
    yield make_message(
        "seating",
        address,
        address,
        amount=delta.sum(),
        tables=tables,
        summed=table_sums,
    )


def _resample_parent(
    inbox: Inbox, setup: _ModelContext, sweep: int, totals: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Resample the parent table counts of a bucket's words, and sample their base probabilities for the context level.

    ``totals`` holds the parent's customer and table counts. The state has shape (sample, statistic, word), newest
    sample first. The statistics are the word's tables as a context, its parent customers and its parent tables.
    """
    address = inbox.address
    model = setup.model
    uniform_prob = 1 / (setup.words + 1)
    seed = inbox.only("seeds").seed
    rng = RandomStreams(seed, model.seed, sweep, 1)
    samples = (
        inbox.only("samples").state
        if sweep
        else np.zeros((1, 3, len(inbox.only("counts").count)), np.int64)
    )
    context_tables, customers, tables = samples[0]
    deltas = inbox.joined("changes", if_none=("rank", "hosted", "served"))
    context_tables = context_tables + _totals(
        deltas.rank, deltas.hosted, len(context_tables)
    )
    customers = customers + _totals(deltas.rank, deltas.served, len(context_tables))
    tables = model.parent.reseat(
        customers,
        np.minimum(tables if sweep else 1, customers),
        totals[1],
        uniform_prob,
        rng,
    )
    state = np.concatenate([[[context_tables, customers, tables]], samples])[
        : max(1, sweep - model.burn_in)
    ]
    yield make_message("samples", address, address, amount=tables.sum(), state=state)

    scale = model.parent.strength + totals[0]
    parent_prob = (
        rng.gamma(
            model.parent.predictive(customers, tables, *totals, uniform_prob) * scale
        )
        / scale
    )
    rank, cell = (
        column[deltas.sender != NO_ANSWER] for column in (deltas.rank, deltas.sender)
    )
    columns = {
        "hosted": context_tables[rank],
        "chance": parent_prob[rank].astype(np.float32),
        "seed": seed[rank],
    }
    yield setup.post.deal("news", cell, address, **columns)


def _answer_word_lookups(
    inbox: Inbox, setup: _ModelContext
) -> Iterator[pa.RecordBatch]:
    lookups = inbox.only("asked")
    count = inbox.only("counts").count
    state = inbox.only("samples").state
    yield setup.post.deal(
        "words",
        lookups.block,
        inbox.address,
        count=count[lookups.rank],
        state=state.T[lookups.rank],
    )


def _answer_bigram_lookups(
    inbox: Inbox, setup: _ModelContext
) -> Iterator[pa.RecordBatch]:
    lookups = inbox.only("asked")
    customers = inbox.only("busy").customers
    table_sums = inbox.only("seating").summed
    columns = {
        "customers": np.append([0, 1], customers)[lookups.entry],
        "summed": np.append([0, 0], table_sums)[lookups.entry],
    }
    yield setup.post.deal("dishes", lookups.block, inbox.address, **columns)


def _score_block(
    inbox: Inbox, setup: _ModelContext, parent_totals: list[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    context, word, cell, bigram_index = _block_bigrams(inbox, setup.cells)
    model = setup.model
    block = inbox.only("tokens")
    ids = inbox.only("ids")
    bigrams = inbox.answers("dishes", cell)
    words = inbox.joined("words")

    # The predictive probability is linear in a bigram's table count, so the mean can be used for every sample. Each
    # token is the context of exactly one token, so a word's count is also its restaurant's total customer count.
    mean_tables = np.where(
        bigrams.customers > 1, bigrams.summed / model.samples, bigrams.customers
    )
    prob_sum = np.zeros(len(cell))
    context_counts = words.count[context]
    for (context_tables, customers, tables), totals in zip(
        words.state.T, parent_totals, strict=True
    ):
        parent_prob = model.parent.predictive(
            customers, tables, *totals, 1 / (setup.words + 1)
        )
        prob_sum += model.context.predictive(
            bigrams.customers,
            mean_tables,
            context_counts,
            context_tables[context],
            parent_prob[word],
        )

    def sum_per_document(bigram_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            bigram_values[bigram_index], arrays.start_offsets(block.lengths)
        )

    yield pa.record_batch(
        {
            "doc_id": pa.array(ids.id, mask=~ids.has_id),
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": sum_per_document(np.sign(words.count)[word]),
            "base_score": sum_per_document(
                np.log10((words.count + 1) / (setup.tokens + setup.words + 1))[word]
            ),
            "score": sum_per_document(np.log10(prob_sum / model.samples)),
        }
    )


def _run_gibbs_sampler(
    setup: _ModelContext, words: MessageStore, bigrams: MessageStore
) -> tuple[MessageStore, MessageStore, list[tuple[int, int]]]:
    """Resample the context and parent levels in turn. Return their final states and each sample's parent totals."""
    contexts, parent, totals = bigrams, words, []
    customers = bigrams.total("seating")
    tables = setup.words
    route = setup.post.relayed
    for sweep in range(1 + setup.model.burn_in + setup.model.samples):
        stale_stores = {contexts, parent} - {bigrams, words}
        if sweep:
            step = partial(_resample_contexts, setup=setup, sweep=sweep)
            inputs = bigrams["busy"], contexts["seating"], route(parent["news"])
            contexts = MessageStore(
                shuffle_and_apply(step, *inputs, tasks=setup.cells), "seating"
            )
            customers += contexts.total("seating")
        step = partial(
            _resample_parent, setup=setup, sweep=sweep, totals=(customers, tables)
        )
        inputs = (
            parent["samples" if sweep else "counts"],
            words["seeds"],
            route(contexts["changes"]),
        )
        parent = MessageStore(
            shuffle_and_apply(step, *inputs, tasks=setup.buckets), "samples"
        )
        tables = parent.total("samples")
        totals.insert(0, (customers, tables))
        for store in stale_stores:
            store.discard()
    return contexts, parent, totals[: setup.model.samples]


def score_texts(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYor = PitmanYor(),
    block_bytes: int = 6 * 2**20,
    entries_per_task: int = 1_000_000,
    fan_out: int = MessageRouter.fan_out,
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) that are not ``held_out``, and score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Tokens are identified by a
    64-bit hash. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the corpus-wide
    ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram model), ``score`` (log10 probability
    under this model) and ``perplexity``. ``block_bytes``, ``entries_per_task`` and ``fan_out`` limit the work per task.

    A null or blank text has only the end token, and long texts are not truncated. Duplicate rows are trained on and
    scored once per occurrence. Null ids are passed through, and a null ``held_out`` is treated as false. Without
    training rows, every token is unknown, with probability 1. Other columns are ignored; empty input returns no rows.
    """
    spark = docs.sparkSession
    input_df = docs.select(
        col("doc_id").cast("bigint").alias("id"),
        held_out.eqNullSafe(True).alias("held_out"),
        "text",
    )
    block_messages = to_block_messages(
        input_df,
        lambda batch: arrays.text_slices(batch["text"], block_bytes),
        _pack_block,
    )
    blocks = MessageStore(block_messages, "words", "tokens", "ids")
    n_buckets, n_cells = (
        choose_address_count(spark, blocks.total(kind), entries_per_task)
        for kind in ("words", "tokens")
    )
    router = MessageRouter(max(n_buckets, n_cells), fan_out)
    setup = _ModelContext(model, n_buckets, n_cells, router, tokens=blocks.total("ids"))

    messages = router.relayed(
        apply_without_shuffle(partial(_send_words, setup=setup), blocks["words"])
    )
    words = MessageStore(
        shuffle_and_apply(
            partial(_assign_word_ids, setup=setup), messages, tasks=n_buckets
        ),
        "counts",
    )
    blocks.discard("words")
    setup = setup._replace(words=words.total("counts"))
    token_inputs = (blocks["tokens"], router.relayed(words["numbers"]))
    messages = router.relayed(
        shuffle_and_apply(
            partial(_send_bigrams, setup=setup), *token_inputs, tasks=n_cells
        )
    )
    bigrams = MessageStore(
        shuffle_and_apply(
            partial(_count_bigrams, setup=setup), messages, tasks=n_cells
        ),
        "seating",
    )

    contexts, parent, parent_totals = _run_gibbs_sampler(setup, words, bigrams)
    word_inputs = words["asked"], words["counts"], parent["samples"]
    bigram_inputs = bigrams["asked"], bigrams["busy"], contexts["seating"]
    word_responses = shuffle_and_apply(
        partial(_answer_word_lookups, setup=setup), *word_inputs, tasks=n_buckets
    )
    responses = MessageStore(
        word_responses.union(
            shuffle_and_apply(
                partial(_answer_bigram_lookups, setup=setup),
                *bigram_inputs,
                tasks=n_cells,
            )
        )
    )
    for store in (bigrams, contexts, parent):
        store.discard()

    inputs = (
        *token_inputs,
        blocks["ids"],
        router.relayed(responses["words"].union(responses["dishes"])),
    )
    score_fn = partial(_score_block, setup=setup, parent_totals=parent_totals)
    scores = shuffle_and_apply(score_fn, *inputs, tasks=n_cells, schema=SCORES_SCHEMA)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(setup.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )
