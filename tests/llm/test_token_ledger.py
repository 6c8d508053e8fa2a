"""Test token totals maintained incrementally from signed deltas against a full recount."""

import os
import random
from collections import Counter
from functools import partial

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit

from pressmark.errors import IntegrityError
from pressmark.llm import jobs
from pressmark.llm.token_counts import Tokenizer
from pressmark.llm.token_ledger import TokenLedger
from pressmark.sources.versions import Versions
from tests.llm.support import make_dataframe, prose
from tests.support import evaluate, sort_rows, read_rows, scratch_tables, collect_tuples

CHANGES_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, deleted boolean"
)
TOTALS = ("source", "lang", "n_docs", "n_tokens")


@pytest.fixture(scope="module")
def ranks():
    return Tokenizer.load("byte_bpe_50k.tiktoken")


def reference_token_totals(docs):
    """Count documents and tokens per (source, lang) from (text, lang, source) tuples.

    Uses Hugging Face ``tokenizers`` with the same vocabulary as an independent reference.
    """
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    doc_counts, token_counts = Counter(), Counter()
    for text, lang, source in docs:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(
            tokenizer.encode(text or "", add_special_tokens=False)
        )
    return sort_rows(
        (*group, doc_counts[group], token_counts[group]) for group in doc_counts
    )


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_each_tokenizer_format_handles_edge_cases(spark, file_name):
    texts = [None, "", "Hello world", "<|endoftext|>", "a" * 100_000 + " " * 100_000]
    null_count, empty_count, plain_count, special_count, long_count = evaluate(
        spark, Tokenizer.load(file_name).count, texts
    )
    assert (
        (null_count, empty_count, plain_count) == (0, 0, 2)
        and special_count > 1
        and long_count > 10_000
    )


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_for_long_runs_match_unchunked_encoding(spark, file_name):
    path = os.path.join(
        os.environ["TOKENIZER_DIR"], file_name.replace(".tiktoken", ".json")
    )
    if path.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        encode = partial(
            tokenizers.Tokenizer.from_file(path).encode, add_special_tokens=False
        )
    # Synthetic texts with long runs of non-whitespace or whitespace characters.
    texts = [
        "information" * 6000,
        prose(random.Random(4), 12_000).replace(" ", ""),
        "a" + "\n" * 1_100_001 + " b",
    ]
    texts += [
        "end. " + "\n" * 40_001 + suffix
        for suffix in ("", "word", " word", "'s", "\x1c", "\xa0x" + "\t" * 30_000)
    ]
    assert evaluate(spark, Tokenizer.load(file_name).count, texts) == [
        len(encode(text)) for text in texts
    ]


def test_sink_cleans_up_scratch_tables(spark, tmp_path, ranks):
    ledger = TokenLedger(spark, str(tmp_path))
    tables_before = scratch_tables(spark)
    for batch_id, text in enumerate(["one", "one two three"]):
        ledger.sink(ranks)(
            make_dataframe(spark, [(1, text, "en", "web", False)], CHANGES_SCHEMA),
            batch_id,
        )
    assert scratch_tables(spark) == tables_before
    assert collect_tuples(ledger.totals(), *TOTALS) == [("web", "en", 1, 3)]


def test_random_batches_with_replays_and_compaction_match_full_recount(
    spark, tmp_path, ranks
):
    rng, ledger, state = (
        random.Random(9),
        TokenLedger(spark, str(tmp_path), compact_every=2),
        {},
    )
    for batch_id in range(4):
        texts = [None, "", prose(rng, 5), prose(rng, 40)]
        rows = [
            (
                doc_id,
                rng.choice(texts),
                rng.choice(["en", None]),
                rng.choice("aab"),
                rng.random() < 0.3,
            )
            for doc_id in rng.sample(range(30), 18)
        ]
        changes_df = make_dataframe(
            spark, [*rows, rows[0], (None, "no id", "en", "a", None)], CHANGES_SCHEMA
        )
        assert ledger.commit(batch_id, changes_df, ranks) and not ledger.commit(
            batch_id, changes_df, ranks
        )
        state |= {doc_id: None if deleted else doc for doc_id, *doc, deleted in rows}
        assert collect_tuples(ledger.totals(), *TOTALS) == reference_token_totals(
            filter(None, state.values())
        )
    assert collect_tuples(ledger.documents(), "doc_id", "n_docs") == [
        (doc_id, 1) for doc_id in sorted(state) if state[doc_id]
    ]


def test_incomplete_commit_is_invisible_and_delete_applies_to_all_tokenizers(
    spark, tmp_path, ranks, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    sp_tokenizer = Tokenizer.load("piece_bpe_32k.model")
    insert_df = make_dataframe(
        spark, [(1, "Hello world", "en", "a", None)], CHANGES_SCHEMA
    )
    with monkeypatch.context() as patch:
        patch.setattr(Versions, "complete", lambda *_: None)
        ledger.commit(1, insert_df, ranks)
    assert not ledger.totals().collect()
    assert ledger.commit(1, insert_df, ranks) and ledger.commit(
        3, insert_df, sp_tokenizer
    )
    assert collect_tuples(ledger.totals()) == [
        ("a", "en", ranks.version, 1, 2),
        ("a", "en", sp_tokenizer.version, 1, 2),
    ]
    with pytest.raises(IntegrityError):
        ledger.commit(2, insert_df, ranks)
    ledger.sink(ranks)(insert_df.union(insert_df.withColumn("deleted", lit(True))), 4)
    assert (
        ledger.commit(5, make_dataframe(spark, [], CHANGES_SCHEMA), ranks)
        and not ledger.totals().collect()
    )


def test_job_counts_full_table_then_updates_incrementally(spark, tiny, tmp_path, ranks):
    rows = [tuple(row.values())[:4] for row in read_rows(tiny, "documents")]
    assert collect_tuples(
        jobs.update_token_totals(spark, tiny, str(tmp_path)), *TOTALS
    ) == reference_token_totals(row[1:] for row in rows)
    updated_rows = [
        (rows[1][0], "Rewritten.", *rows[1][2:]),
        (*rows[2][:3], "moved"),
        *rows[3:],
        (-1, "New.", "en", "a"),
    ]
    ledger = TokenLedger(spark, str(tmp_path))
    changes_df = ledger.changes_to(
        make_dataframe(
            spark, updated_rows, CHANGES_SCHEMA.removesuffix(", deleted boolean")
        ),
        ranks,
    )
    assert collect_tuples(changes_df, "doc_id", "deleted") == [
        (-1, False),
        *((rows[n][0], n == 0) for n in range(3)),
    ]
    ledger.commit(ledger.next_batch(), changes_df, ranks)
    assert collect_tuples(ledger.totals(), *TOTALS) == reference_token_totals(
        row[1:] for row in updated_rows
    )
