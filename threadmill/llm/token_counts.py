"""Token counts for full texts and all of their prefixes.

`with_prefix_counts` computes an array of counts that can be stored alongside each text. Totals and
truncation to any token budget are then native column expressions that need no tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    element_at,
    greatest,
    left,
    lit,
    size,
    transform,
    when,
)

from threadmill.llm.bpe_prefixes import WordTokenCounter
from threadmill.llm.bpe_ranks import RankedTokenCounter
from threadmill.llm.texts import decode_utf8, utf8
from threadmill.llm.vocabularies import (
    RankedVocabulary,
    WordVocabulary,
    read_vocabulary,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
COUNTERS = {WordVocabulary: WordTokenCounter, RankedVocabulary: RankedTokenCounter}
_BATCH_CHARS = 1 << 22


def with_prefix_counts(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add `prefix_counts`, an array whose element i is the token count of the first i code points.

    Each count matches tokenizing that prefix on its own, without BOS or EOS tokens. A special
    token in the text counts as one token. Empty or null text yields `[0]`.

    Args:
        tokenizer_path: BPE tokenizer file in `tokenizers` (.json), `tiktoken` (.tiktoken) or
            `sentencepiece` (.model) format. Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.
            It is read on the driver and broadcast, so executors do not need the file.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    vocabulary = read_vocabulary(path)
    counter_cls = COUNTERS[type(vocabulary)]
    # Fail fast on unsupported merges, before any task starts.
    counter_cls(vocabulary)
    # Broadcast a plain tuple so it can be unpickled without this package.
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def count_prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(broadcast_vocab.value)
        for texts in batches:
            pending, n_chars = [], 0
            for n_read, text in enumerate(texts, 1):
                pending.append(decode_utf8(text.as_py()))
                n_chars += len(pending[-1])
                if n_chars >= _BATCH_CHARS or n_read == len(texts):
                    yield counter.prefix_counts(pending)
                    pending, n_chars = [], 0

    counts = arrow_udf(count_prefix_tokens, "array<int>")(utf8("text"))
    return documents.withColumn("prefix_counts", counts)


def n_tokens(counts: Column | str = "prefix_counts") -> Column:
    """Return the token count of the full text."""
    return element_at(counts, -1).cast("long")


def max_prefix_chars(
    budget: Column | int, counts: Column | str = "prefix_counts"
) -> Column:
    """Return the length in code points of the longest prefix that fits a token budget.

    A null budget is treated as 0. Token counts are not monotonic in prefix length, so this finds
    the last prefix that fits instead of stopping at the first one over budget.
    """
    budget = greatest(lit(budget), lit(0))
    valid_lengths = transform(
        counts, lambda count, length: when(count <= budget, length)
    )
    text_length = size(counts) - 1
    return when(n_tokens(counts) <= budget, text_length).otherwise(
        array_max(valid_lengths)
    )


def truncated(
    budget: Column | int,
    text: Column | str = "text",
    counts: Column | str = "prefix_counts",
) -> Column:
    """Truncate text to the longest prefix that fits a token budget, preserving nulls."""
    return left(text, max_prefix_chars(budget, counts))
