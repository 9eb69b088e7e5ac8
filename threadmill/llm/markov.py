"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Both models are first-order and are trained on character bigram counts from labelled samples.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from itertools import product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    initcap,
    instr,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from threadmill.llm.columns import let
from threadmill.llm.sampling import sample_examples

MAX_DOCUMENTS = 500
MAX_DOCUMENT_BYTES = 1 << 20
N_RANDOM_STRINGS = 8000

_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
ALPHABET = "".join(_CLASSES)
# Interpolation weight of the bigram probability; the rest goes to the character-class probability.
_PAIR_WEIGHT = 0.7

# Key and token alphabets: hex, Base32, Base36, letters, Base62, and standard and URL-safe Base64.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_uppercase + digits,
    ascii_letters,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
    ascii_letters + digits + "-_",
)
# Words that are common in source code, regardless of the corpus language.
_CODE_WORDS = """
    abstract access account add address application array async auth backup base buffer build
    button byte cache callback check child class client column config connection context control
    count create current data database debug default delete display document download element
    error event exception factory field file filter find first format function get group handler
    hash header helper http image impl index input instance item java json key last layout length
    library license link list listener load local lock log main manager map max message method
    model module name network new next node null number object option output package page parent
    parse path pointer pool post process project property provider proxy public python query queue
    read request resource response result row run schema server service session set settings size
    source start state status stream string system table task test text thread time token type
    update url user util value version view window with work write xml
""".split()


class MarkovModel(NamedTuple):
    """Log-likelihood ratios (random vs. ordinary) for every `ALPHABET` bigram, in index order."""

    log_ratios: tuple[float, ...]


def fit_markov(samples: DataFrame) -> MarkovModel:
    """Train both models on the `value` and `is_random` columns of all samples.

    Rows with a null in either column and characters outside `ALPHABET` are skipped. A model with
    no samples is uniform. At most one count per label and bigram is collected to the driver.
    """
    bigrams = samples.dropna(subset=["value", "is_random"]).select(
        "is_random", explode(_bigram_indices(col("value"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram_index, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        first, second = divmod(bigram_index, len(ALPHABET))
        counts[bool(is_random)][ALPHABET[first], ALPHABET[second]] += count
    random_prob = _transition_probabilities(counts[True])
    ordinary_prob = _transition_probabilities(counts[False])

    def log_ratio(a: str, b: str) -> float:
        # Repeated characters (separator lines, placeholders like XXXX) never indicate randomness.
        ratio = math.log(random_prob(a, b) / ordinary_prob(a, b))
        return min(ratio, 0.0) if a == b else ratio

    return MarkovModel(tuple(log_ratio(a, b) for a, b in product(ALPHABET, repeat=2)))


def log_likelihood_ratio(token: Column, model: MarkovModel) -> Column:
    """Return the natural log of a token's likelihood ratio, random string vs. identifier."""
    bigrams = _bigram_indices(token)
    # One string is far cheaper to plan than thousands of literals, and constant-folds to an array.
    ratios_csv = lit(",".join(f"{ratio:.3f}" for ratio in model.log_ratios))
    return let(
        split(ratios_csv, ",").cast("array<double>"),
        lambda ratios: aggregate(
            bigrams, lit(0.0), lambda acc, index: acc + ratios[index]
        ),
    )


def build_training_samples(
    documents: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_DOCUMENT_BYTES,
    n_random: int = N_RANDOM_STRINGS,
) -> DataFrame:
    """Generate synthetic samples (`value`, `is_random`) for a corpus with no labelled secrets.

    Negative samples join words in common identifier and path styles. The words come from source
    code and from a corpus sample, so long corpus-specific words do not cause false positives.
    Positive samples are hashes encoded in common key alphabets. Add real samples with `unionByName`.

    Args:
        max_documents, max_bytes: size limits for the corpus sample.
    """
    spark = documents.sparkSession
    dummy_labels = documents.selectExpr("doc_id", "true AS label")
    phrase_pattern = r"\b[A-Za-z]+(?: [A-Za-z]+){0,2}\b"
    corpus_phrases = (
        sample_examples(documents, dummy_labels, max_documents, max_bytes)
        .select(
            explode(regexp_extract_all("text", lit(phrase_pattern), 0)).alias("words")
        )
        .distinct()
    )
    code_words = [
        _choose_by_hash(lit(_CODE_WORDS), col("id"), lit(i)) for i in range(3)
    ]
    code_phrases = spark.range(n_random).select(
        concat_ws(" ", *code_words).alias("words")
    )
    negatives = corpus_phrases.union(code_phrases).select(
        _format_identifier(lower("words")), lit(False)
    )

    alphabet = split(_choose_by_hash(lit(list(_KEY_ALPHABETS)), col("id")), "")
    positions = sequence(lit(1), lit(32))
    key_chars = let(
        alphabet,
        lambda chars: transform(
            positions, lambda pos: _choose_by_hash(chars, col("id"), pos)
        ),
    )
    positives = spark.range(n_random).select(array_join(key_chars, ""), lit(True))
    return negatives.union(positives).toDF("value", "is_random")


def _choose_by_hash(choices: Column, *seeds: Column) -> Column:
    return choices[pmod(xxhash64(*seeds), size(choices))]


def _format_identifier(words: Column) -> Column:
    def join_words(text: Column, separator: str) -> Column:
        return replace(text, lit(" "), lit(separator))

    number = left(crc32(words).cast("string"), length(words) % 8 + 1)
    styles = array(
        join_words(words, ""),
        join_words(words, "_"),
        join_words(words, "-"),
        join_words(initcap(words), ""),
        join_words(upper(words), ""),
        join_words(upper(words), "_"),
        concat(join_words(initcap(words), ""), number),
        concat(lit("/"), number, lit("/"), join_words(words, "/"), lit("-"), number),
    )
    return _choose_by_hash(styles, words)


def _bigram_indices(token: Column) -> Column:
    """Return the bigram index of each pair of adjacent characters that are both in `ALPHABET`."""
    char_indices = transform(
        split(token, ""), lambda char: instr(lit(ALPHABET), char) - 1
    )

    def encode_bigrams(indices: Column) -> Column:
        next_indices = F.slice(indices, 2, size(indices))
        return zip_with(
            indices,
            next_indices,
            lambda a, b: when((a >= 0) & (b >= 0), a * len(ALPHABET) + b),
        )

    return array_compact(let(char_indices, encode_bigrams))


def _transition_probabilities(counts: Counter) -> Callable[[str, str], float]:
    """Return a function computing P(b | a), smoothed by backing off to character classes."""
    char_class = {char: members for members in _CLASSES for char in members}
    char_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (a, b), count in counts.items():
        char_totals[a] += count
        class_pair_counts[char_class[a], char_class[b]] += count
        class_totals[char_class[a]] += count

    def transition_probability(a: str, b: str) -> float:
        count_per_char = class_pair_counts[char_class[a], char_class[b]] / len(
            char_class[b]
        )
        class_prob = (count_per_char + 1) / (
            class_totals[char_class[a]] + len(ALPHABET)
        )
        bigram_prob = (counts[a, b] + class_prob) / (char_totals[a] + 1)
        return _PAIR_WEIGHT * bigram_prob + (1 - _PAIR_WEIGHT) * class_prob

    return transition_probability
