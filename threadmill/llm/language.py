"""Language identification in two steps: first the family, then the language within it.

One linear support vector machine per family tells it from all others. Within the winning family,
one machine per pair of languages has learned only what separates those two, and they vote. All
machines read hashed character n-grams, and each is fitted by a task of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from threadmill.llm.sampling import sample_examples
from threadmill.llm.svm import SparseVector, confidence, fit_linear_svm
from threadmill.llm.texts import code_points, decode_utf8, ngram_hashes, apply_text_udf

UNDETERMINED = "und"
MAX_EXAMPLES = 4000
MAX_EXAMPLE_BYTES = 32 << 20

# Groups of related languages, by their ISO 639-1 codes.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
# Excerpts of these lengths are learned beside each whole text, for the sake of short documents.
_EXCERPT_CHARS = (12, 40)

# A machine is named by the languages on its positive side and those on its negative side.
ClassifierSpec = tuple[tuple[str, ...], tuple[str, ...]]


class LanguageModel(NamedTuple):
    """The learned languages by family, and a column of weights and a bias per machine."""

    families: dict[str, tuple[str, ...]]
    weights: np.ndarray
    biases: np.ndarray


def fit_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    cost: float = 1.0,
) -> LanguageModel:
    """Learn the `lang` of documents from a bounded sample, with an equal share for each language.

    Rows with a null `lang` or `doc_id`, or without a letter, teach nothing.

    Args:
        families: the languages that resemble each other. Any other is a family of its own.
        max_examples, max_bytes: the bounds of the sample, in rows and in bytes of text.
        cost: the weight of the hinge loss against the size of the weights.
    """
    labels = documents.selectExpr("doc_id", "lang AS label")
    examples = sample_examples(documents, labels, max_examples, max_bytes)
    examples = examples.filter(col("text").rlike(r"\p{L}"))

    family_of = {
        language: name for name, members in families.items() for language in members
    }
    learned: dict[str, tuple[str, ...]] = {}
    for (language,) in sorted(examples.select("label").distinct().collect()):
        family = family_of.get(language, language)
        learned[family] = (*learned.get(family, ()), language)

    machines = _classifier_specs(learned)
    weights = np.zeros((_N_FEATURES, len(machines)), np.float32)
    biases = np.zeros(len(machines))
    for row in _fit_classifiers(examples, machines, cost).collect() if machines else []:
        weights[:, row.machine] = np.frombuffer(row.weights, np.float32)
        biases[row.machine] = row.bias
    return LanguageModel(learned, weights, biases)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `lang_family`, and a `score` from 0 to 1, from the text alone.

    The score is that of the narrowest decision on the way to the language. Tied votes go to the
    larger sum of margins, and then to the first language by name. A text without a letter, and
    any text if no language was learned, is `und` with a null family and a score of 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.weights)
    families, biases = model.families, model.biases
    columns = {
        machine: column for column, machine in enumerate(_classifier_specs(families))
    }

    def predict(data: bytes) -> tuple[str, str | None, float]:
        text = decode_utf8(data)
        if not families or not any(map(str.isalpha, text)):
            return UNDETERMINED, None, 0.0
        features, values = _ngram_features(text)
        margins = values @ shared.value.take(features, axis=0) + biases
        return _predict_language(margins.tolist(), families, columns)

    result = "lang_pred string, lang_family string, score double"
    found = col("lang_pred")
    return documents.withColumn(
        "lang_pred", apply_text_udf(predict, "text", result)
    ).withColumns({name: found[name] for name in ("lang_pred", "lang_family", "score")})


def _classifier_specs(families: Mapping[str, tuple[str, ...]]) -> list[ClassifierSpec]:
    """Each family against the rest, in order, and then each pair within a family."""
    languages = [language for members in families.values() for language in members]
    between = [
        (members, tuple(other for other in languages if other not in members))
        for members in families.values()
    ]
    within = [
        ((a,), (b,))
        for members in families.values()
        for a, b in combinations(members, 2)
    ]
    return between + within


def _fit_classifiers(
    examples: DataFrame, machines: list[ClassifierSpec], cost: float
) -> DataFrame:
    roles = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [
                {"label": language, "machine": number, "positive": language in ours}
                for number, (ours, theirs) in enumerate(machines)
                for language in ours + theirs
            ]
        )
    )
    excerpts = [
        f"substring(text, 1 + pmod(hash(text, {n}), greatest(length(text) - {n}, 1)), {n})"
        for n in _EXCERPT_CHARS
    ]
    passages = examples.selectExpr(
        "label",
        "rank",
        f"posexplode(array(text, {', '.join(excerpts)})) AS (excerpt, passage)",
    )
    vector = apply_text_udf(
        lambda data: _ngram_features(decode_utf8(data)),
        "passage",
        "features array<int>, values array<float>",
    )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by(
            [(name, "ascending") for name in ("label", "rank", "excerpt")]
        )
        vectors = [
            (features.values.to_numpy(), values.values.to_numpy())
            for features, values in zip(sample["features"], sample["values"])
        ]
        weights, bias = fit_linear_svm(
            vectors, sample["positive"].to_pylist(), _N_FEATURES, cost
        )
        packed = weights.astype(np.float32).tobytes()
        return pa.table(
            {"machine": sample["machine"][:1], "weights": [packed], "bias": [bias]}
        )

    return (
        passages.select("label", "rank", "excerpt", vector.alias("vector"))
        .join(broadcast(roles), "label")
        .select(
            col("machine").cast("int"),
            "positive",
            "label",
            "rank",
            "excerpt",
            "vector.*",
        )
        .repartitionById(len(machines), "machine")
        .groupBy("machine")
        .applyInArrow(fit, "machine int, weights binary, bias double")
    )


def _ngram_features(text: str) -> SparseVector:
    """Damped counts of the lower-cased character n-grams, as a vector of length one.

    ASCII digits, punctuation and white space all count as one gap between words.
    """
    symbols = code_points(f" {text.lower()} ")
    is_letter = (symbols > 127) | (symbols - ord("a") < 26)
    keep = is_letter.copy()
    keep[0] = True
    keep[1:] |= is_letter[:-1]
    symbols = np.where(is_letter, symbols, ord(" "))[keep].astype(np.uint64)
    hashes = ngram_hashes(symbols, _MAX_NGRAM_LENGTH) >> (64 - _FEATURE_BITS)
    features, counts = np.unique(hashes.astype(np.int32), return_counts=True)
    values = np.log1p(counts, dtype=np.float32)
    return features, values / np.sqrt(values @ values)


def _predict_language(
    margins: list[float],
    families: Mapping[str, tuple[str, ...]],
    columns: Mapping[ClassifierSpec, int],
) -> tuple[str, str, float]:
    family_margin, family = max(zip(margins, families), key=lambda pair: pair[0])
    duels: dict[str, list[float]] = {language: [] for language in families[family]}
    for a, b in combinations(families[family], 2):
        margin = margins[columns[(a,), (b,)]]
        duels[a].append(margin)
        duels[b].append(-margin)
    winner = max(
        duels, key=lambda name: (sum(m > 0 for m in duels[name]), sum(duels[name]))
    )
    return winner, family, confidence(min([family_margin, *duels[winner]]))
