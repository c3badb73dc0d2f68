"""Two-stage language identification: predict the language family, then the language within that family.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. A classifier that only
has to separate two related languages can focus its weights on the features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    inline,
    make_valid_utf8,
    when,
    xxhash64,
)

from tiepoint.llm.arrays import (
    NON_LETTER_TRANSLATION,
    normalize_texts,
    get_lengths,
    mark_run_starts,
)
from tiepoint.llm.calibration import fit_sigmoid
from tiepoint.llm.corpus import create_literal_df, sample_by_hash
from tiepoint.llm.stages import StageCheckpointer
from tiepoint.llm.tasks import Columns, iter_chunks, map_chunks, map_groups

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

FEATURE_BITS = 16
NGRAM_BYTE_LENGTHS = (2, 3, 4)
HASH_MULTIPLIER = 2654435761
# Augment each sampled text with excerpts of these word counts to improve accuracy on short texts.
EXCERPT_WORDS = (1, 3, 9)
# All classifiers are shipped to every task, at 256 KB each.
MAX_CLASSIFIERS = 512
EPOCHS = 8
HINGE_COST = 1.0
CALIBRATION_FOLDS = 5

EXAMPLES_SCHEMA = "lang string, draw bigint, kind int, features binary, values binary"


class SparseVectors(NamedTuple):
    """Sparse unit vectors in coordinate (COO) format: ``row``, ``feature`` and ``value`` per entry, sorted by row."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute each vector's margin. The last weight is the intercept."""
        return (
            np.bincount(self.row, self.value * weights[self.feature], self.count)
            + weights[-1]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family, with a classifier for each pair of families and of languages within a family.

    Each class is a tuple of languages, and a classifier's margin is the log odds of its first class.
    """

    families: tuple[tuple[str, ...], ...]
    machines: Mapping[tuple[tuple[str, ...], tuple[str, ...]], np.ndarray]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language of each full ``text`` as ``lang_pred`` and its probability as ``score``.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the model is empty.
        Existing columns with those two names are replaced. All rows and other columns are preserved, with no shuffle.
        """

        @arrow_udf("lang_pred string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})], "text", 1 << 17)
            return pa.concat_arrays([self._classify(chunk["text"]) for chunk in chunks])

        prediction = classify(when(has_letter(), make_valid_utf8("text")))
        return docs.drop("lang_pred", "score").select("*", inline(array(prediction)))

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            vectors = _vectorize(_normalize_for_ngrams(texts))
            family_ids, family_probs = self._contest(self.families, vectors)
            family_ids[texts.is_null().to_numpy(zero_copy_only=False)] = -1
            for family_id in np.unique(family_ids[family_ids >= 0]):
                languages, in_family = self.families[family_id], family_ids == family_id
                entries = np.flatnonzero(in_family[vectors.row])
                family_vectors = SparseVectors(
                    vectors.row[entries],
                    vectors.feature[entries],
                    vectors.value[entries],
                    vectors.count,
                )
                lang_ids, lang_probs = self._contest(
                    [(lang,) for lang in languages], family_vectors
                )
                labels[in_family], scores[in_family] = (
                    np.array(languages, object)[lang_ids[in_family]],
                    (family_probs * lang_probs)[in_family],
                )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _contest(
        self, classes: Sequence[tuple[str, ...]], vectors: SparseVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's most likely class and its probability, using pairwise coupling (Price et al., 1995)."""
        odds_against = np.zeros((len(classes), vectors.count))
        for first, second in combinations(range(len(classes)), 2):
            odds = np.exp(
                vectors.times(self.machines[classes[first], classes[second]]).clip(
                    -50, 50
                )
            )
            odds_against[first] += 1 / odds
            odds_against[second] += odds
        return odds_against.argmin(axis=0), 1 / (1 + odds_against.min(axis=0))


def train_language_model(
    labelled_docs: DataFrame,
    per_language: int = 1000,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``per_language`` rows per language, sampled by ``doc_id`` hash.

    Rows with a null ``lang`` or no letters are ignored. Classifiers are trained in parallel, one per task.
    Raises ``ValueError`` if more than :data:`MAX_CLASSIFIERS` are needed; use more evenly sized families in that case.
    """
    valid_docs = labelled_docs.filter(col("lang").isNotNull()).select(
        "lang", "doc_id", "text"
    )
    sample = sample_by_hash(valid_docs, "doc_id", per_language, ["lang"]).filter(
        has_letter()
    )
    with StageCheckpointer(labelled_docs.sparkSession) as checkpointer:
        texts = sample.select(
            "lang",
            xxhash64("text").alias("draw"),
            make_valid_utf8("text").alias("text"),
        )
        examples = checkpointer.hold(
            map_chunks(texts, "text", _build_examples, EXAMPLES_SCHEMA)
        )
        languages = [
            lang
            for (lang,) in examples.select("lang").distinct().head(MAX_CLASSIFIERS + 2)
        ]
        family_groups = _group_by_family(languages, families)
        class_sets = [
            family_groups,
            *([(lang,) for lang in family] for family in family_groups),
        ]
        pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
        if len(pairs) > MAX_CLASSIFIERS:
            raise ValueError(
                f"these languages need more than {MAX_CLASSIFIERS} machines"
            )

        label_rows = [
            {"machine": classifier_id, "lang": lang, "sign": sign}
            for classifier_id, pair in enumerate(pairs)
            for sign, class_languages in zip((1, -1), pair, strict=True)
            for lang in class_languages
        ]
        label_lookup = create_literal_df(
            labelled_docs.sparkSession, label_rows, "machine int, lang string, sign int"
        )
        by_classifier = examples.join(broadcast(label_lookup), "lang").groupBy(
            "machine"
        )
        trained = map_groups(
            by_classifier, _train_classifier, "machine int, weights binary"
        ).collect()
    return LanguageModel(
        family_groups,
        {
            pairs[classifier_id]: np.frombuffer(weights, np.float32)
            for classifier_id, weights in trained
        },
    )


def has_letter() -> Column:
    """Return whether ``text`` contains at least one Unicode letter."""
    return col("text").rlike(r"\p{L}")


def _group_by_family(
    languages: list[str], families: Mapping[str, tuple[str, ...]]
) -> tuple[tuple[str, ...], ...]:
    family_by_lang = {
        lang: members for members in families.values() for lang in members
    }
    grouped = defaultdict(list)
    for lang in sorted(languages):
        grouped[family_by_lang.get(lang, lang)].append(lang)
    return tuple(map(tuple, grouped.values()))


def _normalize_for_ngrams(texts: pa.Array) -> list[bytes]:
    """Normalize texts to lowercase, letter-only words, separated and surrounded by single spaces."""
    return [
        b" ".join([b"", *text.translate(NON_LETTER_TRANSLATION).split(), b""])
        for text in normalize_texts(texts)
    ]


def _vectorize(texts: list[bytes]) -> SparseVectors:
    """Encode texts as square roots of hashed n-gram relative frequencies, so that repeated words do not dominate."""
    data = b"".join(texts) + bytes(4)
    sizes = get_lengths(texts)
    byte_windows = np.ndarray(len(data) - 4, "<u4", data, 0, (1,)).copy()
    row_bits = np.repeat(np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, sizes)
    keys = []
    for width in NGRAM_BYTE_LENGTHS:
        features = (
            (byte_windows << 8 * (4 - width)) >> 8 * (4 - width)
        ) * HASH_MULTIPLIER >> (32 - FEATURE_BITS)
        within_text = (
            row_bits[width - 1 :] == row_bits[: max(len(row_bits) - width + 1, 0)]
        )
        keys.append((row_bits | features)[: len(within_text)][within_text])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(mark_run_starts(keys))
    keys, counts = keys[run_starts].astype(np.intp), np.diff(
        run_starts, append=len(keys)
    )
    row_indices = keys >> FEATURE_BITS
    totals = sum(np.maximum(sizes - width + 1, 0) for width in NGRAM_BYTE_LENGTHS)
    return SparseVectors(
        row_indices,
        keys & (2**FEATURE_BITS - 1),
        np.sqrt(counts / totals[row_indices]),
        len(texts),
    )


def _build_examples(chunk: pa.RecordBatch) -> Columns:
    texts = []
    for text, text_hash in zip(
        _normalize_for_ngrams(chunk["text"]), chunk["draw"].to_pylist(), strict=True
    ):
        words = text.split()
        starts = (
            text_hash // length % max(len(words) - length + 1, 1)
            for length in EXCERPT_WORDS
        )
        excerpts = (
            words[start : start + length]
            for start, length in zip(starts, EXCERPT_WORDS, strict=True)
        )
        texts += [text, *(b" ".join([b"", *excerpt, b""]) for excerpt in excerpts)]
    vectors = _vectorize(texts)
    split_offsets = np.searchsorted(vectors.row, np.arange(1, len(texts)))
    source_rows, kind = np.divmod(np.arange(len(texts)), len(EXCERPT_WORDS) + 1)
    return {
        "lang": chunk["lang"].take(source_rows),
        "draw": chunk["draw"].take(source_rows),
        "kind": kind,
        "features": [
            part.tobytes()
            for part in np.split(vectors.feature.astype(np.uint16), split_offsets)
        ],
        "values": [
            part.tobytes()
            for part in np.split(vectors.value.astype(np.float32), split_offsets)
        ],
    }


def _train_classifier(examples: pa.Table) -> Columns:
    examples = examples.sort_by(
        [(name, "ascending") for name in ("draw", "kind", "sign")]
    )
    features = [
        np.frombuffer(part, np.uint16) for part in examples["features"].to_pylist()
    ]
    values = [
        np.frombuffer(part, np.float32) for part in examples["values"].to_pylist()
    ]
    signs = examples["sign"].to_numpy()
    is_holdout = examples["draw"].to_numpy() % CALIBRATION_FOLDS == 0
    if len(set(zip(signs.tolist(), is_holdout.tolist(), strict=True))) < 4:
        train_indices = calibration_indices = np.arange(len(signs))
    else:
        train_indices, calibration_indices = np.flatnonzero(
            ~is_holdout
        ), np.flatnonzero(is_holdout)

    # Dual coordinate descent on the hinge loss (Hsieh et al., 2008).
    weights = np.zeros(2**FEATURE_BITS)
    alphas = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for index in rng.permutation(train_indices).tolist():
            feature = features[index].astype(np.intp)
            value = values[index]
            sign = signs[index]
            new_alpha = min(
                max(alphas[index] + 1 - sign * (weights[feature] @ value), 0.0),
                HINGE_COST,
            )
            if new_alpha != alphas[index]:
                weights[feature] += (new_alpha - alphas[index]) * sign * value
                alphas[index] = new_alpha

    margins = np.array(
        [weights[features[index]] @ values[index] for index in calibration_indices]
    )
    slope, intercept = fit_sigmoid(
        margins,
        1.0 * (signs[calibration_indices] > 0),
        1.0 * (signs[calibration_indices] < 0),
    )
    log_odds = (
        np.append(slope * weights, intercept) if slope > 0 else np.append(weights, 0)
    )
    return {
        "machine": examples["machine"][:1],
        "weights": [log_odds.astype(np.float32).tobytes()],
    }
