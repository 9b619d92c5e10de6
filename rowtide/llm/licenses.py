"""Find licence notices in documents with a trained paragraph classifier.

Every paragraph is classified by a multinomial logistic regression over binary word unigram and
bigram features. The classes are the licence families plus ``unknown``, which is trained on
background text from the corpus and on hard negatives. The decision threshold and the softmax
temperature are calibrated on held-out examples. A prediction is *confirmed* if the paragraph
contains most of a template of that family.

A paragraph ends at a blank line, or at a line break after the end of a sentence.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    split,
    xxhash64,
)

from rowtide.llm.license_templates import HARD_NEGATIVES, SYNONYMS, TEMPLATES
from rowtide.llm.workers import map_batches, text_slices

UNKNOWN = "unknown"
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
# Each template and hard negative yields VARIANTS examples; one in HELD_OUT is used for calibration.
VARIANTS, HELD_OUT = 40, 5

_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
_NOTICE_SCHEMA = (
    "doc_id long, notices array<struct<start int, end int, family string, probability double, "
    "template_share double, confirmed boolean>>"
)
# Words are lowercased runs of ASCII letters, digits and non-ASCII bytes.
_WORD_TRANSLATION_TABLE = bytes(
    code if code > 0x7F or chr(code) in ascii_letters + digits else 0x20
    for code in range(256)
).lower()


class NgramVectorizer:
    """Maps word unigrams and bigrams to feature indices, ignoring out-of-vocabulary n-grams."""

    def __init__(self, texts: Sequence[str]):
        tokenized = [
            text.encode().translate(_WORD_TRANSLATION_TABLE).decode().split()
            for text in texts
        ]
        vocabulary = sorted(
            {word for words in tokenized for word in words} | SYNONYMS.keys()
        )
        canonical_ids: dict[str, int] = {}
        word_to_id = {
            w: canonical_ids.setdefault(SYNONYMS.get(w, w), len(canonical_ids))
            for w in vocabulary
        }
        self._spellings = pa.array(vocabulary)
        self._numbers = np.array(list(word_to_id.values()))
        self.words = len(canonical_ids)
        bigram_keys = {
            word_to_id[a] * self.words + word_to_id[b]
            for words in tokenized
            for a, b in pairwise(words)
        }
        self._pairs = np.array([*sorted(bigram_keys), self.words**2])
        self.size = self.words + len(bigram_keys)

    def features(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (paragraph, feature) indices of a sparse binary matrix."""
        normalized = [
            text.encode().translate(_WORD_TRANSLATION_TABLE).strip()
            for text in paragraphs
        ]
        words = pc.ascii_split_whitespace(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        vocab_indices = (
            pc.index_in(words.flatten(), self._spellings).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(vocab_indices >= 0)
        rows = words.value_parent_indices().to_numpy()[positions]
        word_ids = self._numbers[vocab_indices[positions]]
        bigram_keys = word_ids[:-1] * self.words + word_ids[1:]
        bigram_ids = np.searchsorted(self._pairs, bigram_keys)
        is_bigram = (
            (np.diff(positions) == 1)
            & (np.diff(rows) == 0)
            & (self._pairs[bigram_ids] == bigram_keys)
        )
        bigram_flat_indices = (rows[1:] * self.size + self.words + bigram_ids)[
            is_bigram
        ]
        flat_indices = np.sort(
            np.append(rows * self.size + word_ids, bigram_flat_indices)
        )
        return np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.size)

    def feature_lists(self, paragraphs: Sequence[str]) -> list[np.ndarray]:
        """Return the sorted feature indices of each paragraph."""
        rows, features = self.features(paragraphs)
        return np.split(features, np.searchsorted(rows, np.arange(1, len(paragraphs))))


@dataclass(frozen=True)
class LicenseClassifier:
    """A trained classifier; see ``train_classifier``. Class 0 is ``unknown``."""

    grams: NgramVectorizer
    classes: tuple[str, ...]
    templates: Mapping[str, list[np.ndarray]]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float = 1.0
    min_probability: float = 0.5
    min_template_share: float = 0.75

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``notices`` for each row of ``documents`` (``doc_id``, ``text``).

        A notice is a paragraph not classified as ``unknown``. It has ``start`` and ``end`` offsets
        (code points, end exclusive), ``family``, ``probability``, ``template_share`` (n-gram
        coverage of the family's closest template) and ``confirmed`` (whether that coverage meets
        the threshold). Ties go to ``unknown``, then to the family that sorts first.

        Null and empty texts have no notices. Every row gets a result, including duplicates and
        rows with a null id. No shuffle is required.
        """
        broadcast_classifier = documents.sparkSession.sparkContext.broadcast(self)

        def scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                for row_slice in text_slices(batch["text"]):
                    notices = broadcast_classifier.value.notices(
                        batch["text"][row_slice].fill_null("").to_pylist()
                    )
                    yield from zip(batch["doc_id"][row_slice].to_pylist(), notices)

        texts = documents.select("doc_id", make_valid_utf8("text").alias("text"))
        return map_batches(texts, scan_texts, _NOTICE_SCHEMA)

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return a probability matrix with one row per paragraph and one column per class."""
        rows, features = self.grams.features(paragraphs)
        class_scores = [
            np.bincount(rows, weights[features], len(paragraphs))
            for weights in self.weights
        ]
        logits = (np.column_stack(class_scores) + self.intercepts) / self.temperature
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def notices(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the notices in each text; see ``scan`` for their fields."""
        spans = [
            (row, *span)
            for row, text in enumerate(texts)
            for span in _paragraph_spans(text)
        ]
        paragraphs = [texts[row][start:end] for row, start, end in spans]
        class_probs = self.probabilities(paragraphs)
        predictions = class_probs.argmax(axis=1)
        max_probs = class_probs.max(axis=1)
        notice_indices = np.flatnonzero(
            (predictions > 0) & (max_probs > self.min_probability)
        )
        notices_by_text = [[] for _ in texts]
        for index, features in zip(
            notice_indices,
            self.grams.feature_lists([paragraphs[i] for i in notice_indices]),
        ):
            row, start, end = spans[index]
            family = self.classes[predictions[index]]
            feature_mask = np.zeros(self.grams.size, bool)
            feature_mask[features] = True
            coverage = max(
                feature_mask[template].mean() for template in self.templates[family]
            )
            confirmed = bool(coverage >= self.min_template_share)
            notices_by_text[row].append(
                (start, end, family, max_probs[index], coverage, confirmed)
            )
        return notices_by_text


def train_classifier(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    max_background: int = 2000,
    false_positive_rate: float = 0.005,
) -> LicenseClassifier:
    """Fit the classifier on augmented ``templates`` and background ``text`` from ``documents``.

    The background is one paragraph each from at most ``max_background`` documents sampled by hash,
    excluding paragraphs that resemble a template. The decision threshold is set so that at most
    ``false_positive_rate`` of the held-out ``unknown`` examples are assigned a family.
    ``documents`` may be empty.
    """
    vectorizer = NgramVectorizer(
        [*HARD_NEGATIVES, *(text for texts in templates.values() for text in texts)]
    )
    template_features = {
        family: vectorizer.feature_lists(templates[family])
        for family in sorted(templates)
    }
    classes = (UNKNOWN, *template_features)
    background = _filter_out_notices(
        _sample_paragraphs(documents, max_background), vectorizer, template_features
    )
    examples = _build_training_examples(
        [HARD_NEGATIVES, *(templates[family] for family in template_features)],
        background,
    )
    held_out = examples[: len(examples) // HELD_OUT]
    model_params = _fit_model(
        documents.sparkSession, examples[len(held_out) :], vectorizer
    )
    return _calibrate(
        LicenseClassifier(vectorizer, classes, template_features, *model_params),
        held_out,
        false_positive_rate,
    )


def _paragraph_spans(text: str) -> Iterator[tuple[int, int]]:
    start = 0
    for separator in re.finditer(_PARAGRAPH_BREAK, text):
        yield start, separator.start()
        start = separator.end()
    yield start, len(text)


def _sample_paragraphs(
    documents: DataFrame, limit: int, max_characters: int = 2000
) -> list[str]:
    texts = documents.select("text", xxhash64("text").alias("lot")).where(
        "text IS NOT NULL"
    )
    sample_modulus = max(1, documents.count() // max(1, limit))
    short_paragraphs = F.filter(
        split("text", _PARAGRAPH_BREAK), lambda p: length(p) <= max_characters
    )
    sampled_paragraph = get(
        "short", pmod(F.hash("lot"), greatest(size("short"), lit(1)))
    )
    sample_df = (
        texts.where(pmod("lot", lit(sample_modulus)) == 0)
        .select("lot", short_paragraphs.alias("short"))
        .select("lot", make_valid_utf8(sampled_paragraph).alias("paragraph"))
        .distinct()
        .orderBy("lot")
        .limit(limit)
    )
    return [row.paragraph for row in sample_df.collect() if row.paragraph]


def _filter_out_notices(
    paragraphs: list[str],
    vectorizer: NgramVectorizer,
    templates: Mapping[str, list[np.ndarray]],
) -> list[str]:
    """Drop paragraphs that contain at least half of any template's n-grams.

    This keeps real notices in unlabelled text from being used as ``unknown`` examples.
    """
    template_sets = [
        set(template.tolist()) for family in templates.values() for template in family
    ]
    feature_sets = (
        set(features.tolist()) for features in vectorizer.feature_lists(paragraphs)
    )
    return [
        paragraph
        for paragraph, features in zip(paragraphs, feature_sets)
        if all(
            2 * len(template & features) < len(template) for template in template_sets
        )
    ]


def _build_training_examples(
    texts_by_class: Sequence[Sequence[str]], background: list[str]
) -> list[tuple[str, int]]:
    """Return shuffled (paragraph, class) pairs built from the background and class texts.

    Class texts are augmented with word dropout and surrounding filler text.
    """
    rng = random.Random(0)
    fillers = [
        *background,
        "This work is",
        "This software is",
        "Copyright 2020 the authors.",
        "See also",
    ]

    def sample_filler() -> list[str]:
        source = rng.choice(
            fillers if rng.random() < 0.7 else fillers[len(background) :]
        )
        return source.split()[: rng.choice((0, 3, 10, 60))]

    examples = [(paragraph, 0) for paragraph in background]
    for label, texts in enumerate(texts_by_class):
        for words in [text.split() for text in texts] * VARIANTS:
            # Skip word dropout for short notices, where every word matters.
            retained_words = [
                word for word in words if len(words) < 10 or rng.random() > 0.05
            ]
            examples.append(
                (" ".join(sample_filler() + retained_words + sample_filler()), label)
            )
    rng.shuffle(examples)
    return examples


def _fit_model(
    spark: SparkSession, examples: list[tuple[str, int]], vectorizer: NgramVectorizer
) -> tuple[np.ndarray, np.ndarray]:
    texts, labels = zip(*examples)
    vectors = [
        Vectors.sparse(vectorizer.size, indices, np.ones(len(indices)))
        for indices in vectorizer.feature_lists(texts)
    ]
    training_df = spark.createDataFrame(
        list(zip(vectors, labels)), ["features", "label"]
    ).coalesce(1)
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    model = regression.fit(training_df)
    return (
        np.ascontiguousarray(model.coefficientMatrix.toArray()),
        model.interceptVector.toArray(),
    )


def _calibrate(
    classifier: LicenseClassifier,
    held_out: list[tuple[str, int]],
    false_positive_rate: float,
) -> LicenseClassifier:
    texts = [text for text, _ in held_out]
    labels = np.array([label for _, label in held_out])

    def log_loss(candidate: LicenseClassifier) -> float:
        true_class_probs = candidate.probabilities(texts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(true_class_probs + 1e-12).mean()

    best_classifier = min(
        (replace(classifier, temperature=t) for t in TEMPERATURES), key=log_loss
    )
    negative_scores = best_classifier.probabilities(texts)[labels == 0, 1:].max(axis=1)
    threshold = float(
        np.quantile(negative_scores, 1 - false_positive_rate, method="higher")
    )
    return replace(
        best_classifier, min_probability=max(threshold, classifier.min_probability)
    )
