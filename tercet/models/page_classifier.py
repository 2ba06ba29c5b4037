"""Page classifier using multinomial logistic regression on bag-of-words features."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    IndexToString,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tercet.execution import cached, run_concurrently
from tercet.functions.sampling import TRAIN, random_fold
from tercet.functions.terms import SEPARATORS, STOP_WORDS
from tercet.operators import pages as page_operators
from tercet.operators.labels import label_counts
from tercet.sources.folders import Folder
from tercet.sources.readers import create_literal_df
from tercet.sources.scratch import materialize

L2_PENALTY = 0.3
MAX_ITERATIONS = 20
L2_PENALTY_GRID = (0.03, L2_PENALTY, 3.0)
NUM_FOLDS = 3
# Each task sends a full gradient per iteration, so smaller tasks are not worth the overhead.
MIN_EXAMPLES_PER_TASK = 4096
# Spark ML needs at least one feature, so an empty vocabulary gets this term, which never occurs.
PLACEHOLDER_TERM = ""
SETTINGS_FILE = "settings.json"

TRIALS_SCHEMA = "penalty double, fold int, n_examples bigint, n_test bigint, accuracy double, chosen boolean"


@dataclass(frozen=True)
class PageClassifierConfig:
    """Vocabulary selection settings and logistic regression hyperparameters."""

    vocabulary_size: int = page_operators.VOCABULARY_SIZE
    min_pages: int = page_operators.MIN_PAGES
    stop_words: Sequence[str] = STOP_WORDS
    penalty: float = L2_PENALTY
    max_iterations: int = MAX_ITERATIONS


@dataclass(frozen=True)
class PageClassifier:
    """A fitted pipeline: tokenizer, stop word remover, vectorizer, regression and label decoder."""

    model: PipelineModel
    settings: PageClassifierConfig

    @classmethod
    def load(cls, path: str) -> "PageClassifier":
        settings = json.loads(
            Folder(SparkSession.active(), path).read_text(SETTINGS_FILE)
        )
        settings["stop_words"] = tuple(settings["stop_words"])
        return cls(PipelineModel.load(path), PageClassifierConfig(**settings))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)
        settings_json = json.dumps(asdict(self.settings))
        Folder(SparkSession.active(), path).write_text(SETTINGS_FILE, settings_json)

    @property
    def vocabulary(self) -> list[str]:
        return [
            term
            for term in self.model.stages[-3].vocabulary
            if term != PLACEHOLDER_TERM
        ]

    @property
    def tags(self) -> list[str]:
        return list(self.model.stages[-1].getLabels())

    def classify(self, pages: DataFrame) -> DataFrame:
        """Replace ``html`` with the ``predicted`` tag and the ``probabilities`` of all `tags`."""
        scored = self.model.transform(page_operators.extract_page_texts(pages))
        return _select_predictions(scored, pages.drop("html").columns)

    def classify_examples(self, examples: DataFrame) -> DataFrame:
        """Like `classify`, but for `TrainingSet` rows with precomputed ``features``."""
        scored = PipelineModel(self.model.stages[-2:]).transform(examples)
        return _select_predictions(scored, examples.drop("features").columns)


def _select_predictions(scored: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    return scored.select(
        *passthrough_cols,
        "predicted",
        vector_to_array("probability").alias("probabilities")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``examples`` (webpage_id, tag, part, features) and their feature pipeline."""

    examples: DataFrame
    featurizer: PipelineModel
    settings: PageClassifierConfig

    @classmethod
    def of(
        cls,
        pages: DataFrame,
        labels: DataFrame,
        settings: PageClassifierConfig = PageClassifierConfig(),
    ) -> "TrainingSet":
        """Extract the labelled pages' text once, build the vocabulary and compute term counts."""
        texts = page_operators.extract_page_texts(
            page_operators.filter_labelled_pages(pages, labels)
        )
        with cached(texts):
            featurizer = _fit_featurizer(texts, settings)
            features = featurizer.transform(texts).select("webpage_id", "features")
            examples = page_operators.examples(features, labels).select(
                "webpage_id", "tag", page_operators.example_split_column(), "features"
            )
            return cls(materialize(examples, "examples"), featurizer, settings)

    def fit(self) -> PageClassifier:
        """Fit the standard classifier on the training split."""
        return self._fit(self.examples.filter(col("part") == TRAIN), self.settings)

    def fit_to_convergence(self) -> PageClassifier:
        """Fit a classifier on all examples until the objective converges."""
        return self._fit(
            self.examples, replace(self.settings, max_iterations=1000), tol=1e-8
        )

    def _fit(
        self, examples: DataFrame, settings: PageClassifierConfig, **kwargs: float
    ) -> PageClassifier:
        """Fit a classifier, indexing tags by frequency over all examples as in `pages.tag_index`."""
        counts = label_counts(self.examples)
        tags = sorted(counts, key=lambda tag: (-counts[tag], tag))
        coalesced = examples.coalesce(
            max(1, sum(counts.values()) // MIN_EXAMPLES_PER_TASK)
        )
        indexed = StringIndexerModel.from_labels(tags, "tag", "label").transform(
            coalesced
        )
        regression = LogisticRegression(
            family="multinomial",
            regParam=settings.penalty,
            maxIter=settings.max_iterations,
            **kwargs
        ).fit(indexed)
        index_to_tag = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=tags
        )
        stages = [*self.featurizer.stages, regression, index_to_tag]
        return PageClassifier(PipelineModel(stages), settings)

    def term_strengths(self, classifier: PageClassifier) -> DataFrame:
        """Return each (tag, term) coefficient multiplied by the standard deviation of the term count."""
        tags = classifier.tags
        terms = self.featurizer.stages[-1].vocabulary
        feature_std = (
            self.examples.agg(Summarizer.std(col("features"))).first()[0].toArray()
        )
        strengths = (
            classifier.model.stages[-2].coefficientMatrix.toArray() * feature_std
        )
        columns = {
            "tag": pa.array([tag for tag in tags for _ in terms]),
            "term": pa.array(list(terms) * len(tags)),
            "strength": strengths.ravel(),
        }
        strengths_df = self.examples.sparkSession.createDataFrame(pa.table(columns))
        return strengths_df.filter(col("term") != PLACEHOLDER_TERM)

    def compare_penalties(self) -> DataFrame:
        """Return cross-validation accuracy per penalty and fold.

        The penalty with the highest mean accuracy is marked ``chosen``.
        """
        spark = self.examples.sparkSession
        examples_with_fold = self.examples.withColumn(
            "fold", random_fold(["webpage_id"], NUM_FOLDS)
        )
        fold_sizes = Counter(dict(examples_with_fold.groupBy("fold").count().collect()))

        def compute_accuracy(penalty: float, fold: int) -> Fraction:
            if fold_sizes[fold] in (0, fold_sizes.total()):
                return Fraction(0)
            settings = replace(self.settings, penalty=penalty)
            classifier = self._fit(
                examples_with_fold.filter(col("fold") != fold), settings
            )
            predictions = classifier.classify_examples(
                examples_with_fold.filter(col("fold") == fold)
            )
            return Fraction(
                predictions.filter("predicted = tag").count(), fold_sizes[fold]
            )

        trials = [
            (penalty, fold) for penalty in L2_PENALTY_GRID for fold in range(NUM_FOLDS)
        ]
        scores = dict(
            zip(
                trials,
                run_concurrently(
                    spark, *(partial(compute_accuracy, *t) for t in trials)
                ),
            )
        )
        _, best_penalty = max(
            (sum(scores[p, f] for f in range(NUM_FOLDS)), p) for p in L2_PENALTY_GRID
        )
        rows = [
            (
                penalty,
                fold,
                fold_sizes.total(),
                fold_sizes[fold],
                float(score),
                penalty == best_penalty,
            )
            for (penalty, fold), score in scores.items()
        ]
        return create_literal_df(spark, rows, TRIALS_SCHEMA)


def _fit_featurizer(texts: DataFrame, settings: PageClassifierConfig) -> PipelineModel:
    """Build a pipeline that converts text to term counts, indexed as in `pages.vocabulary`."""
    stop_words = list(settings.stop_words)
    limits = settings.vocabulary_size, settings.min_pages
    vocabulary = page_operators.vocabulary(texts, *limits, stop_words).select(
        "term_index", "term"
    )
    terms = [term for _, term in sorted(vocabulary.collect())]
    return PipelineModel(
        [
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=SEPARATORS),
            StopWordsRemover(
                inputCol="tokens",
                outputCol="terms",
                stopWords=stop_words,
                caseSensitive=True,
            ),
            CountVectorizerModel.from_vocabulary(
                terms or [PLACEHOLDER_TERM], "terms", "features"
            ),
        ]
    )
