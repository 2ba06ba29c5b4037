"""Queries on the manually labelled token corpus: label analysis, features and tagger training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tercet.functions.entity_tags import clean_tag
from tercet.functions.sampling import TRAIN
from tercet.jobs import taggers as jobs
from tercet.models import count_tagger, word_baseline
from tercet.models.token_classifier import TokenClassifier
from tercet.operators import labels, tokens
from tercet.operators import token_features as features
from tercet.operators.tokens import sentence_split_column, group_by_sentence
from tercet.sources.readers import read_table, table_path
from tercet.sources.scratch import materialize, scratch_folder

PREVIEW_ROWS = 5


def _read_tagged_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.select_tagged_words(read_table(spark, data_dir, "token_corpus"))


def _get_corpus_path(data_dir: str) -> str:
    return table_path(data_dir, "token_corpus")


def token_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the token table."""
    preview_df = (
        read_table(spark, data_dir, "token_corpus")
        .orderBy("token_id")
        .limit(PREVIEW_ROWS)
    )
    return preview_df.select("token_id", "sentence_id", "word", "tag")


def token_label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag before and after applying the rare-type, drug-name and stop-word rules."""
    word, tag = col("word"), col("tag")
    words_df = _read_tagged_words(spark, data_dir)
    return words_df.select(
        "token_id", word, tag.alias("old_tag"), clean_tag(word, tag).alias("tag")
    )


def drug_word_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tags annotators assigned to known drug names, to reveal missed mentions."""
    return tokens.count_drug_tags(_read_tagged_words(spark, data_dir))


def tag_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lowercased words for each entity tag by descending frequency."""
    counts_df = tokens.count_entity_words(_read_tagged_words(spark, data_dir))
    return tokens.rank_words(materialize(counts_df, "words"))


def suspect_year_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stray digits and colons tagged as publication years, with their adjacent words."""
    return tokens.find_suspect_years(_read_tagged_words(spark, data_dir))


def gazetteer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label override candidates: words that usually, but not always, have one entity tag."""
    return tokens.find_gazetteer_candidates(_read_tagged_words(spark, data_dir))


def tag_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag distribution, with tags indexed by frequency."""
    return tokens.build_tag_inventory(_read_tagged_words(spark, data_dir))


def sentence_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sentence into ordered arrays of words, POS tags and entity tags."""
    return tokens.build_sentence_lists(_read_tagged_words(spark, data_dir))


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus by sentence into 80% training and 20% test data."""
    return tokens.split_sentences(_read_tagged_words(spark, data_dir))


def entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive tokens with the same tag into entity spans."""
    return tokens.extract_entity_spans(_read_tagged_words(spark, data_dir))


def token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lexical, word shape and POS features for each token and its two neighbours."""
    words_df = _read_tagged_words(spark, data_dir)
    return features.with_features(words_df, group_by_sentence(words_df)).select(
        "token_id", "features"
    )


def feature_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature-tag co-occurrences, which form a sequence tagger's parameter table."""
    words_df = _read_tagged_words(spark, data_dir)
    return features.feature_tag_counts(words_df, group_by_sentence(words_df))


def tag_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a transition score for every tag pair, including unseen pairs."""
    words_df = _read_tagged_words(spark, data_dir)
    return tokens.compute_transition_scores(
        tokens.count_tag_transitions(words_df, group_by_sentence(words_df))
    )


def tag_best_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each sentence's best tag sequence using count-based word and transition scores."""
    return count_tagger.predict_tag_sequences(_read_tagged_words(spark, data_dir))


def baseline_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token with its word's most frequent tag in the other sentence folds."""
    predictions_df = word_baseline.predict(_read_tagged_words(spark, data_dir))
    return predictions_df.select("token_id", "fold", "tag", "predicted", "known")


def tag_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for the word baseline's out-of-fold predictions."""
    return labels.confusion_matrix(
        word_baseline.compute_confusion_counts(_read_tagged_words(spark, data_dir))
    )


def tag_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word baseline's precision, recall, F1 and support per tag, with averages."""
    return labels.classification_report(
        word_baseline.compute_confusion_counts(_read_tagged_words(spark, data_dir))
    )


def tag_entity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the word baseline at entity level, as token-level metrics overstate its quality."""
    words_df = _read_tagged_words(spark, data_dir)
    return tokens.compute_entity_scores(
        word_baseline.predict(words_df), group_by_sentence(words_df)
    )


def sentence_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's tag for each word of one held-out sentence, for manual review."""
    return word_baseline.inspect_sentence(_read_tagged_words(spark, data_dir))


def pos_tagger_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a POS tagger on 80% of the sentences and predict a tag for every token."""
    words_df = _read_tagged_words(spark, data_dir).select(
        "*", sentence_split_column("sentence_id")
    )
    sentences = group_by_sentence(words_df)
    output_dir = scratch_folder(spark, "pos")
    tagger = jobs.learn_parts_of_speech(
        words_df.filter(col("part") == TRAIN), sentences, output_dir
    )
    tagged_df = tagger.tag(words_df, sentences, "predicted")
    return tagged_df.select("token_id", "sentence_id", "pos_tag", "part", "predicted")


def token_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token from its features alone, to show performance without transition scores."""
    words_df = _read_tagged_words(spark, data_dir)
    split_col = sentence_split_column("sentence_id")
    features_df = features.with_features(words_df, group_by_sentence(words_df))
    tagged_df = TokenClassifier.fit(features_df.filter(split_col == TRAIN)).tag(
        features_df
    )
    return tagged_df.select(
        "token_id", "sentence_id", "tag", split_col, "predicted", "probability"
    )


def sequence_tagger_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the cleaned corpus with a sequence tagger trained on 80% of its sentences."""
    words_df = jobs.cleaned_corpus(spark, _get_corpus_path(data_dir))
    tagged_df = jobs.evaluate_tagger(
        words_df, group_by_sentence(words_df), scratch_folder(spark, "tagger")
    )
    return tagged_df.select("token_id", "sentence_id", "tag", "part", "predicted")


def sequence_tagger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sequence tagger's precision, recall, F1 and support on held-out sentences."""
    words_df = jobs.cleaned_corpus(spark, _get_corpus_path(data_dir))
    output_dir = scratch_folder(spark, "tagger")
    jobs.evaluate_tagger(words_df, group_by_sentence(words_df), output_dir)
    return spark.read.parquet(f"{output_dir}/report")


def sequence_tagger_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature and transition weights of a sequence tagger trained on all sentences."""
    words_df = _read_tagged_words(spark, data_dir)
    sentences = group_by_sentence(words_df)
    tagger = jobs.fit_and_save(words_df, sentences, scratch_folder(spark, "tagger"))
    return tagger.explain(features.feature_tag_counts(words_df, sentences))


def sequence_tagger_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out sentences with predicted and annotated tags, for manual review."""
    return jobs.inspect_tagger(
        spark, _get_corpus_path(data_dir), scratch_folder(spark, "inspection")
    )


def sequence_tagger_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sequence tagger's default penalties and iterations with three alternatives."""
    return jobs.tune_tagger(
        spark, _get_corpus_path(data_dir), scratch_folder(spark, "tuning")
    )
