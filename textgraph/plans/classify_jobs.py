"""Message-classification jobs over the ``sms_messages`` table.

The standard setup: labels indexed by frequency on all usable rows, the two most
frequent kept, a hashed 70/30 split on ``msg_id`` with seed 1, add-one smoothing with
class document counts as denominators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import classify as C
from textgraph.operators.ordering import rank_in_order
from textgraph.sources import tables
from textgraph.sources.sinks import materialize, run_folder, write_table

ALPHAS = (0.1, 0.5, 1.0, 2.0, 5.0)
N_FOLDS = 5


def split_examples(messages: DataFrame) -> DataFrame:
    """Prepared examples with their hashed split, checkpointed once.

    Priors, term counts, the vocabulary and scoring all read the examples, so they are
    tokenised a single time.
    """
    return materialize(C.assign_split(C.prepare_examples(messages)))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_examples(tables.sms_messages(spark, data_dir))


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = _split(spark, data_dir)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _predictions(spark: SparkSession, data_dir: str, denominator: str = "documents") -> DataFrame:
    train, test = _train_test(spark, data_dir)
    model = C.likelihoods(train, denominator=denominator)
    scores = C.score(test, model, C.class_priors(train))
    return C.predict(scores.join(test.select("msg_id", "label_idx"), "msg_id")).select(
        "msg_id", "label_idx", "score_0", "score_1", "prediction"
    )


def persist_model(model: DataFrame, priors: DataFrame, labels: DataFrame, folder: str):
    """Write likelihoods, priors and the label index; return them read back."""
    return (
        write_table(model, f"{folder}/likelihoods"),
        write_table(priors, f"{folder}/priors"),
        write_table(labels, f"{folder}/labels"),
    )


def load_model(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(likelihoods, priors, labels)`` of a model written by ``persist_model``."""
    names = ("likelihoods", "priors", "labels")
    model, priors, labels = (spark.read.parquet(f"{folder}/{name}") for name in names)
    return model, priors, labels


def load_sms_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row's status and write rows that are not ok to a quarantine table."""
    status = C.message_status(tables.sms_messages(spark, data_dir))
    folder = run_folder(spark, "sms_messages")
    written = write_table(status, f"{folder}/status")
    write_table(written.where(F.col("status") != "ok"), f"{folder}/quarantine")
    return written


def index_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.index_labels(tables.sms_messages(spark, data_dir))


def regex_tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.message_token_lists(tables.sms_messages(spark, data_dir))


def remove_stop_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.scoring_terms(tables.sms_messages(spark, data_dir))


def prepare_sms_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.prepare_examples(tables.sms_messages(spark, data_dir))


def filter_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_reasons(C.labelled_terms(tables.sms_messages(spark, data_dir)))


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("msg_id", "label_idx", "u", "split")


def assign_row_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = _train_test(spark, data_dir)
    ranked = rank_in_order(test.select("msg_id", "label_idx"), [F.col("msg_id")])
    return ranked.select((F.col("rank") - 1).alias("row_id"), "msg_id", "label_idx")


def class_priors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    return C.class_priors(train)


def vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    return C.vocabulary(C.class_term_counts(train))


def class_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    return C.class_term_counts(train)


def explode_labeled_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.explode_terms(C.prepare_examples(tables.sms_messages(spark, data_dir)))


def inverted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = _train_test(spark, data_dir)
    return C.inverted_index(test)


def train_nb_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit priors and likelihoods and write them where scoring jobs can load them."""
    messages = tables.sms_messages(spark, data_dir)
    split = split_examples(messages)
    train = split.where(F.col("split") == "train")
    folder = run_folder(spark, "nb_model")
    model, _, _ = persist_model(
        C.likelihoods(train), C.class_priors(train), C.index_labels(messages), folder
    )
    return model


def nb_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    return C.long_scores(C.score(test, C.likelihoods(train), C.class_priors(train)))


def nb_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir).select(
        "msg_id", "label_idx", "prediction", (F.col("prediction") == F.col("label_idx")).alias("correct")
    )


def classify_sms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, persist the model, write predictions and the hold-out accuracy."""
    messages = tables.sms_messages(spark, data_dir)
    split = split_examples(messages)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    folder = run_folder(spark, "classify_sms")
    model, priors, _ = persist_model(
        C.likelihoods(train), C.class_priors(train), C.index_labels(messages), folder
    )
    preds = C.predict(C.score(test, model, priors).join(test.select("msg_id", "label_idx"), "msg_id"))
    written = write_table(
        preds.select("msg_id", "label_idx", "score_0", "score_1", "prediction"),
        f"{folder}/predictions",
    )
    write_table(C.accuracy(written), f"{folder}/accuracy")
    return written


def classify_sms_textbook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, denominator="tokens")


def sms_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.accuracy(_predictions(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.confusion_matrix(_predictions(spark, data_dir))


def top_class_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    return C.top_class_terms(C.likelihoods(train))


def score_sms_with_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every message with text using the persisted model; write the predictions."""
    messages = tables.sms_messages(spark, data_dir)
    model, priors, labels = load_model(spark, train_and_persist(spark, messages))
    preds = C.score_messages(C.scoring_terms(messages), model, priors, labels)
    folder = run_folder(spark, "sms_predictions")
    return write_table(preds, f"{folder}/predictions")


def train_and_persist(spark: SparkSession, messages: DataFrame) -> str:
    """Train the standard model on ``messages``, write it, and return its folder."""
    split = split_examples(messages)
    train = split.where(F.col("split") == "train")
    folder = run_folder(spark, "nb_model")
    persist_model(C.likelihoods(train), C.class_priors(train), C.index_labels(messages), folder)
    return folder


def nb_alpha_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy for each smoothing strength, all models scored in one pass."""
    train, test = _train_test(spark, data_dir)
    model = C.likelihoods(train, alphas=ALPHAS)
    priors = C.class_priors(train).withColumn(
        "alpha", F.explode(F.array(*[F.lit(a) for a in ALPHAS]))
    )
    test_rep = test.withColumn("alpha", F.explode(F.array(*[F.lit(a) for a in ALPHAS])))
    scores = C.score(test_rep, model, priors, keys=["alpha"])
    preds = C.predict(scores.join(test_rep.select("alpha", "msg_id", "label_idx"), ["alpha", "msg_id"]))
    zero = F.lit(0).cast("long")
    every = spark.createDataFrame([(a,) for a in ALPHAS], "alpha double")
    return every.join(C.accuracy(preds, keys=["alpha"]), "alpha", "left").select(
        "alpha", F.coalesce("n", zero).alias("n"), F.coalesce("n_correct", zero).alias("n_correct"), "accuracy"
    )


def _folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(C.assign_folds(C.prepare_examples(tables.sms_messages(spark, data_dir)), N_FOLDS))


def find_mislabelled_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled messages that the models of the other folds would label otherwise."""
    return C.doubtful_labels(_folded(spark, data_dir), N_FOLDS)


def spam_cutoff_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much spam and how many good messages every cutoff of the test scores flags."""
    return C.cutoff_curve(materialize(_predictions(spark, data_dir)))


def nb_cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold accuracy; every fold's model is trained and scored in the same pass."""
    preds = C.predict(C.left_out_scores(_folded(spark, data_dir), N_FOLDS))
    acc = C.accuracy(preds, keys=["fold"])
    all_folds = spark.range(N_FOLDS).select(F.col("id").cast("int").alias("fold"))
    return all_folds.join(acc, "fold", "left").select(
        "fold",
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        F.coalesce(F.col("n_correct"), F.lit(0).cast("long")).alias("n_correct"),
        "accuracy",
    )
