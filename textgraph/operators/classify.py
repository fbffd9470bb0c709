"""Two-class multinomial Naive Bayes for labelled messages, as Spark aggregates.

Training is three keyed counts (documents per class, term occurrences per class,
distinct training terms); scoring is one join of each message's term counts with
the per-term log likelihoods of both classes. Log scores are summed rather than
probabilities multiplied, so long messages do not underflow.

Every operator takes ``keys``: extra columns that name a model. Rows with the same
key values form one training set, so several models (smoothing strengths, folds)
train in the same pass. Per-model tables (priors, vocabulary sizes) hold one row
per model and class, a size fixed by the caller's parameters, and are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.functions.hashing import unit_hash
from textgraph.functions.text import message_terms, message_tokens
from textgraph.operators.ordering import rank_in_order, running_sum, top_k
from textgraph.sources.sinks import materialize

CLASSES = (0, 1)
CUTOFFS_PER_BLOCK = 65_536


def _attach(df: DataFrame, per_model: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Add the columns of a one-row-per-model table to ``df``.

    With model keys this is a broadcast join on them. A single model's table has one
    row, so its columns become scalar subqueries instead of a join on a constant.
    """
    if keys:
        return df.join(F.broadcast(per_model), list(keys), how)
    for c in per_model.columns:
        df = df.withColumn(c, per_model.agg(F.first(c)).scalar())
    return df


# ---------------------------------------------------------------- preparation


def usable_messages(messages: DataFrame) -> DataFrame:
    """Rows with both a category and a message."""
    return messages.where(F.col("category").isNotNull() & F.col("message").isNotNull())


def message_status(messages: DataFrame) -> DataFrame:
    """Classify each raw row: null_label, null_message, bad_label, empty_message or ok."""
    status = (
        F.when(F.col("category").isNull(), "null_label")
        .when(F.col("message").isNull(), "null_message")
        .when(~F.col("category").isin("ham", "spam"), "bad_label")
        .when(~F.col("message").rlike(r"[^ ]"), "empty_message")
        .otherwise("ok")
    )
    return messages.select("msg_id", "category", "message", status.alias("status"))


def index_labels(messages: DataFrame) -> DataFrame:
    """``(label, n, label_idx)``: labels as stored, indexed by frequency then label."""
    counts = usable_messages(messages).groupBy(F.col("category").alias("label")).agg(
        F.count("*").alias("n")
    )
    ranked = rank_in_order(counts, [F.col("n").desc(), F.col("label")])
    return ranked.select("label", "n", (F.col("rank") - 1).cast("int").alias("label_idx"))


def labelled_terms(messages: DataFrame) -> DataFrame:
    """Usable rows with ``label``, ``label_idx`` and classifier ``terms``."""
    labels = index_labels(messages).select(F.col("label").alias("category"), "label_idx")
    return usable_messages(messages).join(labels, "category").select(
        "msg_id",
        F.col("category").alias("label"),
        "label_idx",
        message_terms("message").alias("terms"),
    )


def _check_classes(n_classes: int) -> None:
    if not 1 <= n_classes <= len(CLASSES):
        raise ValueError(f"the classifier has {len(CLASSES)} classes, not {n_classes}")


def filter_reasons(labelled: DataFrame, n_classes: int = 2) -> DataFrame:
    """Why each usable row is kept or not: ``rare_label`` first, then ``no_terms``."""
    _check_classes(n_classes)
    reason = F.when(F.col("label_idx") >= n_classes, "rare_label").when(
        F.size("terms") == 0, "no_terms"
    )
    return labelled.select("msg_id", "label_idx", reason.isNull().alias("kept"), reason.alias("reason"))


def top_labels(messages: DataFrame, n_classes: int = 2) -> DataFrame:
    """``(label, label_idx)`` of the ``n_classes`` most frequent labels (ties by label).

    A distributed top-n: at most ``n_classes`` rows, so it can be broadcast.
    """
    _check_classes(n_classes)
    counts = usable_messages(messages).groupBy(F.col("category").alias("label")).agg(
        F.count("*").alias("n")
    )
    picked = counts.orderBy(F.col("n").desc(), F.col("label")).limit(n_classes)
    ranked = top_k(picked, [], [F.col("n").desc(), F.col("label")], n_classes)
    return ranked.select("label", (F.col("rank") - 1).cast("int").alias("label_idx"))


def prepare_examples(messages: DataFrame, n_classes: int = 2) -> DataFrame:
    """``(msg_id, label, label_idx, terms)`` for the ``n_classes`` most frequent labels.

    Same rows as filtering ``labelled_terms`` on ``label_idx < n_classes``, but only the
    kept labels are ranked.
    """
    labels = top_labels(messages, n_classes).select(F.col("label").alias("category"), "label_idx")
    kept = usable_messages(messages).join(F.broadcast(labels), "category").select(
        "msg_id",
        F.col("category").alias("label"),
        "label_idx",
        message_terms("message").alias("terms"),
    )
    return kept.where(F.size("terms") > 0)


def assign_split(examples: DataFrame, train_fraction: float = 0.7, seed: int = 1) -> DataFrame:
    """Add ``u = u(seed, msg_id)`` and ``split``: train when ``u < train_fraction``."""
    u = unit_hash("msg_id", seed)
    return examples.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") < train_fraction, "train").otherwise("test")
    )


def assign_folds(examples: DataFrame, n_folds: int = 5, seed: int = 1) -> DataFrame:
    """Add ``fold = floor(n_folds * u(seed, msg_id))``."""
    return examples.withColumn("fold", F.floor(unit_hash("msg_id", seed) * n_folds).cast("int"))


def explode_terms(examples: DataFrame) -> DataFrame:
    """``(msg_id, pos, label_idx, term)``: one row per term occurrence."""
    return examples.select(
        "msg_id", "label_idx", F.posexplode("terms").alias("pos", "term")
    ).select("msg_id", F.col("pos").cast("int").alias("pos"), "label_idx", "term")


def inverted_index(examples: DataFrame) -> DataFrame:
    """``(term, msg_ids, n)``: message ids per term, once per occurrence, ascending."""
    return (
        examples.select("msg_id", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.array_sort(F.collect_list("msg_id")).alias("msg_ids"), F.count("*").alias("n"))
    )


# ---------------------------------------------------------------- training


def class_priors(train: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, label_idx, n_docs, prior)`` over the training rows of each model."""
    counts = train.groupBy(*keys, "label_idx").agg(F.count("*").alias("n_docs"))
    totals = train.groupBy(*keys).agg(F.count("*").alias("_total"))
    return _attach(counts, totals, keys).select(
        *keys, "label_idx", "n_docs", (F.col("n_docs") / F.col("_total")).alias("prior")
    )


def class_term_counts(train: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, label_idx, term, n)``: term occurrences per class."""
    return (
        train.select(*keys, "label_idx", F.explode("terms").alias("term"))
        .groupBy(*keys, "label_idx", "term")
        .agg(F.count("*").alias("n"))
    )


def vocabulary(class_terms: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, term, v)``: distinct training terms and their number per model."""
    terms = class_terms.select(*keys, "term").distinct()
    sizes = terms.groupBy(*keys).agg(F.count("*").alias("v"))
    return _attach(terms, sizes, keys)


def likelihoods(
    train: DataFrame,
    keys: Sequence[str] = (),
    alpha: float = 1.0,
    denominator: str = "documents",
    alphas: Sequence[float] | None = None,
) -> DataFrame:
    """Smoothed ``p(t|c) = (n + alpha) / (D_c + alpha * V)`` for every class and term.

    ``D_c`` is the class's training document count (``documents``) or its token
    count (``tokens``, where each class's likelihoods sum to one). Terms a class never
    uses get ``n = 0``. Columns: ``(keys, label_idx, term, n, n_docs, prior, prob)``.
    With ``alphas``, one model per smoothing strength is built from the same counts and
    an ``alpha`` column is added.
    """
    counts = class_term_counts(train, keys)
    priors = class_priors(train, keys)
    vocab = vocabulary(counts, keys)
    grid = vocab.select(
        *keys, "term", "v", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("label_idx")
    )
    if alphas:
        grid = grid.withColumn("alpha", F.explode(F.array(*[F.lit(float(x)) for x in alphas])))
    tokens = counts.groupBy(*keys, "label_idx").agg(F.sum("n").alias("_tokens"))
    k = list(keys)
    model = (
        grid.join(counts, [*k, "label_idx", "term"], "left")
        .join(F.broadcast(priors), [*k, "label_idx"], "left")
        .join(F.broadcast(tokens), [*k, "label_idx"], "left")
    )
    n = F.coalesce(F.col("n"), F.lit(0).cast("long"))
    n_docs = F.coalesce(F.col("n_docs"), F.lit(0).cast("long"))
    base = n_docs if denominator == "documents" else F.coalesce(F.col("_tokens"), F.lit(0))
    a = F.col("alpha") if alphas else F.lit(float(alpha))
    return model.select(
        *k,
        *(["alpha"] if alphas else []),
        "label_idx",
        "term",
        n.alias("n"),
        n_docs.alias("n_docs"),
        F.coalesce(F.col("prior"), F.lit(0.0)).alias("prior"),
        ((n + a) / (base + a * F.col("v"))).alias("prob"),
    )


def left_out_models(folded: DataFrame, n_folds: int) -> tuple[DataFrame, DataFrame]:
    """One model per fold, trained on the examples of all other folds: ``(likelihoods, priors)``.

    ``folded`` has ``fold`` from 0 to ``n_folds`` - 1. Every example is counted once, in its own
    fold; a model's counts are those of all folds less its own. Both tables name their model by
    ``model_fold`` and smooth by one, with the class's documents as denominator. The priors have
    one row per fold and class.
    """
    folds = range(n_folds)
    counts = (
        folded.select("fold", "label_idx", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            *[
                F.count_if((F.col("label_idx") == c) & (F.col("fold") == f)).alias(f"_{c}_{f}")
                for c in CLASSES
                for f in folds
            ]
        )
    )

    def others(c: int, f: int) -> Column:
        return sum((F.col(f"_{c}_{g}") for g in folds if g != f), F.lit(0).cast("long"))

    per_model = F.array(
        *[F.struct(F.lit(f).alias("model_fold"), *[others(c, f).alias(f"n{c}") for c in CLASSES]) for f in folds]
    )
    terms = materialize(
        counts.select("term", F.explode(per_model).alias("m")).select("term", "m.*").where("n0 + n1 > 0")
    )
    sizes = terms.groupBy("model_fold").agg(F.count("*").alias("v"))
    docs = folded.groupBy("fold", "label_idx").agg(F.count("*").alias("n"))
    every = F.explode(F.array(*[F.lit(f) for f in folds])).alias("model_fold")
    priors = (
        docs.select("*", every)
        .where("fold <> model_fold")
        .groupBy("model_fold", "label_idx")
        .agg(F.sum("n").alias("n_docs"))
        .withColumn("prior", F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy("model_fold")))
    )
    classes = F.explode(
        F.array(*[F.struct(F.lit(c).alias("label_idx"), F.col(f"n{c}").alias("n")) for c in CLASSES])
    )
    model = (
        terms.select("model_fold", "term", classes.alias("c"))
        .select("model_fold", "term", "c.*")
        .join(F.broadcast(sizes), "model_fold")
        .join(F.broadcast(priors), ["model_fold", "label_idx"], "left")
    )
    n_docs = F.coalesce("n_docs", F.lit(0).cast("long"))
    return (
        model.select("model_fold", "label_idx", "term", "n", ((F.col("n") + 1) / (n_docs + F.col("v"))).alias("prob")),
        priors,
    )


def left_out_scores(folded: DataFrame, n_folds: int) -> DataFrame:
    """``(fold, msg_id, label_idx, label, score_0, score_1)``: each example by its fold's model."""
    model, priors = left_out_models(folded, n_folds)
    examples = folded.withColumn("model_fold", F.col("fold"))
    scores = score(examples, model, priors, keys=["model_fold"])
    return scores.join(folded.select("fold", "msg_id", "label_idx", "label"), "msg_id").drop("model_fold")


def doubtful_labels(folded: DataFrame, n_folds: int) -> DataFrame:
    """``(msg_id, label, suggested, doubt)``: examples that fit the other label better.

    An example is judged by the model of the folds that it isn't in, so its own label has no say.
    ``doubt`` is how much better the other label scores. Where the other folds know only one label,
    nothing can be judged.
    """
    names = folded.groupBy("label_idx").agg(F.min("label").alias("suggested"))
    first = F.col("label_idx") == 0
    own, other = F.when(first, F.col("score_0")).otherwise(F.col("score_1")), F.when(first, F.col("score_1")).otherwise(F.col("score_0"))
    known = (F.col("score_0") > float("-inf")) & (F.col("score_1") > float("-inf"))
    doubts = left_out_scores(folded, n_folds).where(known).withColumn("doubt", F.round(other - own, 6))
    return (
        doubts.where("doubt > 0")
        .withColumn("label_idx", 1 - F.col("label_idx"))
        .join(F.broadcast(names), "label_idx")  # one row for each class
        .select("msg_id", "label", "suggested", "doubt")
    )


def cutoff_curve(preds: DataFrame) -> DataFrame:
    """What each cutoff would catch: ``(cutoff, n_flagged, n_caught, n_blocked, precision, recall)``.

    ``preds`` has ``label_idx``, ``score_0`` and ``score_1``. A message is flagged if class 1 leads by
    at least the cutoff. There is a row for each lead that occurs. Leads are counted first, and the
    running totals are taken over ranges of them, so no task orders all messages.
    """
    spam = F.col("label_idx") == 1
    leads = preds.groupBy(F.round(F.col("score_1") - F.col("score_0"), 6).alias("cutoff")).agg(
        F.count_if(spam).alias("caught"), F.count_if(~spam).alias("blocked")
    )
    ranked = rank_in_order(leads, [F.col("cutoff").desc()]).withColumn("_all", F.lit(0))
    block = F.floor(F.col("rank") / CUTOFFS_PER_BLOCK)
    sums = {"n_caught": F.col("caught"), "n_blocked": F.col("blocked")}
    total = running_sum(ranked, ["_all"], block, [F.col("rank")], sums, inclusive=True)
    flagged = F.col("n_caught") + F.col("n_blocked")
    return total.select(
        "cutoff",
        flagged.alias("n_flagged"),
        "n_caught",
        "n_blocked",
        (F.col("n_caught") / flagged).alias("precision"),
        F.try_divide("n_caught", preds.agg(F.count_if(spam)).scalar()).alias("recall"),
    )


# ---------------------------------------------------------------- scoring


def score(
    examples: DataFrame,
    model: DataFrame,
    priors: DataFrame,
    keys: Sequence[str] = (),
    terms_col: str = "terms",
) -> DataFrame:
    """``(keys, msg_id, score_0, score_1)`` for every example row.

    ``score_c = ln(prior_c) + sum over term occurrences in the vocabulary of
    ln p(t|c)``. Term counts per message are joined with one row per term holding
    both classes' log likelihoods, so each occurrence is looked up once. A class without
    training rows scores minus infinity.
    """
    k = list(keys)
    ex, md, pr = examples, model, priors
    wide = md.groupBy(*k, "term").agg(
        *[F.max(F.when(F.col("label_idx") == c, F.ln("prob"))).alias(f"_lp{c}") for c in CLASSES]
    )
    tf = (
        ex.select(*k, "msg_id", F.explode(terms_col).alias("term"))
        .groupBy(*k, "msg_id", "term")
        .agg(F.count("*").alias("_tf"))
    )
    sums = tf.join(wide, [*k, "term"]).groupBy(*k, "msg_id").agg(
        *[F.sum(F.col("_tf") * F.col(f"_lp{c}")).alias(f"_s{c}") for c in CLASSES]
    )
    log_priors = pr.groupBy(*k).agg(
        *[F.max(F.when(F.col("label_idx") == c, F.ln("prior"))).alias(f"_lprior{c}") for c in CLASSES]
    )
    base = _attach(ex.select(*k, "msg_id").join(sums, [*k, "msg_id"], "left"), log_priors, k, "left")
    return base.select(
        *k,
        "msg_id",
        *[
            F.coalesce(
                F.col(f"_lprior{c}") + F.coalesce(F.col(f"_s{c}"), F.lit(0.0)), F.lit(float("-inf"))
            ).alias(f"score_{c}")
            for c in CLASSES
        ],
    )


def predict(scores: DataFrame) -> DataFrame:
    """Add ``prediction``: class 0 only if strictly more likely at 9 decimals."""
    return scores.withColumn(
        "prediction",
        F.when(F.round("score_0", 9) > F.round("score_1", 9), F.lit(0)).otherwise(F.lit(1)),
    )


def long_scores(scores: DataFrame) -> DataFrame:
    """``(msg_id, class_idx, log_score)`` from the wide score columns."""
    return scores.select(
        "msg_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("class_idx"), F.col(f"score_{c}").alias("log_score"))
                    for c in CLASSES
                ]
            )
        ).alias("s"),
    ).select("msg_id", "s.class_idx", "s.log_score")


def accuracy(preds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, n, n_correct, accuracy)``; accuracy is null when there are no rows."""
    return preds.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") == F.col("label_idx")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n")))


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Counts by true and predicted class, all four cells present."""
    counts = preds.groupBy("label_idx", "prediction").agg(F.count("*").alias("n"))
    cells = preds.sparkSession.createDataFrame(
        [(a, p) for a in CLASSES for p in CLASSES], "label_idx int, prediction int"
    )
    return cells.join(counts, ["label_idx", "prediction"], "left").select(
        "label_idx", "prediction", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")
    )


def top_class_terms(model: DataFrame, k: int = 20) -> DataFrame:
    """Terms that most favour each class: ``ln p(t|c) - ln p(t|other)``, top ``k``."""
    wide = model.groupBy("term").agg(
        *[F.max(F.when(F.col("label_idx") == c, F.ln("prob"))).alias(f"_lp{c}") for c in CLASSES],
        *[F.max(F.when(F.col("label_idx") == c, F.col("n"))).alias(f"_n{c}") for c in CLASSES],
    )
    per_class = wide.select(
        "term",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("label_idx"),
                        (F.col(f"_lp{c}") - F.col(f"_lp{1 - c}")).alias("log_ratio"),
                        F.col(f"_n{c}").alias("n"),
                    )
                    for c in CLASSES
                ]
            )
        ).alias("s"),
    ).select("s.label_idx", "term", "s.log_ratio", "s.n")
    return top_k(
        per_class, ["label_idx"], [F.round("log_ratio", 9).desc(), F.col("term")], k
    ).select("label_idx", F.col("rank").cast("int").alias("rank"), "term", "log_ratio", "n")


def score_messages(
    terms: DataFrame, model: DataFrame, priors: DataFrame, labels: DataFrame
) -> DataFrame:
    """``(msg_id, score_0, score_1, prediction, label)`` for messages with a terms list.

    ``label`` names the predicted class from the label index (at most one row per
    class, so it is broadcast).
    """
    preds = predict(score(terms, model, priors))
    names = labels.where(F.col("label_idx") < len(CLASSES)).select(
        F.col("label_idx").alias("prediction"), "label"
    )
    return preds.join(F.broadcast(names), "prediction", "left").select(
        "msg_id", "score_0", "score_1", "prediction", "label"
    )


def scoring_terms(messages: DataFrame) -> DataFrame:
    """Every message with text, labelled or not, with its classifier terms."""
    return messages.where(F.col("message").isNotNull()).select(
        "msg_id", message_terms("message").alias("terms")
    )


def message_token_lists(messages: DataFrame) -> DataFrame:
    """``(msg_id, tokens)`` for every message with text."""
    return messages.where(F.col("message").isNotNull()).select(
        "msg_id", message_tokens("message").alias("tokens")
    )
