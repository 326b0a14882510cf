"""Quality classifier by co-training: one view reads the text, the other the metadata.

Both views start from the labelled documents.  In each round a view labels all unlabelled
documents, and of those it is sure of, some from every source and language join the
training rows of the other view.
Labelled rows held back from training calibrate the two views and weigh them against each
other; the joint model then scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.llm.storage import bounded_broadcast, stored

#: Labelled and pseudo-labelled documents that a view is fitted on, about.  Pseudo-labels and
#: scores cover all documents; more rows than these no longer change the few weights.
MOST_LABELLED, MOST_POOL = 20_000, 20_000
#: A pseudo-label is passed on if its view is at least this sure.
SURE = 0.97
#: Numbers that :func:`_shape` gives for a text.
SHAPE_SIZE = 5


def _shape(text: Column, words: Column) -> Column:
    """How a text is written: shares of capitals and symbols, variety and length of its words."""
    letters = F.greatest(F.length(text), F.lit(1))
    share = lambda other: F.length(F.regexp_replace(text, other, "")) / letters
    variety = F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1))
    return F.array(share(r"[^\p{Lu}]+"), share(r"[\p{L}\p{N}\s]+"), share(r"[^\p{N}]+"), variety, F.log1p(letters / F.greatest(F.size(words), F.lit(1))))


def with_views(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (the whole row), ``id`` and the inputs of both views: ``words, shape`` and ``lang, source, log_chars``.

    NULL texts count as empty; a missing or NULL ``lang`` or ``source`` says nothing.
    """
    meta = [(F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string")).alias(c) for c in ("lang", "source")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), text.alias("text"), *meta, F.split(text, r"\s+").alias("words"))
    return rows.select("doc", "id", "lang", "source", F.log1p(F.length("text").cast("double")).alias("log_chars"), "words", array_to_vector(_shape(F.col("text"), F.col("words"))).alias("shape"))


def _view(name: str) -> LogisticRegression:
    return LogisticRegression(featuresCol=name, labelCol="label", probabilityCol=f"{name}_p", rawPredictionCol=f"{name}_raw", predictionCol=f"{name}_label", regParam=0.001, maxIter=40)


@dataclass
class QualityModel:
    """Features, the two views and their joint calibration; ``None`` views keep every document."""

    features: PipelineModel | None
    views: list[LogisticRegressionModel]
    joint: LogisticRegressionModel | None

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` of :func:`with_views` with ``score``, the probability of good quality."""
        if self.features is None:
            return rows.withColumn("score", F.lit(1.0))
        for step in [self.features, *self.views]:
            rows = step.transform(rows)
        weights, base = [float(x) for x in self.joint.coefficients], float(self.joint.intercept)
        odds = [vector_to_array(F.col(f"{v}_raw"))[1] for v in ("content", "meta")]
        return rows.withColumn("score", 1 / (1 + F.exp(-(base + weights[0] * odds[0] + weights[1] * odds[1]))))


def _some(df: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of their id."""
    return df.orderBy(F.xxhash64("id"), "id").limit(most)


def _from_all_kinds(sure: DataFrame, most: int) -> DataFrame:
    """``id, label`` of about ``most`` rows, in equal shares from each ``lang`` and ``source`` as far as they go."""
    kinds = stored(sure.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")), "kinds")
    share = most / max(kinds.count(), 1)
    at = F.pmod(F.xxhash64("id", F.lit("pool")), F.lit(1 << 30)) / (1 << 30)
    return sure.join(kinds, ["lang", "source"]).where(at * F.col("n") < share).groupBy("id").agg(F.min("label").alias("label"))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", rounds: int = 2) -> QualityModel:
    """Fit the two views on ``labels`` (0 or 1 in ``label_col``) and pseudo-labels.

    Rows with a NULL label or id are ignored; of several labels of one document the lowest
    counts.  With labels of one kind only there is nothing to learn, and all is kept.  With
    so few labels that a held-back quarter or the rest lacks a kind, all of them serve both
    ends.  A view that is sure of no document, or has none left to judge, passes nothing on.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("double").alias("label"))
    known = stored(known, "known")
    everything = docs.where(F.col(id_col).isNotNull())

    def viewed(some: DataFrame) -> DataFrame:
        """The views of the documents in ``some``, a table of ``id`` and ``label``; other texts are not taken apart."""
        texts = everything.join(F.broadcast(some.select(F.col("id").alias(id_col))), id_col, "left_semi")
        return with_views(texts, id_col, text_col).drop("doc").join(F.broadcast(some), "id")

    ids = everything.select(F.col(id_col).alias("id")).distinct()
    chosen = _some(known.join(ids, "id", "left_semi"), MOST_LABELLED)
    rows = stored(viewed(stored(chosen, "chosen")), "quality-rows")
    if rows.select("label").distinct().count() < 2:
        return QualityModel(None, [], None)
    features = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 10, binary=True),
        VectorSizeHint(inputCol="shape", size=SHAPE_SIZE),
        VectorAssembler(inputCols=["shape", "counts"], outputCol="content"),
        FeatureHasher(inputCols=["lang", "source", "log_chars"], outputCol="meta", numFeatures=1 << 8),
    ]).fit(rows)
    rows = stored(features.transform(rows).select("id", "label", "content", "meta"), "quality-features")
    held = F.pmod(F.xxhash64("id", F.lit("held")), F.lit(4)) == 0
    base, kept_back = rows.where(~held), rows.where(held)
    if rows.groupBy("label", held).count().count() < 4:  # too few labels to hold some back
        base = kept_back = rows
    unlabelled = everything.join(bounded_broadcast(known.select(F.col("id").alias(id_col)), 2_000_000), id_col, "left_anti")
    pool = with_views(unlabelled, id_col, text_col).drop("doc")
    extra: list[DataFrame | None] = [None, None]
    for k in range(rounds + 1):
        views = [_view(name).fit(base if more is None else base.unionByName(more)) for name, more in zip(("content", "meta"), extra)]
        if k < rounds:
            judged = features.transform(pool)
            for view in views:
                judged = view.transform(judged)
            said = [vector_to_array(F.col(view.getProbabilityCol()))[1] for view in views]
            said = [F.when(p >= SURE, 1.0).when(p <= 1 - SURE, 0.0).alias(f"label{i}") for i, p in enumerate(said)]
            kind = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
            judged = stored(judged.select("id", *kind, *said), "pseudo-labels")
            extra = []
            for i in (1, 0):  # each view learns from the other
                sure = _from_all_kinds(judged.where(f"label{i} IS NOT NULL").withColumnRenamed(f"label{i}", "label"), MOST_POOL)
                extra.append(stored(features.transform(viewed(stored(sure, "sure"))).select(*base.columns), "pseudo-labelled"))
    judged = kept_back
    for view in views:
        judged = view.transform(judged)
    odds = F.array(*[vector_to_array(F.col(f"{v}_raw"))[1] for v in ("content", "meta")])
    judged = stored(judged.select("label", array_to_vector(odds).alias("joint")), "quality-held")
    return QualityModel(features, views, _view("joint").setRegParam(0.01).fit(judged))


def classify(docs: DataFrame, labels: DataFrame, keep_from: float = 0.5, **columns) -> DataFrame:
    """``doc_id, score, keep`` for every row of ``docs``; ``keep`` where the score reaches ``keep_from``."""
    rows = fit(docs, labels, **columns).score(with_views(docs))
    return rows.select(F.col("id").alias("doc_id"), "score", (F.col("score") >= keep_from).alias("keep"))


def drop_poor(docs: DataFrame, labels: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose score stays below ``keep_from``; columns as they were."""
    return fit(docs, labels).score(with_views(docs)).where(F.col("score") >= keep_from).select("doc.*")
