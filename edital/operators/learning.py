"""Models over notices with Spark ML: awarded amount, modality, outliers.

Features are built from columns Spark already holds: folded description
terms hashed into a fixed-width vector (no vocabulary collected on the
driver), one-hot state, modality and sphere codes, and the log of the
estimate. Training is distributed (L-BFGS / normal equations over
partitions). Rows are split into training and held-out sets by a hash of
the notice id, so the split is stable and needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edital.functions.numbers import round_half_up, sum_money
from edital.functions.text import terms

HASH_WIDTH = 1 << 10


def holdout(id_column: str = "licitacao_id", percent: int = 20) -> Column:
    """True for the held-out share of rows, chosen by a hash of the id."""
    return F.pmod(F.xxhash64(F.col(id_column)), F.lit(100)) < percent


def _code(c: str) -> Column:
    # Category values name one-hot slots, so empty and NULL become "?".
    value = F.col(c).cast("string")
    return F.when(value.isNull() | (F.btrim(value) == ""), F.lit("?")).otherwise(value).alias(c)


def _prepared(staged: DataFrame) -> DataFrame:
    return staged.select(
        "licitacao_id",
        _code("uf"),
        _code("orgao_esfera"),
        F.coalesce(F.col("modalidade_id").cast("string"), F.lit("?")).alias("modality_code"),
        "modalidade_id",
        "valor_total_estimado",
        "valor_total_homologado",
        F.coalesce(terms("objeto_compra"), F.array().cast("array<string>")).alias("words"),
        F.log1p(F.greatest(F.col("valor_total_estimado"), F.lit(0.0))).alias("log_estimate"),
        holdout().alias("held_out"),
    )


def _text_stages() -> list:
    return [
        HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_WIDTH),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
    ]


def _code_stages(columns: list[str]) -> list:
    stages = []
    for c in columns:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
    return stages


def award_value_regression(staged: DataFrame) -> DataFrame:
    """Predict the awarded amount of awarded notices; held-out rows flagged.

    Target: log1p(awarded amount). Features: log estimate, modality, state,
    sphere and description terms. Output per awarded notice: licitacao_id,
    held_out, valor_total_estimado, valor_total_homologado and
    predicted_homologado.
    """
    data = _prepared(staged.where(F.col("valor_total_homologado") > 0)).withColumn(
        "label", F.log1p(F.col("valor_total_homologado"))
    )
    codes = ["modality_code", "uf", "orgao_esfera"]
    assembler = VectorAssembler(
        inputCols=["log_estimate", "tfidf"] + [f"{c}_oh" for c in codes], outputCol="features", handleInvalid="keep"
    )
    model = Pipeline(
        stages=_text_stages() + _code_stages(codes) + [assembler, LinearRegression(regParam=0.01, elasticNetParam=0.0)]
    ).fit(data.where(~F.col("held_out")))
    return model.transform(data).select(
        "licitacao_id",
        "held_out",
        "valor_total_estimado",
        "valor_total_homologado",
        F.expm1(F.col("prediction")).alias("predicted_homologado"),
    )


def modality_classifier(staged: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Learn the procurement modality from description terms.

    Trained on rows with a known modality, excluding the held-out share.
    Returns the fitted pipeline and, per labelled notice, licitacao_id,
    held_out, modalidade_id, predicted_modalidade_id and its probability.
    """
    data = _prepared(staged.where(F.col("modalidade_id").isNotNull()))
    label = StringIndexer(inputCol="modality_code", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=["tfidf"], outputCol="features")
    classifier = LogisticRegression(maxIter=60, regParam=0.02, family="multinomial")
    label_model = label.fit(data)
    back = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=label_model.labels)
    model = Pipeline(stages=[label_model] + _text_stages() + [assembler, classifier, back]).fit(
        data.where(~F.col("held_out"))
    )
    scored = model.transform(data).select(
        "licitacao_id",
        "held_out",
        "modalidade_id",
        F.col("predicted_code").cast("int").alias("predicted_modalidade_id"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    return model, scored


def value_outlier_scores(staged: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score how unusual each notice's estimate is for its kind of purchase.

    A regression predicts log1p(estimate) from modality, state and
    description terms; the residual is scaled by a robust spread (1.4826 x
    median absolute residual) per modality, computed with mergeable
    quantile sketches. Notices with a zero estimate (not informed) are not
    scored. Output: licitacao_id, modalidade_id, uf, valor_total_estimado,
    expected_value, score and is_outlier (score above ``threshold``).
    """
    data = _prepared(staged.where(F.col("valor_total_estimado") > 0)).withColumn("label", F.col("log_estimate"))
    codes = ["modality_code", "uf"]
    assembler = VectorAssembler(inputCols=["tfidf"] + [f"{c}_oh" for c in codes], outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=_text_stages() + _code_stages(codes) + [assembler, LinearRegression(regParam=0.05)]).fit(data)
    scored = model.transform(data).withColumn("residual", F.col("label") - F.col("prediction"))
    spread = scored.groupBy("modality_code").agg(
        (F.lit(1.4826) * F.percentile_approx(F.abs(F.col("residual")), 0.5, 1000)).alias("spread")
    )
    out = scored.join(spread, "modality_code")
    score = F.abs(F.col("residual")) / F.greatest(F.col("spread"), F.lit(1e-6))
    return out.select(
        "licitacao_id",
        "modalidade_id",
        "uf",
        "valor_total_estimado",
        F.expm1(F.col("prediction")).alias("expected_value"),
        score.alias("score"),
        (score > threshold).alias("is_outlier"),
    )


def purchase_category_spend(staged: DataFrame, kinds: int = 25, words: int = 5, starts: int = 3) -> DataFrame:
    """Notices and estimated value per kind of purchase, learned from the descriptions.

    Descriptions are grouped by k-means on the direction of their weighted terms, the best of
    several ``starts``. Each kind is described by the ``words`` terms that are most its own. Notices without a term make up
    a kind of their own, with a NULL category. A notice stored several times counts once.
    """
    notices = _prepared(staged).select("licitacao_id", "words", "valor_total_estimado").dropDuplicates(["licitacao_id"])
    notices = notices.checkpoint()
    told = notices.where(F.size("words") > 0)
    spend = [F.count(F.lit(1)).alias("total_licitacoes"), round_half_up(sum_money("valor_total_estimado"), 2).alias("valor_total")]
    untold = notices.where(F.size("words") == 0).groupBy(F.lit(None).cast("int").alias("category")).agg(*spend)
    if told.isEmpty():
        return untold.select("category", F.lit(None).cast("array<string>").alias("typical_terms"), "total_licitacoes", "valor_total")
    stages = [*_text_stages(), Normalizer(inputCol="tfidf", outputCol="direction")]
    vectors = Pipeline(stages=stages).fit(told).transform(told).persist()
    models = [KMeans(featuresCol="direction", k=kinds, seed=seed).fit(vectors) for seed in range(starts)]
    sorted_in = min(models, key=lambda m: m.summary.trainingCost).transform(vectors).select(
        F.col("prediction").alias("category"), "words", "valor_total_estimado"
    ).checkpoint()
    vectors.unpersist()
    counts = sorted_in.select("category", F.explode("words").alias("term")).groupBy("category", "term").agg(F.count(F.lit(1)).alias("n"))
    # Frequent in the kind, and seldom outside it.
    own = F.col("n") * F.col("n") / F.sum("n").over(Window.partitionBy("term"))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.col("own").desc(), "term"))
    typical = counts.withColumn("own", own).withColumn("place", place).where(F.col("place") <= words).groupBy("category").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "term"))), lambda t: t["term"]).alias("typical_terms")
    )
    per_kind = sorted_in.groupBy("category").agg(*spend).join(typical, "category", "left")
    return per_kind.unionByName(untold, allowMissingColumns=True).select("category", "typical_terms", "total_licitacoes", "valor_total")
