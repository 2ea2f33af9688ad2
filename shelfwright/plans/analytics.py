"""Catalogue analytics beyond plain aggregation: studio groups, near-duplicate
descriptions and a review-label model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.components import connected_components
from shelfwright.operators.similarity import near_duplicate_pairs, shingle_sets
from shelfwright.functions.catalog import SMALL_REVIEW_LABELS
from shelfwright.plans import catalog


def _is_studio(c: F.Column) -> F.Column:
    return c.isNotNull() & c.rlike(r"\S")


def studio_groups(clean: DataFrame) -> DataFrame:
    """Studios grouped by developer-publisher links: group_id is the smallest name, with the group's size."""
    dev, pub = F.col("developer"), F.col("publisher")
    studios = (
        clean.select(dev.alias("id")).filter(_is_studio(F.col("id")))
        .unionByName(clean.select(pub.alias("id")).filter(_is_studio(F.col("id"))))
        .distinct()
    )
    edges = clean.filter(_is_studio(dev) & _is_studio(pub)).select(dev.alias("src"), pub.alias("dst")).distinct()
    components = connected_components(studios, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("id").alias("studio"), F.col("component").alias("group_id"), "group_size"
    )


def studio_group_report(clean: DataFrame) -> DataFrame:
    """Per studio group, its studios, catalogue rows, distinct games and mean charged price.

    A row belongs to the group of its developer or, without one, its publisher;
    if both are studios they share a group, so the row counts once.
    """
    groups = studio_groups(clean)
    studio = F.when(_is_studio(F.col("developer")), F.col("developer")).otherwise(F.col("publisher"))
    rows = clean.select(studio.alias("studio"), "name", "developer", F.col("final_price_number_discount").alias("price"))
    summed = (
        rows.join(groups.select("studio", "group_id"), "studio")
        .groupBy("group_id", "name", "developer")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"), F.count("price").alias("priced"))
        .groupBy("group_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_games"),
            F.try_divide(F.sum("total"), F.sum("priced")).alias("avg_price"),
        )
    )
    sizes = groups.groupBy("group_id").agg(F.first("group_size").alias("n_studios"))
    return sizes.join(summed, "group_id").select("group_id", "n_studios", "n_rows", "n_games", "avg_price")


def near_duplicate_links(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Links that connect all documents with nearly the same description (Jaccard of 3-word shingles).

    Copies link to the first of them, so the links stay linear in the documents.
    """
    return near_duplicate_pairs(docs, "doc_id", "description", threshold=threshold)


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, group_id, group_size) for every document with a description of at least ten words."""
    links = near_duplicate_links(docs, threshold).select(F.col("doc_a").alias("src"), F.col("doc_b").alias("dst"))
    members = connected_components(shingle_sets(docs, "doc_id", "description").select("id"), links)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("group_id"), "group_size"
    )


# Review-count labels ("N user reviews") carry no reception label to learn from.
_COUNT_LABEL = r"^\s*[0-9]+ user reviews?\s*$"


def review_model_rows(docs: DataFrame) -> DataFrame:
    """Clean catalogue rows with model features and the document's original label."""
    kept = catalog.require_developer(catalog.scrub_documents(docs)).withColumn(
        "raw_review", F.col("review_summary")
    )
    rows = catalog.with_derived_fields(kept).filter(F.col("in_bounds"))
    year = F.substring(F.col("release_date"), 7, 4).try_cast("double")
    return rows.select(
        "doc_id",
        "name",
        "raw_review",
        F.coalesce(F.col("game_tag"), F.lit("(none)")).alias("tag"),
        "cleaned_cpu",
        F.log1p(F.coalesce(F.col("final_price_number_discount"), F.lit(0.0))).alias("log_price"),
        F.col("final_price_number_discount").isNull().cast("double").alias("no_price"),
        F.coalesce(year, F.lit(0.0)).alias("year"),
        year.isNull().cast("double").alias("no_year"),
        F.col("minimum_ram_GB").cast("double").alias("ram"),
        F.col("minimum_rom_GB").cast("double").alias("rom"),
        (F.col("raw_review").isNull() | F.col("raw_review").isin(SMALL_REVIEW_LABELS)).alias("needs_label"),
        (F.col("raw_review").isNotNull() & ~F.col("raw_review").rlike(_COUNT_LABEL)
         & ~F.col("raw_review").isin(SMALL_REVIEW_LABELS)).alias("trainable"),
    )


def review_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    return Pipeline(
        stages=[
            StringIndexer(inputCols=["tag", "cleaned_cpu"], outputCols=["tag_i", "cpu_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["tag_i", "cpu_i"], outputCols=["tag_v", "cpu_v"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["tag_v", "cpu_v", "log_price", "no_price", "year", "no_year", "ram", "rom"],
                outputCol="features",
            ),
            StringIndexer(inputCol="raw_review", outputCol="label", handleInvalid="skip"),
            LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
        ]
    )


def fit_review_model(rows: DataFrame, folds: int = 3):
    """Fit the label model on rows whose label is an actual reception label.

    The regularisation strength is chosen by k-fold cross-validation on
    accuracy, so weak features do not overfit; the returned pipeline is
    refit on all training rows.
    """
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    pipeline = review_pipeline()
    classifier = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(classifier.regParam, [0.01, 0.1, 1.0, 10.0]).build()
    search = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=folds,
        seed=11,
        parallelism=4,
    )
    return search.fit(rows.filter(F.col("trainable"))).bestModel


def predict_review_bucket(docs: DataFrame) -> DataFrame:
    """Predicted reception label for games whose label is missing or only a small review count.

    Training and scoring are distributed Spark ML jobs; the model is a
    multinomial logistic regression on tag, CPU tier, price, release year
    and hardware sizes.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    rows = review_model_rows(docs)
    model = fit_review_model(rows)
    features, label_index, classifier = model.stages[:3], model.stages[3], model.stages[4]
    scorer = PipelineModel(stages=[*features, classifier])
    scored = scorer.transform(rows.filter(F.col("needs_label")))
    names = F.array(*[F.lit(x) for x in label_index.labels])
    return scored.select(
        "doc_id",
        "name",
        F.col("raw_review").alias("review_summary"),
        names[F.col("prediction").cast("int")].alias("predicted_review"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
