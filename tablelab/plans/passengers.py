"""Ship passengers: derived terms, categorical encodings and survival model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.keys import is_train
from tablelab.functions.labels import clean_name
from tablelab.operators.features import assemble, index_strings, index_vector_categories as fit_vector_indexer
from tablelab.operators.features import fit_with_categories, one_hot, vector_values
from tablelab.operators.joins import join_lookup
from tablelab.operators.metrics import exact_auc_value
from tablelab.operators.models import fit_logistic, logistic, positive_probability
from tablelab.sources.tables import read_table

SURVIVAL_FEATURES = ["pclass", "age", "sibsp", "parch", "fare"]
SURVIVAL_INPUTS = ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
VECTOR_SLOTS = ["pclass", "sibsp", "parch", "age", "fare"]


def passenger_age_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doubled and squared age."""
    df = read_table(spark, base_dir, "passengers")
    return df.select("passenger_id", (F.col("age") * 2).alias("age_doubled"), F.pow("age", 2).alias("age_squared"))


def passenger_ages_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ages filled with the median age of passengers of the same title, else of all.

    The title is what stands between the first comma of a name and the next
    full stop. Medians are exact; ages are counted by value before the shuffle.
    """
    title = clean_name(F.regexp_extract("name", r"^[^,]*,([^.]*)\.", 1))
    df = read_table(spark, base_dir, "passengers").select("passenger_id", title.alias("title"), "age")
    overall = df.agg(F.median("age")).first()[0]
    medians = df.where(F.col("title").isNotNull()).groupBy("title").agg(F.median("age").alias("usual"))
    return join_lookup(df, medians, ["title"], "left").select(
        "passenger_id", "title", F.coalesce("age", "usual", F.lit(overall).cast("double")).alias("age_filled"),
        F.col("age").isNull().alias("was_missing"),
    )


def one_hot_embarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port of embarkation as a frequency index and k-1 indicator slots."""
    df = read_table(spark, base_dir, "passengers").where(F.col("embarked").isNotNull())
    indexed = index_strings(df, "embarked", "embark_index", keep_unseen=False).transform(df)
    encoded = one_hot(indexed, "embark_index", "embark_onehot").transform(indexed)
    return encoded.select("passenger_id", "embarked", "embark_index", vector_values("embark_onehot").alias("embark_vec"))


def index_vector_categories(spark: SparkSession, base_dir: str, max_categories: int = 20) -> DataFrame:
    """Low-cardinality slots of (pclass, sibsp, parch, age, fare) as category indices."""
    df = assemble(read_table(spark, base_dir, "passengers"), VECTOR_SLOTS, "vec")
    model = fit_vector_indexer(df, "vec", "indexed_vec", max_categories)
    return model.transform(df).select("passenger_id", vector_values("indexed_vec").alias("indexed"))


def _held_out_report(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """n_test, n_survived, n_correct and exact AUC of scored held-out rows."""
    scored = scored.select("label", "prediction", positive_probability().alias("score")).cache()
    counts = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("label") == 1.0, F.lit(1))).alias("n_survived"),
        F.count(F.when(F.col("label") == F.col("prediction"), F.lit(1))).alias("n_correct"),
    ).first()
    auc = exact_auc_value(scored, "score")
    scored.unpersist()
    return spark.createDataFrame(
        [(counts.n_test, counts.n_survived, counts.n_correct, auc)],
        "n_test bigint, n_survived bigint, n_correct bigint, auc double",
    )


def survival_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers complete in all eight model columns, label survived as double."""
    df = read_table(spark, base_dir, "passengers").dropna(subset=SURVIVAL_INPUTS)
    return df.withColumn("label", F.col("survived").cast("double"))


def survival_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out size, survivors, correct predictions and exact ROC AUC (numeric features)."""
    ex = assemble(survival_examples(spark, base_dir), SURVIVAL_FEATURES).select("passenger_id", "features", "label")
    model = fit_logistic(ex.where(is_train("passenger_id")))
    return _held_out_report(spark, model.transform(ex.where(~is_train("passenger_id"))))


def survival_with_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``survival_classification`` with sex and port one-hot encoded in a pipeline.

    Indexers and encoders are fitted on training rows only, together with the
    model, and applied unchanged to the test rows.
    """
    ex = survival_examples(spark, base_dir)
    model = fit_with_categories(ex.where(is_train("passenger_id")), SURVIVAL_FEATURES, ["sex", "embarked"], logistic())
    return _held_out_report(spark, model.transform(ex.where(~is_train("passenger_id"))))


PASSENGER_AGE_TERMS_SQL = "SELECT passenger_id, age * 2 AS age_doubled, pow(age, 2) AS age_squared FROM passengers"
ONE_HOT_EMBARKED_SQL = """
WITH c AS (SELECT embarked, count(*) AS n FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked),
r AS (SELECT embarked, row_number() OVER (ORDER BY n DESC, embarked) - 1 AS idx, count(*) OVER () AS k FROM c)
SELECT p.passenger_id, p.embarked, CAST(r.idx AS DOUBLE) AS embark_index,
       list_transform(range(0, r.k - 1), lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END) AS embark_vec
FROM passengers p JOIN r ON p.embarked = r.embarked
"""

_SLOT_VALUES = ", ".join(f"CAST({c} AS DOUBLE) AS s{i}" for i, c in enumerate(VECTOR_SLOTS))
_COMPLETE_SLOTS = " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in VECTOR_SLOTS)


def _slot_index_sql(i: int) -> str:
    """Index of slot i: ascending rank among distinct values, 0.0 first, if the slot has at most 20 values."""
    return (
        f"CASE WHEN (SELECT count(DISTINCT s{i}) FROM p) > 20 THEN s{i} "
        f"WHEN s{i} = 0 THEN 0.0 "
        f"ELSE CAST((SELECT count(DISTINCT q.s{i}) FROM p q WHERE q.s{i} <> 0 AND q.s{i} < p.s{i}) "
        f"+ (SELECT CASE WHEN count(*) FILTER (WHERE q.s{i} = 0) > 0 THEN 1 ELSE 0 END FROM p q) AS DOUBLE) END"
    )


INDEX_VECTOR_CATEGORIES_SQL = (
    f"WITH p AS (SELECT passenger_id, {_SLOT_VALUES} FROM passengers WHERE {_COMPLETE_SLOTS}) "
    "SELECT passenger_id, [" + ", ".join(_slot_index_sql(i) for i in range(len(VECTOR_SLOTS))) + "] AS indexed FROM p"
)
PASSENGER_AGES_FILLED_SQL = r"""
WITH p AS (SELECT passenger_id, age, nullif(trim(regexp_extract(name, '^[^,]*,([^.]*)\.', 1)), '') AS title FROM passengers),
m AS (SELECT title, median(age) AS usual FROM p WHERE title IS NOT NULL GROUP BY title)
SELECT passenger_id, title, coalesce(age, usual, (SELECT median(age) FROM p)) AS age_filled, age IS NULL AS was_missing
FROM p LEFT JOIN m USING (title)
"""
