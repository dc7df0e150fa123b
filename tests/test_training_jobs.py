from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import udf
from ludorec.experiments.tuning import tune
from ludorec.operators.als import AlsParams
from ludorec.operators.baselines import predict_from_attributes
from ludorec.operators.scoring import score
from ludorec.plans import training
from ludorec.plans.inputs import holdout_ratings
from ludorec.runtime.files import Location
from ludorec.runtime.small_tables import create_local_relation
from ludorec.sources.models import load_models
from tests.brute_force import auc, load_ratings, load_trials
from tests.support import collect_sorted_rows


def damped_means(residuals):
    groups = defaultdict(list)
    for key, residual in residuals:
        groups[key].append(residual)
    return defaultdict(
        float, {key: sum(values) / (len(values) + 5) for key, values in groups.items()}
    )


def test_attribute_model_beats_mean_baseline_on_holdout(spark, larger_sample_dir):
    predictions = training.cold_start_attribute_model(
        spark, larger_sample_dir
    ).toPandas()
    assert predictions.probability.between(0, 1).all()
    assert (
        (predictions.rating - predictions.probability) ** 2
    ).mean() < 0.99 * predictions.rating.var(ddof=0)


def test_attribute_model_learns_from_edge_case_data(spark, odd_dir):
    predictions = training.cold_start_attribute_model(spark, odd_dir).toPandas()
    assert auc(predictions.rating, predictions.probability) > 0.9


def test_attribute_model_normalizes_categories_and_handles_unseen_values(spark):
    schema = "theme STRING, rating DOUBLE"
    train_df = create_local_relation(
        spark, [("Sea", 1.0)] * 40 + [("", 0.0)] * 40, schema
    )
    test_df = create_local_relation(
        spark, [(theme, 0.0) for theme in ("sea", " SEA ", "", "new")], schema
    )
    probabilities = dict(
        predict_from_attributes(train_df, test_df, ["theme"]).drop("rating").collect()
    )
    assert (
        probabilities["sea"]
        == probabilities[" SEA "]
        > probabilities["new"]
        > probabilities[""]
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], 0.0), ([0.0], 0.0), ([1.0, 1.0], 1.0)]
)
def test_attribute_model_with_fewer_than_two_classes(spark, ratings, expected):
    schema = "theme STRING, rating DOUBLE"
    train_df = create_local_relation(
        spark, [("sea", rating) for rating in ratings], schema
    )
    test_df = create_local_relation(spark, [("sky", 1.0)], schema)
    assert collect_sorted_rows(
        predict_from_attributes(train_df, test_df, ["theme"])
    ) == [("sky", 1.0, expected)]


def test_tuning_without_ratings_selects_first_trial(spark, empty_dir):
    rows = collect_sorted_rows(
        training.tune_and_refit(spark, empty_dir).drop("rank", "reg_param")
    )
    assert rows == [(trial_id, 0, None, trial_id == 0, None) for trial_id in range(4)]


def test_publishing_overwrites_previous_recommendations(spark, odd_dir, tmp_path):
    options = {"params": AlsParams(2, 1), "output": str(tmp_path)}
    training.train_and_recommend(spark, odd_dir, k=3, **options)
    recommendations = training.train_and_recommend(
        spark, odd_dir, k=1, **options
    ).collect()
    assert len(recommendations) == len({row.pub_id for row in recommendations}) > 0


def test_tuned_model_beats_mean_baseline(spark, larger_sample_dir, tmp_path):
    result_df = training.tune_and_refit(spark, larger_sample_dir, output=str(tmp_path))
    _, player_factors, game_factors = load_models(
        Location(spark, str(tmp_path / "models"))
    )
    scored = score(
        holdout_ratings(spark, larger_sample_dir), player_factors, game_factors
    ).toPandas()
    assert len(scored) >= 1000
    assert result_df.where("chosen").first().holdout_mse < 0.8 * scored.rating.var()


def test_tuning_reads_ratings_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    rating_udf = udf(lambda pub_id: rows_read.add(1) or float(pub_id % 3), "double")
    pairs_df = spark.range(300, numPartitions=1).selectExpr(
        "id div 10 pub_id", "id % 10 game_id"
    )
    tune(
        pairs_df.withColumn("rating", rating_udf("pub_id")),
        {0: AlsParams(2, 1), 1: AlsParams(3, 1)},
    )
    assert rows_read.value == 300
