import math

import pytest
from pyspark.sql.functions import col

from ludorec.operators import splits
from ludorec.operators.quintiles import grade_activity
from ludorec.plans import splitting
from ludorec.runtime.files import Location
from ludorec.runtime.small_tables import create_local_relation
from ludorec.sources.versions import VersionedTable
from tests.support import collect_sorted_rows


def test_random_split_samples_duplicates_independently_and_is_deterministic_per_seed(
    spark,
):
    input_df = spark.range(4000).select((col("id") % 2).alias("value"))

    def count_test_rows(df, seed):
        test_df = splits.random_splits(df, 1, 0.25, seed).filter(
            splits.in_split("test")
        )
        return collect_sorted_rows(test_df.groupBy("value").count())

    counts = count_test_rows(input_df, 1)
    assert [count for _, count in counts] == pytest.approx([500, 500], abs=100)
    assert (
        count_test_rows(input_df.repartition(7), 1)
        == counts
        != count_test_rows(input_df, 2)
    )


@pytest.mark.parametrize("n_test", [0, 1, 2, 4, 5, 9])
def test_leading_split_has_exact_size_with_duplicate_keys(spark, n_test):
    keys = [1, 2, 2, 2, 3]
    df = create_local_relation(spark, [[key] for key in reversed(keys)], "key INT")
    expected = [(key, "test" if n < n_test else "train") for n, key in enumerate(keys)]
    assert collect_sorted_rows(splits.leading_split(df, "key", n_test)) == expected


@pytest.mark.parametrize(
    "folds",
    [[0, 0, 1, 1, 2, 2, 3, 3], [0, 1, 2, 3, None, None, None], [None, None, None]],
)
def test_folds_are_contiguous_and_equal_sized(spark, folds):
    folds_df = splits.with_folds(spark.range(len(folds)).repartition(3), "id", 4)
    assert collect_sorted_rows(folds_df) == [
        (n, n, fold) for n, fold in enumerate(folds)
    ]


def test_stored_folds_can_be_read_back(spark, odd_dir, tmp_path):
    report = splitting.fold_training_sets(
        spark, odd_dir, n_folds=3, output=str(tmp_path)
    ).collect()
    stored_df = VersionedTable(Location(spark, str(tmp_path / "folds"))).read()
    assert len(report) == 3
    for row in report:
        is_test = splits.in_fold(row.fold)
        assert (
            stored_df.filter(~is_test).count(),
            stored_df.filter(is_test).count(),
        ) == row[1:3]


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(ValueError, match="two folds"):
        splits.with_folds(spark.range(5), "id", 1)
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.hash_split(spark.range(5), ["id"], test_share=20)


def test_values_on_quintile_boundary_get_lower_grade(spark):
    savings = [0, 0, 0, 0, 0, 100, 500, 1000, 1000, 2000, 5000, 9000]
    activity_df = create_local_relation(
        spark, enumerate(savings, 1), "login_days INT, saving INT"
    )
    ratings = [
        rating for *_, rating in collect_sorted_rows(grade_activity(activity_df))
    ]
    assert ratings == [0, 0, 0.01, 0.01, 0.02, 2.02, 3.03, 3.03, 3.04, 4.04, 4.04, 4.04]
    with pytest.raises(ValueError, match="at least 5"):
        grade_activity(activity_df.limit(4))
