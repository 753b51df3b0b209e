"""Jobs that prepare training data from the customer store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import features, oversampling, segments, training_data
from holdfast.operators.neighbors import APPROXIMATE, EXACT
from holdfast.operators.splitting import fit_split
from holdfast.operators.training_data import (
    BACKGROUND_ROWS,
    SplitMatrix,
    StandardizedSets,
)
from holdfast.schema import KEY, LABEL
from holdfast.session import (
    materialize,
    output_folder,
    releases_scratch,
    run_concurrently,
    small_frame,
    repartition_if_small,
)
from holdfast.sources.prepared_sets import PreparedSets
from holdfast.sources.store import read_store
from holdfast.sources.tables import (
    coalesce_to_one_file,
    read_csv,
    write_csv,
    write_table,
)
from holdfast.sources.versions import publishing

log = logging.getLogger(__name__)

ENGINEERED_FEATURES = (
    "tenure_group",
    "total_services",
    "combined_risk_flag",
    "payment_risk_flag",
    "contract_ordinal",
)


def _read_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_store(spark, data_dir).labelled()


def _derived_with_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, features.Vocabulary]:
    derived_df = materialize(
        features.derive(
            repartition_if_small(_read_labelled_customers(spark, data_dir), KEY), LABEL
        )
    )
    return derived_df, features.fit_vocabulary(derived_df)


def _split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = materialize(
        _read_labelled_customers(spark, data_dir).select(KEY, LABEL)
    )
    return fit_split(labels_df).apply(labels_df)


def split_matrix(spark: SparkSession, data_dir: str) -> SplitMatrix:
    """Encode the stored customers and split them into training and test sets."""
    return SplitMatrix.from_customers(_read_labelled_customers(spark, data_dir))


def standardized(spark: SparkSession, data_dir: str) -> StandardizedSets:
    """Encode, split and standardize the stored customers."""
    return split_matrix(spark, data_dir).standardized()


def engineer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the numeric feature matrix and its feature list, and return the matrix in human-readable form.

    In the published ``matrix``, ``features`` is a sparse vector over all listed features, with nulls encoded as 0.
    The returned DataFrame instead lists the active dummy variables by name and preserves numeric nulls.
    """
    derived_df, vocabulary = _derived_with_vocabulary(spark, data_dir)
    feature_names = vocabulary.feature_names()
    with publishing(spark, output_folder(spark, out_dir)) as folder:
        row_count, *_ = run_concurrently(
            spark,
            derived_df.count,
            lambda: write_table(
                derived_df.select(KEY, LABEL, vocabulary.sparse_features()),
                folder,
                "matrix",
            ),
            lambda: write_table(
                coalesce_to_one_file(vocabulary.table(spark)), folder, "feature_list"
            ),
        )
    log.info(
        "Wrote a matrix of %d customers and %d features to %s.",
        row_count,
        len(feature_names),
        folder,
    )
    dummies = vocabulary.set_dummies().alias("dummies")
    return derived_df.select(
        KEY, *features.NUMERIC_FEATURES, "tenure_group", dummies, LABEL
    )


@releases_scratch
def export_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the feature matrix as CSV for external tools, with one column per feature, and read it back.

    Each feature's header is prefixed with its number, because most tools treat column names as case-insensitive.
    """
    derived_df, vocabulary = _derived_with_vocabulary(spark, data_dir)
    names = vocabulary.feature_names()
    columns = [
        F.get("features", i).alias(f"{i + 1} {name}") for i, name in enumerate(names)
    ]
    with publishing(spark, output_folder(spark, out_dir)) as folder:
        write_csv(
            derived_df.select(KEY, LABEL, features.encode(names)).select(
                KEY, LABEL, *columns
            ),
            folder,
            "matrix",
        )
    value_cols = [f"value_{i}" for i in range(len(names))]
    schema = ", ".join(
        [
            f"{KEY} string",
            f"{LABEL} int",
            *(f"{column} double" for column in value_cols),
        ]
    )
    return read_csv(spark, folder, "matrix", schema).select(
        KEY, LABEL, F.array(*value_cols).alias("features")
    )


def fit_feature_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ordered feature list: numeric features, then dummy variables with the first category dropped."""
    feature_list_df = features.fit_vocabulary(
        features.derive(_read_labelled_customers(spark, data_dir))
    ).table(spark)
    with publishing(spark, output_folder(spark, out_dir)) as folder:
        return write_table(
            coalesce_to_one_file(feature_list_df), folder, "feature_list"
        )


def engineered_feature_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lift for each value of the engineered features to assess class separation."""
    return segments.lift_by_feature(
        features.derive(_read_labelled_customers(spark, data_dir), LABEL),
        ENGINEERED_FEATURES,
    )


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their correlation with churn. A very strong correlation suggests target leakage."""
    derived_df, vocabulary = _derived_with_vocabulary(spark, data_dir)
    feature_names = vocabulary.feature_names()
    return features.label_correlations(
        derived_df.select(LABEL, features.encode(feature_names)), feature_names
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of each churn class to the test set, using a seeded hash of the customer ID."""
    return _split_labels(spark, data_dir).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training customers to three equal-sized folds, stratified by class."""
    return (
        _split_labels(spark, data_dir).where(F.col("subset") == "train").drop("subset")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the test set, and of the training set before and after oversampling."""
    class_sizes = oversampling.ClassSizes.of(_read_labelled_customers(spark, data_dir))
    return training_data.class_balance(spark, training_data.subset_sizes(class_sizes))


@releases_scratch
def fit_scaler(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each feature's mean and standard deviation over the training rows."""
    scaler = split_matrix(spark, data_dir).fit_scaler()
    with publishing(spark, output_folder(spark, out_dir)) as folder:
        return write_table(coalesce_to_one_file(scaler.table(spark)), folder, "scaler")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the training and test rows using training set statistics."""
    matrix = split_matrix(spark, data_dir)
    return (
        matrix.fit_scaler()
        .apply(matrix.rows)
        .select(F.col("row_id").alias(KEY), "subset", LABEL, "features")
    )


def unscaled_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set's unscaled feature vectors, for inspecting predictions manually."""
    return split_matrix(spark, data_dir).subset("test").withColumnRenamed("row_id", KEY)


def _minority_pairs(datasets: StandardizedSets, recall: float) -> DataFrame:
    neighbors_df = oversampling.minority_neighbors(
        datasets.train, datasets.train_sizes, datasets.scaler.width, recall
    )
    return neighbors_df.select(
        "row_id", F.posexplode("neighbors").alias("no", "neighbor")
    ).select(
        F.col("row_id").alias(KEY),
        (F.col("no") + 1).alias("neighbor_rank"),
        F.col("neighbor.row_id").alias("neighbor_id"),
        "neighbor.squared_distance",
    )


@releases_scratch
def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours of each training customer within the minority class."""
    return _minority_pairs(standardized(spark, data_dir), EXACT)


@releases_scratch
def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours in the minority class, with at least 90% recall and less shuffling."""
    return _minority_pairs(standardized(spark, data_dir), APPROXIMATE)


@releases_scratch
def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synthetic rows that balance the training classes, each with the two rows it is interpolated from."""
    return standardized(spark, data_dir).synthetic()


@releases_scratch
def explanation_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline for request explanations: the mean scaled features of the first 100 training customers."""
    datasets = standardized(spark, data_dir)
    sample_size = min(BACKGROUND_ROWS, datasets.train_sizes.total)
    means = zip(
        datasets.scaler.names,
        training_data.background_means(datasets.train, datasets.scaler.width),
    )
    rows = [
        (feature_no, name, sample_size, mean)
        for feature_no, (name, mean) in enumerate(means, 1)
    ]
    return small_frame(
        spark,
        rows,
        "feature_no int, feature string, sample_size int, background double",
    )


def publish_prepared(matrix: SplitMatrix, root: str) -> PreparedSets:
    """Standardize and balance a split matrix, and publish all artifacts needed for training."""
    spark = matrix.rows.sparkSession
    datasets = matrix.standardized()
    sizes = matrix.sizes()
    with publishing(spark, root) as folder:
        train_df, test_df, *_ = run_concurrently(
            spark,
            lambda: write_table(datasets.balanced(), folder, "train"),
            lambda: write_table(datasets.test, folder, "test"),
            lambda: write_table(matrix.subset("test"), folder, "test_unscaled"),
            lambda: write_table(
                coalesce_to_one_file(datasets.scaler.table(spark)), folder, "scaler"
            ),
            lambda: write_csv(
                coalesce_to_one_file(training_data.class_balance(spark, sizes)),
                folder,
                "class_balance",
            ),
        )
    log.info(
        "Training classes were %s and are now %s.", sizes["train"], sizes["balanced"]
    )
    return PreparedSets(datasets.scaler, train_df, test_df)


@releases_scratch
def prepare_training_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split, standardize and balance the customers, publish the datasets and scaler, and return all their rows."""
    prepared = publish_prepared(
        split_matrix(spark, data_dir), output_folder(spark, out_dir)
    )
    return prepared.train.union(training_data.with_subset(prepared.test, "test"))
