"""Train on the vessel register to predict attributes missing from the live feed: capacity, class and laden state.

Each model has an `examples` step, a `train` step that uses only the 'train' split, and a `predict` step
that needs no labels. Labelled vessels whose MMSI is divisible by 5 are held out as 'test'. If there are
no training rows, no model is fitted and predictions are null.
"""

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tidegate.functions.values import positive_or_null
from tidegate.operators.cargo import is_laden_by_draught
from tidegate.operators.vessels import get_current_particulars
from tidegate.sources.storage import materialize

# No real ship is longer or wider, so larger dimensions are assumed to have been entered in feet.
MAX_SHIP_LENGTH_M = 460
MAX_SHIP_BEAM_M = 80
METRES_PER_FOOT = 0.3048

# Cap on predicted capacity, well above any real ship, so one mistyped dimension cannot dominate an aggregate.
_MAX_TONNES = 1_000_000

# Defaults for imputing missing dimensions.
_TYPICAL_LENGTH_BEAM_RATIO = 6.3
_TYPICAL_BEAM_M = 35.0

# AIS type codes for passenger ships, cargo ships and tankers. The tens digit is the category.
_MERCHANT_SHIP_TYPES = range(60, 90)
_SHIP_TYPE_CATEGORIES = (6, 7, 8)
_MIN_TRAINING_TASKS = 8
_TRAINING_ROWS_PER_TASK = 500_000


def _normalize_dimensions(vessels: DataFrame) -> DataFrame:
    in_feet = (col("length_m") > MAX_SHIP_LENGTH_M) | (col("beam_m") > MAX_SHIP_BEAM_M)
    metres_per_unit = when(in_feet, METRES_PER_FOOT).otherwise(1.0)
    length = col("length_m") * metres_per_unit
    beam = col("beam_m") * metres_per_unit
    beam = coalesce(beam, length / _TYPICAL_LENGTH_BEAM_RATIO, lit(_TYPICAL_BEAM_M))
    return vessels.withColumns(
        {"length": coalesce(length, beam * _TYPICAL_LENGTH_BEAM_RATIO), "beam": beam}
    )


def _one_hot_encode(
    value: Column, categories: Iterable[int], weight: Column | float = 1.0
) -> Column:
    return transform(
        lit(list(categories)), lambda code: when(value == code, weight).otherwise(0.0)
    )


def _hull_features() -> Column:
    """Build log-linear model features, including interactions between length-to-beam ratio and ship category."""
    log_length_beam_ratio = log(
        col("length") / col("beam") / _TYPICAL_LENGTH_BEAM_RATIO
    )
    ship_category = floor(col("ship_type") / 10)
    return concat(
        array(log("beam"), log_length_beam_ratio),
        _one_hot_encode(ship_category, _SHIP_TYPE_CATEGORIES),
        _one_hot_encode(ship_category, _SHIP_TYPE_CATEGORIES, log_length_beam_ratio),
        _one_hot_encode(col("ship_type"), _MERCHANT_SHIP_TYPES),
    )


def _with_features(vessels: DataFrame, features: Column) -> DataFrame:
    return _normalize_dimensions(vessels).withColumn(
        "features", array_to_vector(features)
    )


def _linear_score(
    features: Column, model: LinearRegressionModel | LogisticRegressionModel
) -> Column:
    """Return the linear predictor as a Column. `transform` would serialize the training summary with every task."""
    # Round for reproducibility: the last digits of the coefficients depend on task completion order.
    weights = model.coefficients.toArray().round(5).tolist()
    intercept = round(model.intercept, 5)
    products = zip_with(
        features, lit(weights), lambda feature, weight: feature * weight
    )
    return aggregate(products, lit(intercept), lambda acc, product: acc + product)


def _build_labelled_examples(
    df: DataFrame, register: DataFrame, label: Column
) -> DataFrame:
    split = (
        when(isnull("label"), "unlabelled")
        .when(col("mmsi") % 5 == 0, "test")
        .otherwise("train")
    )
    examples = df.join(register, "mmsi", "left").select(
        *df.columns, label.alias("label")
    )
    return materialize(examples.withColumn("split", split))


def _prepare_training_data(examples: DataFrame) -> DataFrame | None:
    """Repartition and sort the train split so the fit does not depend on the cluster or input order."""
    train_df = examples.filter(col("split") == "train")
    num_rows = train_df.count()
    num_partitions = _MIN_TRAINING_TASKS + num_rows // _TRAINING_ROWS_PER_TASK
    return (
        train_df.repartition(num_partitions, "mmsi").sortWithinPartitions(
            *train_df.columns
        )
        if num_rows
        else None
    )


def get_vessel_dimensions(metadata: DataFrame) -> DataFrame:
    """Return the current type, length and beam of every vessel that has reported both dimensions."""
    vessels = get_current_particulars(metadata).select(
        "mmsi", "ship_type", "length_m", "beam_m"
    )
    return vessels.dropna(subset=["length_m", "beam_m"])


def capacity_examples(metadata: DataFrame, register: DataFrame) -> DataFrame:
    """Build one example per vessel of known length and beam, labelled with its registered capacity."""
    return _build_labelled_examples(
        get_vessel_dimensions(metadata), register, positive_or_null("capacity_dwt")
    )


def train_capacity(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit a log-log regression (power law) of capacity on hull dimensions, with a factor for each ship type."""
    train_df = _prepare_training_data(examples)
    if train_df is None:
        return None
    regression = LinearRegression(solver="normal", regParam=1e-3)
    return regression.fit(
        _with_features(train_df, _hull_features()).withColumn("label", log("label"))
    )


def predict_capacity(
    vessels: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add `predicted_dwt`, in whole tonnes, from `ship_type`, `length_m` and `beam_m`."""
    if model is None:
        return vessels.withColumn("predicted_dwt", lit(None).cast("double"))
    log_tonnes = greatest(
        lit(0.0), least(_linear_score(_hull_features(), model), log(lit(_MAX_TONNES)))
    )
    return _normalize_dimensions(vessels).select(
        *vessels.columns, F.round(exp(log_tonnes)).alias("predicted_dwt")
    )


def class_examples(metadata: DataFrame, register: DataFrame) -> DataFrame:
    """Build one example per vessel of known length and beam, with its draught range and registered class label."""
    draught = positive_or_null("draught_m")
    draught_ranges = metadata.groupBy("mmsi").agg(
        F.min(draught).alias("lightest_m"), F.max(draught).alias("deepest_m")
    )
    return _build_labelled_examples(
        get_vessel_dimensions(metadata).join(draught_ranges, "mmsi"),
        register,
        col("vessel_class"),
    )


def _class_features() -> Column:
    ratios = (col(name) / col("beam") for name in ("length", "lightest_m", "deepest_m"))
    return array(*map(zeroifnull, ("ship_type", "length", "beam", *ratios)))


def train_class(examples: DataFrame) -> PipelineModel | None:
    """Fit a decision tree on ship type, dimensions and hull proportions."""
    train_df = _prepare_training_data(examples)
    if train_df is None:
        return None
    label_indexer = StringIndexer(inputCol="label", outputCol="class_number").fit(
        train_df
    )
    tree = DecisionTreeClassifier(
        labelCol="class_number", maxDepth=7, maxBins=128, minInstancesPerNode=2, seed=0
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=label_indexer.labels
    )
    return Pipeline(stages=[tree, label_converter]).fit(
        label_indexer.transform(_with_features(train_df, _class_features()))
    )


def predict_class(vessels: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_class` to rows with the `class_examples` schema. Labels are not required."""
    if model is None:
        return vessels.withColumn("predicted_class", lit(None).cast("string"))
    return model.transform(_with_features(vessels, _class_features())).select(
        *vessels.columns, "predicted_class"
    )


def laden_examples(metadata: DataFrame, register: DataFrame) -> DataFrame:
    """Build one example per vessel and distinct reported draught, labelled laden or not using the design draught."""
    draughts = (
        metadata.select("mmsi", positive_or_null("draught_m").alias("draught_m"))
        .dropna()
        .distinct()
    )
    dimensions = get_current_particulars(metadata).select(
        "mmsi", "ship_type", "length_m", "beam_m"
    )
    return _build_labelled_examples(
        draughts.join(dimensions, "mmsi"),
        register,
        is_laden_by_draught().cast("double"),
    )


def _laden_features() -> Column:
    return concat(array(log("draught_m") - log("beam")), _hull_features())


def train_laden(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the log draught-to-beam ratio and hull features."""
    train_df = _prepare_training_data(examples)
    if train_df is None:
        return None
    return LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
        _with_features(train_df, _laden_features())
    )


def predict_laden(
    draughts: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add `laden_probability` from `draught_m`, `ship_type`, `length_m` and `beam_m`."""
    if model is None:
        return draughts.withColumn("laden_probability", lit(None).cast("double"))
    probability = F.round(1 / (1 + exp(-_linear_score(_laden_features(), model))), 6)
    return _normalize_dimensions(draughts).select(
        *draughts.columns, probability.alias("laden_probability")
    )


def impute_register(metadata: DataFrame, register: DataFrame) -> DataFrame:
    """Return class and capacity for every known vessel, imputing missing register values from its metadata."""
    capacity_df = capacity_examples(metadata, register)
    class_df = class_examples(metadata, register)
    return (
        register.join(
            predict_capacity(capacity_df, train_capacity(capacity_df)), "mmsi", "full"
        )
        .join(predict_class(class_df, train_class(class_df)), "mmsi", "left")
        .select(
            "mmsi",
            coalesce("vessel_class", "predicted_class").alias("vessel_class"),
            coalesce(
                positive_or_null("capacity_dwt"), col("predicted_dwt").cast("long")
            ).alias("capacity_dwt"),
        )
    )
