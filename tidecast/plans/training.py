"""Train, tune, evaluate, save and apply models on prepared datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from itertools import compress
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.errors import InvalidInputError
from tidecast.functions.columns import (
    all_of,
    all_not_null,
    column,
    columns,
    is_numeric,
    is_text,
    number,
)
from tidecast.functions.dates import (
    parse_any_timestamp,
    epoch_days,
    synthetic_epoch_days,
)
from tidecast.models.boosting import CANDIDATES_PER_WAVE, BoostingProblem
from tidecast.models.ensemble import BoostedTrees, BoostingParams
from tidecast.models.features import FeatureSet
from tidecast.models.forecaster import Forecaster, ForecastProblem
from tidecast.models.posterior import AdditiveParams
from tidecast.models.search import (
    DEFAULT_TRIALS,
    TRIALS_PER_WAVE,
    Dimension,
    Trial,
    get_best_trial,
    search,
)
from tidecast.operators.gaps import interpolate
from tidecast.operators.metrics import (
    apply_threshold,
    class_report,
    compute_classification_metrics,
    compute_regression_metrics,
)
from tidecast.operators.order import POS, SERIES_ROWS, order_rows
from tidecast.operators.scaling import Scaler
from tidecast.operators.schema import (
    cast_to_finite_doubles,
    normalise_column_names,
    require_columns,
)
from tidecast.operators.splits import SPLIT, synthetic_day_number
from tidecast.operators.windows import Lag, add_lag_columns
from tidecast.plans.export import quarantine
from tidecast.plans.preparation import PreparedDataset
from tidecast.runtime import run_concurrently
from tidecast.sources.storage import read_document, store_table, write_document

BOOSTED, ADDITIVE = "boosted", "additive"
DAY_NO = "day_no"

_IN_SEQUENCE = "_in_sequence"
_PARAMS = {BOOSTED: BoostingParams, ADDITIVE: AdditiveParams}
_ESTIMATORS = {BOOSTED: BoostedTrees, ADDITIVE: Forecaster}
_WAVE_SIZES = {BOOSTED: CANDIDATES_PER_WAVE, ADDITIVE: TRIALS_PER_WAVE}


def model_params(
    kind: str, settings: Mapping[str, Any]
) -> BoostingParams | AdditiveParams:
    """Build a model kind's hyperparameters from settings. Unknown names raise an error; omitted ones use defaults."""
    param_types = {field.name: type(field.default) for field in fields(_PARAMS[kind])}
    if unknown := sorted(set(settings) - set(param_types)):
        raise ValueError(
            f"{kind} models have no parameters {unknown}; they have {list(param_types)}"
        )
    return _PARAMS[kind](
        **{name: param_types[name](value) for name, value in settings.items()}
    )


def _days(date: str | None) -> Column:
    return epoch_days(column(date)) if date else synthetic_epoch_days(F.col(DAY_NO))


@dataclass(frozen=True)
class Model:
    """A fitted estimator with the features, scalers and labels required for inference.

    Models that use a window of ``n_hist`` rows, or continue synthetic day numbers from ``last_day_no``, also store
    the sort key (``id_column``) and the source column and offset of each lag feature (``lags``).
    """

    kind: str
    estimator: BoostedTrees | Forecaster
    features: FeatureSet
    scaler: Scaler
    target: str
    date: str | None = None
    labels: Sequence[Any] | None = None
    id_column: str | None = None
    n_hist: int = 1
    lags: Mapping[str, tuple[str, int]] = field(default_factory=dict)
    last_day_no: int | None = None

    @property
    def days(self) -> Column:
        """The forecaster's time axis in epoch days, from the date column if set, otherwise from ``day_no``."""
        return _days(self.date)

    @property
    def tree_inputs(self) -> list[Column]:
        """The scaled numeric and encoded categorical features, as used to train boosted trees."""
        return [
            *map(self.scaler.scaled, self.features.numeric),
            *columns(self.features.coded),
        ]

    def score(
        self, raw_df: DataFrame, threshold: float | None = None, fill_gaps: bool = False
    ) -> DataFrame:
        """Normalise column names, encode categorical features and parse string dates, then call :meth:`predict`.

        With ``fill_gaps``, numeric features are first interpolated within the input. The prediction is null for rows
        missing the date, or missing a numeric feature that had no nulls in training.

        Lag features and ``day_no`` are derived in id order unless already present; streaming input must provide them.
        As in training, only complete rows are used to derive them. Incomplete rows and the first ``n_hist - 1``
        complete rows get nulls.
        """
        df = self._in_sequence(normalise_column_names(raw_df), fill_gaps)
        date = self.date if self.kind == ADDITIVE else None
        require_columns(
            df, [*self.features.columns, *([date] if date else [])], "model inputs"
        )
        if date and is_text(df.schema[date].dataType):
            df = df.withColumn(date, parse_any_timestamp(column(date)))
        backup_cols = {f"_text{i}": name for i, name in enumerate(self.features.coded)}
        encoded_df = self.features.encode(
            df.withColumns({alias: column(name) for alias, name in backup_cols.items()})
        )
        scored_df = self.predict(encoded_df, threshold).withColumns(
            {name: F.col(alias) for alias, name in backup_cols.items()}
        )
        nullable_cols = (
            set(compress(self.features.numeric, self.estimator.bins.knows_gaps))
            if self.kind == BOOSTED
            else ()
        )
        is_complete = all_of(
            number(name).isNotNull()
            for name in self.features.numeric
            if name not in nullable_cols
        )
        if _IN_SEQUENCE in df.columns:
            is_complete &= F.col(_IN_SEQUENCE)
        output_cols = (
            ["predicted"] if self.labels is None else ["probabilities", "predicted"]
        )
        scored_df = scored_df.withColumns(
            {name: F.when(is_complete, F.col(name)) for name in output_cols}
        )
        return scored_df.drop(*backup_cols, _IN_SEQUENCE)

    def _in_sequence(self, df: DataFrame, fill_gaps: bool) -> DataFrame:
        """Apply the order-dependent steps as needed: interpolation, lag features and ``day_no``."""
        derived_cols = {*self.lags, *([DAY_NO] if self.last_day_no is not None else [])}
        if derived_cols <= set(df.columns) and not fill_gaps:
            return df
        numeric_cols, categorical_cols = (
            list(
                dict.fromkeys(
                    self.lags[name][0] if name in self.lags else name for name in names
                )
            )
            for names in (self.features.numeric, self.features.coded)
        )
        require_columns(
            df, [self.id_column, *numeric_cols, *categorical_cols], "model inputs"
        )
        input_cols = columns(df.columns)
        ordered = order_rows(df, [self.id_column])
        if fill_gaps:
            ordered = interpolate(
                ordered,
                [name for name in numeric_cols if is_numeric(df.schema[name].dataType)],
            )
        if derived_cols <= set(df.columns):
            return ordered.rows.select(*input_cols)

        def build_lag_features(lag: Lag) -> dict[str, Column]:
            return {
                lag_name: lag(column(name), offset)
                for lag_name, (name, offset) in self.lags.items()
            }

        is_complete = all_of(
            number(name).isNotNull() for name in numeric_cols
        ) & all_not_null(categorical_cols)
        lagged_df = add_lag_columns(
            ordered.where(is_complete), self.n_hist - 1, build_lag_features
        )
        if self.last_day_no is not None:
            lagged_df = lagged_df.withColumn(
                DAY_NO, F.col(POS) - (self.n_hist - 1) + self.last_day_no
            )
        lagged_df = lagged_df.withColumn(
            _IN_SEQUENCE, F.col(POS) >= self.n_hist - 1
        ).drop(POS, SERIES_ROWS)
        return lagged_df.unionByName(
            ordered.rows.where(~is_complete).select(*input_cols),
            allowMissingColumns=True,
        )

    def predict(self, df: DataFrame, threshold: float | None = None) -> DataFrame:
        """Add a ``predicted`` column in the target's original units or labels. Supports streaming DataFrames.

        Classifiers also add ``probabilities``, one per label. For binary classifiers, ``threshold`` is the minimum
        probability at which the second class is predicted. Forecasters use the date column if set, else ``day_no``.
        """
        if threshold is not None and len(self.labels or ()) != 2:
            raise ValueError("a threshold applies to two-class models only")
        if isinstance(self.estimator, Forecaster):
            return self.estimator.predict(df, self.days, self.features, "predicted")
        output = self.estimator.predict(self.tree_inputs)
        if self.labels is None:
            return df.withColumn("predicted", self.scaler.restored(self.target, output))
        argmax = F.expr("array_position(probabilities, array_max(probabilities)) - 1")
        class_index = (
            argmax
            if threshold is None
            else apply_threshold(F.col("probabilities")[1], threshold)
        )
        return df.withColumn("probabilities", output).withColumn(
            "predicted", self.label_of(class_index)
        )

    def label_of(self, class_index: Column) -> Column:
        """Map a class index to its original label."""
        return F.lit(list(self.labels))[class_index]

    def probability_of(self, label: Any) -> Column:
        """Return the predicted probability of ``label``, or 0 if it was not seen in training."""
        return (
            F.col("probabilities")[self.labels.index(label)]
            if label in self.labels
            else F.lit(0.0)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory. ``model.json`` is written last and acts as the commit marker."""
        self.estimator.save(spark, model_dir)
        self.scaler.save(spark, f"{model_dir}/scaler.json")
        metadata = {
            name: value
            for name, value in vars(self).items()
            if name not in ("estimator", "scaler")
        }
        write_document(
            spark,
            f"{model_dir}/model.json",
            {**metadata, "features": asdict(self.features)},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Model:
        """Load a saved model, ready to score without refitting."""
        metadata = read_document(spark, f"{model_dir}/model.json")
        return cls(
            estimator=_ESTIMATORS[metadata["kind"]].load(spark, model_dir),
            features=FeatureSet(**metadata.pop("features")),
            scaler=Scaler.load(spark, f"{model_dir}/scaler.json"),
            **metadata,
        )


class Trainer:
    """Reads a prepared dataset once and reuses it to fit and compare models of one kind."""

    def __init__(self, prepared: PreparedDataset, kind: str) -> None:
        if kind not in _PARAMS or (kind == ADDITIVE and prepared.labels is not None):
            raise ValueError(f"model kind {kind!r} is not available for this task")
        self.prepared, self.kind = prepared, kind
        recipe = prepared.recipe
        features = prepared.features
        numeric_cols = [
            *features.numeric,
            *([recipe.target] if prepared.labels is None else []),
        ]
        if kind == ADDITIVE:
            # The forecaster scales its inputs itself, and needs an uncentred target for multiplicative effects.
            self.scaler = Scaler.identity(numeric_cols)
            df = cast_to_finite_doubles(
                _ensure_time_column(prepared, kind), numeric_cols
            )
            self.problem = ForecastProblem(
                df, _days(recipe.date), features, recipe.target
            )
        else:
            self.scaler = prepared.scaler
            df = self.scaler.subset(numeric_cols).transform(prepared.rows)
            self.problem = BoostingProblem(
                df, features, recipe.target, len(prepared.labels or ())
            )

    def fit(self, settings: Mapping[str, Any] | None = None) -> Model:
        """Fit a model on the training split."""
        prepared = self.prepared
        recipe = self.prepared.recipe
        estimator = self.problem.fit(model_params(self.kind, settings or {}))
        uses_synthetic_days = self.kind == ADDITIVE and not recipe.date
        return Model(
            kind=self.kind,
            estimator=estimator,
            features=prepared.features,
            scaler=self.scaler,
            target=recipe.target,
            date=recipe.date,
            labels=prepared.labels,
            id_column=recipe.id_column,
            n_hist=recipe.n_hist,
            lags={
                name: source
                for name, source in prepared.lags.items()
                if name in prepared.features.columns
            },
            last_day_no=(
                _ensure_time_column(prepared, self.kind).agg(F.max(DAY_NO)).first()[0]
                if uses_synthetic_days
                else None
            ),
        )

    def losses(self, candidates: Sequence[Mapping[str, Any]]) -> list[float]:
        """Return each candidate's validation loss: RMSE in original units, or negative accuracy for classifiers."""
        target_scaling = self.scaler.scales.get(self.prepared.recipe.target)
        losses = self.problem.losses(
            [model_params(self.kind, settings) for settings in candidates]
        )
        return [
            loss * (target_scaling.scale if target_scaling else 1.0) for loss in losses
        ]

    def tune(
        self,
        search_space: Sequence[Dimension],
        trials_dir: str,
        n_trials: int = DEFAULT_TRIALS,
    ) -> list[Trial]:
        """Tune hyperparameters on validation loss, resuming from any trials saved in ``trials_dir``."""
        spark = self.prepared.rows.sparkSession
        batch_size = _WAVE_SIZES[self.kind]
        return search(
            spark,
            search_space,
            self.losses,
            trials_dir,
            n_trials,
            self.prepared.recipe.seed,
            batch_size,
        )


def _ensure_time_column(prepared: PreparedDataset, kind: str) -> DataFrame:
    """Return the prepared rows, adding synthetic day numbers if a forecaster has no date column."""
    if kind == ADDITIVE and not prepared.recipe.date:
        require_columns(
            prepared.rows,
            [SERIES_ROWS],
            "row numbers, which stand in for the missing dates,",
        )
        return prepared.rows.withColumn(
            DAY_NO, synthetic_day_number(prepared.recipe.ratios)
        )
    return prepared.rows


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training run: the model, its saved predictions and per-split metrics, and any tuning trials."""

    model: Model
    predictions: DataFrame
    scores: DataFrame
    trials: Sequence[Trial] = ()


def train(
    prepared: PreparedDataset,
    kind: str,
    output_dir: str,
    settings: Mapping[str, Any] | None = None,
    search_space: Sequence[Dimension] = (),
    n_trials: int = DEFAULT_TRIALS,
) -> TrainingRun:
    """Fit a model, evaluate it on every split and save the artifacts to ``output_dir``.

    If a search space is given, tuning runs first and the best trial's parameters replace ``settings`` entirely.
    The test split is not used for fitting or tuning.
    """
    spark = prepared.rows.sparkSession
    trainer = Trainer(prepared, kind)
    trials = (
        trainer.tune(search_space, f"{output_dir}/trials", n_trials)
        if search_space
        else []
    )
    model = trainer.fit(get_best_trial(trials).params if trials else settings)
    run, *_ = run_concurrently(
        spark,
        [
            lambda: evaluate(model, prepared, output_dir),
            lambda: model.save(spark, f"{output_dir}/model"),
            lambda: quarantine(prepared, output_dir),
        ],
    )
    return TrainingRun(model, run.predictions, run.scores, trials)


def evaluate(model: Model, prepared: PreparedDataset, output_dir: str) -> TrainingRun:
    """Write ``predictions`` and per-split ``scores`` in original units and, for a classifier, a ``class_report``."""
    if (
        model.features.names != prepared.features.names
        or model.labels != prepared.labels
    ):
        raise InvalidInputError(
            "the model was fitted on other features or labels than this table has"
        )
    target = column(model.target)
    actual = target.cast("double") if model.labels is None else model.label_of(target)
    scored_df = model.predict(
        _ensure_time_column(prepared, model.kind).withColumn("actual", actual)
    )
    drop_cols = {*model.features.columns, model.target, SERIES_ROWS} - {
        "actual",
        "predicted",
    }
    predictions_df = store_table(
        scored_df.drop(*drop_cols), f"{output_dir}/predictions"
    )
    if model.labels is None:
        return TrainingRun(
            model,
            predictions_df,
            store_table(
                compute_regression_metrics(predictions_df, [SPLIT]),
                f"{output_dir}/scores",
            ),
        )
    scores_df, _ = run_concurrently(
        predictions_df.sparkSession,
        [
            lambda: store_table(
                compute_classification_metrics(predictions_df, [SPLIT]),
                f"{output_dir}/scores",
            ),
            lambda: class_report(predictions_df, [SPLIT]).write.parquet(
                f"{output_dir}/class_report"
            ),
        ],
    )
    return TrainingRun(model, predictions_df, scores_df)
