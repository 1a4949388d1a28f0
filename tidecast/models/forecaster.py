"""A single additive forecaster for a table of any size, fitted with a scan and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.errors import InvalidInputError
from tidecast.functions.columns import column, columns, constant, quoted
from tidecast.models.blocks import rebatch
from tidecast.models.design import Design, MomentEntries, TrainingSummary, Moments
from tidecast.models.features import FeatureSet
from tidecast.models.posterior import AdditiveParams, Coefficients, fit_coefficients
from tidecast.operators.quantiles import compute_exact_quantiles
from tidecast.operators.scaling import fit_scaler
from tidecast.operators.schema import rename_columns_by_position
from tidecast.operators.splits import SPLIT, TRAIN, VAL
from tidecast.runtime import require_model_fits, run_concurrently
from tidecast.sources.storage import materialise, read_document, write_document

_CELLS_PER_BATCH = 2_000_000
_ENTRY_KEYS = ("is_train", "segment", "i", "j")
_ENTRY_SUMS = ("sum0", "sum1", "sum2")
_ENTRY_SCHEMA = "is_train boolean, segment bigint, i bigint, j bigint, sum0 double, sum1 double, sum2 double"


@dataclass(frozen=True)
class Forecaster:
    """A fitted model: piecewise-linear trend, Fourier seasonality and a linear term per feature."""

    design: Design
    coefficients: Coefficients

    def predict(
        self, rows: DataFrame, days: Column, features: FeatureSet, output_col: str
    ) -> DataFrame:
        """Add a forecast column in target units. Uses only SQL arithmetic and supports streaming."""
        _, trend, seasonal, feature_effect = self._parts(features).values()
        return (
            rows.withColumn("_days", days)
            .withColumn(output_col, trend + seasonal + feature_effect)
            .drop("_days")
        )

    def decompose(
        self, rows: DataFrame, days: Column, features: FeatureSet
    ) -> DataFrame:
        """Add ``segment`` and the components ``trend``, ``seasonal`` and ``feature_effect``, which sum to the forecast.

        A row's segment is the number of changepoints at or before its time.
        """
        return (
            rows.withColumn("_days", days)
            .withColumns(self._parts(features))
            .drop("_days")
        )

    def _parts(self, features: FeatureSet) -> dict[str, Column]:
        design, (lines, _, is_multiplicative) = self.design, self.coefficients
        segment = F.expr(
            _segment_search_sql(
                [design.first_day + start * design.span for start in design.starts]
            )
        )
        line = constant(
            np.column_stack([lines, design.starts]).tolist(), "array<array<double>>"
        )[segment]
        time = (F.col("_days") - design.first_day) / design.span
        trend = (line[0] + line[1] * (time - line[2])) * design.target_unit
        effect_scale = trend if is_multiplicative else design.target_unit
        seasonal, feature_effect = (
            effect * effect_scale for effect in self._effects(features)
        )
        return {
            "segment": segment,
            "trend": trend,
            "seasonal": seasonal,
            "feature_effect": feature_effect,
        }

    def _effects(self, features: FeatureSet) -> tuple[Column, Column]:
        design = self.design
        weights = iter(self.coefficients.weights.tolist())
        sin_weights, cos_weights = (
            list(islice(weights, len(design.frequencies))) for _ in range(2)
        )
        # A sine and a cosine of the same frequency combine into a single phase-shifted sine.
        fourier_terms = [
            f"{math.hypot(sin_weight, cos_weight)!r}D * sin(_days * {frequency!r}D + ({math.atan2(cos_weight, sin_weight)!r}D))"
            for frequency, sin_weight, cos_weight in zip(
                design.frequencies, sin_weights, cos_weights
            )
        ]
        regressor_terms = [
            f"({next(weights) / scale!r}D) * (double({quoted(name)}) - ({centre!r}D))"
            for name, centre, scale in zip(
                features.numeric, design.centres, design.scales
            )
        ]
        effect = F.expr(_balanced_sum_sql(regressor_terms))
        for name, n_codes in zip(features.coded, design.n_codes):
            weight_lookup = constant(list(islice(weights, n_codes)), "array<double>")
            effect += F.coalesce(F.get(weight_lookup, column(name)), F.lit(0.0))
        return F.expr(_balanced_sum_sql(fourier_terms)), effect

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as one JSON document, including its time, target and regressor scaling."""
        lines, weights, is_multiplicative = self.coefficients
        payload = {
            "lines": lines.tolist(),
            "weights": weights.tolist(),
            "is_multiplicative": is_multiplicative,
        }
        write_document(
            spark,
            f"{folder}/forecaster.json",
            {"design": asdict(self.design), **payload},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forecaster:
        """Load a saved model."""
        payload = read_document(spark, f"{folder}/forecaster.json")
        coefficients = Coefficients(
            np.array(payload["lines"]),
            np.array(payload["weights"]),
            payload["is_multiplicative"],
        )
        return cls(Design(**payload["design"]), coefficients)


def _segment_search_sql(start_days: Sequence[float], offset: int = 0) -> str:
    """Build a SQL binary search for the index of the last segment that starts at or before ``_days``."""
    if not (mid := len(start_days) // 2):
        return str(offset)
    left_sql = _segment_search_sql(start_days[:mid], offset)
    right_sql = _segment_search_sql(start_days[mid:], offset + mid)
    return f"if(_days < {start_days[mid]!r}D, {left_sql}, {right_sql})"


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree; a chain of hundreds of terms would overflow the analyser's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"


class ForecastProblem:
    """The moments of a table's training and validation splits, reusable across any number of model fits.

    ``rows`` must have a ``split`` column and no missing values; ``days`` is each row's time in days since the Unix epoch.
    """

    def __init__(
        self, rows: DataFrame, days: Column, features: FeatureSet, target: str
    ) -> None:
        input_df = rows.where(F.col(SPLIT).isin(TRAIN, VAL)).select(
            (F.col(SPLIT) == TRAIN).alias("_is_train"),
            days.alias("_days"),
            column(target).cast("double").alias("_target"),
            *columns(features.columns),
        )
        self.history = _summarise_training_data(input_df.where("_is_train"), features)
        if not self.history.n_rows:
            raise InvalidInputError("there are no training rows")
        self.spark = rows.sparkSession
        self.inputs = input_df
        self.n_codes = [len(values) for values in features.coded.values()]
        self.summed: dict[tuple[int, str], tuple[Design, Moments, Moments]] = {}

    def fit(self, params: AdditiveParams = AdditiveParams()) -> Forecaster:
        """Fit one model on the training split."""
        design, train, _ = self._moments(params)
        return Forecaster(design, fit_coefficients(design, train, params))

    def losses(self, candidates: Sequence[AdditiveParams]) -> list[float]:
        """Return the validation RMSE of each candidate. Candidates with the same changepoints share one scan."""
        loss_by_params = {}
        for layout in {params.layout for params in candidates}:
            layout_candidates = [
                params for params in candidates if params.layout == layout
            ]
            loss_by_params |= zip(
                layout_candidates, self._losses_of_one_layout(layout_candidates)
            )
        return [loss_by_params[params] for params in candidates]

    def _moments(self, params: AdditiveParams) -> tuple[Design, Moments, Moments]:
        if params.layout not in self.summed:
            design = Design.fit(self.history, self.n_codes, params.changepoints)
            require_model_fits(
                self.spark,
                design.n_bytes,
                "use fewer flags, regressors or changepoints",
            )
            if params.changepoint_spacing == "observations":
                times_df = materialise(
                    self.inputs.where("_is_train").select("_days").distinct()
                )
                design = design.starting_on(
                    compute_exact_quantiles(times_df, ["_days"], design.starts)[
                        "_days"
                    ][1]
                )
            self.summed = {
                params.layout: (
                    design,
                    *_sum_moments(rename_columns_by_position(self.inputs), design),
                )
            }
        return self.summed[params.layout]

    def _losses_of_one_layout(
        self, candidates: Sequence[AdditiveParams]
    ) -> list[float]:
        design, train, val = self._moments(candidates[0])
        if not val.n_rows:
            raise InvalidInputError(
                "there are no validation rows to compare candidates on"
            )

        @F.arrow_udf("double")
        def squared_error(candidate_ids: pa.Array) -> pa.Array:
            fits = (
                fit_coefficients(design, train, candidates[idx])
                for idx in candidate_ids.to_pylist()
            )
            return pa.array([coefficients.squared_error(val) for coefficients in fits])

        errors = sorted(
            self.spark.range(len(candidates))
            .select("id", squared_error("id"))
            .collect()
        )
        return [
            math.sqrt(error / val.n_rows) * design.target_unit for _, error in errors
        ]


def _summarise_training_data(
    train_df: DataFrame, features: FeatureSet
) -> TrainingSummary:
    summary_df = train_df.selectExpr(
        "count(1)",
        "min(_days)",
        "max(_days)",
        "bit_count(bit_or(shiftleft(1, int(pmod(floor(_days), 7)))))",
        "max(_days - floor(_days)) - min(_days - floor(_days)) > 1e-6",
        "max(abs(_target))",
    )
    stats, scaler = run_concurrently(
        train_df.sparkSession,
        [summary_df.first, lambda: fit_scaler(train_df, features.numeric)],
    )
    scales = scaler.scales.values()
    return TrainingSummary(
        *stats, [scale.centre for scale in scales], [scale.scale for scale in scales]
    )


def _sum_moments(input_df: DataFrame, design: Design) -> tuple[Moments, Moments]:
    """Compute training and validation moments by pre-aggregating entries in each task, then summing them by key."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for is_train, *values in rebatch(
            batches, max(_CELLS_PER_BATCH // design.n_dense, 1)
        ):
            for split in np.unique(is_train):
                days, target, *features = (array[is_train == split] for array in values)
                segment, i, j, sums = map(
                    np.hstack, zip(*design.moment_entries(days, target, features))
                )
                yield pa.record_batch(
                    [np.full(len(i), split), segment, i, j, *sums],
                    [*_ENTRY_KEYS, *_ENTRY_SUMS],
                )

    totals = (
        input_df.mapInArrow(compute_partial_moments, _ENTRY_SCHEMA)
        .groupBy(*_ENTRY_KEYS)
        .sum(*_ENTRY_SUMS)
        .toArrow()
    )
    sorted_totals = totals.sort_by([(key, "ascending") for key in _ENTRY_KEYS])
    is_train, segment, i, j, *sums = (
        array.to_numpy() for array in sorted_totals.columns
    )
    train, val = (
        Moments.from_entries(
            design,
            MomentEntries(segment[mask], i[mask], j[mask], np.array(sums)[:, mask]),
        )
        for mask in (is_train, ~is_train)
    )
    return train, val
