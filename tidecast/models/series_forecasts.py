"""Fit an independent forecaster for each of a large number of daily series.

The input has at most one row per series and date, so a series' size is bounded by its date range, however many
versions of its rows were ingested. Each series is fitted within a single task after the shuffle. For series
without this bound, use :mod:`tidecast.models.forecaster`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from tidecast.functions.columns import columns
from tidecast.models.design import Design, TrainingSummary, Moments
from tidecast.models.posterior import AdditiveParams, fit_coefficients
from tidecast.operators.schema import rename_columns_by_position
from tidecast.operators.splits import SPLIT, SPLITS, SplitRatios

MIN_TRAIN_ROWS = 2


@dataclass(frozen=True)
class DailySeriesSpec:
    """The series key, date, target and regressor columns, and the split ratios applied to each series."""

    series: Sequence[str]
    date: str
    target: str
    regressors: Sequence[str] = ()
    ratios: SplitRatios = SplitRatios()


class _SeriesFit:
    """A date-sorted series and its training moments, reusable across parameter sets with the same changepoints."""

    def __init__(
        self,
        rows: pa.Table,
        spec: DailySeriesSpec,
        n_train: int,
        params: AdditiveParams,
    ) -> None:
        days = rows[spec.date].to_numpy().astype(float)
        self.actual = rows[spec.target].to_numpy().astype(float)
        regressors = [rows[name].to_numpy().astype(float) for name in spec.regressors]
        summary = TrainingSummary(
            n_rows=n_train,
            first_day=days[0],
            last_day=days[n_train - 1],
            n_weekdays=len(np.unique(days[:n_train] % 7)),
            has_time_of_day=False,
            largest_target=np.abs(self.actual[:n_train]).max(),
            centres=[values[:n_train].mean() for values in regressors],
            deviations=[values[:n_train].std() for values in regressors],
        )
        self.design = Design.fit(summary, changepoints=params.changepoints)
        if params.changepoint_spacing == "observations":
            self.design = self.design.starting_on(
                np.quantile(days[:n_train], self.design.starts)
            )
        self.segment, self.u = self.design.locate(days)
        self.terms = self.design.dense_terms(days, self.actual, regressors)
        self.moments = Moments.from_rows(
            self.design, days[:n_train], self.terms[:, :n_train]
        )

    def components(self, params: AdditiveParams) -> dict[str, np.ndarray]:
        lines, weights, is_multiplicative = fit_coefficients(
            self.design, self.moments, params
        )
        trend = (
            lines[self.segment, 0] + lines[self.segment, 1] * self.u
        ) * self.design.target_unit
        effect = (
            weights
            @ self.terms[2:]
            * (1 if is_multiplicative else self.design.target_unit)
        )
        predicted = trend * (1 + effect) if is_multiplicative else trend + effect
        return {"trend": trend, "effect": effect, "predicted": predicted}


def forecast_series(
    df: DataFrame, spec: DailySeriesSpec, params: AdditiveParams = AdditiveParams()
) -> DataFrame:
    """Fit each series on its training rows and add ``split``, ``trend``, ``effect`` and ``predicted`` columns.

    The last three are null for series with fewer than two training rows.
    """

    def forecast(rows: pa.Table) -> dict:
        n_train, val_end = spec.ratios.ends(len(rows))
        split_labels = np.repeat(
            SPLITS, [n_train, val_end - n_train, len(rows) - val_end]
        )
        components = (
            _SeriesFit(rows, spec, n_train, params).components(params)
            if n_train >= MIN_TRAIN_ROWS
            else {}
        )
        null_defaults = dict.fromkeys(
            ["trend", "effect", "predicted"], pa.nulls(len(rows), pa.float64())
        )
        return {
            **dict(zip(rows.column_names, rows.columns)),
            SPLIT: split_labels,
            **null_defaults,
            **components,
        }

    forecast_ddl = f"{SPLIT} string, trend double, effect double, predicted double"
    return _apply_per_series(df, spec, forecast, f"{df.schema.toDDL()}, {forecast_ddl}")


def evaluate_candidates_per_series(
    df: DataFrame, spec: DailySeriesSpec, candidates: Sequence[AdditiveParams]
) -> DataFrame:
    """Return one row per series and candidate with its validation RMSE (``loss``) and a training-mean baseline RMSE.

    ``is_best`` marks the lowest loss per series, breaking ties by earliest candidate. Series with fewer than two
    training rows or no validation rows are skipped. All candidates must have the same changepoint settings.
    """
    if len({params.layout for params in candidates}) != 1:
        raise ValueError(
            "name at least one candidate, and give all of them the same changepoints"
        )

    def evaluate_candidates(rows: pa.Table) -> dict | None:
        n_train, val_end = spec.ratios.ends(len(rows))
        if n_train < MIN_TRAIN_ROWS or val_end == n_train:
            return None
        fit = _SeriesFit(rows, spec, n_train, candidates[0])

        def rmse(predicted: np.ndarray | float) -> float:
            return float(
                np.sqrt(np.square(fit.actual - predicted)[n_train:val_end].mean())
            )

        losses = [rmse(fit.components(params)["predicted"]) for params in candidates]
        return {
            **{name: pa.repeat(rows[name][0], len(candidates)) for name in spec.series},
            **pa.Table.from_pylist(
                [asdict(params) for params in candidates]
            ).to_pydict(),
            "loss": losses,
            "baseline_loss": [rmse(fit.actual[:n_train].mean())] * len(candidates),
            "is_best": np.arange(len(candidates)) == np.argmin(losses),
        }

    keys_ddl = df.select(*columns(spec.series)).schema.toDDL()
    params_ddl = "changepoint_scale double, seasonality_scale double, seasonality_mode string, growth string"
    return _apply_per_series(
        df,
        spec,
        evaluate_candidates,
        f"{keys_ddl}, {params_ddl}, loss double, baseline_loss double, is_best boolean",
    )


def _apply_per_series(
    df: DataFrame,
    spec: DailySeriesSpec,
    series_fn: Callable[[pa.Table], dict | None],
    schema: str,
) -> DataFrame:
    if not isinstance(df.schema[spec.date].dataType, DateType):
        raise ValueError(f"{spec.date!r} must be a date column")
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def sort_and_apply(rows: pa.Table) -> pa.Table:
        result = series_fn(
            rows.sort_by(f"c{column_names.index(spec.date)}").rename_columns(
                column_names
            )
        )
        return (
            arrow_schema.empty_table()
            if result is None
            else pa.table(result, schema=arrow_schema)
        )

    # Fitting is costly per byte, so the partition count is fixed rather than left to size-based coalescing.
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    keys = [f"c{column_names.index(name)}" for name in spec.series]
    return (
        rename_columns_by_position(df)
        .repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(sort_and_apply, schema)
    )
