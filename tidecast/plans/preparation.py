"""Transform a raw table into a numbered, split dataset for training or export.

There are three entry points: :func:`prepare_regression`, :func:`prepare_classification` and, for tables that were
cleaned upstream, :func:`prepare_as_is`. Small aggregates determine the schema; the rows stay on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidecast.errors import InvalidInputError
from tidecast.functions.columns import (
    all_not_null,
    clean_name,
    column,
    columns,
    constant,
    is_measure,
    is_numeric,
    is_text,
    number,
)
from tidecast.functions.dates import parse_any_timestamp, parse_iso_date
from tidecast.models.features import FeatureSet
from tidecast.models.selection import SelectionParams, select_features
from tidecast.operators.gaps import interpolate
from tidecast.operators.order import POS, SERIES_ROWS, OrderedRows, order_rows
from tidecast.operators.outliers import remove_outliers
from tidecast.operators.profile import profile_table
from tidecast.operators.sampling import (
    DEFAULT_SEED,
    compute_class_cap,
    shuffle_train,
    add_random_positions,
    undersample,
)
from tidecast.operators.scaling import (
    Scaler,
    check_scaler_kind,
    fit_scaler,
    compute_indicator_scale,
)
from tidecast.operators.schema import (
    cast_to_finite_doubles,
    get_columns_of_type,
    drop_columns,
    normalise_column_names,
    require_columns,
    require_distinct,
)
from tidecast.operators.splits import (
    SPLIT,
    SPLITS,
    TRAIN,
    SplitRatios,
    only,
    split_by_id,
    add_split_column,
)
from tidecast.operators.windows import Lag, check_window, add_lead_columns
from tidecast.runtime import collect_at_most, run_concurrently
from tidecast.sources.storage import materialise, materialise_as_parquet

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class PreparationConfig:
    """Configuration for preparing a table.

    ``id_column`` is unique and defines the row order. The target is taken ``fw_steps`` rows ahead, and the
    features from the last ``n_hist`` rows. ``scaler=None`` disables scaling. A string ``date`` must be
    ``yyyy-MM-dd`` unless ``mixed_dates`` is set; ``detect_dates`` excludes other date-like strings from the features.
    Without ``number_rows`` the result may omit ``pos``, which avoids a shuffle when only the split is needed.
    In regression, ``carried`` columns pass through unchanged and are not used as features; sparse ones are dropped.
    """

    target: str
    id_column: str = "row_id"
    drop: Sequence[str] = ()
    date: str | None = None
    carried: Sequence[str] = ()
    ratios: SplitRatios = SplitRatios()
    fw_steps: int = 0
    n_hist: int = 1
    scaler: str | None = "standard"
    shuffle_train: bool = False
    mixed_dates: bool = False
    detect_dates: bool = False
    drop_sparse: bool = True
    remove_outliers: bool = True
    number_rows: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        check_window(self.n_hist, self.fw_steps)
        if self.scaler is not None:
            check_scaler_kind(self.scaler)

    @property
    def roles(self) -> list[str]:
        """The id, target and optional date columns, which are excluded from the features."""
        return [self.id_column, self.target, *([self.date] if self.date else [])]


@dataclass(frozen=True)
class PreparedDataset:
    """Unscaled rows with a ``split`` column, plus the state fitted during preparation.

    Categorical features are encoded according to ``features``. A classification target holds indexes into
    ``labels``. ``bad_dates`` holds the raw rows with unparseable date strings. ``lags`` maps each lag feature to
    its source column and row offset.
    """

    rows: DataFrame
    recipe: PreparationConfig
    features: FeatureSet
    labels: Sequence[Any] | None = None
    bad_dates: DataFrame | None = None
    lags: Mapping[str, tuple[str, int]] = field(default_factory=dict)

    @cached_property
    def split_sizes(self) -> Mapping[str, int]:
        """The number of train, validation and test rows."""
        counts = dict(self.rows.groupBy(SPLIT).count().collect())
        return {split: counts.get(split, 0) for split in SPLITS}

    @cached_property
    def flag_counts(self) -> Mapping[tuple[str, str], Mapping[int, int]]:
        """Row counts per category code, keyed by split and encoded column; at most three counts per one-hot flag."""
        counts: dict[tuple[str, str], dict[int, int]] = {}
        if self.features.coded:
            codes_df = self.rows.unpivot(
                SPLIT, columns(self.features.coded), "name", "code"
            )
            for split, name, code, n_rows in (
                codes_df.groupBy(SPLIT, "name", "code").count().collect()
            ):
                counts.setdefault((split, name), {})[code] = n_rows
        return counts

    @cached_property
    def scaler(self) -> Scaler:
        """The scaler for all features, including one-hot flags, and any numeric target, fitted on train rows only."""
        kind = self.recipe.scaler
        target_cols = [self.recipe.target] if self.labels is None else []
        if kind is None:
            return Scaler.identity([*self.features.names, *target_cols])
        fit_numeric_scaler = partial(
            fit_scaler,
            only(self.rows, TRAIN),
            [*self.features.numeric, *target_cols],
            kind,
        )
        numeric_scaler, counts = run_concurrently(
            self.rows.sparkSession, [fit_numeric_scaler, lambda: self.flag_counts]
        )
        scales = dict(numeric_scaler.scales)
        train_counts = {
            name: counts.get((TRAIN, name), {}) for name in self.features.coded
        }
        n_train = max(
            (sum(code_counts.values()) for code_counts in train_counts.values()),
            default=0,
        )
        for flag in self.features.flags:
            scales[flag.name] = compute_indicator_scale(
                train_counts[flag.column].get(flag.code, 0), n_train, kind
            )
        return Scaler(kind, scales)

    def with_selection(self, preset: Sequence[str] | None = None) -> PreparedDataset:
        """Select the ``preset`` features if given, otherwise those that outperform permuted shadow features."""
        config = self.recipe
        if not preset:
            params = SelectionParams(seed=config.seed)
            n_classes = len(self.labels or ())
            selection = select_features(
                self.rows,
                self.features,
                config.target,
                config.id_column,
                n_classes,
                params,
            )
            preset = selection.selected
        features, df = self.features.narrowed(self.rows, preset)
        return replace(self, rows=df, features=features)


def prepare_regression(raw: DataFrame, recipe: PreparationConfig) -> PreparedDataset:
    """Clean, encode and split a table with a numeric target.

    In order: quarantine rows with unparseable dates; drop features that are less than 70% populated; interpolate
    missing numeric values by position; remove target outliers; drop rows with remaining nulls; encode
    categorical columns; shift the target and add lags; split sequentially. The rows are shuffled at most twice.
    """
    df, recipe = _clean_columns(raw, recipe)
    if not is_measure(df.schema[recipe.target].dataType):
        raise InvalidInputError(
            f"the regression target {recipe.target!r} is not numeric"
        )
    df, bad_dates_df = _parse_date_column(df, recipe)
    if bad_dates_df is not None:
        df = df.where(column(recipe.date).isNotNull())

    profile = profile_table(df, recipe.detect_dates)
    sparse_cols = [
        name for name in df.columns if recipe.drop_sparse and not profile.is_dense(name)
    ]
    excluded_cols = [
        *recipe.roles,
        *recipe.carried,
        *profile.date_columns,
        *sparse_cols,
    ]
    numeric_features, categorical_features = (
        get_columns_of_type(df, predicate, without=excluded_cols)
        for predicate in (is_measure, is_text)
    )
    selected_cols = [
        *recipe.roles,
        *(name for name in recipe.carried if name not in sparse_cols),
        *numeric_features,
        *categorical_features,
    ]
    df = df.select(*columns(selected_cols))
    numeric_cols = get_columns_of_type(df, is_numeric, without=recipe.carried)
    interpolated_cols = [
        name for name in numeric_cols if 0 < profile.n_filled[name] < profile.n_rows
    ]
    df = cast_to_finite_doubles(df, [recipe.target, *numeric_features])
    needs_positions = _needs_positions(df, recipe)
    if interpolated_cols or needs_positions:
        ordered = interpolate(
            order_rows(df, [recipe.id_column], n_rows=profile.n_rows), interpolated_cols
        )
        df = ordered.rows

    # Check only the columns that can still contain nulls so that later scans benefit from column pruning.
    nullable_cols = [
        name
        for name in selected_cols
        if not profile.is_complete(name) and name not in interpolated_cols
    ]
    df = (remove_outliers(df, recipe.target) if recipe.remove_outliers else df).where(
        all_not_null(nullable_cols)
    )
    features = FeatureSet.fit(df, numeric_features, categorical_features)
    lags = _build_lag_specs(recipe, features)
    if needs_positions:
        numbered_df, features = _shift_and_lag(
            ordered.with_rows(features.encode(df)), recipe, features
        )
        split_df = _split_by_position(numbered_df, recipe)
    else:
        split_df = features.encode(
            split_by_id(
                df.select(*columns(selected_cols)), recipe.id_column, recipe.ratios
            )
        )
    return PreparedDataset(
        split_df, recipe, features, bad_dates=bad_dates_df, lags=lags
    )


def prepare_classification(
    raw: DataFrame, recipe: PreparationConfig
) -> PreparedDataset:
    """Encode, balance, shuffle and split a table with a classification target.

    Unlabelled rows are dropped. The features are the numeric and boolean columns with no missing values.
    Large classes are randomly undersampled to 1.2 times the minority class. The split follows the shuffled order.
    """
    df, recipe = _clean_columns(raw, recipe)
    df, bad_dates_df = _parse_date_column(
        df.where(_has_label(df, recipe.target)), recipe
    )
    features = FeatureSet(find_complete_numeric_columns(df, without=recipe.roles))
    df = cast_to_finite_doubles(
        df.select(*columns([*recipe.roles, *features.numeric])), features.numeric
    )
    lags = _build_lag_specs(recipe, features)
    if recipe.fw_steps or recipe.n_hist > 1:
        shifted_df, features = _shift_and_lag(
            order_rows(df, [recipe.id_column]), recipe, features
        )
        df = materialise(shifted_df.drop(POS, SERIES_ROWS))

    df, class_sizes = encode_labels(df, recipe.target)
    counts = list(class_sizes.values())
    balanced_df = undersample(df, recipe.target, counts, recipe.id_column, recipe.seed)
    shuffled_df = add_random_positions(
        balanced_df,
        recipe.id_column,
        recipe.seed,
        n_rows=len(counts) * compute_class_cap(counts),
    )
    return PreparedDataset(
        materialise(add_split_column(shuffled_df, recipe.ratios)),
        recipe,
        features,
        list(class_sizes),
        bad_dates_df,
        lags,
    )


def prepare_as_is(
    raw: DataFrame, recipe: PreparationConfig, classify: bool = False
) -> PreparedDataset:
    """Split a table that needs no cleaning, shifting or scaling, preserving all rows and values.

    The validation split has ``floor(n * val)`` rows. Unparseable date strings become null and are reported.
    """
    if recipe.fw_steps or recipe.n_hist > 1:
        raise InvalidInputError(
            "a table that is taken as it is cannot be shifted; use fw_steps 0 and n_hist 1"
        )
    df, recipe = _clean_columns(
        raw,
        replace(recipe, scaler=None, ratios=replace(recipe.ratios, floor_each=True)),
    )
    df, bad_dates_df = _parse_date_column(df, recipe)
    features = FeatureSet(get_columns_of_type(df, is_measure, without=recipe.roles))
    df, class_sizes = encode_labels(df, recipe.target) if classify else (df, None)
    if _needs_positions(df, recipe):
        split_df = _split_by_position(
            order_rows(df, [recipe.id_column]).numbered(), recipe
        )
    else:
        split_df = split_by_id(df, recipe.id_column, recipe.ratios)
    return PreparedDataset(
        split_df,
        recipe,
        features,
        list(class_sizes) if classify else None,
        bad_dates_df,
    )


def require_complete(
    prepared: PreparedDataset, allow_missing_features: bool = False
) -> PreparedDataset:
    """Raise if an as-is dataset has a missing target or, unless ``allow_missing_features``, feature, id or date."""
    config = prepared.recipe
    numeric_cols = [
        config.target,
        *([] if allow_missing_features else prepared.features.numeric),
    ]
    is_complete = all_not_null(
        [*numeric_cols, *([] if allow_missing_features else config.roles)]
    )
    if (
        incomplete_rows := cast_to_finite_doubles(prepared.rows, numeric_cols)
        .where(~is_complete)
        .take(1)
    ):
        raise InvalidInputError(
            f"the table is not fully prepared; this row has missing values: {incomplete_rows[0]}"
        )
    return prepared


def find_complete_numeric_columns(df: DataFrame, without: Sequence[str]) -> list[str]:
    """Return the numeric and boolean columns with no null or non-finite values, in schema order."""
    candidates = get_columns_of_type(df, is_measure, without)
    profile = profile_table(df.select(*columns(candidates)))
    return [name for name in candidates if profile.is_complete(name)]


def encode_labels(df: DataFrame, target: str) -> tuple[DataFrame, dict[Any, int]]:
    """Encode labels as zero-based indexes in sorted order; also return the class sizes in that order."""
    counts_df = df.where(_has_label(df, target)).groupBy(column(target)).count()
    class_sizes = dict(
        sorted(collect_at_most(counts_df, MAX_CLASSES, f"classes in {target!r}"))
    )
    labels = constant(
        list(class_sizes), f"array<{df.schema[target].dataType.simpleString()}>"
    )
    code = F.nullif(F.array_position(labels, column(target)), F.lit(0)) - 1
    return df.withColumn(target, code.cast("int")), class_sizes


def _has_label(df: DataFrame, target: str) -> Column:
    return (
        number(target) if is_numeric(df.schema[target].dataType) else column(target)
    ).isNotNull()


def _clean_columns(
    raw: DataFrame, recipe: PreparationConfig
) -> tuple[DataFrame, PreparationConfig]:
    """Drop the configured columns and normalise column names in both the DataFrame and the config."""
    df = drop_columns(raw, recipe.drop)
    require_columns(df, recipe.roles, "id, target or date column")
    df = normalise_column_names(df)
    require_distinct(
        [*df.columns, POS, SERIES_ROWS, SPLIT],
        "table columns and the columns that preparation adds",
    )
    names = {
        role: clean_name(name)
        for role in ("id_column", "target", "date")
        if (name := getattr(recipe, role))
    }
    require_distinct(names.values(), "id, target and date column")
    return df, replace(recipe, drop=(), **names)


def _parse_date_column(
    df: DataFrame, recipe: PreparationConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Parse a string date column; also return the raw rows whose date parses to null."""
    if recipe.date is None or not is_text(df.schema[recipe.date].dataType):
        return df, None
    parsed = (parse_any_timestamp if recipe.mixed_dates else parse_iso_date)(
        column(recipe.date)
    )
    return df.withColumn(recipe.date, parsed), df.where(parsed.isNull())


def _build_lag_specs(
    recipe: PreparationConfig, features: FeatureSet
) -> dict[str, tuple[str, int]]:
    return {
        f"{name}_lag{k}": (name, k)
        for k in range(1, recipe.n_hist)
        for name in features.columns
    }


def _shift_and_lag(
    ordered: OrderedRows, recipe: PreparationConfig, features: FeatureSet
) -> tuple[DataFrame, FeatureSet]:
    """Number the rows, take the target from ``fw_steps`` rows ahead, and add ``name_lagK`` lag features."""
    if not recipe.fw_steps and recipe.n_hist == 1:
        return ordered.numbered(), features
    lags = _build_lag_specs(recipe, features)

    def build_shifted_columns(lead: Lag) -> dict[str, Column]:
        lag_columns = {
            lag_name: lead(column(name), -k) for lag_name, (name, k) in lags.items()
        }
        return {
            recipe.target: lead(column(recipe.target), recipe.fw_steps),
            **lag_columns,
        }

    categorical_lags = {
        lag_name: features.coded[name]
        for lag_name, (name, _) in lags.items()
        if name in features.coded
    }
    numeric_lags = [name for name in lags if name not in categorical_lags]
    features_with_lags = FeatureSet(
        [*features.numeric, *numeric_lags], {**features.coded, **categorical_lags}
    )
    return (
        add_lead_columns(
            ordered, recipe.fw_steps, build_shifted_columns, behind=recipe.n_hist - 1
        ),
        features_with_lags,
    )


def _needs_positions(df: DataFrame, recipe: PreparationConfig) -> bool:
    """Return whether row numbers are required; if not, rows can be split by comparing ids with two boundary ids."""
    shifts_or_shuffles = (
        recipe.shuffle_train or recipe.fw_steps > 0 or recipe.n_hist > 1
    )
    return (
        recipe.number_rows
        or shifts_or_shuffles
        or not isinstance(df.schema[recipe.id_column].dataType, IntegralType)
    )


def _split_by_position(numbered_df: DataFrame, recipe: PreparationConfig) -> DataFrame:
    df = add_split_column(numbered_df, recipe.ratios)
    if recipe.shuffle_train:
        df = shuffle_train(materialise(df), recipe.id_column, POS, recipe.seed)
    return materialise_as_parquet(df)
