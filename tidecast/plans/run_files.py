"""Read run configurations from YAML or JSON files, in flat or sectioned format.

A flat file holds the fields of :class:`~tidecast.plans.runs.RunDescription`. A sectioned file has ``init_config``,
``data_config`` and ``model_config``, and uses the model and parameter names of XGBoost and Prophet.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any, NamedTuple

from tidecast.plans.runs import RunDescription
from tidecast.plans.training import ADDITIVE, BOOSTED

# Map the model and parameter names in sectioned files to their tidecast equivalents.
MODEL_NAMES = {"xgboost": BOOSTED, "prophet": ADDITIVE}
PARAMETER_NAMES = {
    "n_estimators": "trees",
    "max_depth": "depth",
    "learning_rate": "rate",
    "reg_lambda": "leaf_penalty",
    "min_child_weight": "smallest_leaf_weight",
    "n_changepoints": "changepoints",
    "changepoint_prior_scale": "changepoint_scale",
    "seasonality_prior_scale": "seasonality_scale",
}

# Parameters that are no-ops at the listed values (None means any value). DART without a drop rate equals gbtree.
NEUTRAL_PARAMETERS = {
    "booster": ("gbtree", "dart"),
    "objective": (
        "reg:squarederror",
        "binary:logistic",
        "multi:softmax",
        "multi:softprob",
    ),
    "device": None,
    "eval_metric": None,
    "random_state": None,
}

# Settings of ``data_config`` that have the same name and meaning in a flat file.
SHARED_SETTINGS = (
    "drop_cols",
    "date_col",
    "fw_steps",
    "n_hist",
    "apply_scaler",
    "preprocessed",
    "select_features",
    "features",
)


class RunConfig(NamedTuple):
    """A run description and its input path, if the config file specifies one."""

    description: RunDescription
    input_path: str | None


def read_run_file(path: str) -> RunConfig:
    """Read a local JSON file or, if PyYAML is installed, a YAML file."""
    config = _parse_config_file(path)
    settings = _flatten_config(config) if "data_config" in config else config
    input_path = settings.pop("input", None)
    return RunConfig(RunDescription.from_mapping(settings), input_path)


def _parse_config_file(path: str) -> dict[str, Any]:
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "YAML descriptions need PyYAML; install it or use a .json file"
        ) from error
    return yaml.safe_load(text)


def _flatten_config(config: Mapping[str, Mapping[str, Any]]) -> dict[str, Any]:
    init_config, data_config, model_config = (
        config.get(name) or {}
        for name in ("init_config", "data_config", "model_config")
    )
    default_params = model_config.get("hyperparameter_defaults") or {}
    search_space = model_config.get("hyperparameter_tuning") or []
    model_kind = MODEL_NAMES.get(init_config.get("model"), init_config.get("model"))
    return {
        **{name: data_config.get(name) for name in SHARED_SETTINGS},
        **dict(
            zip(
                ["train_ratio", "val_ratio"],
                data_config.get("train_val_test_ratio") or [],
            )
        ),
        "input": data_config.get("traindir"),
        "task_type": init_config.get("tasktype"),
        "model_kind": model_kind,
        "allow_gaps": model_kind == BOOSTED,
        "load_model": (
            init_config.get("modelpath") if model_config.get("load_model") else None
        ),
        "target_col": data_config.get("target"),
        "shuffle_train": data_config.get("shuffle"),
        "mixed_dates": True,
        "params": {
            PARAMETER_NAMES.get(name, name): value
            for name, value in default_params.items()
            if _should_forward_param(name, [value])
        },
        "search_space": [
            _parse_search_dimension(dim)
            for dim in search_space
            if _should_forward_param(dim["name"], dim.get("values", []))
        ],
    }


def _should_forward_param(name: str, values: Iterable[Any]) -> bool:
    """Return whether to pass a parameter to the model, which rejects unknown parameters."""
    if name not in NEUTRAL_PARAMETERS:
        return True
    return NEUTRAL_PARAMETERS[name] is not None and any(
        value not in NEUTRAL_PARAMETERS[name] for value in values
    )


def _parse_search_dimension(dim: Mapping[str, Any]) -> dict[str, Any]:
    low, high = dim.get("bounds", (None, None))
    param = PARAMETER_NAMES.get(dim["name"], dim["name"])
    return {
        "param": param,
        "kind": dim["type"],
        "low": low,
        "high": high,
        "choices": dim.get("values"),
    }
