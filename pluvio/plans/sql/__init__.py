"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each `.sql` file here is one step written against placeholder relations (`$name`).
`reference_sql(query)` resolves the steps a query needs and returns one statement
with a CTE per step, to run over views named after the input tables. The tests
compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_DIR = Path(__file__).parent

# step name -> (template file, {placeholder: upstream step or input table})
RECIPES: dict[str, tuple[str, dict[str, str]]] = {
    "ingest_hourly_readings": ("ingest_hourly_readings", {"raw_readings": "hourly_readings"}),
    "hourly_grid": ("hourly_grid", {"grid_input": "ingest_hourly_readings"}),
    "time_interpolation": ("time_interpolation", {"interp_input": "hourly_grid"}),
    "clean_hourly_series": ("clean_hourly_series", {"clean_input": "time_interpolation"}),
    "load_station_latest": ("load_station_latest", {"latest_input": "ingest_hourly_readings"}),
    "split_all": ("chronological_split", {"split_input": "clean_hourly_series"}),
    "chronological_split": ("chronological_split_keys", {"keys_input": "split_all"}),
    "grid_latest": ("hourly_grid", {"grid_input": "load_station_latest"}),
    "interp_latest": ("time_interpolation", {"interp_input": "grid_latest"}),
    "clean_latest": ("clean_hourly_series", {"clean_input": "interp_latest"}),
    "reduced_latest": ("reduce_channels", {"reduce_input": "clean_latest"}),
    "unscaled": ("chronological_split", {"split_input": "reduced_latest"}),
    "zscore_scaling": ("zscore_scaling", {"stats_input": "unscaled"}),
    "preprocess_station_splits": (
        "preprocess_station_splits",
        {"scale_input": "unscaled", "scale_stats": "zscore_scaling"},
    ),
    "next_hour_target": ("next_hour_target", {"target_input": "preprocess_station_splits"}),
    "persistence_baseline_metrics": ("persistence_baseline_metrics", {"metrics_input": "next_hour_target"}),
    "curve_metrics": ("curve_metrics", {"curve_input": "next_hour_target"}),
    "series_extent": ("series_extent", {"extent_input": "preprocess_station_splits"}),
    "class_counts": ("class_counts", {"counts_input": "preprocess_station_splits"}),
}


def _template(file: str) -> Template:
    return Template((_DIR / f"{file}.sql").read_text())


def _order(name: str, seen: list[str]) -> None:
    if name in seen or name not in RECIPES:
        return
    for upstream in RECIPES[name][1].values():
        _order(upstream, seen)
    seen.append(name)


def reference_sql(name: str) -> str:
    """One DuckDB statement computing step `name` from the input-table views."""
    if name not in RECIPES:
        raise KeyError(name)
    steps: list[str] = []
    _order(name, steps)
    ctes = []
    for step in steps:
        file, mapping = RECIPES[step]
        body = _template(file).substitute(mapping).strip().rstrip(";")
        ctes.append(f'"{step}" AS (\n{body}\n)')
    return "WITH " + ",\n".join(ctes) + f'\nSELECT * FROM "{name}"'


def available() -> list[str]:
    """Names of the queries that have reference SQL (internal steps excluded)."""
    internal = {"split_all", "grid_latest", "interp_latest", "clean_latest", "reduced_latest", "unscaled"}
    return [n for n in RECIPES if n not in internal]
