"""Parse model config files, which define a model's tables in TOML or YAML.

Table settings are merged in increasing order of precedence: ``defaults``, the table's ``group``,
then the table itself. The README lists every setting.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from importlib.resources.abc import Traversable
from pathlib import Path
from types import UnionType
from typing import Any

from monthmill.functions.calendar import months_ending
from monthmill.functions.months import MONTH
from monthmill.plans.abt import base_table_build
from monthmill.plans.audiences import audience_build, audience_table_name
from monthmill.plans.build import DEFAULT_AUDIENCE, TableBuild
from monthmill.plans.periods import RunDates
from monthmill.plans.queries import OnePassSql, SqlTemplate
from monthmill.sources.formats import Storage
from monthmill.sources.layouts import Layout
from monthmill.tables.catalog import OVERWRITE
from monthmill.tables.table import Table
from monthmill.tables.warehouse import Warehouse

type Settings = Mapping[str, Any]

# Default table settings, used unless a config layer overrides them.
DEFAULTS: Settings = {
    "format": "parquet",
    "compression": "snappy",
    "mode": OVERWRITE,
    "partition_by": [MONTH],
    "partition_types": {},
    "partitions_values": [],
    "columns": {},
    "description": "",
    "comments": {},
    "params": {},
    "one_pass": False,
    "drop_other_months": False,
    "sources": {},
    "source_columns": {},
    "inputs": {},
    "optional_inputs": {},
    "arrivals": {},
    "after": [],
    "reads_months": {},
    "audiences": [],
    "overrides": {},
    "features": [],
    "flag_presence": False,
}

# Supported settings and their types for tables, audiences and top-level sections.
_TABLE_SETTINGS = {name: type(value) for name, value in DEFAULTS.items()} | {
    "compression": str | None,
    "group": str,
    "periods": list,
    "trailing_months": int,
    "sql": str,
    "database": str,
    "source_database": str,
    "location": str,
    "population": str,
    "entity": list,
}
_AUDIENCE_SETTINGS = {
    name: _TABLE_SETTINGS[name]
    for name in ("format", "compression", "description", "partitions_values")
}
_SECTIONS = {
    "reference_date": int | str,
    "process_date": int | str,
    "naming": dict,
    "defaults": dict,
    "groups": dict,
    "audiences": dict,
    "tables": dict,
    "base_tables": dict,
}
_NAME_PARTS = {"namespace": str, "model": str, "version": int | str}


def read_model_file(path: str | Traversable) -> dict[str, Any]:
    """Parse a TOML or YAML model file. YAML requires PyYAML."""
    source = Path(path) if isinstance(path, str) else path
    text = source.read_text(encoding="utf-8")
    if not source.name.endswith((".yml", ".yaml")):
        return tomllib.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            f"Reading {path} needs PyYAML; install it or use TOML"
        ) from error
    return yaml.safe_load(text)


def model_builds(model: Settings, warehouse: Warehouse) -> list[TableBuild]:
    """Return the builds for a model's primary tables, their audiences and its base tables.

    Every base table depends on all primary tables succeeding. An invalid config, including a
    misspelt setting, raises ``ValueError``.
    """
    _validate_settings(model, _SECTIONS, "the model")
    _validate_settings(model.get("naming", {}), _NAME_PARTS, "naming")
    dates = (
        _get_required(model, key, "the model")
        for key in ("reference_date", "process_date")
    )
    parser = _ModelConfigParser(model, warehouse, RunDates(*dates))
    primary_builds: dict[str, TableBuild] = {}
    for alias, table_settings in model.get("tables", {}).items():
        primary_builds |= parser.primary_builds(
            alias, parser.layered(alias, table_settings)
        )
    base_builds = [
        parser.base_build(alias, parser.layered(alias, table_settings), primary_builds)
        for alias, table_settings in model.get("base_tables", {}).items()
    ]
    return [*primary_builds.values(), *base_builds]


@dataclass(frozen=True)
class _ModelConfigParser:
    model: Settings
    warehouse: Warehouse
    run_dates: RunDates

    def layered(self, alias: str, table_settings: Settings) -> Settings:
        defaults = self.model.get("defaults", {})
        group_name = table_settings.get("group", defaults.get("group"))
        group = (
            _get_required(self.model.get("groups", {}), group_name, "groups")
            if group_name
            else {}
        )
        settings = dict(DEFAULTS)
        for layer in (defaults, group, table_settings):
            _validate_settings(layer, _TABLE_SETTINGS, alias)
            settings |= {
                **layer,
                "params": {**settings["params"], **layer.get("params", {})},
            }
            if "partition_types" in layer and "partition_by" not in layer:
                settings["partition_by"] = list(layer["partition_types"])
            if "trailing_months" in layer:
                last_month = self.run_dates.reference_date
                settings["periods"] = months_ending(
                    last_month, layer["trailing_months"]
                )
        return settings

    def primary_builds(self, alias: str, settings: Settings) -> dict[str, TableBuild]:
        table = self.table(alias, settings)
        query = self.query(
            alias, settings, settings.get("source_database", table.database)
        )

        def qualify_names(sources: Settings) -> Settings:
            names = (
                name if "." in name else f"{query.database}.{name}" for name in sources
            )
            return dict(zip(names, sources.values(), strict=True))

        month_columns = settings["inputs"] | settings["optional_inputs"]
        arrivals = {
            name: (
                _get_required(month_columns, name, f"the inputs of {alias}"),
                arrival_col,
            )
            for name, arrival_col in settings["arrivals"].items()
        }
        month_offsets = {
            self.name(upstream): offsets
            for upstream, offsets in settings["reads_months"].items()
        }
        parent = TableBuild(
            table,
            query,
            _get_required(settings, "periods", alias),
            settings["mode"],
            inputs=qualify_names(settings["inputs"]),
            after=list(
                dict.fromkeys([*map(self.name, settings["after"]), *month_offsets])
            ),
            optional_inputs=qualify_names(settings["optional_inputs"]),
            partitions_values=settings["partitions_values"],
            arrivals=qualify_names(arrivals),
            reads_months=month_offsets,
        )
        audiences = [name for name in settings["audiences"] if name != DEFAULT_AUDIENCE]
        _validate_settings(
            settings["overrides"], dict.fromkeys(audiences, dict), f"{alias}.overrides"
        )
        return {alias: parent} | {
            audience_table_name(alias, name): self.audience(
                alias, settings, parent, name
            )
            for name in audiences
        }

    def query(self, alias: str, settings: Settings, database: str) -> SqlTemplate:
        sources = settings["sources"]
        column_mappings = settings["source_columns"]
        _validate_settings(
            column_mappings, dict.fromkeys(sources, dict), f"{alias}.source_columns"
        )
        layouts = [
            Layout(db, f"{db}.{name}", column_mappings.get(db, {}))
            for db, name in sources.items()
        ]
        args = (
            _get_required(settings, "sql", alias),
            database,
            settings["params"],
            self.run_dates,
            layouts,
        )
        if settings["one_pass"]:
            return OnePassSql(*args, settings["drop_other_months"])
        return SqlTemplate(*args)

    def audience(
        self, alias: str, settings: Settings, parent: TableBuild, name: str
    ) -> TableBuild:
        overrides = settings["overrides"].get(name, {})
        _validate_settings(overrides, _AUDIENCE_SETTINGS, f"{alias}.overrides.{name}")
        condition = _get_required(self.model.get("audiences", {}), name, "audiences")
        build = audience_build(parent, name, condition)
        settings = {**settings, **overrides}
        table = self.table(audience_table_name(alias, name), settings)
        return replace(
            build,
            table=replace(table, location=build.table.location),
            partitions_values=settings["partitions_values"],
        )

    def base_build(
        self, alias: str, settings: Settings, primary_builds: Mapping[str, TableBuild]
    ) -> TableBuild:
        build = base_table_build(
            self.table(alias, settings),
            population=_get_required(
                primary_builds, _get_required(settings, "population", alias), "tables"
            ),
            features={
                name: _get_required(primary_builds, name, "tables")
                for name in settings["features"]
            },
            entity=_get_required(settings, "entity", alias),
            flag_presence=settings["flag_presence"],
        )
        return replace(
            build,
            periods=settings.get("periods", build.periods),
            mode=settings["mode"],
            after=[upstream.table.name for upstream in primary_builds.values()],
        )

    def table(self, alias: str, settings: Settings) -> Table:
        name = self.name(alias)
        compression = settings["compression"]
        columns = settings["columns"]
        return Table(
            database=settings.get("database", self.warehouse.database),
            name=name,
            location=settings.get("location", self.warehouse.folder(name)),
            columns=columns and columns | settings["partition_types"],
            partition_by=settings["partition_by"],
            storage=Storage(
                settings["format"], None if compression == "none" else compression
            ),
            description=settings["description"],
            comments=settings["comments"],
        )

    def name(self, alias: str) -> str:
        """Return ``<namespace><model><version>_<alias>``, or the alias if ``naming`` is not set."""
        naming = self.model.get("naming", {})
        prefix = "".join(str(naming.get(part, "")) for part in _NAME_PARTS)
        return f"{prefix}_{alias}" if prefix else alias


def _get_required(section: Settings, key: str, section_name: str) -> Any:
    if key not in section:
        raise ValueError(f"There is no {key!r} in {section_name}")
    return section[key]


def _validate_settings(
    section: Settings, schema: Mapping[str, type | UnionType], section_name: str
) -> None:
    for name, value in section.items():
        if name not in schema:
            raise ValueError(f"Unknown setting {name!r} in {section_name}")
        if not isinstance(value, schema[name]):
            expected_type = getattr(schema[name], "__name__", schema[name])
            raise ValueError(
                f"Setting {name!r} in {section_name} must be {expected_type}, not {value!r}"
            )
