"""Training job configurations. Files bundled in this package can be loaded by name."""

import json
import tomllib
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import SparkSession

from tillwise.sources.files import Location

Config = Mapping | str


def load_config(spark: SparkSession, config: Config) -> Mapping:
    """Load a TOML, JSON or YAML file, or a bundled configuration such as `churn_logistic`.

    A mapping is returned unchanged.
    """
    if isinstance(config, Mapping):
        return config
    parsers = {
        "toml": tomllib.loads,
        "json": json.loads,
        "yaml": _parse_yaml,
        "yml": _parse_yaml,
    }
    if parse := parsers.get(config.rpartition(".")[2]):
        return parse(Location(spark, config).read_text())
    return tomllib.loads(files(__name__).joinpath(f"{config}.toml").read_text())


def resolve_workspace_path(workspace: str, path: str) -> str:
    """Resolve a relative path against the workspace, leaving absolute paths and URIs unchanged."""
    return path if path.startswith("/") or ":/" in path else f"{workspace}/{path}"


def _parse_yaml(text: str) -> Mapping:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "YAML configurations need PyYAML; TOML and JSON work without it"
        ) from error
    return yaml.safe_load(text)
