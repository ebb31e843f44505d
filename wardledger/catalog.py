"""Registry of the library's queries by name, used by the CLI and for listings.

A query is a public function whose first two parameters are ``spark`` and ``source`` and that
returns a DataFrame. The first line of its docstring is used as its description.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "jobs",
    "audits",
    "analytics",
    "streaming",
    "networks",
    "models",
    "extracts",
)

Query = Callable[..., DataFrame]


@cache
def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by function name, in package order."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"wardledger.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            queries |= {
                name: obj
                for name, obj in members.items()
                if _is_query(obj, module_info.name)
            }
    return queries


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _is_query(obj: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(obj)
        or obj.__module__ != module_name
        or obj.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(obj)
    has_query_params = list(signature.parameters)[:2] == ["spark", "source"]
    return has_query_params and signature.return_annotation in (DataFrame, "DataFrame")
