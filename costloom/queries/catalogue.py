"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect

from costloom.queries import (
    currencies,
    indicators,
    ledger,
    models,
    quality,
    reports,
    streams,
    uploads,
    views,
)

QUERIES = {
    name: function
    for module in (
        ledger,
        uploads,
        currencies,
        views,
        indicators,
        reports,
        quality,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}
