"""Reference SQL for validating query results against a second engine.

The statements use the DuckDB dialect and expect each source table as a view of the same name. A
statement includes another through a ``${statement_name}`` placeholder.
"""

from functools import cache
from importlib.resources import files
from string import Template

_OMITTED_KEY_MARKER = "-- All columns but the surrogate key"


def render_statement(name: str) -> str:
    """Render the named statement, recursively expanding its includes."""
    template = _load_templates()[name]
    return template.substitute(
        {include: render_statement(include) for include in template.get_identifiers()}
    )


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_templates()


def omits_surrogate_key(name: str) -> bool:
    """Return whether the statement omits the query's first column, a surrogate key SQL cannot reproduce."""
    return _load_templates()[name].template.startswith(_OMITTED_KEY_MARKER)


@cache
def _load_templates() -> dict[str, Template]:
    return {
        file.name.removesuffix(".sql"): Template(
            file.read_text(encoding="utf-8").strip()
        )
        for folder in (files(__package__) / "sql").iterdir()
        for file in folder.iterdir()
    }
