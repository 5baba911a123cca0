"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

These statements are written for clarity, not for scale. The tests compare job output against them.
A ``$name`` placeholder expands to the statement of that name, as a subquery.
"""

from importlib import resources
from string import Template


def has_statement(name: str) -> bool:
    """Return whether the named SQL statement exists. Fitted models and estimates have none."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding its placeholders into subqueries."""
    template = Template(
        resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )
    return template.substitute(
        {
            placeholder: f"(\n{load_statement(placeholder)})"
            for placeholder in template.get_identifiers()
        }
    )
