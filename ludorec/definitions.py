"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries deliberately favour clarity over speed: they document each result, and the tests check
the Spark jobs against them. A job's query is ``sql/<job>.sql`` in the job's package. A ``$name``
placeholder expands to another job's query or to ``plans/sql/views/<name>.sql``.
"""

from importlib.resources import files
from string import Template

_PACKAGE = files("ludorec")
_SQL_DIRS = ("plans/sql", "streaming/sql", "plans/sql/views")


def load_sql_definition(name: str) -> str:
    """Load the SQL for a job or view, recursively inlining its dependencies as subqueries."""
    for sql_dir in _SQL_DIRS:
        path = _PACKAGE.joinpath(f"{sql_dir}/{name}.sql")
        if path.is_file():
            template = Template(path.read_text(encoding="utf-8"))
            views = {
                view: f"(\n{load_sql_definition(view)})"
                for view in template.get_identifiers()
            }
            return template.substitute(views)
    raise KeyError(f"{name} has no SQL definition")


def list_sql_jobs() -> list[str]:
    """List the jobs with a SQL definition. Model-based, random and approximate jobs have none."""
    names = (
        path.name
        for sql_dir in _SQL_DIRS[:2]
        for path in (_PACKAGE / sql_dir).iterdir()
    )
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))
