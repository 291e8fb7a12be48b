"""Reference DuckDB SQL definitions that specify each query's expected result.

Each package keeps these definitions in its `sql` folder, one SELECT per file. They are written for
clarity, not for scale, and the tests validate the Spark jobs against them. Directives at the top of
a file declare the other definitions it depends on, optionally substituting some of their input
tables:

    -- uses: silver_clean_admissions, patient_sequence_keys
    -- uses: gold_hospital_analytics(patient_history = silver_scd2_merge) as merged_mart
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?:\((.*?)\))?(?: as (\w+))?")
_SUBSTITUTION_PATTERN = re.compile(r"(\w+) = (\w+)")


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, including shared intermediate steps."""
    return set(_SQL_FILES)


def sql_definition(name: str) -> str:
    """Return the definition `name` as a single statement, with its dependencies as CTEs."""
    return _build_statement(_resolve_dependencies(name), name)


def _build_statement(ctes: dict[str, str], name: str) -> str:
    clauses = ",\n".join(f"{alias} AS (\n{query}\n)" for alias, query in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the CTEs for a definition and its dependencies, in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    ctes: dict[str, str] = {}
    for dep, substitutions, alias in _DEPENDENCY_PATTERN.findall(
        ", ".join(_USES_DIRECTIVE_PATTERN.findall(sql))
    ):
        input_ctes = {}
        for table, source in _SUBSTITUTION_PATTERN.findall(substitutions):
            ctes |= {} if source in ctes else _resolve_dependencies(source)
            input_ctes[table] = f"SELECT * FROM {source}"
        ctes |= (
            {alias: _build_statement(input_ctes | _resolve_dependencies(dep), dep)}
            if alias
            else _resolve_dependencies(dep)
        )
    return ctes | {name: sql}
