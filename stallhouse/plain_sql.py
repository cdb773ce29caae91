"""Reference implementations of the queries in plain single-node SQL for DuckDB.

Each package keeps these statements in its `sql` folder, one file per result. They are not designed
to scale and share no code with the Spark jobs that are tested against them. A statement may select
from a source table or from another statement, referenced by its file name.

DuckDB divides decimals as doubles. Exact quotients therefore use integer division with one extra
digit of precision, which `round` then removes.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(extra_folders: Iterable[Path] = ()) -> dict[str, str]:
    """Load all SQL statements by name, each with its dependencies included as CTEs."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    files = [file for folder in folders for file in folder.glob("*.sql")]
    sql_by_name = {file.stem: file.read_text("utf-8") for file in files}

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = {
            table
            for table in _TABLE_REFERENCE_PATTERN.findall(sql_by_name[name])
            if table in sql_by_name
        }
        return list(
            dict.fromkeys(
                [
                    *(
                        n
                        for dep in sorted(direct_deps)
                        for n in resolve_dependencies(dep)
                    ),
                    name,
                ]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})" for dep in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
