"""Reference implementations of the queries in plain DuckDB SQL over the source tables.

Each package keeps these statements in its ``sql`` directory. They use simple windows and joins and
are not optimized for scale, so they serve as both a readable specification and a test oracle.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return every SQL statement by name, with its ``-- uses:`` dependencies prepended as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte_name
                        for dep in direct_deps
                        for cte_name in resolve_dependencies(dep)
                    ),
                    name,
                ]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
