"""Reference implementations of the reports, in DuckDB SQL over the raw tables.

The queries favour readability over speed and share nothing with the Spark code; the tests
compare the results of the two. A file may select from any other file by its name.
"""

from __future__ import annotations

import re
from pathlib import Path


class SqlDefinitions:
    """A registry of the ``.sql`` files in this package and any extra folders, keyed by name."""

    def __init__(self, *extra_folders: Path) -> None:
        self._texts = {
            path.stem: path.read_text(encoding="utf-8").strip()
            for folder in (Path(__file__).parent, *extra_folders)
            for path in sorted(folder.glob("*.sql"))
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query that includes its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]}\n)" for cte in self._steps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        """Return the names of the query and its transitive dependencies in topological order."""
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[name])
        dependencies = [
            cte for source in sources if source in self for cte in self._steps(source)
        ]
        return list(dict.fromkeys([*dependencies, name]))
