"""Reference SQL that defines the expected output of jobs with exact results.

Each definition is the file `<job>.sql` next to the job's module. It is written for DuckDB, over
views named after the export tables, and favors clarity over scalability.
The tests compare every job with its definition.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
# A `-- with: name` directive includes the shared common table expressions from `_name.sql`.
INCLUDE_PATTERN = re.compile(r"^-- with: (\w+)\n", re.MULTILINE)


def load_sql_definitions() -> dict[str, str]:
    """Return the SQL statements by job name, with includes expanded."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(PACKAGE_DIR.glob("*/*.sql"))
    }
    return {
        name: INCLUDE_PATTERN.sub(lambda match: sql_by_name[f"_{match[1]}"], sql)
        for name, sql in sql_by_name.items()
        if not name.startswith("_")
    }
