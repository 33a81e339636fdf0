"""Reference SQL that defines the expected query results independently of the Spark code.

Each statement is a DuckDB query in a ``.sql`` file next to the code it specifies. A ``{{name}}``
placeholder includes another SQL file, which can reference the enclosing query's CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    template = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{load_sql(match[1])}", template)
