"""Reference SQL of the jobs, kept as ``.sql`` files beside the job code.

Each file states in plain SQL, over the raw tables by name, what one job
returns; the test suite runs it in an embedded SQL engine and compares.
A file may reuse another file's query by naming it as ``@name@``; the
reference is replaced by that query in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"@([a-z0-9_]+)@")


def reference_sql(name: str) -> str:
    """The reference SQL of ``name`` with every ``@other@`` expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _REF.sub(lambda m: f"({reference_sql(m.group(1))})", text).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
