"""Load the DuckDB reference queries that compute each job's expected result independently of Spark."""

import re
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(table|result) (\w+)\}\}")
# DuckDB may optimise isnan() away based on Parquet statistics, which ignore NaN, so compare as text instead.
_NAN_TO_NULL_SQL = "(SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan', NULL, COLUMNS(*)) FROM {})"


def load_check_sql(name: str, root_dir: Path = Path(__file__).parent.parent) -> str:
    """Load the query from the unique ``<name>.sql`` under ``root_dir`` and expand its placeholders.

    ``{{table x}}`` expands to table x with NaN replaced by NULL, and ``{{result x}}`` to the query in x.sql.
    """
    paths = list(root_dir.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise LookupError(
            f"Expected one {name}.sql below {root_dir}, but found {len(paths)}"
        )

    def expand_placeholder(placeholder: re.Match) -> str:
        kind, ref_name = placeholder.groups()
        return (
            _NAN_TO_NULL_SQL.format(ref_name)
            if kind == "table"
            else f"({load_check_sql(ref_name, root_dir)})"
        )

    return _PLACEHOLDER.sub(expand_placeholder, paths[0].read_text(encoding="utf-8"))
