"""Jobs over a source folder, each taking (spark, base) and returning a DataFrame.

Where a job's result can be stated in plain SQL, the statement sits beside
the job as ``<name>.sql`` and serves as an independent check of it.
"""

from __future__ import annotations

import re
from importlib import resources

INCLUDED = re.compile(r"\{([a-z_]\w*)(?: until (\S+))?\}")


def sql_text(name: str) -> str:
    """The SQL statement stored beside the jobs as ``<name>.sql``."""
    return complete(resources.files(__package__).joinpath(f"{name}.sql").read_text())


def complete(statement: str) -> str:
    """``statement`` with other jobs' statements in the place of their names in braces.

    ``{fact_order_snapshot until 2023-06-30}`` is that job's statement over the orders,
    invoices and payments dated up to then.
    """
    def query(found: re.Match) -> str:
        inner = sql_text(found[1])
        if found[2] is None:
            return inner
        dated = ("customer_orders", "invoices", "payments")
        seen = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE date <= DATE '{found[2]}')" for t in dated)
        return f"WITH {seen} SELECT * FROM ({inner})"

    return INCLUDED.sub(query, statement)
