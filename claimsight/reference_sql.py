"""Reference SQL statements kept beside the queries they state.

Some queries carry an independent statement of their result in DuckDB's SQL dialect
(a ``<query>.sql`` file next to the query's code).  The statements read the landed
tables as relations named after them and are used to test the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("claimsight.plans", "claimsight.operators", "claimsight.sources",
             "claimsight.streaming")


def _read(name: str) -> str:
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """Text of the reference statement of query ``name``, as one self-contained query.

    A statement may start with a ``-- uses: a, b`` line naming other statements it reads
    as relations; those are inlined as common table expressions in front of it.
    """
    body = _read(name)
    uses: list[str] = []
    for line in body.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    if not uses:
        return body
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    rest = "\n".join(lines).strip()
    ctes = ",\n".join(f"{u} AS (\n{reference_sql(u)}\n)" for u in uses)
    if rest[:4].upper() == "WITH":
        return f"WITH {ctes},\n{rest[4:].lstrip()}"
    return f"WITH {ctes}\n{rest}"


def available() -> list[str]:
    """Names of all queries that have a reference statement."""
    out = []
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out.append(f.name[:-4])
    return sorted(out)
