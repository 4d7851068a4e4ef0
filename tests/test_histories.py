"""Laws of version histories and of the audit trail."""

import datetime as dt

from claimsight import jobs, schemas
from claimsight.sources.tables import load_tables


def as_text(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None else str(value)


def test_trail_leads_from_the_landed_rows_to_the_applied_ones(spark, small_dir):
    landed, trail = load_tables(spark, small_dir), jobs.change_audit_trail(spark, small_dir).collect()
    assert {row.source_table for row in trail} == set(schemas.FED_TABLES)
    for name in schemas.FED_TABLES:
        key, cols = schemas.PRIMARY_KEY[name], schemas.source_column_names(name)
        texts = lambda rows: {r[key]: {c: as_text(r[c]) for c in cols} | {"_deleted": str(r["_deleted"] is True).lower()} for r in rows}
        state, none = texts(landed[name].collect()), dict.fromkeys([*cols, "_deleted"])
        for row in sorted((r for r in trail if r.source_table == name), key=lambda r: r._seq):
            own = state.setdefault(row.row_key, dict(none))
            assert row.old_value != row.new_value
            own[row.col] = row.new_value
        assert state == texts(jobs.apply_changes(spark, small_dir, name).collect())
