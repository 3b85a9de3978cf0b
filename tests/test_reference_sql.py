"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import diff_rows, duck_over, rows_of_duckdb, rows_of_spark
from tidemart.operators import analytics, behaviour, bi, core, history, marts, phrases, staging, trade

CASES = []
for module, sqls in [(staging, staging.STAGING_SQL), (core, core.CORE_SQL),
                     (marts, marts.MART_SQL), (bi, bi.BI_SQL), (bi, bi.TOP_SQL),
                     (analytics, analytics.ANALYTICS_SQL),
                     (behaviour, behaviour.BEHAVIOUR_SQL), (history, history.HISTORY_SQL),
                     (trade, trade.TRADE_SQL), (phrases, phrases.PHRASE_SQL)]:
    for name, sql in sqls.items():
        CASES.append((module, name, sql))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, module, name, sql):
    root = f"{data_dir}/{folder}"
    con = duck_over(root)
    ours = rows_of_spark(getattr(module, name)(spark, root))
    reference = rows_of_duckdb(con, sql)
    only_ours, only_reference = diff_rows(ours, reference)
    assert not only_ours and not only_reference, (only_ours, only_reference)
    assert len(ours) == len(reference)
