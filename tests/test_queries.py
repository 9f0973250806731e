"""Every job with a plain-SQL statement agrees with it, row for row.

Both sides read the same tables: Spark through the jobs, DuckDB through the
reference statements over views of the same Parquet files. The `odd`
tables add nulls, repeated rows and repeated keys.
"""

import math
import os

import duckdb
import pandas as pd
import pytest

from logweave.plans import queries, reference_sql

TABLES = ["proxy_lines", "web_lines", "flow_files", "client_hosts", "channels", "layouts"]
NAMES = sorted(
    n for n in dir(queries)
    if n.upper() in vars(reference_sql) and callable(getattr(queries, n)) and not n.startswith("_")
)


def _normalise(df: pd.DataFrame) -> list[tuple]:
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for v in row:
            if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA:
                vals.append(None)
            elif isinstance(v, pd.Timestamp):
                vals.append(v.tz_convert("UTC").isoformat() if v.tzinfo else v.tz_localize("UTC").isoformat())
            elif isinstance(v, float):
                vals.append(round(v, 9) if not v.is_integer() else int(v))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, tables, duck, name):
    got = getattr(queries, name)(spark, tables).toPandas()
    expected = duck.execute(getattr(reference_sql, name.upper())).df()
    assert list(got.columns) == list(expected.columns)
    assert _normalise(got) == _normalise(expected)


def test_flagship_totals_are_consistent(spark, tables):
    per_url = queries.bytes_by_url(spark, tables).toPandas()
    total = queries.grand_total_bytes(spark, tables).toPandas()
    assert per_url["bytes"].sum() == total["bytes"].sum()
