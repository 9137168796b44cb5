import math

import duckdb


def _plain(v):
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return v.item()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return [_plain(x) for x in (v.tolist() if hasattr(v, "tolist") else v)]
    return v


def _key(row):
    """Sort key that ignores float noise: floats rounded coarsely."""
    def k(v):
        if isinstance(v, float):
            return ("f", "nan" if math.isnan(v) else round(v, 3))
        if isinstance(v, list):
            return ("l", tuple(k(x) for x in v))
        return ("v", repr(v))
    return tuple(k(v) for v in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(float(b)):
            return math.isnan(a) and math.isnan(float(b))
        return math.isclose(a, float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _close(b, a, tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


class Rows(list):
    """Rows that compare equal to other rows up to float tolerance."""

    tol = 1e-9

    def __eq__(self, other):
        if len(self) != len(other):
            return False
        return all(len(a) == len(b) and all(_close(x, y, self.tol) for x, y in zip(a, b)) for a, b in zip(self, other))

    __hash__ = None


def _rows(raw):
    rows = [tuple(_plain(v) for v in r) for r in raw]
    return Rows(sorted(rows, key=_key))


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return _rows([r[c] for c in cols] for r in df.collect())


def duck_rows(sql, data_dir, tables, columns):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return _rows([dict(zip(names, r))[c] for c in columns] for r in res.fetchall())
