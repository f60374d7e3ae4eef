"""The lenient parsers against a plain-Python statement of the same rules, on
thousands of generated strings."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from ordermart.functions import parsing

ALPHABET = "0123456789  ..--++eEx,T:Z/"


def _py_status(s):
    if s is None:
        return None
    m = re.fullmatch(r"\s*([+-]?\d+)(\.\d+)?\s*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def _py_number(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


def _py_instant(s):
    if s is None:
        return None
    t = s.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:([ T])(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?)?", t)
    if not m or (m.group(8) and m.group(4) != "T"):
        return None
    y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    h, mi, se = (int(m.group(i)) if m.group(i) else 0 for i in (5, 6, 7))
    try:
        local = dt.datetime(y, mo, d, h, mi, se, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    off = m.group(8)
    if off and off != "Z":
        sign = -1 if off[0] == "-" else 1
        local -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return int(local.timestamp())


def _strings(n, seed):
    rnd = random.Random(seed)
    out = [None, "", " ", "03", " 3 ", "2.7", "2.", "1e2", "-0", "+5.50", "99999999999"]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 8))))
    for _ in range(n):
        y, mo, d = rnd.randint(1999, 2030), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        form = rnd.choice(["{y:04d}-{mo:02d}-{d:02d}", "{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
                           "{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}Z",
                           "{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{sg}{oh:02d}:{om:02d}",
                           " {y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d} ",
                           "{mo:02d}/{d:02d}/{y:04d}"])
        out.append(form.format(y=y, mo=mo, d=d, h=h, mi=mi, s=s, sg=rnd.choice("+-"),
                               oh=rnd.randint(0, 14), om=rnd.choice([0, 30, 45])))
    return out


def test_parsers_match_python_rules(spark):
    values = _strings(1500, 7)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", parsing.status_code("s").alias("code"),
                     parsing.parse_number("s").alias("num"),
                     F.unix_seconds(parsing.order_instant("s")).alias("secs")).collect()
    for r in rows:
        s = values[r.i]
        assert r.code == _py_status(s), s
        assert r.num == _py_number(s), s
        assert r.secs == _py_instant(s), s


def test_duckdb_twins_match_spark(spark):
    import duckdb

    values = _strings(800, 11)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("CREATE TABLE t (i INTEGER, s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    want = {r[0]: r[1:] for r in con.execute(
        f"SELECT i, {parsing.status_code_sql('s')}, {parsing.parse_number_sql('s')}, "
        f"CAST(epoch({parsing.order_instant_sql('s')}) AS BIGINT) FROM t").fetchall()}
    df = spark.createDataFrame(list(enumerate(values)), "i int, s string")
    for r in df.select("i", parsing.status_code("s"), parsing.parse_number("s"),
                       F.unix_seconds(parsing.order_instant("s"))).collect():
        assert tuple(r)[1:] == want[r[0]], values[r[0]]
