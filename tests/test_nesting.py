"""Documents nested over several levels as a case's own model says."""

import json

import pytest
from pyspark.sql import functions as F

from docshape.operators.modelling import plan_nesting
from docshape.plans import cases

COLUMNS = {"farm": ["farm", "name"], "barn": ["farm", "barn", "size"], "cow": ["farm", "barn", "cow", "born"], "visit": ["farm", "day"]}
KEYS = {"farm": ["farm"], "barn": ["farm", "barn"], "cow": ["farm", "barn", "cow"], "visit": ["farm", "day"]}
PARENTS = {"barn": "farm", "cow": "barn"}


def _plain(value):
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict().items()}
    return [_plain(v) for v in value] if isinstance(value, list) else value


def test_three_levels_from_the_files_of_a_case(spark, scratch):
    # Case files and rows made up for the test.
    script = ";".join(f"CREATE TABLE {t.upper()} ({', '.join(c + ' INT' for c in columns)}, PRIMARY KEY ({', '.join(KEYS[t])}))"
                      for t, columns in COLUMNS.items())
    model = {"collections": {"farms": {"anchorTable": "FARM"}, "visits": {"anchorTable": "VISIT"}},
             "embedded": {t.upper(): {"embeddedInCollection": "farms", "parentTable": p.upper()} for t, p in PARENTS.items()}}
    spark.createDataFrame([("c", "1", "ddl", script), ("c", "2", "sizing_inputs", json.dumps(model)), ("d", "3", "ddl", "")],
                          "case_name string, path string, kind string, content string").withColumn(
        "modified_at", F.lit("2025-01-01").cast("timestamp")).write.parquet(f"{scratch}/case_files.parquet")
    rows = {
        "farm": [(1, 10), (1, 10), (2, None), (3, 30), (3, 31)],
        "barn": [(1, 2, 5), (1, 1, None), (1, 2, 5), (3, 1, 7), (9, 9, 9)],
        "cow": [(1, 2, n, 2000 + n) for n in range(4)] * 2 + [(1, 7, 1, 1)],
        "visit": [(1, 1), (1, 1), (None, 2)],
    }
    tables = {t: spark.createDataFrame(found, ", ".join(f"{c} int" for c in COLUMNS[t])) for t, found in rows.items()}

    def barns(farm):
        found = []
        for _, barn, size in sorted({r for r in rows["barn"] if r[0] == farm}, key=lambda r: r[1]):
            cows = sorted({r for r in rows["cow"] if r[:2] == (farm, barn)}, reverse=True)
            found.append({"barn": barn, "size": size, "cows_count": len(cows), "cows": [{"cow": c, "born": b} for *_, c, b in cows[:3]]})
        return found

    built = cases.nest_case_tables(spark, scratch, "c", tables, latest={"cow": 3})
    want = [{"farm": farm, "name": name, "barns": barns(farm)} for farm, name in set(rows["farm"])]
    assert sorted(map(_plain, built["farms"].collect()), key=repr) == sorted(want, key=repr)
    assert built["visits"].count() == 2 and sorted(built) == ["farms", "visits"]


@pytest.mark.parametrize("parents,message", [
    ({"barn": "cow", "cow": "barn"}, "no collection leads to the embedded tables barn, cow"),
    ({"visit": "missing"}, "no collection leads to the embedded tables visit"),
    ({"barn": "farm", "visit": "barn"}, "visit does not hold the primary key of barn"),
])
def test_models_that_would_lose_rows(parents, message):
    with pytest.raises(ValueError, match=message):
        plan_nesting({"farms": "farm"}, parents, COLUMNS, KEYS)
