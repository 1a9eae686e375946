"""Table definitions read from DDL scripts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TABLES_TYPE = ("array<struct<table_name:string,primary_key:array<string>,"
               "columns:array<struct<column_name:string,column_type:string,required:boolean>>>>")

COMMENT_OR_TEXT = re.compile(r"--[^\n]*|'(?:[^']|'')*'")
CREATE_TABLE = re.compile(r"\bCREATE\s+TABLE\s+(\w+)\s*\(", re.I)
CONSTRAINT = re.compile(r"(?:CONSTRAINT\b|PRIMARY\s+KEY\b|FOREIGN\s+KEY\b|UNIQUE\b|CHECK\b)", re.I)
KEY_COLUMNS = re.compile(r"\bPRIMARY\s+KEY\s*\(([^)]*)\)", re.I)
COLUMN = re.compile(r"""("[^"]+"|`[^`]+`|\w+)\s+(\w+\s*(?:\([^)]*\))?)(.*)""", re.S)


def _entries(script: str, start: int) -> list[str] | None:
    """The comma-separated entries from ``start`` to its closing parenthesis; None if that is missing."""
    depth, begin, found = 0, start, []
    for mark in re.compile(r"[(),]").finditer(script, start):
        if mark[0] == "(":
            depth += 1
        elif depth and mark[0] == ")":
            depth -= 1
        elif not depth:
            found.append(script[begin:mark.start()].strip())
            begin = mark.end()
            if mark[0] == ")":
                return found
    return None


def table_definitions(script: str | None) -> list[tuple]:
    """Every ``CREATE TABLE name (...)`` of a script in order: its name, primary key and columns.

    Comments and the contents of quoted texts are ignored, constraints are no columns, and a definition without an
    end is left out.
    """
    script = COMMENT_OR_TEXT.sub(lambda m: "" if m[0].startswith("--") else "''", script or "")
    tables = []
    for start in CREATE_TABLE.finditer(script):
        key, columns = [], {}
        for entry in _entries(script, start.end()) or []:
            if CONSTRAINT.match(entry):
                key += [part.split()[0].strip('"`') for m in KEY_COLUMNS.finditer(entry) for part in m[1].split(",") if part.strip()]
            elif column := COLUMN.match(entry):
                name, rules = column[1].strip('"`'), " ".join(column[3].upper().split())
                if re.search(r"\bPRIMARY KEY\b", rules):
                    key.append(name)
                columns[name.lower()] = (name, "".join(column[2].upper().split()), bool(re.search(r"\bNOT NULL\b", rules)))
        keyed = {name.lower() for name in key}
        if columns:
            tables.append((start[1], key, [(name, kind, required or name.lower() in keyed) for name, kind, required in columns.values()]))
    return tables


def _definitions(scripts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in scripts:
        yield batch.map(table_definitions)


def tables_of(script: Column | str) -> Column:
    """The table definitions of a column of scripts."""
    return F.pandas_udf(_definitions, TABLES_TYPE)(script)
