"""Versions of a store: consistent, complete, and visible all at once."""

import os

import pytest

from courtside.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS, check_foreign_keys
from courtside.schema import TABLE_SCHEMAS
from courtside.sources.tables import create_tables, read_table


def _expected(tables):
    """Rows left out, by dropping rows until nothing changes."""
    rows = {n: [r.asDict() for r in df.collect()] for n, df in tables.items()}
    gone = set()
    while True:
        keys = {n: {r[PRIMARY_KEYS[n]] for r in rows[n]} for n in rows}
        bad = {(c, r[PRIMARY_KEYS[c]]) for c, column, parent, _ in FOREIGN_KEYS for r in rows[c] if r[column] is not None and r[column] not in keys[parent]}
        events = {key for table, key in bad if PRIMARY_KEYS[table] == "eventId"}
        bad |= {(n, i) for n in rows if PRIMARY_KEYS[n] == "eventId" for i in events & keys[n]}
        if not bad:
            return gone
        gone |= bad
        rows = {n: [r for r in rows[n] if (n, r[PRIMARY_KEYS[n]]) not in bad] for n in rows}


def test_declared_tables_in_the_catalog(spark, tmp_path):
    made = create_tables(spark, str(tmp_path), database="declared")
    try:
        create_tables(spark, str(tmp_path), database="declared")  # existing tables stay
        assert len(made) >= 15
        for name in made:
            declared = [(f.name, f.dataType.simpleString()) for f in TABLE_SCHEMAS[name].fields]
            described = spark.sql(f"DESCRIBE declared.{name}").collect()
            assert [(r.col_name, r.data_type) for r in described] == declared and spark.table(f"declared.{name}").isEmpty()
        spark.range(3).selectExpr("id teamId", "'x' teamName").write.insertInto("declared.team")
        assert read_table(spark, str(tmp_path), "team").count() == 3
    finally:
        spark.sql("DROP DATABASE declared CASCADE")
