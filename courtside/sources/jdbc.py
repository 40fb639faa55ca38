"""Relational database tables through Spark's JDBC source and sink.

Addresses and credentials are arguments. Reads split on a numeric key so a
table is scanned by many tasks instead of one connection; writes batch rows
and, when replacing a table, truncate it so its declared keys and types stay.
The database's JDBC driver must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.offsets import event_ranges


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None, driver: str | None = None, **extra: str) -> dict[str, str]:
    opts = {"url": url, "dbtable": table}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10000,
    predicates: list[str] | None = None,
    **conn: str,
) -> DataFrame:
    """Scan ``table``; with ``partition_column`` and bounds the scan is split into
    ``num_partitions`` range queries on that column, with ``predicates`` into one query for
    each condition. Filters and column selections on the result are pushed into the queries."""
    if predicates is not None:
        properties = {k: v for k, v in jdbc_options(url, table, fetchsize=fetch_size, **conn).items() if k not in ("url", "dbtable")}
        return spark.read.jdbc(url, table, predicates=predicates or ["1 = 0"], properties=properties)
    opts = jdbc_options(url, table, fetchsize=fetch_size, **conn)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            bounds = (
                spark.read.format("jdbc")
                .options(**jdbc_options(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", **conn))
                .load()
                .first()
            )
            lower_bound, upper_bound = bounds["lo"] or 0, bounds["hi"] or 0
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return spark.read.format("jdbc").options(**opts).load()


def read_events_jdbc(spark: SparkSession, url: str, table: str, rows: int = 1_000_000, **conn: str) -> DataFrame:
    """Scan an event table by ranges of about ``rows`` offsets within each topic partition.

    Event ids start with the partition, so equal ranges of ids would leave most tasks empty.
    """
    place = f"FLOOR((eventId - 1) / {1 << 48})"
    ends = f"(SELECT {place} AS part, MIN(eventId) AS first_id, MAX(eventId) AS last_id FROM {table} GROUP BY {place}) AS ends"
    ranges = [(int(r[0]), *((i - 1) % (1 << 48) for i in r[1:])) for r in read_jdbc(spark, url, ends, **conn).collect()]
    return read_jdbc(spark, url, table, predicates=event_ranges(ranges, rows), **conn)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", truncate: bool = True, batch_size: int = 10000, **conn: str) -> None:
    """Write ``df`` to ``table``. ``overwrite`` with ``truncate`` empties the table
    and keeps its definition (keys, defaults, declared types) instead of
    dropping and recreating it."""
    opts = jdbc_options(url, table, batchsize=batch_size, truncate="true" if truncate else "false", **conn)
    df.write.format("jdbc").options(**opts).mode(mode).save()
