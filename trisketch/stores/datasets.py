"""Storage for simple graphs loaded from edge files, so that repeated counts avoid re-parsing the text."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    url_encode,
)

from trisketch.operators.edge_files import parse_and_persist, skipped_files
from trisketch.operators.edges import canonical_edges, edge_endpoints
from trisketch.plans.combine import add_up, union_by_name
from trisketch.plans.skew import lookup_join
from trisketch.sources.files import join_path
from trisketch.stores.commits import Table, TableSet, latest_by_key

COUNTS = (
    "n_lines",
    "n_rejected",
    "n_self_loops",
    "n_repeats",
    "n_stored",
    "n_vertices",
)
LOADS = Table(
    "loads",
    {"dataset": "STRING", **dict.fromkeys(COUNTS, "BIGINT"), "load_id": "STRING"},
    latest_by_key("dataset"),
)
EDGES = Table("edges", {"dataset": "STRING", "u": "BIGINT", "v": "BIGINT"})
QUARANTINE = Table(
    "quarantine",
    {"dataset": "STRING", "file_name": "STRING", "line": "STRING", "problem": "STRING"},
)


def _encode_partition_value(dataset: Column) -> Column:
    """Encode a dataset name as a path-safe partition value, even if the name is empty or non-ASCII."""
    return concat(url_encode(dataset), lit(".graph"))


class DatasetStore:
    """Edges and quarantined lines, partitioned by load and dataset.

    A load becomes visible when its summary is committed. It replaces the datasets it contains and
    leaves the others unchanged. Partitions from superseded loads are no longer read, but are not deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._tables = TableSet(spark, root, [LOADS])

    def load(
        self, lines_df: DataFrame, listing_df: DataFrame | None = None
    ) -> DataFrame:
        """Load ``dataset, file_name, line`` rows and return the ``summary`` of their datasets.

        Pass the output of ``list_datasets`` as ``listing_df`` to also load empty datasets and quarantine skipped files.
        """
        load_id = uuid.uuid4().hex
        parsed = parse_and_persist(lines_df)
        listed_dfs, skipped_dfs = (
            ([], [])
            if listing_df is None
            else ([listing_df.select("dataset")], [skipped_files(listing_df)])
        )
        self._write(
            QUARANTINE,
            load_id,
            union_by_name(
                parsed.frame.filter(col("problem").isNotNull()), *skipped_dfs
            ),
        )
        edges_df = self._write(
            EDGES, load_id, canonical_edges(parsed.frame, ["dataset"])
        )

        line_counts_df = parsed.frame.groupBy("dataset").agg(
            count("*").alias("n_lines"),
            count("problem").alias("n_rejected"),
            count_if(col("u") == col("v")).alias("n_self_loops"),
        )
        graph_counts_df = (
            edge_endpoints(edges_df, ["dataset"])
            .groupBy("dataset")
            .agg(
                expr("count(*) div 2").alias("n_stored"),
                count_distinct("vertex").alias("n_vertices"),
            )
        )
        summary_df = add_up(
            ["dataset"], line_counts_df, graph_counts_df, *listed_dfs
        ).withColumns(
            {
                "n_repeats": expr("n_lines - n_rejected - n_self_loops - n_stored"),
                "load_id": lit(load_id),
            }
        )
        with self._tables.commit() as commit:
            summary_df = commit.write(LOADS, summary_df).frame
        parsed.discard()
        return summary_df.drop("load_id")

    def summary(self) -> DataFrame:
        """Return one row of counts per dataset, where ``n_lines = n_rejected + n_self_loops + n_repeats + n_stored``."""
        return self._tables.read(LOADS).drop("load_id")

    def edges(self, dataset: str | None = None) -> DataFrame:
        """Return ``dataset, u, v`` with ``u < v``. If ``dataset`` is given, only its partition is read."""
        return self._current(EDGES, dataset)

    def quarantine(self, dataset: str | None = None) -> DataFrame:
        """Return the raw malformed lines as ``dataset, file_name, line, problem``."""
        return self._current(QUARANTINE, dataset)

    def _write(self, table: Table, load_id: str, df: DataFrame) -> DataFrame:
        path = join_path(self._root, table.name, f"load_id={load_id}")
        output_df = table.conform(df).withColumn(
            "folder", _encode_partition_value(col("dataset"))
        )
        output_df.write.partitionBy("folder").parquet(path)
        return self._read(table, path)

    def _read(self, table: Table, path: str) -> DataFrame:
        return self._spark.read.schema(
            f"{table.schema}, load_id STRING, folder STRING"
        ).parquet(path)

    def _current(self, table: Table, dataset: str | None) -> DataFrame:
        loads_df = self._tables.read(LOADS).select("dataset", "load_id")
        if dataset is not None:
            loads_df = loads_df.filter(col("dataset") == dataset)
        n_loads, load_id = loads_df.agg(count("*"), F.max("load_id")).first()
        if not n_loads:
            return table.read(self._spark, [])
        df = self._read(table, join_path(self._root, table.name))
        if dataset is None:
            df = lookup_join(df, loads_df, ["dataset", "load_id"], n_loads, "left_semi")
        else:
            df = df.filter(
                (col("load_id") == load_id)
                & (col("folder") == _encode_partition_value(lit(dataset)))
            )
        return df.select(*table.columns)
