"""Write results in JSON Lines format."""

from pyspark.sql import DataFrame

from ratinglens.sources.store import Store


def publish_json(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Replace the store's contents with ``df`` as JSON, keeping null fields, and read the result back.

    Variant columns are written as nested JSON and read back as JSON strings.
    """
    with store.snapshot() as commit:
        df.write.json(commit.path(table), ignoreNullFields=False)
    cast_df = df.withColumns(
        {
            name: df[name].cast("string")
            for name, dtype in df.dtypes
            if dtype == "variant"
        }
    )
    return store.spark.read.json(
        store.locations(table), cast_df.schema, mode="FAILFAST"
    )
