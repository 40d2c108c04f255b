"""Test that stored hexadecimal keys compress to just over half their length."""

from pathlib import Path
from urllib.parse import urlsplit

from orderloom.sources.streams import stream_parquet
from orderloom.storage.scratch import materialize
from orderloom.storage.table import Table
from orderloom.streaming.stream_table import StreamTable


def test_all_table_types_store_hashed_key_in_under_40_bytes(spark, tmp_path):
    keys_df = spark.range(5000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS key"
    )
    table = Table(spark, f"{tmp_path}/table").replace(keys_df)
    stream_table = StreamTable(spark, f"{tmp_path}/log").append(
        stream_parquet(spark, *table.paths())
    )
    for df in (table.read(), stream_table.read(), materialize(keys_df, "keys")):
        files = [Path(urlsplit(file).path) for file in df.inputFiles()]
        assert 32 * 5000 < sum(file.stat().st_size for file in files) < 40 * 5000
