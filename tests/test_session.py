from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskpanel.session import ROW_GROUP_BYTES, stored


def test_row_groups_do_not_grow_with_the_table(spark):
    noise = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)), 512) for i in range(8)])
    kept = stored(spark.range(60_000).coalesce(1).select("id", noise.alias("text")), "noise")
    (file,) = (Path(p.removeprefix("file:").replace("///", "/")) for p in kept.inputFiles())
    groups = pq.ParquetFile(file).metadata
    sizes = [groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)]
    assert sum(sizes) > 3 * ROW_GROUP_BYTES
    assert max(sizes) < 1.5 * ROW_GROUP_BYTES
