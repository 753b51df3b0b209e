"""A salted join for skewed keys, implemented using only the DataFrame API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target rows per salt value, and the cap on a key's salt values as a multiple of the shuffle partition count.
ROWS_PER_SALT = 128
SALTS_PER_PARTITION = 4
# Limits the broadcast size. Any key beyond this limit has under 1/10,000 of the rows and needs no salting.
MAX_HOT_KEYS = 10_000
# Key counts are estimated from a 1-in-N sample. The estimates affect only partitioning, never the join result.
KEY_SAMPLE_INTERVAL = 16


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    id_column: str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run ``facts_df.join(lookup_df, join_keys, how)`` as a salted inner or left join.

    Fact rows with a hot key are salted by a hash of `id_column`, and the matching lookup rows are replicated for each
    salt value, so `lookup_df` should have few rows per key. Key counts are estimated in an extra pass over `facts_df`,
    or over `counted` if it is given as a cheaper source of the same keys.
    """
    max_salts = SALTS_PER_PARTITION * int(
        facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys_df = F.broadcast(
        (facts_df if counted is None else counted)
        .where(
            F.pmod(F.xxhash64(id_column, *join_keys), F.lit(KEY_SAMPLE_INTERVAL)) == 0
        )
        .groupBy(F.xxhash64(*join_keys).alias("hot_key"))
        .agg((F.count("*") * KEY_SAMPLE_INTERVAL).alias("rows"))
        .where(F.col("rows") > ROWS_PER_SALT)
        .orderBy(F.desc("rows"), "hot_key")
        .limit(MAX_HOT_KEYS)
        .select(
            "hot_key",
            F.least(F.ceil(F.col("rows") / ROWS_PER_SALT), F.lit(max_salts)).alias(
                "lanes"
            ),
        )
    )
    is_hot_key = F.xxhash64(*join_keys) == F.col("hot_key")
    num_salts = F.coalesce("lanes", F.lit(1))
    row_salt = F.pmod(F.xxhash64(id_column), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = facts_df.join(hot_keys_df, is_hot_key, "left").select(
        *facts_df.columns, row_salt.alias("lane")
    )
    replicated_df = lookup_df.join(hot_keys_df, is_hot_key, "left").select(
        *lookup_df.columns, all_salts.alias("lane")
    )
    return salted_df.join(replicated_df, [*join_keys, "lane"], how).drop("lane")
