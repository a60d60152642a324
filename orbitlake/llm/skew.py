"""Group aggregation for skewed data, where one key may account for a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, explode, expr, lit, pmod, xxhash64

_NUM_SALTS = 64


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row and keep the groups that satisfy `having`.

    A window function would send all rows of a hot key to one task. Instead, this uses partial
    aggregation before the shuffle and attaches the results with a salted join. Both sides of the
    join are reshuffled, so adaptive query execution (AQE) can split skewed partitions further.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(_NUM_SALTS)).cast("int")
    )
    used_salts = F.filter(
        lit(list(range(_NUM_SALTS))), lambda salt: bit_get("salts", salt) == 1
    )
    aggregated_df = (
        salted_df.groupBy(key)
        .agg(
            expr("bit_or(shiftleft(1L, salt))").alias("salts"),
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        )
        .filter(having)
        .select(key, explode(used_salts).alias("salt"), *aggregates)
    )
    return salted_df.join(aggregated_df, [key, "salt"]).drop("salt")
