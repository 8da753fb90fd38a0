"""Seeded synthetic click logs of any size, in batch or as a stream.

Every column is a hash expression of (seed, row id), so the rows do not depend on how
Spark partitions the range and a retried task regenerates identical data. Each of
``hosts`` load balancers emits clicks 10 ms apart in event time, each shifted back by up
to ``max_jitter_ms`` (the disorder); about ``anonymous_share`` of clicks are anonymous
with a fresh address, the rest come from a churning pool of signed-in logins.
Pages follow the shop's mix: category pages (from a category table), product pages,
blog posts and searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators.encode import click_line

SEARCH_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _h(seed: int, name: str, *cols: Column) -> Column:
    """Non-negative 63-bit hash of the seed, a field name and columns."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(name), *cols)) % F.lit(1 << 62)


def _ipv4(x: Column) -> Column:
    v = F.pmod(x, F.lit(1 << 32))
    return F.concat_ws(".", *[F.shiftrightunsigned(v, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])


def synthetic_clicks(
    ids: DataFrame,
    categories: DataFrame,
    seed: int = 42,
    start_ms: int = 1_775_433_600_000,
    hosts: int = 4,
    n_users: int = 10_000_000,
    pool: int = 50_000,
    churn_every: int = 5_000,
    anonymous_share: float = 0.5,
    max_jitter_ms: int = 60_000,
    host_pattern: str = "lb-%d-of-%d.clicks.example",
) -> DataFrame:
    """Typed clicks for each row id of ``ids`` (column ``id``): ``host, host_sequence, event_ms,
    account_id, user_ip, page, received_at`` plus the raw JSON ``line``.

    ``categories`` (``category_id, name``) supplies category page names; it is small and
    joined by index.
    """
    i = F.col("id")
    seq = F.floor(i / F.lit(hosts)).cast("bigint")
    host_ix = F.pmod(i, F.lit(hosts))
    anonymous = (_h(seed, "anon", i) % F.lit(10_000)) < F.lit(int(anonymous_share * 10_000))
    slot = _h(seed, "slot", i) % F.lit(pool)
    generation = F.floor((seq + slot) / F.lit(churn_every))
    user = _h(seed, "user", slot, generation) % F.lit(n_users)
    jitter = _h(seed, "jitter", i) % F.lit(max_jitter_ms)
    event_ms = F.lit(start_ms) + F.lit(10) * (seq + F.lit(1)) - jitter
    k = _h(seed, "page", i) % F.lit(3_000_000)
    numbered = categories.select(
        (F.row_number().over(Window.orderBy("category_id")) - 1).alias("cat_ix"),
        F.col("name").alias("cat_name"),
    )
    n_cat = numbered.count()
    base = ids.select(
        i.alias("id"),
        F.format_string(host_pattern, host_ix, F.lit(hosts)).alias("host"),
        seq.alias("host_sequence"),
        event_ms.alias("event_ms"),
        F.when(anonymous, F.lit("-1")).otherwise(user.cast("string")).alias("account_id"),
        F.when(anonymous, _ipv4(_h(seed, "anon_ip", i))).otherwise(_ipv4(_h(seed, "ip", user))).alias("user_ip"),
        k.alias("k"),
        (F.pmod(k, F.lit(max(n_cat, 1)))).alias("cat_ix"),
        (event_ms + jitter + _h(seed, "arrival", i) % F.lit(2_000)).alias("received_ms"),
    )
    with_cat = base.join(F.broadcast(numbered), "cat_ix", "left")
    kind = F.pmod(F.col("k"), F.lit(7))
    search = F.concat_ws(
        "+",
        *[F.substring(F.lit(SEARCH_LETTERS * 2), (F.pmod(F.col("k"), F.lit(26)) + F.lit(j * 5 + 1)).cast("int"), 5) for j in range(2)],
    )
    page = (
        F.when(kind <= 1, F.concat(F.lit("/categories/"), F.coalesce(F.col("cat_name"), F.lit("misc"))))
        .when(kind <= 4, F.concat(F.lit("/productDetails/"), F.floor(F.col("k") / 10).cast("string")))
        .when(kind == 5, F.concat(F.lit("/blog/"), F.floor(F.col("k") / 10).cast("string")))
        .otherwise(F.concat(F.lit("/search?q="), search))
    )
    typed = with_cat.select(
        "host", "host_sequence", "event_ms", "account_id", "user_ip", page.alias("page"),
        F.timestamp_millis("received_ms").alias("received_at"),
    )
    return typed.select("*", click_line().alias("line"))


def synthetic_click_stream(spark: SparkSession, categories: DataFrame, rows_per_second: int = 1000, **kwargs) -> DataFrame:
    """The same click model as an unbounded stream driven by the rate source's row ids."""
    ids = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load().select(F.col("value").alias("id"))
    return synthetic_clicks(ids, categories, **kwargs)
