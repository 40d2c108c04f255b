"""Semi and anti joins that filter a large table by key with minimal shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import key_hash_sql

# Broadcasting this many SHA-256 keys takes about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

# Maximum Bloom filter size in 64-bit words, also about 100 MB when broadcast. The false positive
# rate is 3% at 30 million keys.
BLOOM_WORDS = 2**22

# Above this many keys, the Bloom filter's false positive rate would reach one third.
MAX_BLOOM_KEYS = 100_000_000


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    """Return the rows whose key is in ``keys`` (``how="semi"``) or is not (``"anti"``).

    ``key_count`` is an upper bound on the row count of ``keys``. Up to ``MAX_BROADCAST_KEYS``,
    the keys are broadcast and ``df`` is not shuffled. Up to ``MAX_BLOOM_KEYS``, only rows that
    pass a Bloom filter are shuffled for the join. Above that, all rows are shuffled.
    """
    if key_count <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys), keys.columns, how)
    if key_count > MAX_BLOOM_KEYS:
        return df.join(keys.distinct(), keys.columns, how)
    joined = prefilter_by_keys(df, keys).join(keys.distinct(), keys.columns, how)
    return (
        joined
        if how == "semi"
        else joined.unionByName(prefilter_by_keys(df, keys, "anti"))
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, how: str = "semi") -> DataFrame:
    """Return rows whose key may be in ``keys`` (``how="semi"``) or definitely is not (``"anti"``).

    Each key sets three bits in one word of a broadcast Bloom filter. The filter is capped at
    ``BLOOM_WORDS`` words, so additional keys only increase the false positive rate.
    """
    hash_sql = key_hash_sql(keys.columns)
    word_index = F.expr(f"pmod({hash_sql}, {BLOOM_WORDS})")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    all_bits_set = (
        bloom_filter["_bits"].bitwiseOR(F.expr(mask_sql)) == bloom_filter["_bits"]
    )
    return df.join(
        F.broadcast(bloom_filter),
        (bloom_filter["_word"] == word_index) & all_bits_set,
        how,
    )
