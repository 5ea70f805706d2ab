"""Deterministic shuffling, train/test splits and cross-validation folds.

Rows are shuffled by sorting on a seeded hash of their unique ID. Unlike ``rand``, this does not
depend on partitioning or task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, struct, substring

from riskframe.operators.ranking import global_rank

SEED = 42
TRAIN_FRACTION = 0.7

# Each iteration of the prefix search collects counts for at most 16 ** 3 hash prefixes.
_DIGITS_PER_STEP = 3
_HASH_DIGITS = 32


def shuffle_key(id_col: str, seed: int = SEED) -> Column:
    """Return the MD5 hex digest of ``<seed>:<id>``."""
    return md5(concat(lit(f"{seed}:"), col(id_col).cast("string")))


def shuffle_order(id_col: str, seed: int = SEED) -> list[Column]:
    return [shuffle_key(id_col, seed), col(id_col)]


def shuffle(df: DataFrame, id_col: str, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_rank``, a random permutation of 1 to n."""
    keyed_df = df.withColumn("_shuffle_key", shuffle_key(id_col, seed))
    return global_rank(keyed_df, ["_shuffle_key", id_col], "shuffle_rank").drop(
        "_shuffle_key"
    )


def fold_number(id_col: str, n_folds: int, seed: int = SEED) -> Column:
    """Assign each row to a fold using the first eight hex digits of its hash."""
    hash_value = conv(substring(shuffle_key(id_col, seed), 1, 8), 16, 10).cast("long")
    return (hash_value % n_folds).cast("int")


def train_size(n_rows: int, fraction: float) -> int:
    """Return the training set size: the floating-point product ``n_rows * fraction``, rounded down."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return int(n_rows * fraction)


def exact_train_test_split(
    df: DataFrame,
    id_col: str,
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    max_sorted_rows: int = 10_000,
) -> tuple[DataFrame, DataFrame]:
    """Split into train (the first ``fraction`` of rows in hash order) and test sets without repartitioning.

    Only the cutoff, the last training row, has to be found. Row counts per hash prefix identify the prefix
    containing it, and that prefix is extended until at most ``max_sorted_rows`` rows remain to be sorted.
    Both sets are then simple filters on the input.
    """
    key = shuffle_key(id_col, seed)
    hashed_ids = df.select(key.alias("key"), col(id_col).alias("id"))
    prefix_counts = _count_by_prefix(hashed_ids, "")
    rank = train_size(sum(count for _, count in prefix_counts), fraction)
    if rank == 0:
        return df.limit(0), df

    prefix, count, rank = _find_prefix_at_rank(prefix_counts, rank)
    while count > max_sorted_rows and len(prefix) < _HASH_DIGITS:
        prefix, count, rank = _find_prefix_at_rank(
            _count_by_prefix(hashed_ids, prefix), rank
        )
    cutoff = (
        hashed_ids.filter(col("key").startswith(prefix))
        .orderBy("key", "id")
        .offset(rank - 1)
        .first()
    )
    is_train = struct(key, id_col) <= struct(
        lit(cutoff.key), lit(cutoff.id).cast(hashed_ids.schema["id"].dataType)
    )
    return df.filter(is_train), df.filter(~is_train)


def _count_by_prefix(hashed_ids: DataFrame, prefix: str) -> list[tuple[str, int]]:
    longer_prefix = substring("key", 1, len(prefix) + _DIGITS_PER_STEP)
    return sorted(
        map(
            tuple,
            hashed_ids.filter(col("key").startswith(prefix))
            .groupBy(longer_prefix)
            .count()
            .collect(),
        )
    )


def _find_prefix_at_rank(
    prefix_counts: list[tuple[str, int]], rank: int
) -> tuple[str, int, int]:
    """Return the prefix containing the row at the 1-based ``rank``, its row count, and the rank within it."""
    for prefix, count in prefix_counts:
        if rank <= count:
            return prefix, count, rank
        rank -= count
    raise RuntimeError("the table lost rows while it was being split")
