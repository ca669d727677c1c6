"""Shuffling a corpus into shards of equal row counts by a two-pass external shuffle, in DataFrame functions only.

The first pass scatters the records into buckets that fit in memory, by a seeded hash. The second
loads each bucket and shuffles it by Fisher-Yates. The buckets laid end to end are a uniformly
random order of the corpus, which is cut into the shards.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.operators.ordering import with_running_totals
from gaugecast.session import estimate_partitions_for_bytes, get_shuffle_partitions
from gaugecast.sources.storage import materialize_parquet, write_table

BUCKET_BYTES = 2 * 2**20
RECORD_OVERHEAD_BYTES = 64
DUPLICATES_PER_BATCH = 1024


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, even where `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def fisher_yates(size: Column, draw: Callable[[Column], Column]) -> Column:
    """The shuffle of `size` items in which step k = 0, 1, ... swaps places k and `draw(k)` <= k.

    Returns an array of (`item`, `place`). Arrays cannot be changed in place, so instead of copying
    one for each swap, items are followed through the swaps. Item k lands on `draw(k)`. The next
    step that draws this place moves the item to that step's own place, and so on until its place is
    drawn no more. Sorting the draws finds those steps and pointer doubling follows them, in
    O(n log n) time.
    """
    size = size.cast("long")
    steps = F.sequence(F.lit(0).cast("long"), size - 1)
    base = size + 1

    def place(hit: Column) -> Column:
        return _int_div(hit, base)

    def step(hit: Column) -> Column:
        return hit % base

    # Each place with the steps that draw it, in order, closed by the step `size`, which never comes.
    all_hits = F.sort_array(
        F.flatten(
            F.transform(steps, lambda k: F.array(draw(k) * base + k, k * base + size))
        )
    )

    def resting_places(moves: Column) -> Column:
        firsts = F.filter(
            moves,
            lambda hit, index: ~place(F.get(moves, index - 1)).eqNullSafe(place(hit)),
        )
        onward = F.transform(
            firsts,
            lambda hit: F.when(step(hit) < size, step(hit)).otherwise(place(hit)),
        )
        doublings = F.sequence(F.lit(1), F.ceil(F.log2(base)).cast("int"))
        return F.aggregate(
            doublings,
            onward,
            lambda ends, _: F.transform(ends, lambda end: ends[end.cast("int")]),
        )

    def follow(hits: Column, resting: Column) -> Column:
        def outcome(hit: Column, index: Column) -> Column:
            mover = step(F.get(hits, index + 1))
            final = F.when(mover < size, resting[mover.cast("int")]).otherwise(
                place(hit)
            )
            return F.struct(step(hit).cast("int").alias("item"), final.alias("place"))

        return F.filter(F.transform(hits, outcome), lambda moved: moved["item"] < size)

    def shuffle(hits: Column) -> Column:
        resting = _evaluate_once(
            F.filter(hits, lambda hit: step(hit) != place(hit)), resting_places
        )
        return _evaluate_once(resting, lambda bound: follow(hits, bound))

    return _evaluate_once(all_hits, shuffle)


def _salt_duplicate_tags(tagged: DataFrame, repeated_tags: DataFrame) -> DataFrame:
    """Give each copy of a repeated record a tag of its own, so that copies scatter like other records."""
    copies = F.col("copies")
    counted = (
        tagged.join(repeated_tags, "tag", "left_semi")
        .groupBy("record", "tag")
        .agg(F.count("*").alias("copies"))
    )
    batches = counted.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), copies - 1, F.lit(DUPLICATES_PER_BATCH))),
    )
    numbers = F.sequence(
        "first", F.least(F.col("first") + DUPLICATES_PER_BATCH, copies) - 1
    )
    numbered = (
        batches.repartition(get_shuffle_partitions(tagged.sparkSession), "tag", "first")
        .withColumn("copy", F.explode(numbers))
        .select("record", F.xxhash64("tag", "copy").alias("tag"))
    )
    return tagged.join(repeated_tags, "tag", "left_anti").unionByName(numbered)


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """`docs` in a random order, with `shard` from 0 to `n_shards` - 1 and `slot`, gapless from 0 in a shard.

    The shards' row counts are at most one apart. The rows and the arguments decide the order; the
    partitioning of `docs` does not. Every row is placed whatever its nulls, and equal texts and
    wholly repeated rows scatter like any others. Columns named `shard` or `slot` are replaced.
    A bucket holds `bucket_bytes` on average, and more only by chance or by a longer record.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError("n_shards and bucket_bytes must be at least 1.")
    content = F.col("record").cast("string")
    records = docs.drop("shard", "slot").select(F.struct("*").alias("record"))
    tagged = records.withColumn("tag", F.xxhash64(F.lit(seed), content))
    n_bytes = F.sum(F.octet_length(content) + RECORD_OVERHEAD_BYTES)
    census = materialize_parquet(
        tagged.groupBy("tag").agg(
            F.count("*").alias("copies"), n_bytes.alias("n_bytes")
        )
    )
    n_rows, total_bytes, most_copies = census.agg(
        F.sum("copies"), F.sum("n_bytes"), F.max("copies")
    ).first()
    tags = census
    if (most_copies or 0) > 1:
        tags = tagged = _salt_duplicate_tags(
            tagged, materialize_parquet(census.where(F.col("copies") > 1).select("tag"))
        )

    bucket = F.pmod("tag", F.lit((total_bytes or 0) // bucket_bytes + 1)).alias(
        "bucket"
    )
    counts = with_running_totals(tags.groupBy(bucket).count(), ["bucket"], ["count"])
    starts = counts.select(
        "bucket", (F.col("count_so_far") - F.col("count")).alias("start")
    )

    def by_tag(left: Column, right: Column) -> Column:
        return (left["tag"] > right["tag"]).cast("int") - (
            left["tag"] < right["tag"]
        ).cast("int")

    def draw(step: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1)

    buckets = (
        tagged.select(bucket, F.struct("tag", "record").alias("member"))
        .repartition(
            estimate_partitions_for_bytes(docs.sparkSession, total_bytes or 0), "bucket"
        )
        .groupBy("bucket")
        .agg(F.array_sort(F.collect_list("member"), by_tag).alias("members"))
    )
    shuffled = (
        buckets.join(starts.hint("shuffle_hash"), "bucket")
        .select("members", "start", F.inline(fisher_yates(F.size("members"), draw)))
        .select(
            F.get("members", "item")["record"].alias("record"),
            (F.col("start") + F.col("place")).alias("rank"),
        )
    )
    shard = _int_div(F.col("rank") * n_shards, n_rows or 1)
    slot = F.col("rank") - _int_div(shard * (n_rows or 0) + n_shards - 1, n_shards)
    return shuffled.select(
        "record.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the rows of `shuffle_into_shards` to `path/shard=<n>`, each file in slot order; return them as stored."""
    return write_table(
        sharded.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )
